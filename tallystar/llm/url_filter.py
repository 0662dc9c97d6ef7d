"""Match URLs against allowlists and blocklists of any size, using a sort-merge range join.

The canonical key of `www.example.org/a` is `org.example.www./a`. In key order a domain is followed
by all its subdomains and a path by all its extensions, so a rule is an interval, and any two
intervals are nested or disjoint. Rules and URLs are sorted together, and a sweep line tracks the
open intervals on a stack. Neither side is broadcast or held in memory.

A rule with a path does not form a contiguous interval across subdomains. A URL is therefore also
looked up under each parent domain that has the same number of labels as any such rule.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    shiftleft,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tallystar.llm.corpus import text_or_empty, configure_arrow_batch_size
from tallystar.llm.expressions import ascii_lower, bind
from tallystar.llm.splitters import make_range_partitioner, split_points_by_weight
from tallystar.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
KEYS_PER_RANGE = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_COLUMNS = ["row", "page_id", "host", "path"]
_MATCH_SCHEMA = "row long, page_id long, host string, path string, precedence long, rule string, verdict string"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each (`page_id`, `url`) row.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased; the path
    continues up to `?` or `#`. `rules` has `host`, `path` and `verdict` columns. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence, then the longer host, then `block`. If no rule matches, `rule` is null and the
    verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Each input row produces one output
    row, even with a null or duplicate id, and other columns are ignored. A null rule path is
    treated as empty. Rules without a host, or with a verdict other than `allow` or `block`, are
    ignored.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    intervals = _build_rule_intervals(rules)
    depths = (
        intervals.filter("path NOT IN ('', '/')")
        .select(_domain_depth("host"))
        .distinct()
        .collect()
    )
    probes = _build_probes(
        _parse_urls_with_row_ids(pages), [depth for (depth,) in depths]
    )
    keys = probes.select("key").union(intervals.select("key"))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split_points = split_points_by_weight(
        keys, lit(1), min(KEYS_PER_RANGE, keys.count() / num_partitions)
    )
    partitioner = make_range_partitioner(spark, split_points)

    # Replicate each rule to every range it overlaps, so each sweep starts with a complete stack.
    range_ids = sequence(partitioner("key"), partitioner(concat("key", lit(b"\xff"))))
    events = probes.withColumn("range", partitioner("key")).unionByName(
        intervals.withColumn("range", explode(range_ids)), allowMissingColumns=True
    )
    matches = (
        events.repartitionById(len(split_points) + 1, "range")
        .sortWithinPartitions("key", asc_nulls_last("precedence"))
        .mapInArrow(_sweep_rule_intervals, _MATCH_SCHEMA)
    )
    best = F.max(struct("precedence", "rule", "verdict")).alias("best")
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return (
        matches.groupBy(*_URL_COLUMNS)
        .agg(best)
        .select("page_id", "host", "path", "best.rule", verdict)
    )


def _reversed_labels(host_col: str) -> Column:
    return reverse(split(host_col, r"\."))


def _domain_depth(host_col: str) -> Column:
    return size(_reversed_labels(host_col))


def _key(labels: Column, *suffixes: Column | str) -> Column:
    return concat(array_join(labels, "."), lit("."), *suffixes).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule, whose interval covers all keys prefixed by its `key`."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    distinct_rules = valid_rules.groupBy(
        ascii_lower(col("host")).alias("host"), text_or_empty("path").alias("path")
    ).agg(F.max("verdict").alias("verdict"))
    rule = concat("host", "path")
    path_prefix = when(col("path") == "/", "").otherwise(col("path"))
    columns = {
        "key": _key(_reversed_labels("host"), path_prefix),
        "rule": rule,
        "precedence": shiftleft(length(rule).cast("long"), 32) + length("host"),
    }
    return distinct_rules.withColumns(columns)


def _parse_urls_with_row_ids(pages: DataFrame) -> DataFrame:
    """Parse each page's `host` and `path`, and add a unique `row` id to distinguish duplicates."""
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    urls = pages.select(
        col("page_id").cast("long"),
        bind(host, ascii_lower).alias("host"),
        path.alias("path"),
    )
    # Materialize so that the row ids stay stable when a downstream task is retried.
    return materialize(urls.withColumn("row", monotonically_increasing_id()))


def _build_probes(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Build lookup keys for each URL under its host and its parent domains at the given depths."""
    parents = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth < _domain_depth("host")
    )
    exploded = urls.withColumn(
        "depth", explode(array_append(parents, _domain_depth("host")))
    )
    # Salt the key so that the pages of a very common URL can be split across ranges.
    salt = concat(lit("\0"), F.hex(xxhash64("row")))
    key = _key(F.slice(_reversed_labels("host"), 1, "depth"), "path", salt)
    return exploded.select(*_URL_COLUMNS, key.alias("key"))


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sweep a sorted partition and assign each probe its highest-precedence matching rule."""
    stack: list[tuple[bytes, str, tuple]] = []
    match_type = pa.struct(
        {"precedence": pa.int64(), "rule": pa.string(), "verdict": pa.string()}
    )
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "path", *match_type.names)
        )
        for key, path, precedence, rule, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is None:
                matches = (
                    match for _, prefix, match in stack if path.startswith(prefix)
                )
                best_matches.append(max(matches, default=(None, None, None)))
            else:
                stack.append((key, path, (precedence, rule, verdict)))
        probes = batch.filter(batch["rule"].is_null()).select(_URL_COLUMNS)
        yield pa.record_batch(
            [*probes.columns, *pa.array(best_matches, match_type).flatten()],
            [*probes.schema.names, *match_type.names],
        )
