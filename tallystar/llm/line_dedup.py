"""Incrementally deduplicate lines, removing those that appear in an earlier document.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The 128-bit digests of
all keys seen so far are stored in sorted runs. Each batch is sort-merge anti-joined against the
runs, and its new keys are written as a level-0 run. When a level reaches `fanout` runs, they are
compacted into one run at the next level, so each batch joins a logarithmic number of runs. Runs are
bucketed by digest to avoid reshuffling them. Only built-in Spark expressions are used.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    transform,
    unhex,
    when,
    zeroifnull,
)

from tallystar.llm.corpus import MAX_DOC_ID, row_key, text_or_empty, join_on_row_key
from tallystar.llm.expressions import WHITE_SPACE, ascii_lower, bind
from tallystar.sources import filesystem
from tallystar.sources.workspace import materialize, scratch, get_shared_folder

MIN_KEY_CHARS = 10
LINES_PER_BUCKET = 2_000_000

_RUN_SCHEMA = "digest BINARY, doc BIGINT"


class LineIndex:
    """LSM-style index of sorted runs stored in a folder. Supports one writer at a time.

    A versioned state file lists the active runs and committed batches. It is written last, so an
    interrupted job leaves the index unchanged. `buckets` is fixed when the index is created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = 1024, fanout: int = 3
    ):
        if fanout < 2:
            raise ValueError("A level must take at least two runs.")
        self.spark, self.fanout = spark, fanout
        self.folder = filesystem.qualify_path(spark, folder)
        self.state = {"buckets": buckets, "batches": [], "levels": []}
        names = filesystem.list_names(spark, f"{self.folder}/states")
        if state_files := [name for name in names if name.endswith(".json")]:
            latest_state = filesystem.read_text(
                spark, f"{self.folder}/states/{state_files[-1]}"
            )
            self.state = json.loads(latest_state)

    @property
    def levels(self) -> list[list[str]]:
        """Folder names of the active runs, by level. Other folders in `runs` are obsolete."""
        return self.state["levels"]

    def absorb(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Index a batch from `extract_line_keys` and return `dropped` line numbers per document.

        Each key is assigned to the smallest `doc` in the first batch that contains it. Idempotent:
        replaying a `batch_id` leaves the index unchanged and returns the same result.
        """
        with self._tables() as tables:
            runs = [run for level in self.levels for run in level]
            if batch_id not in self.state["batches"]:
                new_entries = self._as_run(lines)
                for run in reversed(runs):
                    new_entries = new_entries.join(
                        tables.read(run).hint("merge"), "digest", "left_anti"
                    )
                runs = [tables.write(new_entries)]
                self._publish(batch_id, self._compacted(runs[0], tables))
            # Including `doc` in the join key avoids skew from very common lines.
            dropped = lines.join(
                tables.read_together(runs), ["digest", "doc"], "left_anti"
            )
            line_numbers = collect_set("number").alias("dropped")
            return materialize(dropped.groupBy("doc", "variant").agg(line_numbers))

    def _as_run(self, entries: DataFrame) -> DataFrame:
        first_occurrences = entries.groupBy("digest").agg(F.min("doc").alias("doc"))
        return first_occurrences.repartition(self.state["buckets"], "digest")

    def _compacted(self, run: str, tables: "_RunTables") -> list[list[str]]:
        levels = [list(level) for level in self.levels] + [[]]
        for level in levels:
            level.append(run)
            if len(level) < self.fanout:
                break
            run = tables.write(self._as_run(tables.read_together(level)))
            level.clear()
        return levels if levels[-1] else levels[:-1]

    def _publish(self, batch_id: str, levels: list[list[str]]) -> None:
        state = {
            **self.state,
            "batches": [*self.state["batches"], batch_id],
            "levels": levels,
        }
        path = f"{self.folder}/states/{len(state['batches']):010d}.json"
        filesystem.create_text(self.spark, path, json.dumps(state))
        self.state = state

    @contextmanager
    def _tables(self) -> Iterator["_RunTables"]:
        tables = _RunTables(self.spark, f"{self.folder}/runs", self.state["buckets"])
        try:
            yield tables
        finally:
            tables.forget()


class _RunTables:
    """Temporarily registers runs in the catalog, since Spark only tracks bucketing for tables."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        self.names: dict[str, str] = {}

    def read(self, run: str) -> DataFrame:
        """Read a run as a bucketed table of `digest` and its assigned `doc`."""
        return self.spark.table(self._name(run))

    def read_together(self, runs: list[str]) -> DataFrame:
        """Read several runs as one DataFrame, without bucketing metadata."""
        return self.spark.read.schema(_RUN_SCHEMA).parquet(
            *(f"{self.folder}/{run}" for run in runs)
        )

    def write(self, entries: DataFrame) -> str:
        """Write a new run and return its name."""
        run = uuid4().hex
        entries.select("digest", "doc").write.insertInto(self._name(run))
        return run

    def forget(self) -> None:
        """Drop the registered tables. They are external, so their data files are preserved."""
        for name in self.names.values():
            self.spark.sql(f"DROP TABLE {name}")

    def _name(self, run: str) -> str:
        if run not in self.names:
            name = f"line_run_{uuid4().hex}"
            location = json.dumps(f"{self.folder}/{run}")
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
                f" LOCATION {location}"
            )
            self.names[run] = name
        return self.names[run]


def dedup_lines(
    docs: DataFrame, num_batches: int = 4, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate lines across a corpus in `num_batches` ascending id ranges, using a new index.

    Lines whose key has at least `min_chars` code points are kept only in the smallest `doc_id`
    containing that key. Every row is returned, with the remaining lines as `text`. `n_lines` and
    `n_dropped` are added, replacing any existing columns with those names.

    Null or empty text counts as one empty line, and nulls are preserved. Rows that share an id are
    treated as one document and are not deduplicated against each other. Null ids sort last. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    with scratch(spark) as save, filesystem.temporary_folder(
        spark, get_shared_folder(spark)
    ) as folder:
        lines = save(extract_line_keys(docs, min_chars))
        quantiles = percentile_approx(
            "doc", [(n + 1) / num_batches for n in range(num_batches)]
        )
        line_count, boundaries = lines.agg(count("*"), quantiles).first()
        buckets = max(
            spark.sparkContext.defaultParallelism, line_count // LINES_PER_BUCKET
        )
        index, remaining_lines, batch_results = (
            LineIndex(spark, folder, buckets),
            lines,
            [],
        )
        for upper_bound in sorted({*(boundaries or [])[:-1], MAX_DOC_ID}):
            batch_results.append(
                index.absorb(
                    remaining_lines.filter(col("doc") <= upper_bound),
                    f"up to {upper_bound}",
                )
            )
            remaining_lines = lines.filter(col("doc") > upper_bound)
    return _remove_lines(docs, reduce(DataFrame.union, batch_results))


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: str, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate one batch against a persistent index of earlier batches. See `dedup_lines`."""
    with scratch(docs.sparkSession) as save:
        dropped = index.absorb(save(extract_line_keys(docs, min_chars)), batch_id)
    return _remove_lines(docs, dropped)


def extract_line_keys(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return `doc`, `variant`, `number` and `digest` for lines with key length >= `min_chars`."""
    split = docs.select(*row_key(), F.split(text_or_empty(), "\n").alias("lines"))
    lines = split.select(
        "doc", "variant", posexplode_outer("lines").alias("number", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    digest = unhex(md5(ascii_lower(col("line")))).alias("digest")
    return stripped.filter(length("line") >= min_chars).select(
        "doc", "variant", "number", digest
    )


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    dropped = col("n_dropped")

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    lines = F.split(text_or_empty(), "\n")
    columns = {
        "text": when(dropped.isNull(), col("text")).otherwise(
            bind(lines, rebuild_text)
        ),
        "n_dropped": zeroifnull(array_size(dropped)).cast("long"),
    }
    with_counts = docs.withColumn("n_lines", size(lines).cast("long"))
    # Temporarily store the line numbers in `n_dropped` so no other column of `docs` is overwritten.
    marked = join_on_row_key(
        with_counts,
        duplicate_lines.withColumnRenamed("dropped", "n_dropped"),
        "n_dropped",
    )
    return marked.withColumns(columns)
