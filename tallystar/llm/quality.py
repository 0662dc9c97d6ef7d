"""Rule-based quality filtering for documents and their source hosts.

Rule failures are counted per host. A beta prior, fitted to all hosts, shrinks each host's failure
rate towards the global rate, so a few bad pages do not block a small host. If the smoothed rate is
still too high, all of the host's documents are rejected. Only native Spark expressions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallystar.llm.corpus import text_or_empty
from tallystar.llm.expressions import WHITE_SPACE, bind, record, total
from tallystar.sources.workspace import materialize, scratch

SYMBOLS = "[#*$%&|<>]"

# The prior's weight would be infinite if sampling noise explained all variance between hosts.
MIN_PRIOR_DOCUMENTS = 2.0
MAX_PRIOR_DOCUMENTS = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for documents and hosts. Percentages are relative to the word or line count."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 30
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def rules(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the `compute_quality_metrics` columns."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repeats_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "many_symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "repeats_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
        }


def evaluate_documents(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's metrics, rule flags, `failed`, `host_rate`, `host_blocked` and `kept`.

    `host` gives each row's domain. A document is kept if it passes every rule and its host is not
    blocked. Text is read once and never shuffled; counts are partially aggregated in each task, and
    Spark splits skewed partitions when the host results are joined back.

    Null text has no words and fails `too_short`. A document with a null host is evaluated on the
    document rules only. Every row is counted and returned, including rows with null or duplicate
    ids. Other columns are ignored, and empty input returns no rows.
    """
    rules = thresholds.rules()
    flagged_df = materialize(
        compute_quality_metrics(docs, host, thresholds.repeat_window)
    ).withColumns({**rules, "failed": reduce(or_, rules.values())})
    hosts_df = evaluate_hosts(flagged_df, thresholds).select(
        "host", "host_rate", "host_blocked"
    )
    blocked = coalesce("host_blocked", lit(False))
    joined_df = flagged_df.join(hosts_df, "host", "left")
    return joined_df.withColumns(
        {"host_blocked": blocked, "kept": ~col("failed") & ~blocked}
    )


def evaluate_hosts(
    flagged_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Aggregate by host: `documents`, per-rule and total failures, `host_rate`, `host_blocked`."""
    failure_counts = [
        count_if(name).alias(name) for name in (*thresholds.rules(), "failed")
    ]
    with_host_df = flagged_df.filter(col("host").isNotNull())
    with scratch(flagged_df.sparkSession) as save:
        hosts_df = save(
            with_host_df.groupBy("host").agg(
                count("*").alias("documents"), *failure_counts
            )
        )
        alpha, beta = fit_prior(hosts_df)
        rate = (col("failed") + alpha) / (col("documents") + alpha + beta)
        blocked = rate > thresholds.max_host_failure_rate
        return materialize(
            hosts_df.withColumns({"host_rate": rate, "host_blocked": blocked})
        )


def fit_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's (alpha, beta) from each host's `documents` and `failed` counts.

    Uses the method of moments for hosts of unequal size: variance in failure rates beyond binomial
    noise gives the within-host correlation, which determines the weight of the prior.
    """
    size = col("documents").cast("double")
    failed = col("failed").cast("double")
    sums = map(F.sum, (size, failed, failed * failed / size, size * size))
    n_hosts, n_docs, n_failures, weighted_squares, squared_sizes = hosts_df.agg(
        count("*"), *sums
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    excess = weighted_squares - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    weight = (
        max_excess / excess - 1
        if min(excess, max_excess) > 1e-9
        else MAX_PRIOR_DOCUMENTS
    )
    weight = min(max(weight, MIN_PRIOR_DOCUMENTS), MAX_PRIOR_DOCUMENTS)
    return mean * weight, (1 - mean) * weight


def compute_quality_metrics(
    docs: DataFrame, host: Column, repeat_window: int = QualityThresholds.repeat_window
) -> DataFrame:
    """Return each row's `doc_id`, `host` and the counts used by the quality rules.

    Words are split on ASCII whitespace and lines on line feeds. `word_chars` counts code points in
    words; `n_symbols` matches of `SYMBOLS`; `n_lines` non-blank lines; `n_dup_lines` non-blank
    lines that duplicate an earlier one; and `n_repeat_words` the words covered by any n-gram of
    `repeat_window` words that occurs more than once.
    """
    text = text_or_empty()
    normalized = reduce(
        lambda acc, c: replace(acc, lit(c), lit(" ")), WHITE_SPACE[1:], text
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def word_metrics(words: Column) -> Column:
        return record(
            n_words=F.size(words),
            word_chars=length(array_join(words, "")),
            n_repeat_words=_count_repeated_words(words, repeat_window),
        )

    def line_metrics(non_blank_lines: Column) -> Column:
        n_duplicates = F.size(non_blank_lines) - F.size(array_distinct(non_blank_lines))
        return record(n_lines=F.size(non_blank_lines), n_dup_lines=n_duplicates)

    # Unpacking a struct with `inline` evaluates it once, however many of its fields are read.
    metrics_df = docs.select(
        "doc_id",
        host.alias("host"),
        regexp_count(text, lit(SYMBOLS)).alias("n_symbols"),
        inline(
            transform(array(array_remove(split(normalized, " "), "")), word_metrics)
        ),
        inline(transform(array(lines), line_metrics)),
    )
    return metrics_df.withColumns(
        {name: col(name).cast("long") for name in metrics_df.columns[2:]}
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count words in repeated n-grams. A cheap hash check skips exact comparison for most texts."""
    positions = sequence(lit(1), F.size(words) - width + 1)
    hashes = transform(positions, lambda start: xxhash64(F.slice(words, start, width)))

    def build_ngram(start: Column) -> Column:
        return record(window=array_join(F.slice(words, start, width), " "), first=start)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
        )
        return total(word_counts)

    exact_count = bind(
        bind(sort_array(transform(positions, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = F.size(array_distinct(hashes)) == F.size(words) - width + 1
    return when(F.size(words) <= width, 0).when(all_distinct, 0).otherwise(exact_count)
