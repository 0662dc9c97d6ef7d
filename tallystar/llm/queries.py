"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs one operator on a full table.

They return counts and digests instead of rewritten texts, token ids and files, so that two runs
can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tallystar.llm import (
    decontamination,
    jaccard,
    line_dedup,
    packing,
    pii,
    quality,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from tallystar.llm.corpus import read_corpus, text_or_empty
from tallystar.llm.expressions import record
from tallystar.llm.pii_examples import generate_examples
from tallystar.llm.pii_patterns import STRICT_PATTERNS, PII_KINDS
from tallystar.sources.workspace import create_work_folder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# URL filter rules as (verdict, host, path).
URL_RULES = [
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
]


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and whether it is contaminated."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return decontamination.mark_overlap(
        _read_texts(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _array_size("overlap.items").alias("n_items"),
        sha2(array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(col("overlap")).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its sequence and a checksum of its token ids."""
    return pack_training_sequences(_read_texts(spark, data_dir)).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in a work directory and return the records read back."""
    archive_dir = create_work_folder(spark)
    warc.write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts and a list of all detected spans."""

    def format_spans(spans: Column) -> Column:
        def to_entry(span: Column) -> Column:
            label = concat_ws(":", span.kind, span.start, span.end)
            rank = array_position(lit(list(PII_KINDS)), span.kind)
            return record(rank=rank, start=span.start, label=label)

        return array_join(sort_array(transform(spans, to_entry)).label, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(strict_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    strict_spans = F.filter("spans", lambda span: span.certain)
    detected_df = pii.detect_pii(
        _read_texts(spark, data_dir), pii.fit(generate_examples(spark))
    )
    return detected_df.select(
        "doc_id",
        *map(count_spans, STRICT_PATTERNS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL under `URL_RULES`."""
    rules_df = spark.createDataFrame(
        URL_RULES, "verdict string, host string, path string"
    )
    return url_filter.evaluate_urls(read_corpus(spark, data_dir, "pages"), rules_df)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates."""
    return jaccard.find_near_duplicate_groups(_read_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing substrings that start earlier in the corpus."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using `source` as the host."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality.evaluate_documents(docs, col("source")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (col("too_short") | col("repeats_words")).alias("base_failed"),
        *("kept", "host", "host_rate", "host_blocked"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing lines that occur in a smaller `doc_id`."""
    return line_dedup.dedup_lines(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    scored_df = _read_texts(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the documents and labels in `data_dir`, excluding the 20% holdout set."""
    tables = (read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    return toxicity.fit_from_labels(
        *(table.filter(~_is_held_out()) for table in tables)
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack with the standard vocabulary. Each chunk fills its sequence, so its `offset` is 0."""
    return packing.pack(
        docs, packing.resolve_tokenizer_path(VOCABULARY), END_OF_DOCUMENT
    ).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id"),
        lit(0).cast("long").alias("offset"),
        "ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
