"""Corpus table access, and deterministic row keys that identify documents across shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallystar.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MAX_DOC_ID = 2**63 - 1

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a size is already configured.

    Several copies of each batch are held off-heap, which takes a gigabyte per executor at Spark's
    default size. DataFrames are evaluated lazily, so the setting must remain in place.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def text_or_empty(column_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def row_key() -> list[Column]:
    """Return the key columns `doc` (the id, with nulls sorting last) and `variant` (a text hash).

    The variant only distinguishes rows that share an id. Both depend only on the row's contents,
    so keys are stable across task retries.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return [doc_id.alias("doc"), F.hash(text_or_empty()).alias("variant")]


def join_on_row_key(
    docs: DataFrame, results_df: DataFrame, column_name: str
) -> DataFrame:
    """Left join `column_name` from `results_df`, which must have at most one row per `row_key`.

    The document columns are nested in a struct during the join to avoid name collisions.
    """
    keyed_df = docs.drop(column_name).select(struct("*").alias("row"), *row_key())
    return keyed_df.join(results_df, ["doc", "variant"], "left").select(
        "row.*", column_name
    )
