"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

VOCABULARY = [
    prefix + infix + suffix
    for prefix in ("ba", "ke", "lo", "mü", "ñi", "su", "te", "vo")
    for infix in ("", "ra", "né", "di", "go", "語")
    for suffix in ("", "n", "st", "ment", "ungskraft")
]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, insertions or deletions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    return table(spark, "doc_id long, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to `'mine'` whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def read_sample_rows(data_root: Path, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_root / "sf0.01" / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


def run_duckdb_query(data_root: Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the sample corpus and return all rows."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(
            str(data_root / "sf0.01" / f"{name}.parquet")
        ).create_view(name)
    return connection.sql(query).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
