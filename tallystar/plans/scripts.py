"""Run a user's SQL queries on a stored warehouse and save their results."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallystar.sources.filesystem import replace_output
from tallystar.sources.warehouse import LANDING, QUARANTINE, STAR_TABLES, Warehouse

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(f"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)

_NAMED_TABLES = (LANDING, *STAR_TABLES, QUARANTINE)
_SPARK_ERRORS = (PySparkException, Py4JJavaError)


class StatementError(RuntimeError):
    """A script statement failed. Earlier results were saved and later statements were not run."""


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, dropping comment-only parts."""
    parts = (part.strip() for part in _STATEMENT.findall(script))
    return [
        part for part in parts if re.sub(_COMMENT, "", part, flags=re.DOTALL).strip()
    ]


def run_script(warehouse: Warehouse, script: str, output_dir: str) -> list[DataFrame]:
    """Save each result as Parquet in `<output_dir>/<statement number>` and return the saved data.

    All statements read the release that was current when the script began, even if a concurrent
    load replaces the views. Only queries are accepted: a script cannot modify the warehouse.
    """
    spark, results = warehouse.spark, []
    queries, analysis_error = _analyze_statements(warehouse, split_statements(script))
    try:
        for statement_number, df in enumerate(queries, 1):
            path = replace_output(
                spark, output_dir, str(statement_number), df.write.parquet
            )
            results.append(spark.read.schema(df.schema).parquet(path))
        if analysis_error:
            raise analysis_error
    except _SPARK_ERRORS as error:
        raise StatementError(f"Statement {len(results) + 1} failed: {error}") from error
    return results


def _analyze_statements(
    warehouse: Warehouse, statements: list[str]
) -> tuple[list[DataFrame], Exception | None]:
    """Analyze statements until one fails, and return the analyzed queries and the error, if any.

    Spark resolves views at analysis time. To read a consistent snapshot, all statements are
    analyzed before any is run, and analysis is retried if a release is published meanwhile.
    """
    while True:
        release, queries, analysis_error = warehouse.current(), [], None
        warehouse.register(
            [table for table in _NAMED_TABLES if table.name in release.folders]
        )
        try:
            for statement in statements:
                # Only queries parse inside parentheses, so this rejects DDL and DML.
                queries.append(warehouse.spark.sql(f"({statement}\n)"))
        except _SPARK_ERRORS as error:
            analysis_error = error
        if warehouse.current().number == release.number:
            return queries, analysis_error
