"""Parse CSV files delivered as table rows, with one whole file per `content` value.

Spark's CSV reader is unsuitable: it reads from paths and exposes neither a record's position
nor its field count. The patterns below never backtrack, so matching runs in linear time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from tallystar.schemas import FEED_COLUMNS

_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"'
_FIELD_PATTERN = rf"(?>(?:{_QUOTED_PATTERN})?[^,\r\n]*)"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_PREAMBLE_PATTERN = r"\A\x{FEFF}?+[\r\n]*+"
_HEADER_PATTERN = (
    _PREAMBLE_PATTERN
    + ",".join(f'(?:{name}|"{name}")' for name in FEED_COLUMNS)
    + r"(?:\r?\n|\z)"
)


def has_feed_header(content: Column) -> Column:
    """Check whether a file's header is exactly the twelve feed columns, in order."""
    return content.rlike(_HEADER_PATTERN)


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files rejected for a missing or invalid header, each with its `reason`."""
    content = col("content")
    reason = when(content.rlike(_PREAMBLE_PATTERN + r"\z"), "empty file").otherwise(
        "wrong header"
    )
    return (
        files.filter(~has_feed_header(content))
        .withColumn("reason", reason)
        .drop("content")
    )


def parse_file_records(
    files: DataFrame, passthrough_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Parse the accepted files into twelve string columns, preceded by `passthrough_columns`.

    `record_number` starts at 1 in each file. Empty fields become null and whitespace is preserved.
    Short records are padded with nulls and long ones truncated; `well_formed` is false for both.
    """
    body = regexp_replace("content", _HEADER_PATTERN, "")
    records = files.filter(has_feed_header(col("content"))).select(
        *passthrough_columns,
        posexplode(regexp_extract_all(body, lit(_RECORD_PATTERN), 0)).alias(
            "index", "record"
        ),
    )
    tokenized = records.withColumn("fields", _split_fields(col("record")))
    raw_fields = tokenized.select(
        *passthrough_columns,
        (col("index").cast("bigint") + 1).alias("record_number"),
        *(get("fields", index).alias(name) for index, name in enumerate(FEED_COLUMNS)),
        (size("fields") == len(FEED_COLUMNS)).alias("well_formed"),
    )
    return raw_fields.withColumns(
        {name: _unquote_field(col(name)) for name in FEED_COLUMNS}
    )


def _split_fields(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"|"("?)', "$1")
    text = when(field.startswith('"'), unquoted).otherwise(field)
    return when(~field.isin("", '""'), text)
