"""Delivered CSV files, against Python's CSV reader. The damaged files are made up for the tests."""

import csv
import io

from tallystar import schemas
from tallystar.operators import deliveries
from tallystar.queries import feed, feed_sql, streams
from tallystar.schemas import FEED_COLUMNS
from tests.support import (
    make_arrow_table,
    connect_duckdb,
    sort_rows,
    collect_sorted_tuples,
    table,
    collect_tuples,
)

HEADER = ",".join(FEED_COLUMNS)


def files(spark, *contents):
    rows = [
        (file_id, "feed.csv", "2026-01-01", text)
        for file_id, text in enumerate(contents, 1)
    ]
    return table(spark, schemas.FEED_FILES, rows)


def read_with_python(content: str) -> list[list[str]] | None:
    """Return the CSV data rows, or None if the header does not match the feed columns."""
    buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
    rows = [fields for fields in csv.reader(buffer) if fields]
    return rows[1:] if rows[:1] == [list(FEED_COLUMNS)] else None


def normalize_fields(fields: list[str]) -> tuple:
    return tuple(field or None for field in (fields + [""] * 12)[:12])


def test_landing_matches_python_csv_reader(spark, data_dir):
    feed_files = (
        connect_duckdb(data_dir)
        .sql("SELECT file_id, content FROM feed_files")
        .fetchall()
    )
    expected = [
        (file_id, record_number, *normalize_fields(fields), len(fields) == 12)
        for file_id, content in feed_files
        for record_number, fields in enumerate(read_with_python(content) or [], 1)
    ]
    assert collect_sorted_tuples(feed.feed_files_landing(spark, data_dir)) == sort_rows(
        expected
    )


def test_streaming_ingest_log_matches_python_csv_reader(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected = []
    distinct_files_sql = (
        "SELECT min(file_id), count(*), content FROM feed_files GROUP BY content"
    )
    for file_id, delivery_count, content in connection.sql(
        distinct_files_sql
    ).fetchall():
        parsed_rows = read_with_python(content)
        feed_rows = [normalize_fields(fields) for fields in parsed_rows or []]
        connection.from_arrow(make_arrow_table(schemas.FEED, feed_rows)).create_view(
            "performance_feed"
        )
        totals_sql = f"SELECT count(*), coalesce(sum(revenue), 0) FROM ({feed_sql.FEED_CLEAN_ROWS})"
        ((clean_count, revenue),) = connection.sql(totals_sql).fetchall()
        status = "refused" if parsed_rows is None else "loaded"
        expected.append(
            (
                file_id,
                delivery_count,
                status,
                clean_count,
                len(feed_rows) - clean_count,
                revenue,
            )
        )
    assert collect_sorted_tuples(streams.stream_file_ingest(spark, data_dir)) == sorted(
        expected
    )


def test_quoting(spark):
    body = '1,"a,b","x\r\n\r\ny","""",""," N/A ",c\\,"\\","""q"""\r\n\r\n\n""\n \n,\n2'
    parsed_df = deliveries.parse_file_records(
        files(spark, f"\ufeff\n{HEADER}\r\n{body}")
    )
    assert [row[1:11] for row in collect_tuples(parsed_df)] == [
        (1, "1", "a,b", "x\r\n\r\ny", '"', None, " N/A ", "c\\", "\\", '"q"'),
        (2, *[None] * 9),
        (3, " ", *[None] * 8),
        (4, *[None] * 9),
        (5, "2", *[None] * 8),
    ]


def test_large_field_is_not_truncated(spark):
    text = 'a "long",\nmessage ' * 100_000
    escaped = text.replace('"', '""')
    parsed_df = deliveries.parse_file_records(files(spark, f'{HEADER}\n1,"{escaped}"'))
    assert collect_tuples(parsed_df, "partner_id") == [(text,)]


def test_unbalanced_quotes_do_not_merge_records(spark):
    parsed_df = deliveries.parse_file_records(
        files(spark, f'{HEADER}\n1,5" screen\n2,"open\n3,x\r4')
    )
    assert collect_tuples(parsed_df, "row_id") == [("1",), ("2",), ("3",), ("4",)]
