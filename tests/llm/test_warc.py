import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from tallystar.llm import queries
from tallystar.llm.warc import ArchiveLayout, read_archive, write_archive
from tallystar.sources import filesystem
from tests.llm.support import random_text, read_sample_rows, with_conflicting_columns
from tests.support import sort_rows, records, collect_sorted_tuples, table

SMALL_LAYOUT = ArchiveLayout(file_bytes=8_000, min_shards=4)
# A third of the pages share one payload.
CRAWL_ROWS = [
    (n - 50, f"http://example.org/{n}", random_text(n if n % 3 else 0, 60))
    for n in range(300)
]


def pages(spark, rows):
    return table(spark, "page_id long, url string, html string", rows)


def read_warc_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The second page is a synthetic payload that mimics WARC record framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    long_text = random_text(1, 700_000)
    rows = [
        (1, "http://example.org/ü x\r\nWARC-Type: revisit", "same"),
        (2, None, framing),
        (3, "", None),
        (4, "d", ""),
        (5, "e", "same"),
        (5, "e", "same"),
        (6, "f", long_text),
        (6, "f", long_text),
        (None, "g", "same"),
        (None, "h", "alone"),
    ]
    write_archive(
        with_conflicting_columns(pages(spark, rows), "key", "payload"),
        f"{tmp_path}/a b",
    )
    archive_df = read_archive(spark, f"{tmp_path}/a b")
    columns = "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
    assert collect_sorted_tuples(archive_df, *columns) == [
        (None, "g", "revisit", 1, 4, None),
        (None, "h", "response", None, 5, b"alone"),
        (
            1,
            "http://example.org/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
            "response",
            None,
            4,
            b"same",
        ),
        (2, "about:blank", "response", None, len(framing) + 1, framing.encode()),
        (3, "about:blank", "response", None, 0, b""),
        (4, "d", "revisit", 3, 0, None),
        *[(5, "e", "revisit", 1, 4, None)] * 2,
        *[(6, "f", "response", None, len(long_text.encode()), long_text.encode())] * 2,
    ]
    content = b"".join(map(gzip.decompress, read_warc_files(tmp_path / "a b").values()))
    record_ids = re.findall(rb"WARC-Record-ID: (.*)", content)
    assert len(set(record_ids)) == len(record_ids)
    assert set(re.findall(rb"WARC-Refers-To: (.*)", content)) <= set(record_ids)


def test_files_are_sorted_size_limited_sharded_and_deterministic(spark, tmp_path):
    manifest = records(
        write_archive(pages(spark, CRAWL_ROWS), f"{tmp_path}/a", layout=SMALL_LAYOUT)
    )
    write_archive(
        pages(spark, CRAWL_ROWS[::-1]).repartition(5),
        f"{tmp_path}/b",
        layout=SMALL_LAYOUT,
    )
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert {row["file"]: row["sha256"] for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert 3 <= len({name[:6] for name in files}) < len(files)
    content = b"".join(map(gzip.decompress, files.values()))
    assert list(map(int, re.findall(rb"\nPage-ID: (.*)", content))) == [
        row[0] for row in CRAWL_ROWS
    ]
    assert content.count(b"Refers-To-Page-ID: -50\r") == 99


def test_interrupted_write_publishes_no_manifest_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "replace_output", raise_interrupted)
        write_archive(pages(spark, CRAWL_ROWS[:40]), str(tmp_path), layout=SMALL_LAYOUT)
    assert read_warc_files(tmp_path) and not (tmp_path / "manifest").exists()
    write_archive(pages(spark, CRAWL_ROWS[:30]), str(tmp_path), layout=SMALL_LAYOUT)
    assert read_archive(spark, str(tmp_path)).count() == 30
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, CRAWL_ROWS), str(tmp_path))


def test_read_fails_on_digest_mismatch(spark, tmp_path):
    write_archive(pages(spark, [(1, "a", "original")]), str(tmp_path))
    ((name, data),) = read_warc_files(tmp_path).items()
    # Simulate a corrupted payload.
    corrupted = gzip.decompress(data).replace(b"original", b"tampered")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="WARC-Block-Digest"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert records(write_archive(pages(spark, []), str(tmp_path))) == []
    assert records(read_archive(spark, str(tmp_path))) == []


def test_archived_pages_query_returns_every_page(spark, data_root, sample_dir):
    expected, first_id_by_digest = [], {}
    for page_id, html in sorted(
        read_sample_rows(data_root, "pages", "page_id", "html")
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_digest.setdefault(digest, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_reference))
    archived_df = queries.archived_pages(spark, sample_dir).drop("file")
    assert collect_sorted_tuples(archived_df) == sort_rows(expected)
