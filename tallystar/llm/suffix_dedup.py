"""Exact substring deduplication using a distributed suffix sort.

Suffixes are range-partitioned by their leading bytes using sampled split points. Each bucket is
sorted with multikey quicksort, which groups identical windows, and all but the first occurrence are
marked. A window can only have a duplicate in another bucket if it shares its leading bytes with the
split point between them. Each bucket emits its first occurrence of these boundary windows, which
are then compared across buckets. This avoids skew: a substring shared by a third of the corpus is
spread over as many buckets as it needs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    row_number,
    sort_array,
    struct,
    udf,
)

from tallystar.llm.arrays import text_bytes
from tallystar.llm.corpus import (
    row_key,
    text_or_empty,
    configure_arrow_batch_size,
    join_on_row_key,
)
from tallystar.llm.splitters import SAMPLES_PER_RANGE, split_points_from_sample
from tallystar.llm.suffixes import (
    SuffixLayout,
    Suffixes,
    iter_anchored_suffixes,
    common_prefix_length,
    flag_duplicate_windows,
)
from tallystar.sources.workspace import materialize, scratch

WINDOW_BYTES = 100

# Each suffix in a bucket uses about 700 bytes of task memory and represents 43 bytes of text.
SUFFIXES_PER_BUCKET = 120_000

_MARKS_SCHEMA = "doc long, variant int, start long, end long, contested binary"
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = WINDOW_BYTES, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Deduplicate substrings, adding or replacing the `removed` and `kept` columns.

    A byte of the UTF-8 text is removed if it is in a substring of `length` bytes that also starts
    earlier: in a smaller `doc_id`, or earlier in the same text. `removed` lists the merged spans
    as byte offsets, and `kept` holds the remaining bytes. Spans may split a multi-byte character;
    use `make_valid_utf8` on the result if valid text is required.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Every row is
    returned. Null ids sort last; rows with the same id are ordered by a hash of their text, and
    identical rows count as one. Empty input returns no rows.
    """
    utf8_bytes = text_or_empty().cast("binary")
    removed = col("removed")
    joined_df = join_on_row_key(
        docs, find_duplicate_spans(docs, length, bucket_size), "removed"
    )

    @udf("binary", useArrow=True)
    def remove_spans(data: bytes, starts: list[int], ends: list[int]) -> bytes:
        return b"".join(
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        )

    filled_df = joined_df.withColumn(
        "removed", coalesce(removed, array().cast(_SPANS_SCHEMA))
    )
    return filled_df.withColumn(
        "kept", remove_spans(utf8_bytes, removed.start, removed.end)
    )


def find_duplicate_spans(
    docs: DataFrame, length: int = WINDOW_BYTES, bucket_size: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return the `removed` spans for each `row_key` that has duplicate substrings."""
    spark = docs.sparkSession
    layout = SuffixLayout(length)
    configure_arrow_batch_size(spark)
    texts_df = docs.select(*row_key(), text_or_empty().alias("text"))
    split_points = split_points_from_sample(
        _sample_suffix_keys(texts_df, layout, max(bucket_size // SAMPLES_PER_RANGE, 1))
    )
    split_points_bc = spark.sparkContext.broadcast(
        np.array(split_points, f"S{length + 8}")
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, layout, SUFFIXES_PER_BUCKET):
            buckets = np.searchsorted(
                split_points_bc.value, suffixes.keys(), "right"
            ).astype(np.int32)
            order = np.argsort(buckets, kind="stable")
            bucket_ids, bucket_starts = np.unique(buckets[order], return_index=True)
            blocks = [
                suffixes[rows].pack() for rows in np.split(order, bucket_starts[1:])
            ]
            yield pa.record_batch({"bucket": bucket_ids, "block": blocks})

    def mark_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [row for batch in batches for row in batch.to_pylist()]:
            bucket = rows[0]["bucket"]
            suffixes = Suffixes.joined(
                [Suffixes.unpack(layout, r.pop("block")) for r in rows]
            )
            is_duplicate = flag_duplicate_windows(suffixes)
            yield _mark_duplicates(suffixes, is_duplicate)
            yield from _mark_boundary_windows(
                suffixes,
                is_duplicate,
                split_points_bc.value[max(bucket - 1, 0) : bucket + 1],
            )

    bucketed_df = texts_df.mapInArrow(assign_buckets, "bucket int, block binary")
    with scratch(spark) as save:
        marks_df = save(
            bucketed_df.repartitionById(len(split_points) + 1, "bucket").mapInArrow(
                mark_bucket, _MARKS_SCHEMA
            )
        )
        return materialize(_merged(_resolve_boundary_marks(marks_df)))


def _iter_suffix_batches(
    batches: Iterator[pa.RecordBatch], layout: SuffixLayout, batch_size: int
) -> Iterator[Suffixes]:
    """Yield the suffixes of a partition's texts in batches of about `batch_size`."""
    buffer, count = [], 0
    for batch in batches:
        row_keys = batch["doc"].to_numpy(), batch["variant"].to_numpy()
        for chunk in iter_anchored_suffixes(
            layout, *text_bytes(batch["text"]), *row_keys
        ):
            buffer.append(chunk)
            count += len(chunk)
            if count >= batch_size:
                full_batch = Suffixes.joined(buffer)
                buffer = []
                count = 0
                yield full_batch
    if count:
        yield Suffixes.joined(buffer)


def _sample_suffix_keys(
    texts_df: DataFrame, layout: SuffixLayout, sample_interval: int
) -> DataFrame:
    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffix_batches(batches, layout, 20_000):
            keys = suffixes[suffixes.lots() % np.uint64(sample_interval) == 0].keys()
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    return texts_df.mapInArrow(sample_keys, "key binary")


def _mark_duplicates(suffixes: Suffixes, is_duplicate: np.ndarray) -> pa.RecordBatch:
    """Return one span per suffix with duplicate windows; all cover its anchor, so they overlap."""
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    locations = suffixes.places[rows]
    is_duplicate = is_duplicate[rows]
    min_offset = is_duplicate.argmax(axis=1)
    max_offset = suffixes.geometry.lead - is_duplicate[:, ::-1].argmax(axis=1)
    starts = locations["at"] - max_offset
    ends = locations["at"] - min_offset + suffixes.geometry.length
    return _build_marks_batch(locations, starts, ends, pa.nulls(len(rows), pa.binary()))


def _mark_boundary_windows(
    suffixes: Suffixes,
    is_duplicate: np.ndarray,
    split_points: np.ndarray,
    batch_size: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Yield this bucket's first occurrence of each window that may also occur in another bucket."""
    length = suffixes.geometry.length
    lead = suffixes.geometry.lead
    prefix_lengths = np.zeros(len(suffixes), np.int64)
    for split_point in split_points.view(np.uint8).reshape(-1, length + 8):
        prefix_lengths = np.maximum(
            prefix_lengths, common_prefix_length(suffixes.ahead, split_point[:length])
        )
    min_offset = np.maximum(suffixes.places["nearest"], length - prefix_lengths)
    offsets = np.arange(lead + 1)
    on_boundary = (offsets >= min_offset[:, None]) & (
        offsets <= suffixes.places["farthest"][:, None]
    )
    indices = np.argwhere(on_boundary & ~is_duplicate)
    for batch_start in range(0, len(indices), batch_size):
        rows, offset = indices[batch_start : batch_start + batch_size].T
        windows = suffixes.context[
            rows[:, None], (lead - offset)[:, None] + np.arange(length)
        ]
        boundary_windows = pa.array(list(map(bytes, windows)), pa.binary())
        starts = suffixes.places["at"][rows] - offset
        yield _build_marks_batch(
            suffixes.places[rows], starts, starts + length, boundary_windows
        )


def _build_marks_batch(
    locations: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    boundary_windows: pa.Array,
) -> pa.RecordBatch:
    row_keys = {name: locations[name].copy() for name in ("doc", "variant")}
    return pa.record_batch(
        {**row_keys, "start": starts, "end": ends, "contested": boundary_windows}
    )


def _resolve_boundary_marks(marks_df: DataFrame) -> DataFrame:
    """Return confirmed duplicates plus all but the first occurrence of each boundary window.

    Each bucket contributes at most one occurrence of a given boundary window.
    """
    earliest_first = Window.partitionBy("contested").orderBy("doc", "variant", "start")
    boundary_df = marks_df.filter("contested IS NOT NULL").distinct()
    duplicates_df = boundary_df.withColumn(
        "rank", row_number().over(earliest_first)
    ).filter("rank > 1")
    return (
        marks_df.filter("contested IS NULL")
        .unionByName(duplicates_df.drop("rank"))
        .drop("contested")
    )


def _merged(spans_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("opens", col("start") > prev_max_end)
    runs_df = flagged_df.withColumn("run", count_if("opens").over(doc_window))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged_df = runs_df.groupBy("doc", "variant", "run").agg(span)
    return merged_df.groupBy("doc", "variant").agg(
        sort_array(collect_list("span")).alias("removed")
    )
