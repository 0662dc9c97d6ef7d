"""Detect benchmark passages in training documents and remove the passages or the documents.

Documents and benchmark items are tokenised into words: runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased. A window is an n-gram of `width` consecutive words from a benchmark
item; a shorter item forms a single window. The windows are broadcast and indexed by hash, each task
looks up its documents' windows in the index, and every hash match is verified word for word. The
documents are never shuffled.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    udf,
    xxhash64,
)

from tallystar.llm.arrays import (
    LETTER_OR_DIGIT,
    Words,
    merge_spans,
    chunk_slices,
    window_hashes,
)
from tallystar.llm.corpus import text_or_empty, configure_arrow_batch_size
from tallystar.llm.expressions import ascii_lower, bind
from tallystar.sources.workspace import materialize, scratch

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
MAX_BROADCAST_BYTES = 64 << 20

OVERLAP_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_ARROW_TYPE),
    }
)
_INDEX_BYTES_PER_WINDOW = 64
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def mark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add an `overlap` struct column, replacing any existing column with that name.

    Its fields are `n_words`; `n_hit`, the number of words covered by a matching window; `items`,
    the ids of the matching benchmark items, as sorted strings; and `spans`, the maximal runs of
    matched words as UTF-8 byte offsets.

    If the benchmark windows exceed `max_broadcast_bytes`, they are split into shards of that size.
    The documents are then scanned and written once per shard, with the same result.

    Each row is evaluated independently and in full, regardless of its id. Null text has no words.
    An item without words produces no windows, duplicate items count once, and an item with a null
    id matches words but is not listed. An empty benchmark matches nothing.
    """
    configure_arrow_batch_size(docs.sparkSession)
    marked = docs.withColumn("overlap", lit(None).cast(f"struct<{OVERLAP_SCHEMA}>"))
    for shard_id, shard in enumerate(
        _broadcast_window_shards(benchmark, width, max_broadcast_bytes)
    ):
        previous = materialize(marked) if shard_id else marked
        marked = previous.withColumn("overlap", _scan_shard(shard))
    return marked


def is_contaminated(
    overlap: Column, threshold: Fraction = CONTAMINATION_THRESHOLD
) -> Column:
    """Return whether the fraction of matched words is nonzero and at least `threshold`."""
    return bind(
        overlap,
        lambda stats: (stats.n_hit > 0)
        & (stats.n_hit * threshold.denominator >= stats.n_words * threshold.numerator),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    marked = mark_overlap(wrapped, benchmark, width)
    return marked.filter(~is_contaminated(col("overlap"), threshold)).select("row.*")


def remove_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows of `docs` with matched spans removed from `text` and `overlap` added."""

    @udf("string", useArrow=True)
    def remove_spans(
        text: str | None, starts: list[int], ends: list[int]
    ) -> str | None:
        if not len(starts):
            return text
        data = text.encode()
        retained_spans = zip([0, *ends], [*starts, len(data)])
        return b"".join(data[start:end] for start, end in retained_spans).decode()

    marked = mark_overlap(docs, benchmark, width)
    return marked.withColumn(
        "text", remove_spans("text", "overlap.spans.start", "overlap.spans.end")
    )


def extract_benchmark_windows(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct pairs of `item_id` (as a string) and `window` (space-separated words)."""

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, width), " ")
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    window_col = explode(bind(words, build_windows)).alias("window")
    return (
        benchmark.select(col("item_id").cast("string"), window_col)
        .filter("window != ''")
        .distinct()
    )


def _broadcast_window_shards(
    benchmark: DataFrame, width: int, max_bytes: int
) -> list[Broadcast]:
    spark = benchmark.sparkSession
    with scratch(spark) as save:
        windows = save(extract_benchmark_windows(benchmark, width))
        row_bytes = (
            octet_length(concat_ws(" ", *windows.columns)) + _INDEX_BYTES_PER_WINDOW
        )
        total_bytes = windows.agg(F.sum(row_bytes)).first()[0]
        num_shards = math.ceil((total_bytes or 1) / max_bytes)
        shard_col = pmod(xxhash64(*windows.columns), lit(num_shards))
        return [
            spark.sparkContext.broadcast(
                windows.filter(shard_col == shard_id).toArrow()
            )
            for shard_id in range(num_shards)
        ]


class _WindowIndex:
    """Hash index of benchmark windows, with a sparse bitmap prefilter that rejects most misses."""

    def __init__(self, table: pa.Table):
        words = Words.of(table["window"].combine_chunks(), LETTER_OR_DIGIT)
        word_hashes = words.hashes()
        widths = np.diff(words.bounds)
        self.widths = np.unique(widths).tolist()
        hashes = np.zeros(len(table), np.uint64)
        for width in self.widths:
            mask = widths == width
            hashes[mask] = window_hashes(word_hashes, width)[words.bounds[:-1][mask]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.table = table.take(order)
        bits = (32 * len(table) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.flags = np.zeros(1 << bits, bool)
        self.flags[hashes >> self.shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, start word index, word count, item ids) for each verified match."""
        word_hashes = words.hashes()
        text_indices = words.owners()
        cache: dict[int, dict[bytes, frozenset]] = {}
        for width in self.widths:
            hashes = window_hashes(word_hashes, width)
            starts = np.flatnonzero(self.flags[hashes >> self.shift])
            lows = np.searchsorted(self.hashes, hashes[starts], "left")
            highs = np.searchsorted(self.hashes, hashes[starts], "right")
            is_candidate = (lows < highs) & (
                text_indices[starts] == text_indices[starts + width - 1]
            )
            for start, low, high in np.column_stack((starts, lows, highs))[
                is_candidate
            ].tolist():
                if low not in cache:
                    cache[low] = self._items_by_window(low, high)
                if item_ids := cache[low].get(words.spell(start, width)):
                    yield text_indices[start], start, width, item_ids

    def _items_by_window(self, low: int, high: int) -> dict[bytes, frozenset]:
        items: dict[bytes, set] = {}
        for row in self.table[low:high].to_pylist():
            items.setdefault(row["window"].encode(), set()).add(row["item_id"])
        return {window: frozenset(ids) for window, ids in items.items()}


def _scan_shard(shard: Broadcast) -> Column:
    @arrow_udf(OVERLAP_SCHEMA)
    def scan_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = _WindowIndex(shard.value)
        for texts, previous_overlaps in batches:
            overlaps = []
            for chunk in chunk_slices(texts):
                words = Words.of(texts[chunk], LETTER_OR_DIGIT)
                overlaps += _compute_overlaps(
                    words, index, previous_overlaps[chunk].to_pylist()
                )
            yield pa.array(overlaps, _OVERLAP_ARROW_TYPE)

    return scan_windows(text_or_empty(), "overlap")


def _compute_overlaps(
    words: Words, index: _WindowIndex, previous_overlaps: list[dict | None]
) -> list[dict]:
    overlaps = [
        previous or {"n_words": count, "n_hit": 0, "items": [], "spans": []}
        for previous, count in zip(previous_overlaps, np.diff(words.bounds).tolist())
    ]
    matches_by_text: dict[int, list] = {}
    for text_idx, start, width, item_ids in index.occurrences(words):
        matches_by_text.setdefault(text_idx, []).append(
            (start, start + width, item_ids)
        )
    for text_idx, matches in matches_by_text.items():
        overlap = overlaps[text_idx]
        text_offset = words.origins[text_idx]
        for span in overlap["spans"]:
            word_range = np.searchsorted(
                words.starts, [text_offset + span["start"], text_offset + span["end"]]
            )
            matches.append((*word_range, frozenset()))
        starts, ends, item_ids = zip(*matches)
        starts, ends = merge_spans(np.array(starts), np.array(ends))
        spans = zip(
            words.starts[starts] - text_offset, words.ends[ends - 1] - text_offset
        )
        overlap["n_hit"] = (ends - starts).sum()
        overlap["items"] = sorted(set(overlap["items"]).union(*set(item_ids)) - {None})
        overlap["spans"] = [{"start": start, "end": end} for start, end in spans]
    return overlaps
