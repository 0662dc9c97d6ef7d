"""Task-level suffix operations: extraction, serialization, sorting and comparison.

Only a subset of suffixes needs sorting. Each window of `length` bytes is anchored at its minimizer,
the `seed`-byte substring with the smallest hash. Identical windows have their anchor at the same
offset, so their anchored suffixes share a prefix and sort close together. Adjacent windows usually
share an anchor, which leaves about one suffix in 43. Each suffix is stored with the surrounding
bytes that its windows cover, so every comparison uses the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallystar.llm.arrays import sliding_uint64, mix64, concat_ranges

# A suffix's document and byte position, and the min and max distance back to its window starts.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i4"),
        ("at", "<i4"),
        ("nearest", "<i2"),
        ("farthest", "<i2"),
    ]
)
_STEP_BITS = 16
_MAX_LENGTH = 4096


@dataclass(frozen=True)
class SuffixLayout:
    """Window length and context row layout: `lead` bytes before the anchor, then `length` bytes."""

    length: int

    def __post_init__(self):
        if not 1 <= self.length <= _MAX_LENGTH:
            raise ValueError(f"The window length must be from 1 to {_MAX_LENGTH}.")

    @property
    def seed(self) -> int:
        """Minimizer length in bytes. Anchors of identical windows always share this prefix."""
        return min(16, (self.length + 1) // 2)

    @property
    def lead(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.length - self.seed

    def covered(self, locations: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context row that the suffix's windows cover."""
        offsets = np.arange(-self.lead, self.length, dtype=np.int16)
        start = -locations["farthest"]
        end = self.length - locations["nearest"]
        return (offsets >= start[:, None]) & (offsets < end[:, None])


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchored suffixes, each with a `LOCATION_DTYPE` record and a context row.

    Context bytes outside a suffix's windows are 0.
    """

    geometry: SuffixLayout
    places: np.ndarray
    context: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray) -> "Suffixes":
        return Suffixes(self.geometry, self.places[index], self.context[index])

    @classmethod
    def joined(cls, batches: list["Suffixes"]) -> "Suffixes":
        """Concatenate one or more batches of suffixes."""
        locations, context = zip(*((batch.places, batch.context) for batch in batches))
        return cls(
            batches[0].geometry, np.concatenate(locations), np.concatenate(context)
        )

    @property
    def ahead(self) -> np.ndarray:
        """Right context: the bytes starting at each anchor."""
        return self.context[:, self.geometry.lead :]

    @property
    def behind(self) -> np.ndarray:
        """Left context: the bytes before each anchor, in reverse order."""
        return self.context[:, : self.geometry.lead][:, ::-1]

    def lots(self) -> np.ndarray:
        """Return a hash of each suffix's location."""
        text_hash = mix64(self.places["doc"]) + self.places["variant"].astype(np.uint64)
        return mix64(mix64(text_hash) + self.places["at"].astype(np.uint64))

    def keys(self) -> np.ndarray:
        """Return binary sort keys, salted at the end so equal suffixes can span partitions."""
        keys = np.hstack(
            (self.ahead, self.lots().astype(">u8").view(np.uint8).reshape(-1, 8))
        )
        return keys.view(f"S{keys.shape[1]}").ravel()

    def pack(self) -> bytes:
        """Serialize the locations (column by column) and covered bytes to a compressed block."""
        columns = [self.places[name].tobytes() for name in LOCATION_DTYPE.names]
        covered_bytes = self.context[self.geometry.covered(self.places)].tobytes()
        return zstandard.compress(
            b"".join([len(self).to_bytes(4), *columns, covered_bytes])
        )

    @classmethod
    def unpack(cls, layout: SuffixLayout, block: bytes) -> "Suffixes":
        """Deserialize a block produced by `pack`."""
        data, offset = zstandard.decompress(block), 4
        locations = np.zeros(int.from_bytes(data[:offset]), LOCATION_DTYPE)
        for name in LOCATION_DTYPE.names:
            locations[name] = np.frombuffer(
                data, LOCATION_DTYPE[name], len(locations), offset
            )
            offset += locations[name].nbytes
        mask = layout.covered(locations)
        context = np.zeros(mask.shape, np.uint8)
        context[mask] = np.frombuffer(data, np.uint8, offset=offset)
        return cls(layout, locations, context)


def iter_anchored_suffixes(
    layout: SuffixLayout,
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    variants: np.ndarray,
) -> Iterator[Suffixes]:
    """Yield small batches of suffixes for all windows of each `data[offsets[i]:offsets[i + 1]]`."""
    length, lead = layout.length, layout.lead
    step = (1 << _STEP_BITS) - length
    for start in range(0, len(data) - length + 1, step):
        chunk = data[start : start + step + length - 1]
        anchors = _find_minimizers(layout, chunk)
        boundaries = (
            offsets[slice(*np.searchsorted(offsets, [start + 1, start + len(chunk)]))]
            - start
        )
        for boundary in np.unique(boundaries).tolist():
            anchors[max(boundary - length + 1, 0) : boundary] = -1
        run_edges = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
        is_valid = anchors[run_edges[:-1]] >= 0
        first = run_edges[:-1][is_valid]
        last = run_edges[1:][is_valid] - 1
        pos = anchors[first]
        text_idx = np.searchsorted(offsets, start + pos, "right") - 1
        columns = (
            doc_ids[text_idx],
            variants[text_idx],
            start + pos - offsets[text_idx],
            pos - last,
            pos - first,
        )
        locations = np.asarray(np.rec.fromarrays(columns, LOCATION_DTYPE))
        context = sliding_window_view(np.pad(chunk, (lead, length)), lead + length)
        yield Suffixes(layout, locations, context[pos] * layout.covered(locations))


def _find_minimizers(layout: SuffixLayout, chunk: np.ndarray) -> np.ndarray:
    """Return the position of each window's minimizer, taking the leftmost on a tie."""
    words = sliding_uint64(chunk)
    num_seeds = len(chunk) - layout.seed + 1
    head = words[:num_seeds] << np.uint64(8 * max(8 - layout.seed, 0))
    tail = words[layout.seed - 8 :][:num_seeds] if layout.seed > 8 else np.uint64(0)
    hashes = mix64(head * np.uint64(0xD6E8FEB86659FD93) + tail)
    minima = hashes << np.uint64(_STEP_BITS) | np.arange(num_seeds, dtype=np.uint64)
    span = 1
    while span <= layout.lead:
        stride = min(span, layout.lead + 1 - span)
        minima = np.minimum(minima[:-stride], minima[stride:])
        span = span + stride
    return (minima & np.uint64((1 << _STEP_BITS) - 1)).astype(np.int64)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each unsorted range is partitioned three ways on an eight-byte symbol, and rows equal to the
    pivot continue with the next symbol. All ranges are processed together to stay vectorized.
    """
    padded = np.pad(strings, ((0, 0), (0, 8 - strings.shape[1] % 8)))
    symbols = np.ascontiguousarray(padded).view(">u8").astype(np.uint64)
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < symbols.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        keys = symbols[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(symbols[order[starts + rng.integers(sizes)], depths], sizes)
        offsets, partitions = np.cumsum(sizes) - sizes, []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(starts, counts)] = rows[mask]
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise common prefix lengths of two byte matrices. One side may be a single row."""
    return np.pad(left != right, ((0, 0), (0, 1)), constant_values=True).argmax(axis=1)


class _SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for the rows of a byte matrix."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        sorted_rows = strings[order]
        self.ranks = np.argsort(order)
        self.shared = np.pad(common_prefix_length(sorted_rows[:-1], sorted_rows[1:]), 1)

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix that each row shares with any other row."""
        return np.maximum(self.shared[:-1], self.shared[1:])[self.ranks]

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return group ids for `rows`, grouping them by their first `length` bytes."""
        return np.cumsum(self.shared < length)[self.ranks[rows]]


def flag_duplicate_windows(suffixes: Suffixes) -> np.ndarray:
    """Flag windows that duplicate an earlier one, indexed by suffix and start offset before it."""
    length = suffixes.geometry.length
    lead = suffixes.geometry.lead
    is_duplicate = np.zeros((len(suffixes), lead + 1), bool)
    right = _SortedStrings(suffixes.ahead)
    min_offsets = np.maximum(suffixes.places["nearest"], length - right.longest_match())
    rows = np.flatnonzero(min_offsets <= suffixes.places["farthest"])
    left = _SortedStrings(suffixes[rows].behind)
    locations = suffixes.places[rows]
    min_offsets = min_offsets[rows]
    max_offsets = np.minimum(locations["farthest"], left.longest_match())
    location_ranks = _dense_ranks(
        locations["doc"], locations["variant"], locations["at"]
    )
    for offset in range(lead + 1):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        keys = right.classes(length - offset, rows[active]) << 32 | left.classes(
            offset, active
        )
        group_ids = np.unique(keys, return_inverse=True)[1]
        min_ranks = np.full(len(active), len(rows))
        np.minimum.at(min_ranks, group_ids, location_ranks[active])
        is_duplicate[rows[active], offset] = (
            location_ranks[active] > min_ranks[group_ids]
        )
    return is_duplicate


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.zeros(len(columns[0]), np.int64)
    changes = np.any(
        [column[order[1:]] != column[order[:-1]] for column in columns], axis=0
    )
    ranks[order[1:]] = np.cumsum(changes)
    return ranks
