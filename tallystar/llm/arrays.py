"""NumPy views of Arrow string arrays, for scanning words without a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays use about 30x the memory of the text, so tasks process chunks of this size.
CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts that exceed `chunk_bytes` by at most one text."""
    _, offsets = text_bytes(texts)
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


NOT_SPACE = byte_class(bytes(range(256)).translate(None, b" \t\n\v\f\r"))
LETTER_OR_DIGIT = byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of one ASCII-lowercased byte buffer.

    Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`, and starts at byte `origins[i]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Tokenize each text into maximal runs of the byte class `word_bytes`."""
        raw, text_offsets = text_bytes(texts)
        data = raw.tobytes().lower()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            data, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64(np.frombuffer(self.data, np.uint8))
        hashes = (
            _mask_prefix_bytes(blocks[self.starts], lengths)
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        word_indices = np.repeat(long_words, n_tail_blocks)
        tail_blocks = _mask_prefix_bytes(
            blocks[self.starts[word_indices] + offsets], lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix64(tail_blocks ^ mix64(offsets)))
        return mix64(hashes)

    def spell(self, start_index: int, n_words: int) -> bytes:
        """Join `n_words` consecutive words from `start_index` with single spaces."""
        word_slice = slice(start_index, start_index + n_words)
        spans = zip(self.starts[word_slice].tolist(), self.ends[word_slice].tolist())
        return b" ".join([self.data[start:end] for start, end in spans])


def _mask_prefix_bytes(blocks: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    unused_bits = (64 - 8 * np.minimum(byte_counts, 8)).astype(np.uint64)
    return blocks << unused_bits >> unused_bits


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Windows may cross text boundaries."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def group_into_lists(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into `n_lists` lists. The values must already be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
