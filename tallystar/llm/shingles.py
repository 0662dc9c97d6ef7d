"""Word shingling: text is split on ASCII whitespace, and A-Z is lowercased.

Text shorter than the shingle width yields one shingle of all its words, or none if it has no words.
"""

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import NOT_SPACE, Words, chunk_slices, window_hashes


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, signed 64-bit hashes of each text's distinct shingles."""
    hash_sets = []
    for chunk in chunk_slices(texts):
        words = Words.of(texts[chunk], NOT_SPACE)
        hashes = words.hashes()
        bounds = words.bounds.tolist()
        ngram_hashes = window_hashes(hashes, width).view(np.int64)
        for start, end in zip(bounds, bounds[1:]):
            if end - start >= width:
                doc_hashes = np.sort(ngram_hashes[start : end - width + 1])
                hash_sets.append(
                    doc_hashes[
                        np.concatenate(([True], doc_hashes[1:] != doc_hashes[:-1]))
                    ]
                )
            else:
                hash_sets.append(
                    window_hashes(hashes[start:end], max(end - start, 1)).view(np.int64)
                )
    return hash_sets


def exact_shingles(text: bytes, width: int) -> set[bytes]:
    """Return a text's distinct shingles without hashing them."""
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(width, len(words))))
    return set(map(b" ".join, zip(*shifted_words)))
