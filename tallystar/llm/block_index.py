"""Set similarity join within a block: build an inverted index, probe it, and verify exactly.

A block is a table of bounded size with one row per set: its `doc`, `component`, `text`, `size`,
number of `shared` tokens, `postings` and `probes`, and its `indexed` and `probing` flags.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from tallystar.llm.arrays import concat_ranges
from tallystar.llm.pigeonhole import SignatureScheme
from tallystar.llm.shingles import exact_shingles


def block_components(seated: pa.Table, width: int, scheme: SignatureScheme) -> pa.Table:
    """Map each component to the lowest one connected to it in this block, omitting self-mappings."""
    components = seated["component"].to_numpy()
    labels = components.copy()
    for row, match, _ in _find_verified_pairs(seated, labels, width, scheme):
        low, high = sorted((labels[row], labels[match]))
        labels[labels == high] = low
    return pa.table({"high": components, "low": labels}).filter(components != labels)


def block_pairs(seated: pa.Table, width: int, scheme: SignatureScheme) -> pa.Table:
    """Return all similar pairs found in the block. Pairs found from both sides appear twice."""
    doc_ids = seated["doc"].to_numpy()
    fields = [("row", np.int32), ("other", np.int32), ("similarity", np.float64)]
    pairs = np.fromiter(_find_verified_pairs(seated, doc_ids, width, scheme), fields)
    low, high = np.sort([doc_ids[pairs["row"]], doc_ids[pairs["other"]]], axis=0)
    return pa.table({"low_id": low, "high_id": high, "similarity": pairs["similarity"]})


def _find_verified_pairs(
    seated: pa.Table, labels: np.ndarray, width: int, scheme: SignatureScheme
) -> Iterator[tuple[int, int, float]]:
    """Yield pairs of similar rows with different `labels`, along with their Jaccard similarity.

    The caller may merge labels during iteration to skip redundant comparisons. For each probing
    set, the candidates with the most matching signatures are verified first.
    """
    sizes = seated["size"].to_numpy()
    shared_counts = seated["shared"].to_numpy()
    indexed_rows = np.flatnonzero(seated["indexed"].to_numpy())
    postings = seated["postings"].take(indexed_rows).combine_chunks()
    order = np.argsort(signatures := postings.flatten().to_numpy())
    signatures = signatures[order]
    posting_rows = indexed_rows[postings.value_parent_indices().to_numpy()[order]]

    @cache
    def get_shingles(row: int) -> set[bytes]:
        return exact_shingles(seated["text"][row].as_buffer().to_pybytes(), width)

    for row in np.flatnonzero(seated["probing"].to_numpy()).tolist():
        probes = seated["probes"][row].values.to_numpy()
        starts = np.searchsorted(signatures, probes, "left")
        candidates = posting_rows[
            concat_ranges(starts, np.searchsorted(signatures, probes, "right") - starts)
        ]
        candidates, match_counts = np.unique(
            candidates[labels[candidates] != labels[row]], return_counts=True
        )
        candidates = candidates[np.argsort(-match_counts, kind="stable")]
        can_match = scheme.similar(
            np.minimum(shared_counts[candidates], shared_counts[row]),
            sizes[candidates],
            sizes[row],
        )
        for candidate in candidates[can_match].tolist():
            if labels[candidate] != labels[row]:
                probe_set = get_shingles(row)
                candidate_set = get_shingles(candidate)
                overlap = len(probe_set & candidate_set)
                if scheme.similar(overlap, len(probe_set), len(candidate_set)):
                    yield row, candidate, overlap / (
                        len(probe_set) + len(candidate_set) - overlap
                    )
