import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallystar.llm import jaccard, queries
from tallystar.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallystar.llm.pigeonhole import SignatureScheme, allocate_segment_budget
from tallystar.sources.workspace import materialize
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def shingle_sets(texts, width=5):
    shingles = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    return shingles


def brute_force(texts, width=5, threshold=Fraction(3, 4)):
    shingles = shingle_sets(texts, width)
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and components[a] != components[b]
            and overlap >= threshold * len(shingles_a | shingles_b)
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, near-threshold copies, shared passages and very short texts."""
    rng, texts = random.Random(3), []
    for seed in range(40):
        text = random_text(seed, rng.choice([6, 9, 14, 30, 80, 200]))
        for step in range(6):
            texts.append(
                text := apply_random_edits(text, 10 * seed + step, len(text) // 350 + 1)
            )
    texts += [
        apply_random_edits(random_text(100, 120), seed, seed % 9) for seed in range(150)
    ]
    texts += [
        f"{random_text(101, 60)} {random_text(200 + seed, seed % 30)}"
        for seed in range(90)
    ]
    texts += [
        " ".join(random_text(102, 60).split()[:n_words]) for n_words in range(1, 60, 2)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(9, 10), Fraction(1)]
)
def test_similar_sets_always_share_a_signature(threshold):
    scheme = SignatureScheme(threshold)
    rng = np.random.default_rng(1)
    for _ in range(1500):
        union_size = int(rng.integers(1, 70))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        split = overlap + int(rng.integers(0, (union_size - overlap) // 2 + 1))
        small, large = tokens[:split], np.append(tokens[:overlap], tokens[split:])
        small_prefix, large_prefix = (
            s[: rng.integers(overlap, len(s) + 1)] for s in (small, large)
        )
        probes = scheme.probes(
            len(large), large_prefix, rng.integers(2, 99, len(large_prefix))
        )
        assert set(probes) & set(scheme.postings(len(small), small_prefix))


def test_allocation_avoids_empty_segments_and_frequent_tokens():
    segment_ids = np.array([0, 0, 1, 1, 3])
    frequencies = np.array([2, 3, 900, 2, 900])
    assert allocate_segment_budget(segment_ids, frequencies, 4, 3).tolist() == [
        2,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [
        (5, Fraction(3, 4), 1 << 20),
        (5, Fraction(3, 4), 3000),
        (2, Fraction(1, 2), 8000),
    ],
)
def test_groups_match_brute_force(spark, width, threshold, block_bytes):
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), width, threshold, block_bytes
    )
    assert collect_sorted_tuples(groups_df) == brute_force(texts, width, threshold)


def test_pairs_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    canonical_ids = {}
    shingles = shingle_sets(texts)
    expected_membership = [
        (doc_id, canonical_ids.setdefault(frozenset(shingles[doc_id]), doc_id))
        for doc_id in shingles
    ]
    scored_pairs = (
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    )
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts), block_bytes=20_000
    )
    assert collect_sorted_tuples(pairs_df) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    assert collect_sorted_tuples(membership_df) == expected_membership


def test_groups_match_brute_force_without_family_block_assignments(spark, monkeypatch):
    assign_blocks = jaccard._BlockJoin._family_seats
    monkeypatch.setattr(
        jaccard._BlockJoin, "_family_seats", lambda *args: assign_blocks(*args).limit(0)
    )
    texts = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_bytes=8000)
    assert collect_sorted_tuples(groups_df) == brute_force(texts)


def test_large_near_duplicate_group_requires_linear_work(spark, monkeypatch):
    rows_per_block = Counter()
    original_links = jaccard._BlockJoin._links

    def spy_links(block_join, assignments_df):
        rows_per_block.update(row.block for row in assignments_df.collect())
        return original_links(block_join, assignments_df)

    monkeypatch.setattr(jaccard._BlockJoin, "_links", spy_links)
    texts = [
        (n, f"{apply_random_edits(random_text(1, 150), n, 1)} {n}") for n in range(2000)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_bytes=100_000)
    assert set(collect_sorted_tuples(groups_df, "component_id")) == {(0,)}
    assert rows_per_block.total() < 2500 and max(rows_per_block.values()) < 100


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = random_text(1, 200_000)
    texts = [
        (1, "a b c d e f g"),
        (2, "A\tb\nc  d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "É x"),
        (6, " É\vX "),
        (7, "é x"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, long_text),
        (12, apply_random_edits(long_text, 1, 100)),
    ]
    groups = collect_sorted_tuples(find_near_duplicate_groups(documents(spark, texts)))
    assert groups == brute_force(texts)
    assert [root for _, _, root in groups] == [1, 1, 3, 4, 5, 5, 7, 8, 9, 10, 11, 11]


def test_keeps_one_id_per_group_and_preserves_columns(spark):
    text = random_text(1, 80)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, f"{text} else"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "row", "doc"
    )
    expected = [(*row, "mine", "mine", "mine") for row in rows if row[0] != 2]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == expected


def test_empty_input_returns_no_groups(spark):
    assert records(find_near_duplicate_groups(documents(spark, []))) == []


def test_long_chain_across_blocks_forms_one_connected_component(spark):
    words = random_text(1, 1000).split()
    ids = random.Random(1).sample(range(150), 150)
    texts = [
        (doc_id, " ".join(words[6 * n : 6 * n + 60])) for n, doc_id in enumerate(ids)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_bytes=3000)
    assert collect_sorted_tuples(groups_df) == [
        (doc_id, 56, 0) for doc_id in range(150)
    ]


def test_query_matches_brute_force(spark, data_root, sample_dir):
    expected = brute_force(read_sample_rows(data_root, "documents", "doc_id", "text"))
    assert collect_sorted_tuples(queries.near_duplicates(spark, sample_dir)) == expected


def test_non_candidate_texts_are_not_shuffled(spark, measured, like_a_cluster):
    # Use long, randomly generated words so the texts are much larger than their shingles.
    rng = random.Random(11)
    texts = [" ".join(rng.randbytes(100).hex() for _ in range(300)) for _ in range(150)]
    rows = list(enumerate([*texts, f"{texts[7]} more"]))
    docs_df = materialize(documents(spark, rows))
    with measured() as metrics:
        groups_df = find_near_duplicate_groups(docs_df)
    assert collect_sorted_tuples(groups_df) == brute_force(rows)
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 4
