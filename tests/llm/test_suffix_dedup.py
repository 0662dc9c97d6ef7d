import hashlib
import random
import re

import numpy as np
import pytest

from tallystar.llm import queries
from tallystar.llm.suffix_dedup import remove_duplicate_substrings
from tallystar.llm.suffixes import multikey_quicksort
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples


def reference_remove_repeats(texts, min_length=100):
    seen = set()
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def run_suffix_dedup(docs_df, *args):
    return collect_sorted_tuples(
        remove_duplicate_substrings(docs_df, *args), "doc_id", "removed", "kept"
    )


@pytest.mark.parametrize(("rows", "width"), [(0, 5), (1, 0), (500, 3), (500, 40)])
def test_multikey_quicksort_sorts_lexicographically(rows, width):
    strings = np.random.default_rng(1).choice(
        np.uint8([0, 255]), (rows, width), p=[0.95, 0.05]
    )
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )


@pytest.mark.parametrize("per_bucket", [100_000, 150])
def test_removes_exact_duplicates_and_shared_passages_across_buckets(spark, per_bucket):
    passage = random_text(0, 40)
    texts = [
        f"{random_text(n, n % 9)} {passage} {random_text(-n, n % 5)}"
        for n in range(1, 120)
    ]
    texts += [apply_random_edits(random_text(200, 150), n, n) for n in range(12)]
    texts += [random_text(201, 13)] * 400 + [
        "a" * 600,
        "\0" * 130,
        "abc語" * 90,
        None,
        "",
        "short",
        "short",
    ]
    texts = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    assert run_suffix_dedup(documents(spark, texts), 100, per_bucket) == list(
        reference_remove_repeats(texts)
    )


@pytest.mark.parametrize("length", [1, 7, 21])
def test_removes_dense_repeats_with_custom_min_length(spark, length):
    texts = [
        (n, "".join(random.Random(n).choices("a\0", [5, 1], k=9 * n)))
        for n in range(40)
    ]
    assert run_suffix_dedup(documents(spark, texts), length, 300) == list(
        reference_remove_repeats(texts, length)
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    source_text = "".join(f"{n:04d}" for n in range(60))
    texts = [
        (1, source_text),
        (2, f"<{source_text[:99]}>"),
        (3, f"<{source_text[7:107]}>"),
        (4, source_text[:60]),
        (5, source_text[60:120]),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, spans, _ in run_suffix_dedup(documents(spark, texts, 1))
        if spans
    }
    assert removed_spans == {3: [{"start": 1, "end": 101}]}


def test_long_texts_are_compared_without_truncation(spark):
    long_text = random_text(1, 60_000)
    texts = [(1, long_text), (2, apply_random_edits(long_text, 1, 50))]
    assert run_suffix_dedup(documents(spark, texts), 100, 5000) == list(
        reference_remove_repeats(texts)
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = random_text(1, 40)
    base_df = documents(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, "own")]
    )
    docs_df = with_conflicting_columns(base_df, "doc", "kept", "removed", "row")
    assert collect_sorted_tuples(
        remove_duplicate_substrings(docs_df), "doc_id", "kept", "doc"
    ) == [
        (None, b"", "mine"),
        *[(1, text.encode(), "mine")] * 2,
        (2, b"", "mine"),
        (2, b"own", "mine"),
    ]
    assert records(remove_duplicate_substrings(documents(spark, []))) == []


def test_query_matches_reference(spark, data_root, sample_dir):
    texts = dict(read_sample_rows(data_root, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in reference_remove_repeats(texts.items())
    ]
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, sample_dir)) == expected
    )
