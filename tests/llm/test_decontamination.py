import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import decontamination, queries
from tallystar.llm.arrays import LETTER_OR_DIGIT, Words
from tallystar.llm.decontamination import (
    remove_contaminated_passages,
    drop_contaminated,
    mark_overlap,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    sort_rows,
    records,
    collect_sorted_tuples,
    table,
    collect_tuples,
)

BENCHMARK_ITEM = " ".join(f"w{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (10, BENCHMARK_ITEM.upper()),
    (2, "Short; ÉTÉ item"),
    (None, "nameless passage"),
    (3, "?!"),
    (4, None),
    (5, "x" * 30 + "a"),
]
TEXTS = [
    (1, f"Before, {BENCHMARK_ITEM.replace(' ', ' -- ').upper()}. After"),
    (2, " ".join(BENCHMARK_ITEM.split()[:12])),
    (3, " ".join(BENCHMARK_ITEM.split()[12:])),
    (4, "short ÉtÉ ITEM, but not short été item"),
    (4, "a nameless_passage"),
    (None, "short ÉTÉ item short ÉTÉ item"),
    (None, "short ÉTÉ item short ÉTÉ item"),
    (5, None),
    (6, ""),
    (7, f"{random_text(1, 300_000)} {BENCHMARK_ITEM}"),
    (8, f"{'x' * 30}b {'x' * 30}a {'y' * 2_000_000}"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in texts:
        words, matched_positions, matched_ids = split_words(text), set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), len(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


@pytest.mark.parametrize("limit", [1 << 20, 400])
def test_overlap_matches_brute_force_regardless_of_broadcast_limit(spark, limit):
    marked_df = mark_overlap(
        documents(spark, TEXTS), benchmark(spark), max_broadcast_bytes=limit
    )
    overlap_df = marked_df.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items"
    )
    assert collect_sorted_tuples(overlap_df) == sort_rows(
        brute_force(TEXTS, BENCHMARK_ITEMS)
    )


def test_query_matches_brute_force_without_shuffle(spark, data_root, sample_dir):
    texts = read_sample_rows(data_root, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(
            texts, read_sample_rows(data_root, "benchmark", "item_id", "text")
        )
    ]
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == sort_rows(expected)
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [
        (1, f"{BENCHMARK_ITEM} {random_text(1, 380)}"),
        (2, f"{BENCHMARK_ITEM} {random_text(1, 381)}"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "overlap", "row")
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert collect_sorted_tuples(clean_df) == [
        (*row, "mine", "mine") for row in texts[1:]
    ]


def test_removes_contaminated_passages_and_preserves_remaining_text(spark):
    texts = [
        (1, f"Über: {BENCHMARK_ITEM.upper()}! Und short ÉTÉ item."),
        (2, "Clean."),
        (3, None),
    ]
    clean_df = remove_contaminated_passages(documents(spark, texts), benchmark(spark))
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "Über: ! Und ."),
        (2, "Clean."),
        (3, None),
    ]


def test_empty_inputs_return_no_rows_or_no_overlap(spark):
    assert records(mark_overlap(documents(spark, []), benchmark(spark))) == []
    no_overlap_df = mark_overlap(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert collect_tuples(no_overlap_df.select("overlap.*")) == [(20, 0, [], [])]


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = decontamination._WindowIndex(
        pa.table({"item_id": ["1"], "window": ["b c"]})
    )
    matches = index.occurrences(Words.of(pa.array(["a b c d b", "c"]), LETTER_OR_DIGIT))
    assert list(matches) == [(0, 1, 2, {"1"})]
