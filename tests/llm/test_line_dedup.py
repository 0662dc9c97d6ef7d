import random

import pyarrow.parquet as pq
import pytest

from tallystar.llm import queries, queries_sql
from tallystar.llm.line_dedup import LineIndex, dedup_batch, dedup_lines
from tallystar.sources import filesystem
from tests.llm.support import (
    documents,
    random_text,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import sort_rows, records, collect_sorted_tuples

LINE = "a line of some length"


def brute_force(texts):
    first_doc_ids = {}
    for doc_id, text in texts:
        lines = text.split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def corpus(n_docs):
    rng = random.Random(1)
    lines = [random_text(n, 1 + n % 3) for n in range(3 * n_docs)] + [LINE] * n_docs
    return [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(n_docs)
    ]


def test_deduplicates_lines_in_edge_cases(spark):
    rows = [
        (None, LINE),
        (1, f"{LINE}\n{LINE}\n🙂23456789\n🙂234567890\nÉcole élémentaire"),
        (1, LINE),
        (2, f"\t{LINE.upper()} \r\n🙂23456789\n🙂234567890\nécole élémentaire\n"),
        *[(3, LINE)] * 2,
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "dropped", "n_dropped", "doc"
    )
    assert collect_sorted_tuples(
        dedup_lines(docs_df), "doc_id", "text", "n_lines", "n_dropped", "dropped"
    ) == [
        (None, "", 1, 1, "mine"),
        (1, LINE, 1, 0, "mine"),
        (*rows[1], 5, 0, "mine"),
        (2, "🙂23456789\nécole élémentaire\n", 5, 2, "mine"),
        *[(3, "", 1, 1, "mine")] * 2,
        (4, None, 1, 0, "mine"),
        (5, "", 1, 0, "mine"),
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, batches):
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    texts = [*corpus(200), (200, long_text), (201, f"{long_text}\nthe very last line")]
    assert collect_sorted_tuples(dedup_lines(documents(spark, texts), batches)) == list(
        brute_force(texts)
    )


def test_persistent_index_compacts_into_sorted_disjoint_runs(spark, tmp_path):
    texts = corpus(100)
    results = []
    runs_per_level = []
    for start in range(0, 100, 20):
        index = LineIndex(spark, f"{tmp_path}/é x", buckets=2, fanout=2)
        batch_df = documents(spark, texts[start : start + 20])
        results += collect_sorted_tuples(dedup_batch(batch_df, index, str(start)))
        runs_per_level.append([len(level) for level in index.levels])
    assert results == list(brute_force(texts))
    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    files = [
        file
        for run in sum(index.levels, [])
        for file in tmp_path.glob(f"*/runs/{run}/part*")
    ]
    digests = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(files) == 4 and all(
        file_digests == sorted(file_digests) for file_digests in digests
    )
    assert len(set().union(*digests)) == sum(map(len, digests))
    replayed_df = dedup_batch(documents(spark, texts[20:40]), index, "20")
    assert collect_sorted_tuples(replayed_df) == results[20:40]
    assert len(index.state["batches"]) == 5


def test_interrupted_batch_is_not_committed(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_text", raise_interrupted)
        dedup_batch(
            documents(spark, [(1, LINE)]), LineIndex(spark, str(tmp_path), 2), "stopped"
        )
    next_batch_df = dedup_batch(
        documents(spark, [(2, LINE)]), LineIndex(spark, str(tmp_path), 2), "next"
    )
    assert collect_sorted_tuples(next_batch_df) == [(2, LINE, 1, 0)]


def test_empty_input_returns_no_rows(spark):
    assert records(dedup_lines(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root, sample_dir):
    expected = sort_rows(run_duckdb_query(data_root, queries_sql.REPEATED_LINES))
    assert collect_sorted_tuples(queries.repeated_lines(spark, sample_dir)) == expected
