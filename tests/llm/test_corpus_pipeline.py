"""The toxic word used in these tests is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tallystar.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tallystar.sources.workspace import materialize
from tests.llm.support import apply_random_edits, random_text, with_conflicting_columns
from tests.support import make_arrow_table, records, collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
FOOTER = "All rights are reserved."
QUESTION = random_text(900, 20)
TEXTS = {
    **{n: f"{random_text(n, 40)} grobnik\n{FOOTER}" for n in range(20)},
    **{n: f"{random_text(n, 40)}\n{FOOTER}" for n in range(20, 100)},
    100: random_text(100, 200),
    101: apply_random_edits(random_text(100, 200), 1, 3),
    102: f"{random_text(102, 40)} {QUESTION}",
    103: None,
    104: "",
    105: random_text(105, 100_000),
    None: random_text(106, 40),
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def planted(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    labels = [(n, int(n < 20)) for n in range(100)]
    return write_corpus(
        tmp_path, documents=[*rows, rows[50]], labels=labels, benchmark=[(1, QUESTION)]
    )


def test_each_stage_removes_only_targeted_content(spark, planted):
    docs_df, previous_ids, dropped_ids = (
        read_corpus(spark, planted, "documents"),
        set(TEXTS),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = with_conflicting_columns(
            docs_df, "score", "n_dropped", "component_id", "overlap"
        )
        docs_df = materialize(stage(spark, input_df, planted))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        rows = {row["doc_id"]: row for row in records(docs_df)}
        dropped_ids[name], previous_ids = previous_ids - set(rows), set(rows)
    assert dropped_ids == {
        "toxicity": set(range(20)),
        "line_dedup": set(),
        "near_duplicates": {101},
        "decontamination": {102},
    }
    assert [
        doc_id for doc_id, row in rows.items() if FOOTER in (row["text"] or "")
    ] == [20]
    assert all(row["n_chars"] == len(row["text"] or "") for row in rows.values())
    stepwise_df = corpus_pipeline.pack_sequences(spark, docs_df, planted)
    columns = ("doc_id", "start", "ids")
    pipeline_rows = collect_sorted_tuples(corpus_pipeline.run(spark, planted), *columns)
    assert pipeline_rows == collect_sorted_tuples(stepwise_df, *columns)
    assert {doc_id for doc_id, _, _ in pipeline_rows} == set(rows)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
