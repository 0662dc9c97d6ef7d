"""The insults here are made up for the tests."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallystar.llm import queries
from tallystar.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit,
    fit_from_labels,
    minimise_pu_risk,
)
from tests.llm.support import (
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples, table

TOXIC_WORDS = ["Grobnik", "snarfle", "ZWÖLPER"]


def make_texts(doc_ids):
    """Generate (doc_id, text) rows, adding a toxic word when the ID is divisible by four."""
    return [
        (n, random_text(n, 30) + ("" if n % 4 else f", {TOXIC_WORDS[n % 3]}!"))
        for n in doc_ids
    ]


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only 20% of the toxic documents labelled as positive."""
    positive_labels_df = labels(spark, [(n, 1) for n in range(0, 4000, 20)])
    return fit(
        documents(spark, make_texts(range(4000))),
        positive_labels_df,
        0.25,
        TrainingConfig(max_unlabelled=2000),
    )


def test_classifies_unseen_texts_despite_mostly_unlabelled_positives(spark, model):
    filtered_df = drop_toxic(documents(spark, make_texts(range(5000, 5400))), model)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(5000, 5400) if n % 4
    ]


def test_edge_case_rows_are_scored_independently_without_truncation(spark, model):
    clean_rows = [(None, "fine"), (1, None), (2, ""), (2, "")]
    docs_df = documents(
        spark,
        [*clean_rows, (3, f"{random_text(1, 400_000)} zwölper"), (None, "grobnik")],
    )
    filtered_df = drop_toxic(with_conflicting_columns(docs_df, "score"), model)
    assert collect_sorted_tuples(filtered_df) == [(*row, "mine") for row in clean_rows]
    assert records(drop_toxic(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("count", "rows"),
    [
        (0, [(1, 1)]),
        (20, []),
        (20, [(1, 0), (2, None), (None, 1)]),
        (20, [(99, 1)]),
        (1, [(0, 1)] * 2),
    ],
)
def test_flags_nothing_without_usable_training_data(spark, count, rows):
    fallback_model = fit_from_labels(
        documents(spark, make_texts(range(count)) * 2), labels(spark, rows)
    )
    scores_df = documents(spark, [(1, "grobnik"), (2, None)]).select(
        fallback_model.score()
    )
    assert all(0 <= score < 0.5 for (score,) in collect_sorted_tuples(scores_df))


def test_pu_risk_applies_non_negative_correction():
    # Each positive has a unique feature, so an unconstrained fit would reach a risk of -0.3.
    is_positive = np.arange(200) < 40
    indices = np.arange(40)
    weights, bias = minimise_pu_risk(indices, indices, is_positive, ~is_positive, 0.3)
    scores = 1 / (1 + np.exp(-bias - np.append(weights, np.zeros(160))))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.03


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    held_out_rows = records(
        scores_df.filter("held_out").join(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
        )
    )
    true_positives = sum(row["predicted"] & row["toxic"] for row in held_out_rows)
    assert true_positives >= 0.8 * sum(row["toxic"] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out_rows)


def test_held_out_labels_do_not_affect_scores(spark, data_root, sample_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    original_labels = read_sample_rows(data_root, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ is_held_out(doc_id)}
        for doc_id, toxic in original_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    scores = collect_sorted_tuples(queries.toxicity_scores(spark, sample_dir))
    assert scores == collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    )
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.5)
        for doc_id, held_out, score, predicted in scores
    )
