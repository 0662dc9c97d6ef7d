"""Score toxicity with a positive-unlabelled (PU) classifier; confirmed toxic texts are positives.

Unlabelled data contains a known fraction of toxic text, the class prior. Its negative-class risk is
corrected by subtracting that fraction of the positives' risk. A flexible model can drive this
difference below zero by overfitting the positives; training then takes a gradient ascent step.
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.)

A text's features are its distinct words and word stems. Spark samples the training texts and
selects the features overrepresented in positives; NumPy fits a linear model on those features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.arrays import (
    LETTER_OR_DIGIT,
    Words,
    sliding_uint64,
    group_into_lists,
    mix64,
    chunk_slices,
)
from tallystar.llm.corpus import text_or_empty, configure_arrow_batch_size
from tallystar.sources.workspace import scratch

THRESHOLD = 0.5
STEM_BYTES = (5, 7)

_FEATURE_BITS = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Sample and feature limits, and training hyperparameters.

    A feature needs a likelihood-ratio statistic of at least `min_evidence` (p = 0.001). `sparsity`
    is the L1 penalty per unit of weight, measured in misclassified texts.
    """

    max_positives: int = 20_000
    max_unlabelled: int = 50_000
    max_features: int = 8_192
    min_evidence: float = 10.8
    sparsity: float = 0.2
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted feature hashes.

    Weights are non-negative, so padding a toxic text with benign words cannot lower its score.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Score the whole text from 0 to 1. Null or empty text gets the model's minimum score."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for chunk in chunk_slices(texts):
                logits[chunk] += self._evidence(texts[chunk])
            return pa.array(_sigmoid(logits))

        return score_texts(text_or_empty(text_col))

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        rows, features = _extract_feature_hashes(texts)
        columns = (
            pc.index_in(features, value_set=pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        rows, columns = _deduplicate_features(rows[columns >= 0], columns[columns >= 0])
        return np.bincount(rows, self.weights[columns], len(texts))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Rows are scored independently."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.score() < threshold)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model with `labels.toxic = 1` rows as positives. Other labels only affect the prior.

    Null labels are ignored, and an id with multiple labels is toxic if any of them is 1.
    """
    valid = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    per_id = valid.groupBy("doc_id").agg(
        F.max((col("toxic") == 1).cast("int")).alias("toxic")
    )
    prior = per_id.agg(avg("toxic")).first()[0] or 0.0
    return fit(docs, per_id.filter("toxic = 1"), prior, config)


def fit(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model from confirmed toxic `doc_id`s and `prior`, the toxic fraction of `docs`.

    Positive and unlabelled texts are sampled by id hash, up to the limits in `config`. Rows with a
    null id are excluded, and ids are deduplicated. Without positives or texts, or with a prior of
    0, the model has no features and flags nothing.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with scratch(docs.sparkSession) as save:
        sample = save(_sample_training_data(docs, toxic_ids, config))
        features = _select_features(sample, config) if prior else []
        if not features:
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), _logit(min(prior, 0.25))
            )
        vocabulary = np.array(sorted(features))
        table = _restrict_to_vocabulary(sample, vocabulary).toArrow().sort_by("doc_id")
    feature_indices = table["columns"].combine_chunks()
    weights, bias = minimise_pu_risk(
        pc.list_parent_indices(feature_indices).to_numpy(),
        feature_indices.flatten().to_numpy(),
        table["positive"].to_numpy(),
        table["unlabelled"].to_numpy(),
        prior,
        config,
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias)


def minimise_pu_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam on the sigmoid loss.

    The input is a sparse binary matrix with ones at (`rows`, `columns`). `is_positive` and
    `is_unlabelled` flag the rows of each sample; a row may be in both.
    """
    pos_weight = prior * is_positive / is_positive.sum()
    neg_weight = is_unlabelled / is_unlabelled.sum() - pos_weight
    params = np.append(np.zeros(columns.max() + 1), _logit(prior))
    l1_penalty = config.sparsity / is_unlabelled.sum()
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, config.steps + 1):
        scores = _sigmoid(
            np.bincount(rows, params[columns], len(is_positive)) + params[-1]
        )
        overfitted = np.sum(neg_weight * scores) < 0
        logit_grad = (
            (-neg_weight if overfitted else neg_weight - pos_weight)
            * scores
            * (1 - scores)
        )
        weight_grad = np.bincount(columns, logit_grad[rows]) + l1_penalty * (
            params[:-1] > 0
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        params -= config.learning_rate * moment1 / (1 - 0.9**step) / scale
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _sample_training_data(
    docs: DataFrame, toxic_ids: DataFrame, config: TrainingConfig
) -> DataFrame:
    def sample_ids(ids: DataFrame, count: int, flag_col: str) -> DataFrame:
        return (
            ids.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(count)
            .withColumn(flag_col, lit(True))
        )

    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        arrays = [pa.array([], pa.list_(pa.int64()))]
        for chunk in chunk_slices(texts):
            rows, features = _deduplicate_features(
                *_extract_feature_hashes(texts[chunk])
            )
            arrays.append(group_into_lists(features, rows, chunk.stop - chunk.start))
        return pa.concat_arrays(arrays)

    ids = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    positives = sample_ids(
        ids.join(toxic_ids, "doc_id", "left_semi"), config.max_positives, "positive"
    )
    sampled = positives.join(
        sample_ids(ids, config.max_unlabelled, "unlabelled"), "doc_id", "full"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = (
        texts.fillna(False).groupBy(*sampled.columns).agg(F.min("text").alias("text"))
    )
    return deduplicated.select(
        *sampled.columns, extract_features("text").alias("features")
    )


def _select_features(sample: DataFrame, config: TrainingConfig) -> list[int]:
    """Select the features whose positive rate most significantly exceeds the average (G-test)."""
    size = F.size("features")
    base_rate = sample.agg(
        try_divide(F.sum(when(col("positive"), size)), F.sum(size))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return []
    exploded = sample.select("positive", explode("features").alias("feature"))
    counts = exploded.groupBy("feature").agg(
        count_if("positive").alias("hits"), F.count("*").alias("n")
    )
    num_positive, num_docs = col("hits"), col("n")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(2 * observed * log(observed / (num_docs * expected_rate)))

    g_stat = g_test_term(num_positive, base_rate) + g_test_term(
        num_docs - num_positive, 1 - base_rate
    )
    significant = counts.filter(
        (num_positive > num_docs * base_rate) & (g_stat >= config.min_evidence)
    )
    top_features = significant.orderBy(g_stat.desc(), "feature").limit(
        config.max_features
    )
    return [row.feature for row in top_features.collect()]


def _restrict_to_vocabulary(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    @arrow_udf("array<int>")
    def index_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            columns = pc.index_in(features.flatten(), value_set=pa.array(vocabulary))
            rows = pc.list_parent_indices(features).filter(columns.is_valid())
            yield group_into_lists(columns.drop_null(), rows.to_numpy(), len(features))

    return sample.withColumn("columns", index_features("features")).drop("features")


def _extract_feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word, and of every stem of a longer word."""
    words = Words.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    prefixes = sliding_uint64(np.frombuffer(words.data, np.uint8))[words.starts]
    rows, hashes = [words.owners()], [words.hashes()]
    for length in STEM_BYTES:
        is_longer = words.ends - words.starts > length
        rows.append(rows[0][is_longer])
        hashes.append(mix64(prefixes[is_longer] << np.uint64(64 - 8 * length)))
    features = np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)
    return np.concatenate(rows), features.astype(np.int64)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << _FEATURE_BITS | features)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << _FEATURE_BITS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -700)))


def _logit(probability: float) -> float:
    clipped = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(clipped / (1 - clipped))
