"""Detect and redact PII and secrets.

Matches of strict patterns that pass validation are always detected. High-recall patterns generate
additional, overlapping candidate spans; boosted trees score each on its format and context, and a
calibrated per-kind threshold decides which to keep. Detection and redaction are each a single
Spark expression, with no shuffle and no Python UDF.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    create_map,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.boosting import BoostedTrees, fit_platt_scaling
from tallystar.llm.corpus import text_or_empty
from tallystar.llm.expressions import bind, record, prefix_scan
from tallystar.llm.pii_patterns import (
    PII_KINDS,
    candidate_spans,
    find_strict_spans,
    features,
)

MAX_TRAINING_SPANS = 100_000

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, Platt scaling parameters and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def chance(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII of its kind."""
        slope, intercept = self.calibration
        return 1 / (
            1 + exp(-slope * bind(features(span), self.trees.margin) - intercept)
        )

    def selects(self, kind: Column, probability: Column) -> Column:
        """Return whether the probability meets the redaction threshold for this kind."""
        entries = (lit(part) for entry in self.thresholds.items() for part in entry)
        return probability >= create_map(*entries)[kind]


def fit(
    examples: DataFrame, precision: float = 0.95, max_spans: int = MAX_TRAINING_SPANS
) -> SpanModel:
    """Train a span classifier on `text` with annotated `spans` of `kind`, `start` and `end`.

    A candidate is positive if it exactly matches an annotation. At most `max_spans` candidates are
    sampled by hash. Candidates from a quarter of the texts are held out to calibrate the scores and
    to pick each kind's threshold: the lowest, at least 0.5, that meets the target `precision`.
    """
    span = col("span")
    candidates_df = examples.select(
        "text", "spans", explode(bind(text_or_empty(), candidate_spans)).alias("span")
    )

    def matches_candidate(gold: Column) -> Column:
        return (
            (gold.kind == span.kind)
            & (gold.start == span.start)
            & (gold.end == span.end)
        )

    labelled_df = candidates_df.select(
        xxhash64("text").alias("lot"),
        span.kind.alias("kind"),
        features(span).alias("features"),
        exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
    )
    sample = labelled_df.orderBy(*labelled_df.columns).limit(max_spans).collect()
    if not sample:
        raise ValueError("The examples hold no candidate spans to learn from.")
    text_hashes, kinds, feature_matrix, labels = map(np.array, zip(*sample))
    held_out = text_hashes % 4 == 0
    trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
    margins = trees.margins(feature_matrix)
    slope, intercept = fit_platt_scaling(margins[held_out], labels[held_out])
    probs = 1 / (1 + np.exp(-slope * margins - intercept))
    kind_masks = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        k: _threshold_for_precision(probs[mask], labels[mask], precision)
        for k, mask in kind_masks.items()
    }
    return SpanModel(trees, (slope, intercept), thresholds)


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        if labels[probs >= threshold].sum() >= precision * (probs >= threshold).sum():
            return float(threshold)
    return 1.0


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace a `spans` column of detected PII, sorted by start offset.

    Each span has `kind`, `start`, `end`, `chance` and `certain`. Strict matches (`certain`) are
    always kept; a selected candidate is kept unless it is contained in another span.

    Each row's full text is scanned independently, regardless of its id. Null or empty text has no
    spans, and empty input returns no rows.
    """
    # A generator's output is evaluated once, whereas Spark may inline a projection at each use.
    spans = transform(array(text_or_empty()), lambda text: _detect_spans(text, model))
    return docs.withColumn("spans", explode(spans))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run `detect_pii` and replace each span in `text` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the kind of the first. Null text stays null.
    """
    spans = col("spans")

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), label)
            )

        tail = slice_text(element_at(max_ends, -1), (length(utf32) / 4).cast("int"))
        return concat(array_join(transform(spans, redact_segment), ""), tail)

    # UTF-32 is fixed-width, so taking a substring needs no scan from the start of the text.
    redacted = bind(
        encode("text", "UTF-32"),
        lambda utf32: bind(
            prefix_scan(spans.end, greatest),
            lambda max_ends: replace_spans(utf32, max_ends),
        ),
    )
    text = when(size(spans) > 0, redacted).otherwise(col("text"))
    return detect_pii(docs, model).withColumn("text", text)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def to_sortable(span: Column, probability: Column, is_strict: bool) -> Column:
        sort_keys = {
            "earliness": -span.start,
            "end": span.end,
            "certain": lit(is_strict),
        }
        return record(**sort_keys, chance=probability, kind=span.kind, start=span.start)

    def drop_nested_candidates(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span.certain
                | (span.end > zeroifnull(get(max_ends, i - 1))),
            )

        return bind(prefix_scan(sorted_spans.end, greatest), filter_spans)

    strict = transform(
        find_strict_spans(text), lambda span: to_sortable(span, lit(1.0), True)
    )
    scored = transform(
        candidate_spans(text), lambda s: to_sortable(s, model.chance(s), False)
    )
    selected = F.filter(scored, lambda span: model.selects(span.kind, span.chance))
    detected = bind(
        sort_array(concat(strict, selected), asc=False), drop_nested_candidates
    )
    fields = ("kind", "start", "end", "chance", "certain")
    return transform(
        detected, lambda span: record(**{name: span[name] for name in fields})
    )
