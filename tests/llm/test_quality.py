import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallystar.llm import queries
from tallystar.llm.quality import (
    MAX_PRIOR_DOCUMENTS,
    fit_prior,
    evaluate_documents,
    compute_quality_metrics,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples, table

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_documents_by_source(spark, rows):
    docs_df = table(spark, "doc_id long, source string, text string", rows)
    return evaluate_documents(
        with_conflicting_columns(docs_df, "host", "n_words", "kept"), col("source")
    )


def test_counts_match_reference(spark):
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 8,
        "a " * 9,
        "🙂\u00a0b\vc\r\nx#\nx#\nx# \n",
        random_text(1, 150_000),
    ]
    texts.append(f"{random_text(2, 100_000)} {random_text(2, 20)}")
    texts += [
        "".join(random.Random(n).choices(["a ", "b\n", "a\t"], k=n)) for n in range(80)
    ]
    metrics_df = compute_quality_metrics(
        documents(spark, enumerate(texts)), lit("host")
    )
    expected = [(n, *reference_quality_counts(text)) for n, text in enumerate(texts)]
    assert collect_sorted_tuples(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert not re.search("Python|Arrow", get_executed_plan(metrics_df))


def test_each_rule_triggers_just_past_its_threshold(spark):
    cases = [
        ("too_short", random_text(1, 20), random_text(1, 19)),
        (
            "repeats_words",
            *(
                f"{random_text(1, 15)} {random_text(2, n)} {random_text(1, 15)}"
                for n in (70, 69)
            ),
        ),
        ("many_symbols", random_text(1, 20) + "#" * 6, random_text(1, 20) + "#" * 7),
        (
            "repeats_lines",
            random_text(1, 20) + "\nx" * 3,
            random_text(1, 20) + "\nx" * 4,
        ),
    ]
    rows = [(n, rule, text) for rule, *texts in cases for n, text in enumerate(texts)]
    for row in records(evaluate_documents_by_source(spark, rows)):
        assert row[row["host"]] == row["failed"] == bool(row["doc_id"])


def test_only_hosts_with_enough_evidence_are_blocked(spark):
    good_text = random_text(1, 30)
    bad_text = "too short"
    host_counts = {f"usual{n}": (90, 10) for n in range(30)} | {
        "spam": (20, 80),
        "tiny": (1, 2),
        None: (1, 50),
    }
    rows = [
        (1, host, text)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    results = records(evaluate_documents_by_source(spark, rows))
    retained_counts = Counter(row["host"] for row in results if row["kept"])
    failure_rates = {row["host"]: row["host_rate"] for row in results}
    assert len(results) == len(rows)
    assert [retained_counts[host] for host in ("usual0", "spam", "tiny", None)] == [
        90,
        0,
        1,
        1,
    ]
    assert (
        0.1
        < failure_rates["usual0"]
        < failure_rates["tiny"]
        < 0.5
        < failure_rates["spam"]
        < 0.8
    )


def test_recovers_beta_prior_from_hosts_of_unequal_size(spark):
    def fit_prior_from_rows(rows):
        return fit_prior(table(spark, "documents long, failed long", rows))

    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 300, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, 5000))
    assert fit_prior_from_rows(zip(doc_counts, failure_counts)) == pytest.approx(
        (2, 8), rel=0.1
    )
    assert fit_prior_from_rows([(10, 5)]) == (
        MAX_PRIOR_DOCUMENTS / 2,
        MAX_PRIOR_DOCUMENTS / 2,
    )
    assert fit_prior_from_rows([(10, 0), (5, 0)]) == (0, MAX_PRIOR_DOCUMENTS)


def test_handles_null_rows_and_empty_input(spark):
    assert collect_sorted_tuples(
        evaluate_documents_by_source(spark, [(None, None, None)]), "n_words", "kept"
    ) == [(0, False)]
    assert records(evaluate_documents_by_source(spark, [])) == []


def test_query_matches_reference_and_keeps_high_quality_documents(
    spark, data_root, sample_dir
):
    rows = {
        row["doc_id"]: row
        for row in records(queries.quality_verdicts(spark, sample_dir))
    }
    for doc_id, text in read_sample_rows(data_root, "documents", "doc_id", "text"):
        row, counts = rows[doc_id], reference_quality_counts(text)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = read_sample_rows(data_root, "labels", "doc_id", "quality")
    retained_flags = [
        rows[labelled_id]["kept"]
        for labelled_id, quality in labels
        if quality and not rows[labelled_id]["base_failed"]
    ]
    assert sum(retained_flags) >= 0.99 * len(retained_flags)
