"""All addresses, numbers and secrets used in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tallystar.llm import pii, queries
from tallystar.llm.boosting import BoostedTrees, fit_platt_scaling
from tallystar.llm.pii_examples import generate_examples
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples, table, collect_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *(
        "a@b.c",
        "x_@y.example",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "🙂",
        "é",
        "\n",
        "7",
        "00",
    ),
    *(
        "192.0.2.1",
        "256.1.1.1",
        "0000000000001.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ),
]


def reference_redact_pii(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, match.start(), match.end()


def places(spans, certain_only=False):
    return {
        (s["kind"], s["start"], s["end"])
        for s in spans
        if not certain_only or s["certain"]
    }


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_examples(spark))


def test_certain_spans_match_reference_patterns(spark, model):
    texts = [
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 30))) for n in range(900)
    ]
    for row in records(pii.detect_pii(documents(spark, texts), model)):
        assert places(row["spans"], certain_only=True) == set(
            reference_redact_pii(row["text"])
        ), row["text"]


def test_redacts_based_on_format_and_context(spark, model):
    cases = {
        "🙂 Mail ann@example.org,\ufeff or +44 20 7946 0000": "🙂 Mail [EMAIL],\ufeff or [PHONE]",
        "a@b.example\ufeff!": "[EMAIL]\ufeff!",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "phone: 5550100199 today": "phone: [PHONE] today",
        "order 5550100199 today": "order 5550100199 today",
        "SSN: 078-05-1120.": "SSN: [SSN].",
        "Visa: 4111.1111.1111.1111": "Visa: [CARD]",
        f'token = "{"3fa9" * 10}"': 'token = "[SECRET]"',
        f"commit {'3fa9' * 10}": f"commit {'3fa9' * 10}",
        "on 2024-03-15 we sold 1 250 000": "on 2024-03-15 we sold 1 250 000",
        "": "",
        None: None,
    }
    redacted_df = pii.redact(documents(spark, enumerate(cases)), model)
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_held_out_precision_and_recall(spark, model):
    held_out_df = generate_examples(spark, 5000).subtract(generate_examples(spark))
    rows = records(
        pii.detect_pii(held_out_df.withColumnRenamed("spans", "truth"), model)
    )
    true_positives = sum(
        len(places(row["spans"]) & places(row["truth"])) for row in rows
    )
    assert true_positives >= 0.9 * sum(len(row["truth"]) for row in rows)
    assert true_positives >= 0.9 * sum(len(row["spans"]) for row in rows)


def test_long_and_adversarial_texts_are_fully_scanned(spark, model):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 20_000,
        "b@" + "c." * 100_000,
        "a@b.c " * 30_000,
    ]
    docs_df = documents(
        spark, [(n, f"{text} é z@example.org") for n, text in enumerate(texts)]
    )
    for row in records(pii.redact(docs_df, model)):
        assert row["spans"][-1]["end"] == len(texts[row["doc_id"]]) + 16
        assert row["text"].endswith(" é [EMAIL]")


def test_preserves_input_rows_and_columns(spark, model):
    rows = [(None, "a@b.c"), (1, random_text(1, 50)), (1, random_text(1, 50))]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans", "kind", "start")
    detected_df = pii.detect_pii(docs_df, model).select("doc_id", "kind", size("spans"))
    assert collect_sorted_tuples(detected_df) == [
        (None, "mine", 1),
        (1, "mine", 0),
        (1, "mine", 0),
    ]
    assert records(pii.redact(documents(spark, []), model)) == []


def test_tree_margins_match_in_numpy_and_spark(spark):
    features = np.random.default_rng(1).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 2) != (features[:, 1] > 3)
    trees = BoostedTrees.fit(features, labels)
    features_df = table(spark, "row array<int>", [(row,) for row in features.tolist()])
    spark_margins = [
        margin
        for (margin,) in collect_tuples(
            features_df.select(trees.margin(col("row")).alias("m"))
        )
    ]
    assert spark_margins == pytest.approx(trees.margins(features))
    assert ((trees.margins(features) > 0) == labels).all()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(2)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - 0.5 * margins))
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)


def test_query_matches_reference_patterns_without_python_udfs(
    spark, data_root, sample_dir
):
    texts = dict(read_sample_rows(data_root, "documents", "doc_id", "text"))
    result_df = queries.personal_data(spark, sample_dir)
    rows = records(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        labels = [
            "{}:{}:{}".format(*span)
            for span in reference_redact_pii(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(label.startswith(kind) for label in labels)
    assert any("secret" in row["spans"] for row in rows)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
