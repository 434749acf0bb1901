"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, concat

from tests.llm.support import assert_runs_in_the_jvm, documents
from tests.support import assert_same_rows, physical_plan
from tripleweave.llm.pii import find_personal_data, fit_span_model, synthetic_examples
from tripleweave.llm.pii.boosting import fit_platt, fit_trees, predict, sigmoid, to_sql
from tripleweave.llm.pii.candidates import (
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    _extract_spans,
    find_candidate_spans,
)
from tripleweave.llm.pii.model import lowest_threshold
from tripleweave.llm.queries import personal_data_report
from tripleweave.operators.frames import constant_table


def digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(synthetic_examples(spark))


def test_strict_spans_match_reference_regexes(spark, mixed, tmp_path):
    rng = random.Random(0)
    fragments = [
        *".@-+ _(😀\n",
        "a@b.c",
        "x",
        "0",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "4111111111111111",
        "+1 (555) 010-0199",
    ]
    rows = mixed + [
        (doc_id, "".join(rng.choices(fragments, k=12)), None)
        for doc_id in range(5000, 6500)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_report(spark, str(tmp_path)).collect()

    expected = []
    for doc_id, text, _ in rows:
        spans = reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows([row[:6] for row in report], expected)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    for row in report:
        assert set(reference_spans(text_by_id[row.doc_id])) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", text_by_id[row.doc_id])


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = synthetic_examples(spark, 2000, seed=1).collect()
    docs = documents(spark, [(doc_id, row.text) for doc_id, row in enumerate(examples)])
    detected = {
        (row.doc_id, *span[:3]): span.strict
        for row in find_personal_data(docs, model).collect()
        for span in row.spans
    }
    annotated = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    model_spans = {span for span, is_strict in detected.items() if not is_strict}
    assert len(annotated & detected.keys()) > 0.97 * len(annotated)
    assert (
        len(model_spans & annotated) > 0.97 * len(model_spans)
        and len(model_spans) > len(annotated) / 2
    )


def test_detection_uses_context_and_redacts_overlapping_spans_once(spark, model):
    cases = {
        "You can phone me on 2025550143 tonight": "You can phone me on [PHONE] tonight",
        "Your order 2025550143 is late": None,
        "Kim was born 04/12/1987 in Oslo": "Kim was born [BIRTHDATE] in Oslo",
        "The fair opened 04/12/1987 at 10:30:15, Version 2.0.": None,
        "Ask kim [at] example [dot] org ﻿😀 or kim@example.org!": "Ask [EMAIL] ﻿😀 or [EMAIL]!",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" first': 'set token = "[SECRET]" first',
        "fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567": None,
        "from 192.0.2.1@example.org.": "from [EMAIL].",
        "a 4111111111111111 5555555555554444 b": "a [CARD] [CARD] b",
    }
    results = (
        find_personal_data(documents(spark, enumerate(cases)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.redacted for row in results] == [
        redacted or text for text, redacted in cases.items()
    ]


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
        "a@b.co " * 10_000,
    ]
    result_df = find_personal_data(documents(spark, enumerate(texts)), model)
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(spans)"), enumerate([0, 0, 0, 1, 10_000])
    )


def test_detection_runs_in_jvm_without_shuffle(spark, small, model):
    result_df = find_personal_data(
        spark.read.parquet(f"{small}/documents.parquet"), model
    )
    assert_runs_in_the_jvm(result_df)
    assert "Exchange" not in physical_plan(result_df)
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(0, 10, (400, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 2)
    trees = fit_trees(features, labels, count=10, depth=3, learning_rate=0.5)
    margins = sum(predict(tree, features) for tree in trees)
    assert ((margins > 0) == labels).all()
    sql_margins_df = constant_table(
        spark, zip(features.tolist()), "x array<int>"
    ).selectExpr(" + ".join(to_sql(tree, "x") for tree in trees))
    assert [row[0] for row in sql_margins_df.collect()] == pytest.approx(margins)


def test_calibration_recovers_true_probabilities_and_meets_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 5000)
    labels = rng.random(5000) < sigmoid(0.5 * margins - 1)
    slope, intercept = fit_platt(margins, labels)
    assert (slope, intercept) == pytest.approx((0.5, -1), abs=0.1)
    probabilities = sigmoid(slope * margins + intercept)
    assert (
        0.95
        <= labels[probabilities >= lowest_threshold(probabilities, labels, 0.95)].mean()
        < 0.955
    )


def test_rejects_too_few_training_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(synthetic_examples(spark, 2))


def test_trigger_prefilters_do_not_change_candidate_spans(spark):
    at_variants = "@", " @ ", "[at]", " (at) ", "[at)", " (at] ", " at "
    dot_variants = ".", "[dot]", " (dot) ", "[dot)", " (dot] ", " dot "
    texts = [
        f"write to jane.doe{at}example{dot}com"
        for at in at_variants
        for dot in dot_variants
    ]
    texts += [
        "host dead:beef::cafe",
        "host ::a",
        "host 2001:db8::1",
        "call +1 202 555 0100",
        "meet at noon. Bye",
    ]
    text_col = col("text")
    generators = STRICT_GENERATORS + LOOSE_GENERATORS
    spans_df = constant_table(spark, [(text,) for text in texts], "text string").select(
        text_col,
        find_candidate_spans(text_col, generators),
        concat(*(_extract_spans(text_col, gen) for gen in generators)),
    )
    assert [
        text
        for text, prefiltered, unfiltered in spans_df.collect()
        if prefiltered != unfiltered
    ] == []
