"""Test PII detection: rules against reference regexes, and boosted trees on held-out sentences.

All names, numbers and addresses here are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panhouse.llm.boosting import fit_boosted_trees, fit_platt_scale, logistic
from panhouse.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    redact_personal_data,
)
from panhouse.llm.personal_examples import generate_synthetic_examples
from panhouse.llm.queries import read_corpus_table, personal_data_report
from panhouse.llm.spans import SPANS_TYPE, mask_spans
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-_+( \n😀٣0",
    "b.c",
    "256",
    "1.2.",
    "4111111111111111",
    "+1 (555) 010",
]


def find_reference_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_personal_data_model()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_base_spans_match_reference_patterns(model, texts):
    for text, spans in zip(
        texts, model.find(pa.array(texts, pa.string())), strict=True
    ):
        assert sorted(span[:3] for span in spans if span.is_base) == sorted(
            find_reference_spans(text)
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ask kim.lee [at] example [dot] org soon", "Ask [EMAIL] soon"),
        ("Ring (202) 555-0143 tonight", "Ring [PHONE] tonight"),
        ("Her phone: 2025550143.", "Her phone: [PHONE]."),
        ("Your order 2025550143 left", None),
        ("He was born on 1984-03-12 there", "He was born on [BIRTHDATE] there"),
        ("It was released on 1984-03-12 there", None),
        ("Pay DE89 3704 0044 0532 0130 00 now", "Pay [IBAN] now"),
        ("From 2001:db8::8a2e:370:7334 again", "From [IP] again"),
        ("Seen by Dr. Ada Quill at 12 Elm Street", "Seen by Dr. [NAME] at [ADDRESS]"),
        ("Number 123-45-6789 given", "Number [SSN] given"),
        ("Version 10.0.19041.1 at 12:30:45, 1990-2020", None),
        ("é😀 a@b.co\n+1 (202) 555-0143, 10.0.0.1", "é😀 [EMAIL]\n[PHONE], [IP]"),
    ],
)
def test_masks_spans_based_on_format_and_context(model, text, expected):
    assert mask_spans(text, model.find(pa.array([text]))[0]) == (expected or text)


def test_model_trained_on_annotations_generalises_to_unseen_vocabulary(spark):
    rows = list(
        generate_synthetic_examples("alpha beta gamma delta".split(), 6000, seed=1)
    )
    annotated = spark.createDataFrame(
        [*rows, (None, None)], f"text string, spans {SPANS_TYPE}"
    )
    texts, true_spans = zip(
        *generate_synthetic_examples("rot grün blau lila".split(), 2000, seed=2),
        strict=True,
    )
    predictions = np.array(
        list(map(bool, fit_personal_data_model(annotated).find(pa.array(texts))))
    )
    labels = np.array(list(map(bool, true_spans)))
    assert predictions[labels].mean() >= 0.97 and labels[predictions].mean() >= 0.97


def test_boosted_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6), 0.9, 0.2)
    labels = rng.random(8000) < true_probs
    margins = fit_boosted_trees(features[:6000], labels[:6000], trees=15).margins(
        features[6000:]
    )
    slope, intercept = fit_platt_scale(margins, labels[6000:])
    assert (
        np.abs(logistic(slope * margins + intercept) - true_probs[6000:]).mean() < 0.06
    )


@pytest.mark.parametrize("unit", ["a", "7", "1.", "1 ", "a@", "+1", "a at ", "f:"])
def test_scans_long_repetitive_input_in_linear_time(model, unit):
    (spans,) = model.find(pa.array([unit * 60_000 + " x@y.z"]))
    assert "email" in {span.kind for span in spans}


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    assert [row.spans for row in find_personal_data(docs, model).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert redact_personal_data(docs, model).collect() == docs.collect()
    assert redact_personal_data(make_documents(spark, []), model).isEmpty()


def test_redaction_updates_n_chars(spark, model):
    docs = make_documents(spark, ["to a.long.name@example.org"]).selectExpr(
        "*", "26L AS n_chars"
    )
    assert redact_personal_data(docs, model).collect() == [(0, "to [EMAIL]", 10)]


def test_query_reports_base_spans_and_does_not_flag_clean_documents(spark, season_dir):
    texts = dict(
        read_corpus_table(spark, season_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = personal_data_report(spark, season_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        base_spans = find_reference_spans(texts[row.doc_id])
        formatted_spans = ",".join("{}:{}:{}".format(*span) for span in base_spans)
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        assert not base_spans or set(formatted_spans.split(",")) <= set(
            row.spans.split(",")
        )
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
