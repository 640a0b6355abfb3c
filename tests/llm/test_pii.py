"""Tests for PII detection: base spans against reference regexes, and the tree ensemble on unseen sentences.

All names, numbers, addresses and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatgauge.llm import queries
from seatgauge.llm.pii import find_personal_data, fit_pii_model, redact_personal_data
from seatgauge.llm.pii_candidates import BASE_KINDS, candidate_spans
from seatgauge.llm.pii_examples import generate_synthetic_examples
from tests.llm.made_up import make_edge_case_rows, make_texts_df

PII_CASES = {
    "If you get lost, call 415-555-0132 before noon.": ("phone", "415-555-0132"),
    "😀 Ruf mich an: 030 5550 1234": ("phone", "030 5550 1234"),
    "Her mobile was 07700900123 back then": ("phone", "07700900123"),
    "The applicant, 219-09-9999, was turned down.": ("ssn", "219-09-9999"),
    "Questions go to sam.doe [at] sample [dot] org as usual": (
        "email",
        "sam.doe [at] sample [dot] org",
    ),
    "Rent goes to GB82 WEST 1234 5698 7654 32 monthly": (
        "iban",
        "GB82 WEST 1234 5698 7654 32",
    ),
    "export DB_PASSWORD='tr0ub4dor&3'": ("secret", "tr0ub4dor&3"),
    'client_secret: "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': (
        "secret",
        "9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    ),
    "The patient was born 14 February 1987 in a taxi.": (
        "birthdate",
        "14 February 1987",
    ),
    "We moved to 742 Evergreen Terrace last year.": (
        "address",
        "742 Evergreen Terrace",
    ),
    "Blocked 2001:db8:85a3::8a2e:370:7334 for spam": (
        "ip",
        "2001:db8:85a3::8a2e:370:7334",
    ),
    "My debit card is 4000123456789011, I think": ("card", "4000123456789011"),
    "Dear Dr. Okonkwo-Reyes, thank you for writing.": ("name", "Okonkwo-Reyes"),
    "Yesterday Sarah J. O'Tolland missed the bus.": ("name", "Sarah J. O'Tolland"),
    "Mein Name ist Änne von der Quellau und ich warte.": (
        "name",
        "Änne von der Quellau",
    ),
}
NON_PII_TEXTS = [
    "The meeting on 14 February 1987 began at 10:30:15.",
    "Your order 4000123456789011 has left the warehouse.",
    "Fixed in commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c.",
    "The city grew to 8 336 817 people during 1990-2010.",
    "See ISBN 978-3-16-148410-0 and the 10 Simple Rules.",
    "Pi is 3.14159265358979, as shown at sample.org today.",
    "Dear Valued Customers, we have moved.",
    "They met at James Quellau University near Maria Island.",
    "Replace part 415-555-0132 every year.",
    ">>> Decimal('0.693147181') * 1.3720238095238095",
    "flags = options.get('HAVE_LINUX_CAN_J1939_H', LEGACY2_EXCEPTIONS)",
    "rows.sort(key=lambda item:item[1].index)",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def reference_base_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts, model):
    return [
        row.spans
        for row in find_personal_data(
            make_texts_df(spark, texts).repartition(1), model
        ).collect()
    ]


def test_base_spans_match_reference_regexes_on_random_fragments(spark, model):
    fragments = "a@b.co x_y @ . .. - + % ( ) 0 1 25 255 256 007 1.2.3.4 4111111111111111 +1 555-0100 😀 é ٣".split()
    fragments += [" ", " ", ".", "\n", "\ufeff"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "0000255.0.00.1.7",
        "+12345678901234.1.2.3",
        "4111 1111 1111 1111  4111-1111-1111-1111",
    ]
    rows = find_personal_data(
        make_texts_df(spark, texts).repartition(4), model
    ).collect()
    assert all(
        [span[:3] for span in row.spans if span.is_base]
        == reference_base_spans(row.text)
        for row in rows
    )
    assert {span.kind for row in rows for span in row.spans if span.is_base} == set(
        BASE_KINDS
    )


def test_uses_context_to_classify_spans_in_unseen_sentences(spark, model):
    rows = find_personal_data(
        make_texts_df(spark, [*PII_CASES, *NON_PII_TEXTS]), model
    ).collect()
    actual = {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    }
    assert actual == {text: [value] for text, value in PII_CASES.items()} | {
        text: [] for text in NON_PII_TEXTS
    }


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    examples_df = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_personal_data(examples_df, model).collect()
    predictions = [
        (span[:3] in map(tuple, row.truth), span.probability)
        for row in rows
        for span in row.spans
    ]
    precision, mean_probability = np.mean(predictions, axis=0)
    assert (
        sum(is_correct for is_correct, _ in predictions) > 0.95 * 1000
        and precision > 0.97
    )
    assert mean_probability == pytest.approx(precision, abs=0.03)


def test_sql_forest_margins_match_numpy(spark, model):
    candidates_df = generate_synthetic_examples(spark, 300, seed=2).select(
        F.inline(candidate_spans(F.col("text")))
    )
    features, margins = zip(
        *candidates_df.selectExpr(
            "features", model.forest.margin_sql("features")
        ).collect()
    )
    np.testing.assert_allclose(margins, model.forest.margin(np.array(features)))


def test_redaction_replaces_only_pii_spans(spark, model):
    cases = {
        "\ufeff😀 a@b.co\ufeff and 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff and [IP]",
        "4111111111111111@b.co!": "[EMAIL]!",
        "write to józef@sample.org": "write to [EMAIL]",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    assert [
        row.text
        for row in redact_personal_data(make_texts_df(spark, cases), model).collect()
    ] == [*cases.values()]


def test_long_adversarial_texts_are_fully_scanned(spark, model):
    fillers = ["x", "1 ", "1", "a.", ":", "a@", "+1", "é ", "Ab"]
    texts = [f"{filler * 100_000}\nz@y.org" for filler in fillers] + [
        "é 10.0.0.1 and " * 20_000 + "z@y.org"
    ]
    result_df = find_personal_data(make_texts_df(spark, texts).repartition(8), model)
    summary = result_df.selectExpr(
        "doc_id", "length(text) - element_at(spans, -1).start", "size(spans)"
    ).collect()
    assert {row[1] for row in summary} == {7} and max(summary)[2] == 20_001


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(
    odd_documents, no_documents, model
):
    result_df = find_personal_data(
        odd_documents.withColumns({"SPANS": F.lit("old"), "span": F.lit(1)}), model
    )
    assert result_df.columns == [*odd_documents.columns, "spans", "span"]
    assert [row.spans for row in result_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert find_personal_data(no_documents, model).collect() == []


def test_detects_only_base_spans_without_training_examples(spark):
    (spans,) = collect_pii_spans(
        spark,
        ["a@b.co, phone 415-555-0132"],
        fit_pii_model(generate_synthetic_examples(spark, 0)),
    )
    assert spans == [("email", 0, 6, 1.0, True)]


def test_query_preserves_base_spans_and_detects_secret_tokens(spark, small_dir):
    rows = (
        queries.personal_data(spark, small_dir)
        .join(queries.read_documents(spark, small_dir), "doc_id")
        .collect()
    )
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(row.text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert row.spans.count("secret") == len(
            re.findall(r'(?i)token\s+=\s+"', row.text)
        )
        assert not row.spans or re.search("[0-9]", row.text)
