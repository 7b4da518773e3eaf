"""Test PII detection against Python regular expressions. All names, numbers and keys here are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.pii import BASE_RECOGNIZERS, detect_pii, redact_pii
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import digest, documents


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, *args):
    return [
        row.spans
        for row in sorted(
            detect_pii(documents(spark, enumerate(texts)), *args).collect()
        )
    ]


def test_stored_documents_match_reference_without_shuffle_or_python_udf(
    spark, medium_data, stored_documents
):
    result = queries.personal_data(spark, medium_data)
    expected = []
    for row in stored_documents:
        spans = find_reference_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows_equal(result.drop("spans"), expected)
    assert not re.search("Exchange|Python", get_physical_plan(result))


def test_spans_match_reference_on_random_texts(spark):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        "-",
        "_",
        " ",
        "+",
        "+4",
        "(",
        "1",
        "25",
        "256",
        "0007",
        ".9.8",
        "😀",
        "\n",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + [None, "a@b.c_d@e.f", "0" * 30 + ".1.1.1"]
    expected = [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert [
        [span[:3] for span in spans]
        for spans in collect_pii_spans(spark, texts, BASE_RECOGNIZERS)
    ] == expected


def test_handles_long_repetitive_texts_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 50_000 + "c",
        "é a@b.cd " * 20_000,
    ]
    spans_per_text = collect_pii_spans(spark, texts)
    assert [len(spans) for spans in spans_per_text] == [0, 0, 0, 1, 20_000]
    assert spans_per_text[-1][-1][:3] == (
        "email",
        len(texts[-1]) - 7,
        len(texts[-1]) - 1,
    )


def test_extended_recognizers_validate_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay GB82WEST12345698765433 now": [],
        "amex 3782 822463 10005": ["pan"],
        "lot 3782 822463 10005": [],
        "amex 3782 822463 10006": [],
        "4111111111111112 4111111111111111": ["pan"],
        "card 4111111111111111": ["card"],
        "+1 (202) 555-0143": ["phone"],
        "at (202) 555-0143": ["tel"],
        "invoice 202-555-0143": [],
        "routing 011000015": ["routing"],
        "routing 011000016": [],
        "SSN 123-45-6789": ["ssn"],
        'token = "0123456789abcdef0123456789abcdef"': ["secret"],
        "monkey 0123456789abcdef0123456789abcdef": [],
    }
    assert {
        text: [span.kind for span in spans]
        for text, spans in zip(cases, collect_pii_spans(spark, cases))
    } == cases


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    spans_per_text = collect_pii_spans(
        spark, ["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
    )
    assert [spans[0].score for spans in spans_per_text] == pytest.approx(
        [0.95, 0.6, 0.25]
    )


def test_redaction(spark):
    cases = {
        None: None,
        "": "",
        "clean 12 text": "clean 12 text",
        "😀 ann@example.com, é 10.0.0.1": "😀 [EMAIL], é [IP]",
        "x root@10.0.0.1 y": "x [EMAIL] y",
        "+1 202 555 0143@example.com!": "[PHONE]!",
    }
    docs = documents(spark, [(None, text) for text in cases] * 2).withColumns(
        {"spans": F.lit(1), "_fields": F.lit(2)}
    )
    redacted_df = redact_pii(docs)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("text", "_fields"),
        [(text, 2) for text in cases.values()] * 2,
    )
    assert detect_pii(docs.limit(0)).columns == docs.columns


def test_empty_table(spark):
    assert detect_pii(documents(spark, [])).isEmpty()
