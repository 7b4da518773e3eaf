"""Test quality rules against a pure Python reference and the quality labels of the stored documents."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.quality import (
    COUNT_COLUMNS,
    jensen_shannon_distance,
    evaluate_quality,
    drop_low_quality,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import documents, generate_text, words

CLEAN_DOCS = [
    (i, generate_text(i, 200, lang), lang) for i, lang in enumerate(["en", "de"] * 20)
]


def compute_reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_count = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * repeated_count > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def test_stored_documents_match_reference_metrics_and_quality_labels(
    spark, medium_data, stored_documents, stored_labels
):
    result = queries.quality_verdicts(spark, medium_data)
    expected = [
        (row["doc_id"], *compute_reference_metrics(row["text"]))
        for row in stored_documents
    ]
    assert_rows_equal(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    labelled_rows = [
        row
        for row in result.collect()
        if row.doc_id in stored_labels and not row.base_failed
    ]
    confusion_matrix = Counter(
        (stored_labels[row.doc_id]["quality"], row.kept) for row in labelled_rows
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]


def test_edge_case_texts_match_reference_metrics(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a a a a a a",
        "a b c d e",
        "x\r\nx\r\n\n \n \nx",
        "😀 é\x0b<#>\x1c",
        "ab c d e f a bc d e f",
    ]
    rows = [
        *enumerate(texts),
        (None, "one two"),
        (3, texts[3]),
        (99, generate_text(1, 60_000) + " " + generate_text(1, 600)),
    ]
    result = evaluate_quality(
        documents(spark, rows).withColumns({"kept": F.lit("x"), "words": F.lit(1)})
    )
    assert_rows_equal(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [(i, *compute_reference_metrics(text)) for i, text in rows],
    )


@pytest.mark.parametrize(
    "counts, shares, distance",
    [
        ([2, 2], [0.5, 0.5], 0),
        ([3, 0], [0.0, 1.0], 1),
        ([1, 0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [0.5, 0.5], None),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, counts, shares, distance):
    assert spark.range(1).select(
        jensen_shannon_distance(F.lit(counts), F.lit(shares))
    ).first()[0] == pytest.approx(distance)


def test_histogram_checks_reject_outliers_unless_a_guard_applies(spark):
    cases = {
        100: (
            " ".join(
                word + "###" * (len(word) > 5)
                for word in words(generate_text(100, 300))
            ),
            "en",
            False,
        ),
        101: (generate_text(101, 300, "de"), "en", False),
        102: (generate_text(102, 300, "de"), None, True),
        103: ("THE OF AND TO A IN IS THAT IT FOR WAS", "en", True),
        104: (generate_text(104, 300).upper(), "rare", True),
    }
    duplicates = [(1000 + i, cases[100][0], "en") for i in range(60)]
    result = evaluate_quality(
        documents(
            spark,
            CLEAN_DOCS
            + duplicates
            + [(i, text, lang) for i, (text, lang, _) in cases.items()],
        )
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert {i: rows_by_id[i].kept for i in cases} == {
        i: should_keep for i, (_, _, should_keep) in cases.items()
    }
    assert (
        rows_by_id[102].reference_lang == "de" and rows_by_id[104].word_distance is None
    )
    assert all(rows_by_id[i].kept for i, _, _ in CLEAN_DOCS)


def test_filter_preserves_columns_and_evaluates_duplicate_ids_independently(spark):
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (0, None),
        (None, "short"),
        (None, generate_text(77, 100)),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("content", "carried", "kept", "a.b")}
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "content"),
        [(*row[:2], 1) for row in [*CLEAN_DOCS, CLEAN_DOCS[0], rows[-1]]],
    )


def test_filter_does_not_shuffle_text(spark):
    assert "hashpartitioning" not in get_physical_plan(
        drop_low_quality(documents(spark, CLEAN_DOCS))
    )


def test_empty_table(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
