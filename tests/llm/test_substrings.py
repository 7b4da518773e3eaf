"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.substrings import (
    find_longest_shared_windows,
    remove_repeated_passages,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import digest, documents, generate_text, words


def deduplicate_substrings_brute_force(rows, window):
    tokenized_docs = [(doc_id, words(text)) for doc_id, text in rows]
    first_doc_by_hash = {}
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for i in range(len(tokens) - window + 1):
            first_doc_by_hash.setdefault(hash(tuple(tokens[i : i + window])), doc_id)
    for doc_id, tokens in tokenized_docs:
        starts = range(0 if doc_id is None else len(tokens) - window + 1)
        removed_positions = {
            i + j
            for i in starts
            if first_doc_by_hash[hash(tuple(tokens[i : i + window]))] < doc_id
            for j in range(window)
        }
        yield doc_id, len(tokens), len(removed_positions), " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )


def test_stored_documents_match_reference_with_single_text_shuffle(
    spark, medium_data, stored_documents, as_on_a_cluster
):
    result = queries.repeated_passages(spark, medium_data)
    expected = list(
        deduplicate_substrings_brute_force(
            [(row["doc_id"], row["text"]) for row in stored_documents], 50
        )
    )
    assert any(0 < removed < total for _, total, removed, _ in expected)
    assert_rows_equal(result, [(*row[:3], digest(row[3])) for row in expected])
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id#\w+,text#.*isnotnull\(doc_id", final_plan
            )
        )
        == 1
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 2


@pytest.mark.parametrize("window, doublings", [(9, 2), (12, 3), (1, 0)])
def test_random_texts_with_two_word_vocabulary_match_reference(
    spark, window, doublings
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-5, 60), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(80)
    ]
    result = remove_repeated_passages(documents(spark, rows), window, doublings)
    assert_rows_equal(
        result.drop("removed"), deduplicate_substrings_brute_force(rows, window)
    )


def test_edge_case_rows(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 120_000)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"before\t{passage}\n\nafter {passage}"),
        (3, " ".join(words(passage)[:49])),
        (4, passage.upper()),
        (None, passage),
        (5, None),
        (6, ""),
        (7, long_text),
        (8, "x " + long_text),
        (9, "la " * 500),
        (10, "la " * 50 + "end"),
        *[(100 + i, generate_text(3, 60)) for i in range(30)],
    ]
    result = remove_repeated_passages(
        documents(spark, rows).withColumns({"runs": F.lit(0), "count": F.lit(0)})
    ).cache()
    assert_rows_equal(
        result.drop("removed"), deduplicate_substrings_brute_force(rows, 50)
    )
    assert [tuple(span) for span in result.filter("doc_id = 2").first().removed] == [
        (1, 51),
        (52, 102),
    ]
    result.unpersist()


def test_window_size_doubles_until_no_shared_windows_remain(spark):
    source_words = words(generate_text(1, 100))
    prefix_lengths = {2: 7, 3: 8, 4: 31, 5: 32}
    rows = [
        (1, " ".join(source_words)),
        *[
            (i, " ".join([*source_words[:size], f"own{i}"]))
            for i, size in prefix_lengths.items()
        ],
    ]
    rows += [(6, generate_text(6, 70)), (7, generate_text(6, 70))]
    assert_rows_equal(
        find_longest_shared_windows(documents(spark, rows), window=8),
        [(1, 32), (3, 8), (4, 16), (5, 32), (6, 64), (7, 64)],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
