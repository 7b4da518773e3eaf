"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.deobfuscation import _to_code_points, _encode_ngrams, _build_lattice
from paystrata.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import compute_roc_auc
from tests.llm.texts import documents, generate_text

INSULTS = ["idiot", "stupid", "loser", "moron"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            " ".join(
                [
                    generate_text(i, 30),
                    *rng.sample(INSULTS, 2 * (i % 4 == 0)),
                    generate_text(-i, 30),
                ]
            ),
        )
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
    ]
    return fit_toxicity(
        documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_held_out_accuracy_on_stored_documents(spark, medium_data, stored_labels):
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [
        (stored_labels[row.doc_id]["toxic"], row.score)
        for row in rows
        if row.held_out and row.doc_id in stored_labels
    ]
    assert compute_roc_auc(held_out) > 0.9
    assert np.mean([label == (score >= 0.5) for label, score in held_out]) > 0.93


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    cases = {
        "the 1D10T and the m0r0n": "the idiot and the moron",
        "a $tup!d lo$er": "a stupid loser",
        "the i d i o t was": "the idiot was",
        "the s.t.u.p.1.d l-o-s-e-r": "the stupid loser",
        "stuuuupid mooooronnn": "stupid moron",
        "it was 100 or $5, the idiot!": "it was 100 or $5, the idiot!",
        "über 中文 😀": "über 中文 😀",
        "": "",
    }
    assert (
        dict(zip(cases, model.characters.restore(pa.array(list(cases))).to_pylist()))
        == cases
    )


def test_viterbi_finds_minimum_cost_path(model):
    char_model = model.characters
    rng = random.Random(2)
    texts = ["".join(rng.choices("tthe1103$ .", k=8)) for _ in range(150)]
    for text, restored in zip(texts, char_model.restore(pa.array(texts)).to_pylist()):
        code_points = _to_code_points(pa.array([text]))[0]
        positions, candidates, costs = _build_lattice(
            code_points, char_model.alphabet[code_points]
        )
        min_costs, steps = {}, np.arange(len(positions))
        for choices in product(*[np.flatnonzero(np.isfinite(row)) for row in costs]):
            path = code_points.copy()
            path[positions] = candidates[steps, list(choices)]
            path = path[path >= 0]
            path_cost = costs[steps, list(choices)].sum() + char_model.costs[
                _encode_ngrams(char_model.alphabet[path])
            ].sum(dtype=float)
            decoded = "".join(map(chr, path)).strip("\n")
            min_costs[decoded] = min(path_cost, min_costs.get(decoded, np.inf))
        assert min_costs[restored] == pytest.approx(min(min_costs.values()), abs=1e-3)


def test_scores_obfuscated_and_edge_case_documents(spark, model):
    cases = {
        f"{generate_text(900, 40)} 1d10t the s t u p i d {generate_text(901, 20)}": 1,
        f"{generate_text(902, 100_000)} moron loser": 1,
        generate_text(903, 100_000): 0,
        "a" * 50_000: 0,
        "": 0,
        None: 0,
    }
    docs = documents(spark, [(None, text, None) for text in cases] * 2).withColumn(
        "score", F.lit("mine")
    )
    rows = score_toxicity(docs, model).collect()
    assert [row.predicted for row in rows] == list(cases.values()) * 2
    assert rows[-1].score == 0


def test_handles_empty_labels_and_documents(spark):
    empty_labels = spark.createDataFrame([], "doc_id long, toxic int")
    empty_docs = documents(spark, [])
    untrained_model = fit_toxicity(empty_docs, empty_labels)
    assert score_toxicity(empty_docs, untrained_model).isEmpty()
    assert (
        score_toxicity(documents(spark, [(1, "any 1d10t")]), untrained_model)
        .first()
        .predicted
        == 0
    )
