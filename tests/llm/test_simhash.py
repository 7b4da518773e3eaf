"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from paystrata.llm import queries
from paystrata.llm.pigeonring import build_chains, find_hamming_edges, prefix_budgets
from paystrata.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.texts import documents, generate_text, words


def fingerprint(text):
    tokens = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_fingerprints(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_stored_documents_match_reference(spark, medium_data, stored_documents):
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in stored_documents}
    expected = cluster_fingerprints(fingerprints, 2)
    assert_rows_equal(
        queries.near_duplicates(spark, medium_data),
        [(i, f"{fingerprints[i]:016x}", expected[i]) for i in fingerprints],
    )


def test_near_duplicates_are_grouped_transitively(spark):
    original = words(generate_text(1, 3000))
    rows = [(i, " ".join(original[3 * i :])) for i in range(60)]
    fingerprints = {i: fingerprint(text) for i, text in rows}
    expected = cluster_fingerprints(fingerprints, 2)
    assert any(
        (fingerprints[i] ^ fingerprints[group_id]).bit_count() > 2
        for i, group_id in expected.items()
    )
    assert_rows_equal(
        group_near_duplicates(documents(spark, rows)).drop("fingerprint"),
        expected.items(),
    )


@pytest.mark.parametrize("distance", [1, 2, 3, 6])
def test_pairs_within_distance_satisfy_prefix_budgets_of_at_least_one_chain(distance):
    rng = random.Random(distance)
    budgets = prefix_budgets(distance)
    for _ in range(300):
        diff_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        chains = build_chains(rng.getrandbits(64) & ~diff_mask, distance)
        viable = [
            c
            for c in chains
            if all(
                (diff_mask & mask).bit_count() <= budget
                for mask, budget in zip(c.prefixes, budgets)
            )
        ]
        assert viable and not any(chain.equal & diff_mask for chain in viable)


@pytest.mark.parametrize("distance, bucket_size", [(2, 16), (3, 256)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(2, 6)))
        for _ in range(900)
    }
    fingerprints = dict(enumerate(variants))
    nodes = spark.createDataFrame(
        [(to_signed_int64(value), i) for i, value in fingerprints.items()],
        "fingerprint long, node long",
    )
    expected = cluster_fingerprints(fingerprints, distance)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert (
        find_connected_components(
            fingerprints, find_hamming_edges(nodes, distance, bucket_size).collect()
        )
        == expected
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE"),
        (6, "É b"),
        (7, "é b"),
        (7, "é b"),
        (8, generate_text(1, 70_000)),
    ]
    expected_groups = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, None: None}
    rows.append((None, "one"))
    docs = documents(spark, rows).withColumns(
        {"fingerprint": F.lit("mine"), "rank": F.lit(0)}
    )
    assert_rows_equal(
        group_near_duplicates(docs),
        [
            (i, to_signed_int64(fingerprint(text)), expected_groups[i])
            for i, text in rows
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(i, "mine") for i in (1, 4, 6, 7, 8, None)],
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
