"""Test graph algorithms against brute-force implementations on chains, cycles, stars and random graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from paystrata.entities import ACCOUNTS
from paystrata.graph.communities import rank_communities
from paystrata.graph.components import connected_components
from paystrata.graph.distances import find_nearest_sources
from paystrata.graph.fraud_network import find_k_core
from paystrata.graph.identity import hops_to_sources, find_repeat_fraud_customers
from paystrata.graph.propagation import propagate_risk
from paystrata.graph.queries import payment_communities
from paystrata.scratch import IterationCheckpointer
from tests.builders import delivered, make_df, payments
from tests.comparison import assert_rows_equal


@pytest.fixture
def stored_states(monkeypatch):
    """Record the number of rows checkpointed in each iteration."""
    row_counts = []
    original_store = IterationCheckpointer.store

    def store_and_count(self, state):
        stored_df = original_store(self, state)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(IterationCheckpointer, "store", store_and_count)
    return row_counts


def build_mixed_graph():
    """Return the edges of a randomly ordered 500-node chain, two cycles, a star and a sparse random subgraph."""
    rng = random.Random(4)
    chain = rng.sample(range(500), 500)
    edges = set(zip(chain, chain[1:]))
    edges |= {
        (start + offset, start + (offset + 1) % 11)
        for start in (500, 520)
        for offset in range(11)
    }
    edges |= {(700, leaf) for leaf in range(600, 700)}
    edges |= {tuple(sorted(rng.sample(range(800, 840), 2))) for _ in range(45)}
    return sorted(edges)


def search(edges, sources):
    """Return the minimum (distance, source) for each reachable node using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    visited, frontier = {}, {(0, source, source) for source in sources}
    while frontier:
        for distance, source, node in sorted(frontier):
            visited.setdefault(node, (distance, source))
        frontier = {
            (d + 1, s, dst)
            for d, s, node in frontier
            for dst in adjacency[node]
            if dst not in visited
        }
    return visited


def generate_random_edges(count, accounts, merchants):
    """Generate (account, merchant, is_fraud) edges. Account and merchant IDs overlap and may be null."""
    rng = random.Random(5)
    ids = [None, "", "x:y", *map(str, range(max(accounts, merchants)))]
    return [
        (rng.choice(ids[:accounts]), rng.choice(ids[:merchants]), rng.random() < 0.6)
        for _ in range(count)
    ]


def edges_to_payments(spark, edges):
    return payments(
        spark,
        *[dict(zip(("account_id", "merchant_id", "is_fraud"), edge)) for edge in edges],
    )


def to_bidirectional_edges(edges):
    forward_edges = [
        (("account", a), ("merchant", m))
        for a, m, _ in edges
        if a is not None and m is not None
    ]
    return forward_edges + [(merchant, account) for account, merchant in forward_edges]


def test_connected_components_converge_quickly_on_long_chains(spark, stored_states):
    edges = build_mixed_graph()
    roots = {}
    for node in sorted({node for edge in edges for node in edge}):
        if node not in roots:
            roots |= dict.fromkeys(search(edges, [node]), node)
    result = connected_components(
        make_df(spark, "one int, other int", [*edges, *edges[:9], (900, 900)])
    )
    assert_rows_equal(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
    assert len(stored_states) < 20


def test_nearest_source_search_converges_quickly_on_long_chains(spark, stored_states):
    edges = build_mixed_graph()
    sources = [3, 250, 503, 610, 605, 801, 802]
    result = find_nearest_sources(
        make_df(spark, "one int, other int", edges),
        make_df(spark, "id int", zip(sources)),
    )
    graph_nodes = {node for edge in edges for node in edge}
    assert_rows_equal(
        result,
        [
            (node, *nearest)
            for node, nearest in search(edges, sources).items()
            if node in graph_nodes
        ],
    )
    assert len(stored_states) < 20


def test_nearest_source_search_converges_quickly_on_branching_chain(
    spark, stored_states
):
    edges = [(n, n + 1) for n in range(100)] + [(n, 1000 + n) for n in range(1, 100, 2)]
    result = find_nearest_sources(
        make_df(spark, "one int, other int", edges), make_df(spark, "id int", [(0,)])
    )
    assert_rows_equal(
        result, [(node, *nearest) for node, nearest in search(edges, [0]).items()]
    )
    assert len(stored_states) < 12


def test_nearest_source_search_checkpoints_only_frontier_on_ladder_graph(
    spark, stored_states
):
    ladder = [(n, n + 2) for n in range(14)] + [(n, n + 1) for n in range(0, 16, 2)]
    edges = ladder + list(combinations(range(100, 110), 2))
    result = find_nearest_sources(
        make_df(spark, "one int, other int", edges), make_df(spark, "id int", [(0,)])
    )
    assert_rows_equal(
        result, [(node, *nearest) for node, nearest in search(edges, [0]).items()]
    )
    assert len(stored_states) > 7 and max(stored_states[-7:]) <= 3


def test_k_core_checkpoint_shrinks_each_iteration(spark, stored_states):
    non_core_edges = [
        (f"a{n}", f"m{n + offset}", True) for n in range(8) for offset in range(3)
    ]
    core_edges = [(f"x{a}", f"y{m}", True) for a in range(3) for m in range(3)]
    assert_rows_equal(
        find_k_core(edges_to_payments(spark, non_core_edges + core_edges)).select(
            "node_id"
        ),
        [(f"{prefix}{n}",) for prefix in "xy" for n in range(3)],
    )
    assert len(stored_states) > 4 and all(
        current < previous for previous, current in pairwise(stored_states)
    )


def test_hops_count_links_between_customers(spark):
    contacts = [
        ("s2", "x@", "1"),
        ("s1", None, "1"),
        ("near", "y@", "1"),
        ("far", "y@", ""),
        ("junk", "none", ""),
        ("lone source", "none", None),
        (None, "x@", "9"),
        ("beyond null", None, "9"),
    ]
    customers = make_df(
        spark, "customer_id string, email string, phone string", contacts
    )
    sources = make_df(
        spark, "customer_id string", zip(["s1", "s2", "lone source", "not a customer"])
    )
    expected = [("s1", 0, "s1"), ("s2", 0, "s2"), ("near", 1, "s1"), ("far", 2, "s1")]
    expected += [
        ("lone source", 0, "lone source"),
        ("junk", None, None),
        ("beyond null", None, None),
    ]
    assert_rows_equal(hops_to_sources(customers, sources), expected)


def test_fraud_counts_are_summed_across_customer_accounts(spark):
    accounts = delivered(
        spark,
        ACCOUNTS,
        {},
        {},
        {"customer_id": "D"},
        {"account_id": None, "customer_id": "E"},
    )
    edges = [
        (account, "M", True) for account in ("0", "0", "1", "2", "2", None, None, None)
    ] + [("2", "M", None)]
    assert_rows_equal(
        find_repeat_fraud_customers(edges_to_payments(spark, edges), accounts), [("C",)]
    )


@pytest.mark.parametrize("count", [60, 260])
def test_k_core_matches_reference_implementation(spark, count):
    edges = generate_random_edges(count, 45, 35)
    directed_edges = set(to_bidirectional_edges([edge for edge in edges if edge[2]]))
    initial_degrees = degrees = Counter(node for node, _ in directed_edges)
    while any(degree < 3 for degree in degrees.values()):
        directed_edges = {
            (src, dst)
            for src, dst in directed_edges
            if min(degrees[src], degrees[dst]) >= 3
        }
        degrees = Counter(node for node, _ in directed_edges)
    assert bool(degrees) == (count > 100)
    assert_rows_equal(
        find_k_core(edges_to_payments(spark, edges)),
        [(*node, degrees[node], initial_degrees[node]) for node in degrees],
    )


@pytest.mark.parametrize("iterations", [0, 3, 20])
def test_risk_propagation_matches_power_iteration(spark, iterations):
    edges = generate_random_edges(150, 25, 12)
    directed_edges = to_bidirectional_edges(edges)
    degrees = Counter(node for node, _ in directed_edges)
    fraud_counts = Counter(
        node
        for node, _ in to_bidirectional_edges([edge for edge in edges if edge[2]])
        if node[0] == "account"
    )
    scores = priors = {
        node: fraud_counts[node] / fraud_counts.total() for node in degrees
    }
    for _ in range(iterations):
        contributions = Counter()
        for src, dst in directed_edges:
            contributions[dst] += scores[src] / degrees[src]
        scores = {
            node: 0.85 * contributions[node] + 0.15 * priors[node] for node in degrees
        }
    result = propagate_risk(edges_to_payments(spark, edges), iterations)
    assert_rows_equal(result, [(*node, score) for node, score in scores.items()])


def test_risk_scores_are_zero_without_fraud(spark):
    scores = propagate_risk(edges_to_payments(spark, [("a", "m", False)]), iterations=2)
    assert_rows_equal(scores, [("account", "a", 0.0), ("merchant", "m", 0.0)])


def test_detects_planted_communities_despite_shared_hub_merchant(spark):
    rng = random.Random(6)
    fraud_rates = {"north": 0.5, "south": 0.2, "east": 0.0}
    edges = [(None, "north0", True), ("north0", None, True)]
    for community, rate in fraud_rates.items():
        for account in range(20):
            merchants = [f"{community}{rng.randrange(8)}" for _ in range(12)]
            edges += [
                (f"{community}{account}", merchant, rng.random() < rate)
                for merchant in [*merchants, *["giant"] * 4]
            ]
    members = [
        row
        for row in rank_communities(edges_to_payments(spark, edges)).collect()
        if row.node_id != "giant"
    ]
    assert len(members) == 3 * 28
    actual = {
        (row.node_id.rstrip("0123456789"), row.fraud_rank, row.transaction_count)
        for row in members
    }
    assert actual == {("north", 1, 320), ("south", 2, 320), ("east", 3, 320)}


def test_small_communities_merge_into_hub_in_few_iterations(spark, stored_states):
    edges = [("far", "away", False)] * 20_000 + [("hub", "mall", False)] * 200
    for i in range(30):
        edges += [
            (f"owner{i}", merchant, False) for merchant in [f"kiosk{i}"] * 3 + ["mall"]
        ]
    members = rank_communities(edges_to_payments(spark, edges))
    assert_rows_equal(
        members.select("community_accounts", "community_merchants").distinct(),
        [(1, 1), (31, 31)],
    )
    assert len(stored_states) <= 8


def test_community_with_single_fraudulent_payment_does_not_rank_first(spark):
    edges = [("tiny", "stall", True)] + [("busy", "shop", i < 20) for i in range(50)]
    ranks = rank_communities(edges_to_payments(spark, edges)).filter(
        "node_type = 'account'"
    )
    assert_rows_equal(
        ranks.select("node_id", "fraud_rate", "fraud_rank"),
        [("busy", 0.4, 1), ("tiny", 1.0, 2)],
    )


def test_every_community_has_accounts_and_merchants(spark, small_data):
    members = payment_communities(spark, small_data).collect()
    assert len({(row.node_type, row.node_id) for row in members}) == len(members)
    assert all(row.community_accounts and row.community_merchants for row in members)
    assert (
        len({row.community_id for row in members})
        == max(row.fraud_rank for row in members)
        > 1
    )
