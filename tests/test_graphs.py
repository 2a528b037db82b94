"""Tests for connected components and shortest paths, validated against breadth-first search."""

import functools
import random
import re
from collections import defaultdict

import pytest

from millweir.operators import graphs, identities
from millweir.operators.graphs import connected_components, shortest_hops
from millweir.operators.query_lineage import find_upstream_queries
from millweir.plans import token_archive
from tests.support import assert_rows, create_df, read_rows


def compute_hop_distances(adjacency, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


@pytest.mark.parametrize(
    "max_edges_in_one_task", [10_000, 30], ids=["in memory", "contracted first"]
)
def test_connected_components_match_bfs_on_chain_star_and_random_pairs(
    spark, max_edges_in_one_task
):
    rng = random.Random(2)
    chain = rng.sample(range(-300, 0), 300)
    edges = [*zip(chain, chain[1:]), *((1_000, leaf) for leaf in range(500, 800))]
    edges += [
        (node, node + rng.randrange(1, 4)) for node in rng.sample(range(400), 150)
    ]
    adjacency = build_adjacency(edges + [edge[::-1] for edge in edges])

    members = defaultdict(list)
    components_df = connected_components(
        create_df(spark, edges, "source bigint, target bigint"), max_edges_in_one_task
    )
    for node, component in components_df.collect():
        members[component].append(node)
    assert sum(map(len, members.values())) == len(adjacency)
    assert all(
        sorted(nodes) == sorted(compute_hop_distances(adjacency, component))
        for component, nodes in members.items()
    )


def test_shortest_hops_match_bfs_on_chains_shortcuts_and_cycles(spark):
    edges = [
        *((i, i + 1) for i in range(21)),
        (3, 8),
        (15, 12),
        (30, 30),
        (31, 32),
        (32, 31),
        (0, 1),
    ]
    adjacency = build_adjacency(edges)
    expected = [
        (start, *entry)
        for start in adjacency
        for entry in compute_hop_distances(adjacency, start).items()
        if entry[1]
    ]
    assert_rows(
        shortest_hops(create_df(spark, edges, "source int, target int")), expected
    )


def test_queries_reading_and_writing_same_table_depend_on_each_other(spark):
    sql_text = "CREATE OR REPLACE TABLE t AS SELECT * FROM t"
    queries = [(str(i), "p", "r", sql_text) for i in range(40)] + [
        ("elsewhere", "p", "other", sql_text)
    ]
    schema = "query_id string, project_name string, region_name string, sql_text string"
    result_df = find_upstream_queries(create_df(spark, queries, schema))
    assert_rows(
        result_df,
        [(str(a), str(b), 1, True) for a in range(40) for b in range(40) if a != b],
    )


@pytest.mark.parametrize(("shape", "most_passes"), [("hub", 2), ("chain", 7)])
def test_shortest_hops_bounds_joined_rows_and_iterations(
    spark, monkeypatch, shape, most_passes
):
    row_counts, join = [], graphs.lookup_join
    monkeypatch.setattr(
        graphs,
        "lookup_join",
        lambda *args: row_counts.append(join(*args).count()) or join(*args),
    )
    hub_edges = [edge for leaf in range(1, 120) for edge in ((0, leaf), (leaf, 0))]
    adjacency = build_adjacency(
        edges := hub_edges if shape == "hub" else [(i, i + 1) for i in range(100)]
    )
    expected = [
        (start, *entry)
        for start in adjacency
        for entry in compute_hop_distances(adjacency, start).items()
        if entry[1]
    ]
    assert_rows(
        shortest_hops(create_df(spark, edges, "source int, target int")), expected
    )
    assert sum(row_counts) <= 3 * len(expected) and len(row_counts) <= most_passes


@pytest.mark.parametrize("max_edges", [10_000, 0], ids=["in memory", "contracted"])
def test_identity_clusters(spark, data_dir, monkeypatch, max_edges):
    components_fn = functools.partial(
        connected_components, max_edges_in_one_task=max_edges
    )
    monkeypatch.setattr(identities, "connected_components", components_fn)
    accounts = {row["account_id"]: row for row in read_rows(data_dir, "user_accounts")}
    account_ids_by_key = defaultdict(set)
    for account_id, account in accounts.items():
        account_ids_by_key["user", account["user_id"]].add(account_id)
        if "@" in (account["email"] or ""):
            account_ids_by_key["email", account["email"].lower()].add(account_id)
        if len(digits := re.sub("[^0-9]", "", account["phone"] or "")) >= 6:
            account_ids_by_key["phone", digits].add(account_id)
    groups = [
        group
        for (key_type, _), group in account_ids_by_key.items()
        if key_type == "user" or len(group) <= 10
    ]
    adjacency = build_adjacency(
        (a, b) for group in groups for a in group for b in group
    )

    clusters = {
        account_id: compute_hop_distances(adjacency, account_id)
        for account_id in accounts
    }
    expected = [
        (n, min(c), len(c), any(accounts[m]["erase_requested"] for m in c))
        for n, c in clusters.items()
    ]
    assert_rows(token_archive.account_identity_clusters(spark, data_dir), expected)
