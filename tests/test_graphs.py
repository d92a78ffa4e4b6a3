"""Test graph operators and jobs against brute-force implementations on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from playtrail.graphs.identities import identity_resolution
from playtrail.graphs.visits import (
    creator_influence,
    social_communities,
    social_components,
)
from playtrail.operators.clusters import communities, connected_components
from playtrail.operators.forests import Forest
from playtrail.operators.pagerank import pagerank
from playtrail.plain_sql import render_plain_sql
from playtrail.storage.scratch import materialize
from tests.comparing import query_marts, run_sql, values

pytestmark = pytest.mark.slow


def components_of(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def exact_ranks(edges):
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_long_chain_in_random_order_is_one_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (301, 301), (302, None)], "a bigint, b bigint"
    )
    actual = values(
        connected_components(spark.range(303).toDF("node"), edges_df), "node", "cluster"
    )
    assert actual == [(node, 0 if node < 300 else node) for node in range(303)]


def test_forest_computes_roots_and_descendants_at_any_depth(spark):
    parents = (
        {node: node - 1 for node in range(1, 40)}
        | dict.fromkeys(range(40, 60), 20)
        | {61: 60}
    )
    ancestors = {node: [] for node in range(62)}
    for node, parent in parents.items():
        ancestors[node] = [parent, *ancestors[parent]]
    forest = Forest(
        materialize(spark.createDataFrame(parents.items(), "node int, parent int"))
    )

    assert values(forest.roots(), "node", "root", "depth") == [
        (n, ancestors[n][-1], len(ancestors[n])) for n in parents
    ]
    descendant_counts = Counter(
        ancestor for path in ancestors.values() for ancestor in path
    )
    assert values(forest.descendants(), "node", "descendants") == [
        (node, descendant_counts[node]) for node in ancestors
    ]


def test_pagerank_converges_on_cycles_chains_and_dangling_nodes(spark):
    edges = [(node, node + 1, 1) for node in range(30)]
    edges += [(30, 10, 3), (30, 31, 1), (40, 41, 1), (41, 40, 1), (5, 40, 2)]
    ranks_df = pagerank(
        materialize(spark.createDataFrame(edges, "source int, target int, weight int"))
    )
    assert dict(values(ranks_df, "node", "rank")) == pytest.approx(
        exact_ranks(edges), rel=1e-7
    )


def test_communities_separate_cliques_that_share_a_hub(spark):
    cliques = [range(start, start + 6) for start in range(0, 60, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, 60, 1) for node in range(60)] + [
        (a[0], b[-1], 1) for a, b in pairwise(cliques)
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint, weight int")
    members = defaultdict(list)
    for node, cluster in values(
        communities(spark.range(60).toDF("node"), edges_df, 0.15), "node", "cluster"
    ):
        members[cluster].append(node)
    assert sorted(members.values()) == [list(clique) for clique in cliques]


def test_social_components_match_brute_force(shuffling_spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = query_marts(
        data_dir,
        "FROM instances WHERE game IS NOT NULL AND user_id <> '' AND social_session_id <> ''",
    )
    user_by_session = {
        (row["game"], row["social_session_id"]): row["user_id"] for row in rows
    }
    edges = [
        (row["user_id"], user_by_session[row["game"], row["social_session_id"]])
        for row in rows
    ]
    components = components_of({user for user, _ in edges}, edges)
    actual = social_components(shuffling_spark, data_dir).collect()
    assert sorted(actual) == sorted(
        (user, min(component), len(component)) for user, component in components.items()
    )


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_identity_resolution_matches_brute_force(
    shuffling_spark, samples, messy_dir, tables
):
    data_dir = messy_dir if tables == "messy" else str(samples / "sf0.01")
    rows = query_marts(
        data_dir, "SELECT DISTINCT user_id, global_user_id FROM play_rows"
    )
    pairs = [
        (("user", row["user_id"]), ("installation", row["global_user_id"]))
        for row in rows
    ]
    nodes = {node for pair in pairs for node in pair if node[1]}
    expected = []
    for node, component in components_of(
        nodes, filter(nodes.issuperset, pairs)
    ).items():
        users = [node_id for node_type, node_id in component if node_type == "user"]
        expected.append(
            (*node, min(users, default=None), len(users), len(component) - len(users))
        )
    assert sorted(identity_resolution(shuffling_spark, data_dir).collect()) == sorted(
        expected
    )


def test_creator_influence_matches_exact_pagerank(shuffling_spark, messy_dir):
    rows = run_sql(messy_dir, render_plain_sql("creator_visitor_edges")).to_pylist()
    edges = [
        (row["user_id"], row["session_creator"], row["social_sessions"]) for row in rows
    ]
    visitor_counts = Counter(creator for _, creator in {edge[:2] for edge in edges})
    actual = creator_influence(shuffling_spark, messy_dir).collect()
    assert {row.user_id: row.influence for row in actual} == pytest.approx(
        exact_ranks(edges), rel=1e-7
    )
    assert all(row.visitors == visitor_counts[row.user_id] for row in actual)


def test_social_communities_cover_all_users_with_high_modularity(spark, samples):
    data_dir = str(samples / "sf0.01")
    members = social_communities(spark, data_dir).collect()
    membership = {row.user_id: row.community_id for row in members}
    rows = run_sql(data_dir, render_plain_sql("creator_visitor_edges")).to_pylist()
    edges = [
        (
            membership[row["user_id"]],
            membership[row["session_creator"]],
            row["social_sessions"],
        )
        for row in rows
    ]
    volumes = Counter()
    for a, b, weight in edges:
        volumes[a] += weight
        volumes[b] += weight

    internal_fraction = (
        sum(2 * weight for a, b, weight in edges if a == b) / volumes.total()
    )
    expected_fraction = sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )
    assert len(membership) == len(members)
    assert {row.community_id: row.community_size for row in members} == Counter(
        membership.values()
    )
    assert internal_fraction - expected_fraction > 0.5
