"""Test the iterative graph and spatial operators against reference implementations on small inputs."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from brackish.operators import graphs
from brackish.operators.graphs import (
    connected_components,
    resolve_chains,
    weighted_pagerank,
)
from brackish.operators.spatial import EARTH_RADIUS_KM, cluster_by_proximity
from brackish.scratch import materialize_measured
from brackish.session import session_settings
from tests.support import LARGE_INPUT_CONF, assert_same_rows, make_df, collect_rows


def flood_fill_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(node_labels) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def compute_exact_ranks(edges) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] += weight
    weights += weights.T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores))


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    successors = {node: node + 1 for node in range(70)}
    successors |= {node: 33 for node in range(100, 150)}
    successors |= {200: 200, 210: 211, 211: 212, 212: 210, 220: 221, 221: 210}
    expected = []
    for node in successors:
        current, hops = node, 0
        while current in successors and hops <= len(successors):
            current, hops = successors[current], hops + 1
        expected.append(
            (node, None, None, True)
            if current in successors
            else (node, current, hops, False)
        )
    assert_same_rows(
        resolve_chains(make_df(spark, successors.items(), "a bigint, b bigint")),
        expected,
    )


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    edges += [
        (500, 500),
        (501, 502),
        (502, 501),
        *((700, leaf) for leaf in range(600, 700)),
    ]
    components = flood_fill_components(set(itertools.chain(*edges)), edges)
    result = connected_components(make_df(spark, edges, "a int, b int"))
    assert_same_rows(
        result,
        [(node, min(component)) for component in components for node in component],
    )


def test_pagerank_scores_are_within_tolerance(spark):
    rng = random.Random(6)
    edges = [(0, leaf, rng.randint(1, 50)) for leaf in range(1, 200)]
    edges += [(node, node + 1, 1) for node in range(199, 230)] + [
        (300, 301, 9000),
        (310, 311, 1),
    ]
    ranks = weighted_pagerank(
        make_df(spark, edges, "a int, b int, weight bigint"), tolerance=0.01
    )
    assert {node: score for node, _, score in collect_rows(ranks)} == pytest.approx(
        compute_exact_ranks(edges), rel=0.01
    )


def shuffled_columns(plan) -> set[str]:
    children = map(plan.children().apply, range(plan.children().size()))
    exchange_columns = (
        plan.schema().fieldNames() if plan.nodeName() == "Exchange" else []
    )
    return set(exchange_columns).union(*map(shuffled_columns, children))


def test_pagerank_splits_high_degree_node_and_avoids_reshuffling_edges(
    spark, monkeypatch
):
    shuffled = []

    def materialize_spy(df, label, **aggregates):
        if label == "scores":
            shuffled.append(
                shuffled_columns(df._jdf.queryExecution().executedPlan().executedPlan())
            )
        return materialize_measured(df, label, **aggregates)

    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    monkeypatch.setattr(graphs, "LINKS_PER_PART", 8)
    edges = [(0, leaf, leaf) for leaf in range(1, 40)] + [
        (node, node + 1, 3) for node in range(1, 39)
    ]
    with session_settings(spark, LARGE_INPUT_CONF):
        ranks = collect_rows(
            weighted_pagerank(make_df(spark, edges, "a int, b int, weight bigint"))
        )
    assert {node: score for node, _, score in ranks} == pytest.approx(
        compute_exact_ranks(edges), rel=0.01
    )
    assert shuffled[1:] and all(
        "share" in columns and "weight" not in columns for columns in shuffled[1:]
    )


def haversine_km(point_1, point_2) -> float:
    (lat_1, lon_1), (lat_2, lon_2) = (
        map(math.radians, point) for point in (point_1, point_2)
    )
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_1 - lon_2) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(min(1, math.sqrt(math.sin((lat_1 - lat_2) / 2) ** 2 + lon_term)))
    )


def test_proximity_clusters_match_brute_force(spark):
    rng = random.Random(7)
    points = {(44 + rng.uniform(0, 0.3), -63 + rng.uniform(0, 0.4)) for _ in range(250)}
    # Pairs of dense clusters separated by roughly the distance threshold force bounding boxes to be split.
    for lon, gap in enumerate([0.0174, 0.0177, 0.0179, 0.0181]):
        for lat in (0, 0.002 + gap):
            points |= {
                (lat + rng.uniform(0, 0.002), lon + rng.uniform(0, 0.002))
                for _ in range(60)
            }
    points |= {
        (10.0, 179.995),
        (10.0, -179.995),
        (90.0, 0.0),
        (90.0, 50.0),
        (89.99, -120.0),
        (-90.0, 0.0),
    }

    edges = [
        pair for pair in itertools.combinations(points, 2) if haversine_km(*pair) <= 2
    ]
    result = cluster_by_proximity(
        make_df(spark, points, "north double, east double"), "north", "east", 2.0
    )
    clusters = group_by_label(
        ((lat, lon), cluster_id) for lat, lon, cluster_id in collect_rows(result)
    )
    assert clusters == flood_fill_components(points, edges)
