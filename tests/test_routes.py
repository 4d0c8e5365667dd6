"""Tests that compare routing on unpartitioned and partitioned distance matrices with a brute-force search."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest

from tallyloom.plans.routes import mileage
from tallyloom.plans.routes.network import RoadNetwork
from tests.support import create_df, collect_sorted_rows

EDGE_SCHEMA = "file_name string, src string, dst string, km bigint, dst_order int"


def generate_random_edges(num_nodes, seed):
    """Generate a directed graph with many tied weights, zero weights and missing edges.

    The matrix column order (dst_order) is the reverse of the node numbering.
    """
    rng = random.Random(seed)
    pairs = [
        pair
        for pair in permutations(range(num_nodes), 2)
        if rng.random() < 0.7 and pair[0] != 1
    ]
    return {
        (f"t{src}", f"t{dst}"): (rng.randrange(6), num_nodes - dst)
        for src, dst in pairs
    }


MATRICES = {
    "small": generate_random_edges(4, 1),
    "medium": generate_random_edges(7, 2),
    "large": generate_random_edges(14, 3),
}


def make_edges_df(spark, names):
    return create_df(
        spark,
        EDGE_SCHEMA,
        [
            (name, *pair, *attrs)
            for name in names
            for pair, attrs in MATRICES[name].items()
        ],
    )


def get_nodes(edges):
    return {node for pair in edges for node in pair}


def compute_reference_route(edges, origin):
    route, cumulative_km = [origin], [0]
    while candidates := [
        (*attrs, dst)
        for (src, dst), attrs in edges.items()
        if src == route[-1] and dst not in route
    ]:
        km, _, node = min(candidates)
        route.append(node)
        cumulative_km.append(cumulative_km[-1] + km)
    return route, cumulative_km


def compute_reference_shortest_paths(edges):
    distances, nodes = {}, get_nodes(edges)
    for path in (
        path
        for length in range(2, len(nodes) + 1)
        for path in permutations(nodes, length)
    ):
        if all(edge in edges for edge in pairwise(path)):
            km = sum(edges[edge][0] for edge in pairwise(path))
            distances[path[0], path[-1]] = min(
                km, distances.get((path[0], path[-1]), km)
            )
    return distances


@pytest.mark.parametrize("cells_per_task", [1000, 60], ids=["whole", "in_pieces"])
def test_greedy_routes_match_reference(spark, cells_per_task):
    expected = [
        (name, node, *compute_reference_route(edges, node))
        for name, edges in MATRICES.items()
        for node in get_nodes(edges)
    ]
    assert max(len(route) for _, _, route, _ in expected) > 9
    assert collect_sorted_rows(
        RoadNetwork(make_edges_df(spark, MATRICES)).walks(cells_per_task=cells_per_task)
    ) == sorted(expected)


def test_routes_are_computed_only_for_requested_origins(spark):
    origins_df = create_df(
        spark,
        "file_name string, town string",
        [("large", "t3"), ("large", "t3"), ("small", "t9")],
    )
    routes_df = RoadNetwork(make_edges_df(spark, MATRICES)).walks(origins_df)
    assert collect_sorted_rows(routes_df) == [
        ("large", "t3", *compute_reference_route(MATRICES["large"], "t3"))
    ]


def test_dense_multi_tile_matrix_matches_reference(spark):
    size = 300
    src, dst = np.indices((size, size))
    km = (src * 7919 + dst * dst * 104729 + src * dst) % 997 + 1
    edges_df = (
        spark.range(size * size)
        .selectExpr(f"id div {size} as src", f"id % {size} as dst")
        .filter("src != dst")
    )
    edges_df = edges_df.selectExpr(
        "'m' as file_name",
        "string(src)",
        "string(dst)",
        "(src * 7919 + dst * dst * 104729 + src * dst) % 997 + 1 as km",
        "int(dst) as dst_order",
    )
    greedy_km, shortest_km = {5: 0}, km[5]
    for _ in range(size - 1):
        current_node, cumulative_km = next(reversed(greedy_km.items()))
        next_node = next(
            node
            for node in np.argsort(km[current_node], kind="stable")
            if node not in greedy_km
        )
        greedy_km[next_node] = cumulative_km + km[current_node, next_node]
        shortest_km = np.minimum(shortest_km, (shortest_km[:, None] + km).min(axis=0))
    detours_df = mileage.compute_detours(RoadNetwork(edges_df))
    assert detours_df.count() == size * (size - 1)
    single_origin_df = detours_df.filter("origin = '5'").selectExpr(
        "int(destination)", "shortest_km", "greedy_km"
    )
    assert collect_sorted_rows(single_origin_df) == [
        (node, shortest_km[node], greedy_km[node]) for node in range(size) if node != 5
    ]


def test_detours_do_not_broadcast_route_stops(spark, capsys):
    detours_df = mileage.compute_detours(RoadNetwork(make_edges_df(spark, ["medium"])))
    assert len(detours_df.collect()) == len(
        compute_reference_shortest_paths(MATRICES["medium"])
    )
    detours_df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("towns_per_band", [100, 3], ids=["whole", "in_pieces"])
def test_shortest_distances(spark, towns_per_band):
    names = ["small", "medium"]
    expected = [
        (name, *pair, km)
        for name in names
        for pair, km in compute_reference_shortest_paths(MATRICES[name]).items()
    ]
    assert collect_sorted_rows(
        RoadNetwork(make_edges_df(spark, names)).shortest_distances(towns_per_band)
    ) == sorted(expected)


def test_trip_uses_greedy_route_even_if_direct_edge_is_shorter(spark):
    distances = {"AB": 1, "AC": 4, "AD": 3, "BC": 2, "BD": 5, "CD": 6}
    edges = [
        ("m", src, dst, km, ord(dst))
        for pair, km in distances.items()
        for src, dst in permutations(pair)
    ]
    trips_df = create_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        [("trips", 1, "e;m;A;D")],
    )
    routes_df = mileage.resolve_trip_routes(
        trips_df, RoadNetwork(create_df(spark, EDGE_SCHEMA, edges))
    )
    assert collect_sorted_rows(routes_df.select("route", "km")) == [("A;B;C;D", 9)]
