"""Tests for the iterative graph algorithms against dense-matrix reference implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from cordon.operators import districts, graph, resends
from cordon.operators.balancing import balance_flows
from cordon.operators.impact import zone_rings
from cordon.operators.rows import ROWS_PER_CHUNK
from cordon.queries import traffic
from cordon.settings import Donor
from tests.building import NOON, make_df, trip, trips, zone, zones
from tests.comparing import assert_same_rows, collect_sorted_rows, select


def make_dense_matrix(entries, rows, columns, fill_value=0.0) -> np.ndarray:
    matrix = np.full((len(rows), len(columns)), fill_value)
    row_index, column_index = (
        {label: i for i, label in enumerate(labels)} for labels in (rows, columns)
    )
    for row, column, value in entries:
        if row in row_index and column in column_index:
            matrix[row_index[row], column_index[column]] = value
    return matrix


def route_counts(data_dir, table: str, condition: str) -> list[tuple]:
    routes = select(
        data_dir,
        f"SELECT pickup_loc, dropoff_loc, count(*) FROM {table} WHERE {condition} GROUP BY ALL",
    )
    return [route for route in routes if None not in route]


def ends(routes) -> list[int]:
    return sorted({endpoint for route in routes for endpoint in route[:2]})


def test_travel_times_match_floyd_warshall(spark, any_dir):
    in_zone = dict(select(any_dir, "SELECT locationid, in_toll_zone FROM taxi_zones"))
    edges = select(
        any_dir,
        "SELECT pickup_loc, dropoff_loc, avg(duration_minutes) FROM clean GROUP BY ALL HAVING count(seconds) >= 3",
    )

    def compute_shortest_times(nodes: list[int]) -> dict:
        cost = make_dense_matrix(edges, nodes, nodes, np.inf)
        for via in range(len(nodes)):
            cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
        return {
            (nodes[i], nodes[j]): float(cost[i, j])
            for i, j in np.argwhere(np.isfinite(cost))
            if i != j
        }

    toll_free_times = compute_shortest_times(
        [loc for loc, is_tolled in in_zone.items() if not is_tolled]
    )
    expected = [
        (*pair, minutes, toll_free_times.get(pair))
        for pair, minutes in compute_shortest_times(list(in_zone)).items()
        if not any(map(in_zone.get, pair))
    ]
    assert_same_rows(
        collect_sorted_rows(traffic.toll_free_travel_times(spark, any_dir)), expected
    )


def exact_page_rank(routes) -> list[tuple]:
    nodes = ends(routes)
    adjacency = make_dense_matrix(routes, nodes, nodes)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition, np.full(len(nodes), 0.15 / len(nodes))
    )
    return list(zip(nodes, ranks.tolist(), strict=True))


def test_flow_rank_matches_exact_page_rank(spark, any_dir):
    expected = [
        (year, *rank)
        for year in (2024, 2025)
        for rank in exact_page_rank(
            route_counts(any_dir, "clean", f"year(pickup_date) = {year}")
        )
    ]
    assert_same_rows(
        collect_sorted_rows(traffic.location_flow_rank(spark, any_dir)), expected
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_cycles(spark):
    graphs = {
        1: [(1, 2, 3), (1, 3, 1), (1, 4, 1), (3, 3, 9), (4, 5, 1), (5, 4, 1)],
        2: [(7, 7, 1)],
        3: [(0, dangling_node, dangling_node) for dangling_node in range(1, 300)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges_df = make_df(
        spark, rows, dict.fromkeys(["name", "src", "dst", "weight"], "bigint")
    )
    expected = [
        (name, *rank)
        for name, routes in graphs.items()
        for rank in exact_page_rank(routes)
    ]
    assert_same_rows(collect_sorted_rows(graph.page_rank(edges_df, ["name"])), expected)


def test_balanced_flows_match_dense_iterative_proportional_fitting(spark, any_dir):
    nov_2025, dec_2023, dec_2024 = (
        route_counts(
            any_dir, "trips", f"source_file = 'yellow_tripdata_{month}.parquet'"
        )
        for month in ("2025-11", "2023-12", "2024-12")
    )
    axes = [sorted({route[axis] for route in nov_2025}) for axis in (0, 1)]
    target = make_dense_matrix(nov_2025, *axes)
    prior = (
        0.3 * make_dense_matrix(dec_2023, *axes)
        + 0.7 * make_dense_matrix(dec_2024, *axes)
        + 0.01
    )
    fitted = prior.copy()
    for axis in [0, 1] * 500:
        fitted *= target.sum(axis, keepdims=True) / fitted.sum(axis, keepdims=True)
    expected = [
        (axes[0][i], axes[1][j], float(prior[i, j]), float(fitted[i, j]))
        for i, j in np.ndindex(prior.shape)
    ]
    assert_same_rows(
        collect_sorted_rows(traffic.balance_december_flows(spark, any_dir)), expected
    )


def test_balancing_matches_target_marginals_with_skewed_history(spark):
    recent = [
        trip(pickup_loc=src, dropoff_loc=dst) for src in (1, 2, 3) for dst in (1, 2, 3)
    ]
    history = [trip(pickup_loc=1, dropoff_loc=1)] * 5000 + recent
    result = balance_flows({Donor(1, 1.0): trips(spark, history)}, trips(spark, recent))
    prior, fitted = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T.reshape(2, 3, 3)
    assert [*fitted.sum(axis=0), *fitted.sum(axis=1)] == pytest.approx(
        [3] * 6, rel=1e-9
    )
    assert np.linalg.matrix_rank(fitted / prior, tol=1e-12) == 1


def test_no_node_move_or_merge_improves_district_modularity(spark, any_dir):
    route_filter = "pickup_loc <> dropoff_loc AND pickup_in_zone IS NOT NULL AND dropoff_in_zone IS NOT NULL"
    routes = route_counts(any_dir, "placed", route_filter)
    nodes, degrees, labels = map(
        list,
        zip(
            *collect_sorted_rows(traffic.travel_districts(spark, any_dir)), strict=True
        ),
    )
    weights = (
        make_dense_matrix(routes, nodes, nodes)
        + make_dense_matrix(routes, nodes, nodes).T
    )
    assert nodes == ends(routes)
    assert degrees == weights.sum(axis=1).tolist()
    assert all(label == nodes[labels.index(label)] for label in labels)

    normalized_weights = weights / weights.sum()
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )
    np.fill_diagonal(modularity_matrix, 0)

    def one_hot_encode(groups: list) -> np.ndarray:
        return np.array(
            [[group == name for name in set(groups)] for group in groups], dtype=float
        )

    boroughs = dict(select(any_dir, "SELECT locationid, borough FROM taxi_zones"))
    membership = one_hot_encode(labels)
    borough_membership = one_hot_encode([boroughs[node] for node in nodes])
    node_affinity = modularity_matrix @ membership
    district_affinity = membership.T @ modularity_matrix @ membership
    assert (
        np.trace(district_affinity)
        >= np.trace(borough_membership.T @ modularity_matrix @ borough_membership)
        - 1e-12
    )
    assert (
        2 * (node_affinity.max(axis=1) - (node_affinity * membership).sum(axis=1)).max()
        <= 0.001
    )
    assert 2 * (district_affinity - np.diag(np.diag(district_affinity))).max() <= 0.001


def test_districts_follow_trip_flows_rather_than_boroughs(spark):
    groups = [(1, 2, 3, 4), (5, 6, 7, 8)]
    rows = [
        trip(pickup_loc=src, dropoff_loc=dst)
        for group in groups
        for src in group
        for dst in group
    ]
    zones_df = zones(
        spark,
        [
            zone(loc, borough=borough)
            for loc, borough in enumerate("AABCCCCDD", start=1)
        ],
    )
    result = districts.detect_travel_districts(
        trips(spark, [*rows, trip(pickup_loc=4, dropoff_loc=5)]), zones_df
    )
    assert collect_sorted_rows(result.drop("trip_ends")) == [
        (loc, group[0]) for group in groups for loc in group
    ]


def test_zone_rings_treat_neighbor_lists_as_directed(spark):
    chain = [zone(1000 + hop, neighbors=[999 + hop, None, 5]) for hop in range(1, 11)]
    zone_rows = [
        zone(1000, in_toll_zone=True, neighbors=[1]),
        zone(1, neighbors=None),
        *chain,
    ]
    assert collect_sorted_rows(zone_rings(zones(spark, zone_rows))) == [
        (1, None),
        *((1000 + hop, hop) for hop in range(11)),
    ]


def test_long_shuffled_chain_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes, nodes[1:], strict=False), (500, 501), (501, 500), (600, 600)]
    result = graph.connected_components(
        make_df(spark, edges, {"src": "bigint", "dst": "bigint"})
    )
    assert collect_sorted_rows(result) == [
        *((node, 0) for node in range(200)),
        (500, 500),
        (501, 500),
    ]


@pytest.mark.parametrize(
    "start", [datetime(2025, 3, 9, 3, 50), datetime(1969, 12, 31, 23, 50)]
)
def test_resent_clusters_match_brute_force_single_linkage(spark, start):
    choice = random.Random(start.year).choice

    def random_offset() -> timedelta:
        return timedelta(
            seconds=choice(range(0, 1200, 10)), microseconds=choice([0, 0, 0, 1])
        )

    points = [(start + random_offset(), start + random_offset()) for _ in range(220)]
    clusters = []
    for point in points:
        linked_clusters = [
            cluster
            for cluster in clusters
            if any(
                max(abs(point[0] - other[0]), abs(point[1] - other[1]))
                <= timedelta(minutes=1)
                for other in cluster
            )
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in linked_clusters
        ] + [sum(linked_clusters, [point])]
    result = resends.cluster_resent_trips(
        trips(spark, [trip(pickup, dropoff_time=dropoff) for pickup, dropoff in points])
    )
    assert_same_rows(
        collect_sorted_rows(result.select("first_pickup", "last_pickup", "row_count")),
        [
            (min(cluster)[0], max(cluster)[0], len(cluster))
            for cluster in clusters
            if len(cluster) > 1
        ],
    )


def test_rows_link_only_if_same_pair_is_close_in_both_pickup_and_dropoff_time(spark):
    def make_vendor_trips(vendor_id: int, *points: tuple[float, float]) -> list[dict]:
        timestamps = [
            [NOON + timedelta(seconds=seconds) for seconds in point] for point in points
        ]
        return [
            trip(pickup, dropoff_time=dropoff, vendor_id=vendor_id)
            for pickup, dropoff in timestamps
        ]

    base_points = [(10, 50), (50, 10), (65, 115), (115, 65)]
    extra_points = {1: [], 2: [(70, 110)], 3: [(70.000001, 110)], 4: [(68, 108)]}
    rows = [
        row
        for vendor, points in extra_points.items()
        for row in make_vendor_trips(vendor, *base_points, *points)
    ]
    clusters_df = resends.cluster_resent_trips(trips(spark, rows)).select(
        "vendor_id", "row_count"
    )
    assert collect_sorted_rows(clusters_df) == [
        (1, 2),
        (1, 2),
        (2, 5),
        (3, 2),
        (3, 3),
        (4, 5),
    ]


def test_resends_exceeding_chunk_size_form_one_cluster(spark):
    delay = make_dt_interval(secs=col("id") / 100)
    key_cols = {
        name: lit(value) for name, value in trip().items() if name in resends.MATCH_KEYS
    }
    time_cols = {
        name: lit("2025-01-06").cast("timestamp_ntz") + delay
        for name in ("pickup_time", "dropoff_time")
    }
    result = resends.cluster_resent_trips(
        spark.range(ROWS_PER_CHUNK + 1).withColumns(key_cols | time_cols)
    )
    assert collect_sorted_rows(result.select("row_count")) == [(ROWS_PER_CHUNK + 1,)]


@pytest.mark.parametrize(
    "query",
    [
        traffic.toll_free_travel_times,
        traffic.location_flow_rank,
        traffic.balance_december_flows,
        traffic.travel_districts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
