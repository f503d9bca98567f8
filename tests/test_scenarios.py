"""Check confidence intervals, through traffic and rain pricing against hand-computed and brute-force results."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from cordon.operators import intervals, pricing, traffic
from cordon.queries import impact
from tests.building import make_classified_trips, make_df, trip, trips, zone, zones
from tests.comparing import assert_same_rows, collect_sorted_rows, select

DAILY_SUMS_SQL = """
SELECT year(pickup_date), coalesce(n, 0), 1, border, 1, coalesce(speeds, 0), coalesce(timed, 0),
       100 * coalesce(paid, 0), coalesce(n, 0), 100 * coalesce(tips, 0), tipped
FROM (
  SELECT pickup_date, count(*) FILTER (dropoff_loc IN (142, 143, 238, 239)) AS border, sum(tip) AS tips,
         count(tip) AS tipped
  FROM (
    SELECT *, if(total_amount > 0, (total_amount - fare - congestion_surcharge) / nullif(fare, 0), 0) AS tip FROM clean
  )
  WHERE first_quarter_of IN (2024, 2025) GROUP BY ALL
) LEFT JOIN (
  SELECT pickup_date, count(*) AS n, sum(speed_mph) AS speeds, count(speed_mph) AS timed,
         count(*) FILTER (congestion_surcharge > 0) AS paid
  FROM listed_zone GROUP BY ALL
) USING (pickup_date)
ORDER BY pickup_date
"""
MEASURES = ("zone_trips", "border_dropoffs", "zone_speed", "compliance_rate", "tip_pct")


def test_intervals_match_independent_bootstrap_and_are_deterministic(spark, data_dir):
    daily_sums = np.array(select(data_dir, DAILY_SUMS_SQL), float)
    rng = np.random.default_rng(0)
    estimates = []
    for year in (2024, 2025):
        year_rows = daily_sums[daily_sums[:, 0] == year, 1:]
        weights = np.vstack(
            [
                np.ones(len(year_rows)),
                rng.multinomial(
                    len(year_rows), [1 / len(year_rows)] * len(year_rows), 50_000
                ),
            ]
        )
        sums = weights @ year_rows
        estimates.append(sums[:, ::2] / sums[:, 1::2])
    result = collect_sorted_rows(impact.toll_effect_intervals(spark, data_dir))
    assert sorted(MEASURES) == [row[0] for row in result]
    for measure, *observed, low, high in result:
        before, after = (
            year_estimates[:, MEASURES.index(measure)] for year_estimates in estimates
        )
        assert observed == pytest.approx([before[0], after[0], after[0] - before[0]])
        bounds = np.quantile((after - before)[1:], [0.01, 0.04, 0.96, 0.99])
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert_same_rows(
        collect_sorted_rows(impact.toll_effect_intervals(spark, data_dir)), result
    )


def test_bootstrap_ignores_undefined_measures_and_resamples(spark):
    outside_zone = {"pickup_loc": 7, "dropoff_loc": 8}
    rows = [
        trip(datetime(2024, 1, 1), seconds=None),
        trip(datetime(2024, 1, 2), **outside_zone),
        trip(None),
    ]
    rows += [trip(congestion_surcharge=0.0), trip(datetime(2025, 4, 1))]
    result = {
        row[0]: row[1:]
        for row in intervals.bootstrap_toll_effects(
            make_classified_trips(spark, rows)
        ).collect()
    }
    assert result["zone_trips"] == (0.5, 1, 0.5, 0, 1)
    assert result["compliance_rate"] == (100, 0, -100, -100, -100)
    assert result["zone_speed"] == (None, 10, None, None, None)
    empty_input_result = intervals.bootstrap_toll_effects(
        make_classified_trips(spark, [])
    )
    assert collect_sorted_rows(empty_input_result) == [
        (measure, *[None] * 5) for measure in sorted(MEASURES)
    ]


def find_shortest_paths(neighbors: dict, start: int, end: int) -> list[list[int]]:
    paths, visited = [[start]], {start}
    while paths and end not in visited:
        frontier = [
            (path, set(neighbors.get(path[-1]) or ()) & neighbors.keys() - visited)
            for path in paths
        ]
        paths = [[*path, node] for path, next_nodes in frontier for node in next_nodes]
        visited |= {path[-1] for path in paths}
    return [path for path in paths if path[-1] == end]


def test_through_traffic_matches_brute_force_shortest_paths(spark):
    rng = random.Random(3)
    neighbors = {
        zone_id: [
            zone_id + 1,
            zone_id + 1,
            zone_id,
            None,
            *rng.sample(range(zone_id - 3, zone_id + 4), 2),
        ]
        for zone_id in range(40)
    }
    neighbors[50] = None
    toll_zone_ids = {4, 5, 20}
    endpoints = [*neighbors, 99, None]
    rows = [
        trip(
            datetime(rng.choice([2023, 2024, 2025]), 5, 1),
            pickup_loc=rng.choice(endpoints),
            dropoff_loc=rng.choice(endpoints),
            congestion_surcharge=rng.choice([2.5, 0.0, -2.5, None]),
        )
        for _ in range(600)
    ]
    loads = Counter()
    for row in rows:
        paths = find_shortest_paths(neighbors, row["pickup_loc"], row["dropoff_loc"])
        is_unaudited = not toll_zone_ids & {row["pickup_loc"], row["dropoff_loc"]}
        for metric_index, is_counted in enumerate(
            [
                True,
                is_unaudited,
                is_unaudited and row["congestion_surcharge"] in (0, -2.5),
            ]
        ):
            for zone_id in (zone_id for path in paths for zone_id in path[1:-1]):
                loads[
                    row["pickup_time"].year, zone_id, metric_index
                ] += is_counted / len(paths)
    zones_df = zones(
        spark,
        [
            zone(zone_id, neighbors=neighbor_ids, in_toll_zone=zone_id in toll_zone_ids)
            for zone_id, neighbor_ids in neighbors.items()
        ],
    )
    expected = [
        (
            year,
            zone_id,
            zone_id in toll_zone_ids,
            *(float(loads[year, zone_id, metric_index]) for metric_index in range(3)),
        )
        for year in (2024, 2025)
        for zone_id in neighbors
    ]
    assert any(row[3] % 1 for row in expected)
    assert_same_rows(
        collect_sorted_rows(traffic.through_traffic_load(trips(spark, rows), zones_df)),
        expected,
    )


def test_zones_without_neighbors_have_no_through_traffic(spark):
    result = traffic.through_traffic_load(
        trips(spark, [trip(), trip(dropoff_loc=161)]), zones(spark, [zone(161)])
    )
    assert collect_sorted_rows(result) == [
        (2024, 161, True, 0, 0, 0),
        (2025, 161, True, 0, 0, 0),
    ]
    assert [dtype for _, dtype in result.dtypes] == [
        "int",
        "bigint",
        "boolean",
        "double",
        "double",
        "double",
    ]


def test_surcharge_increase_affects_only_paying_trips_on_rainy_days(spark):
    weather_rows = [(date(2025, 1, 1), 5.0), (date(2025, 1, 2), None)]
    rows = [trip(datetime(2025, 1, day), total_amount=7.5) for day in (1, 1, 2, 3)]
    rows += [
        trip(datetime(2025, 1, 1), congestion_surcharge=0.0),
        trip(datetime(2025, 1, 1), total_amount=None),
    ]
    weather_df = make_df(
        spark, weather_rows, {"date": "date", "precipitation": "double"}
    )
    assert collect_sorted_rows(
        pricing.rain_pricing_scenarios(
            trips(spark, rows), weather_df, [5, 6], [100], [100]
        )
    ) == [
        (5, 100, 100, 4, 10.0, 2, 3.5, 12.5),
        (6, 100, 100, 4, 10.0, 0, 4.0, 10.0),
    ]
