"""Physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest

from cordon.operators import compliance, reports, weather
from cordon.operators.zones import zone_trips
from cordon.queries import sql
from cordon.queries.catalog import QUERIES
from cordon.sources.archive import Archive
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan(capsys):
    def get_plan_text(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


def count_plan_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_report_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, odd_dir, plan
):
    plan_text = plan(reports.border_stats(Archive(spark, odd_dir).clean_trips()))
    assert "In(dolocationid, [142,143,238,239])" in plan_text
    assert not re.search(
        "ReadSchema:.*(tip_amount|source_file|pulocationid)", plan_text
    )
    assert count_plan_nodes(plan_text, "Exchange") == 1
    assert "partial_count" in plan_text


def test_duration_is_computed_once_per_trip(spark, odd_dir, plan):
    assert (
        plan(reports.velocity_heatmap(Archive(spark, odd_dir).clean_trips())).count(
            "decimal(20,6)"
        )
        == 1
    )


def test_top_locations_avoid_global_sort(spark, odd_dir, plan):
    plan_text = plan(
        reports.top_missing_surcharge_locs(
            zone_trips(Archive(spark, odd_dir).clean_trips())
        )
    )
    assert (
        count_plan_nodes(plan_text, "TakeOrderedAndProject"),
        count_plan_nodes(plan_text, "Sort"),
    ) == (1, 0)


def test_zone_lookup_uses_broadcast_joins(spark, odd_dir, plan):
    plan_text = plan(
        compliance.daily_compliance(
            Archive(spark, odd_dir).clean_zone_trips(), "vendor_id"
        )
    )
    assert (
        count_plan_nodes(plan_text, "BroadcastHashJoin"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (2, 1)


def test_only_latest_response_per_task_is_shuffled(spark, odd_dir, plan):
    plan_text = plan(
        weather.get_latest_site_response(Archive(spark, odd_dir).weather_responses())
    )
    assert "row_number(), 1, Partial" in plan_text
    assert "EqualTo(site,central)" in plan_text
    assert plan_text.count("from_json") == 1


def test_duplicate_detection_avoids_sort(spark, odd_dir, plan):
    plan_text = plan(QUERIES["duplicate_trips"](spark, odd_dir))
    assert count_plan_nodes(plan_text, "Exchange") == 1 and not re.search(
        "ObjectHashAggregate|Sort", plan_text
    )


def test_stratified_sample_limits_rows_before_shuffle(spark, odd_dir, plan):
    assert "row_number(), 20, Partial" in plan(
        QUERIES["fraud_review_sample"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_demand_trend",
        "flatten_daily_weather",
        "fraud_threshold_sweep",
        "monthly_fare_drift",
        "resolve_source_files",
        "route_flow_matrix",
        "sample_fraction",
        "vendor_feed_gaps",
        "zone_occupancy",
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(
    spark, odd_dir, plan, name
):
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition",
        plan(QUERIES[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "name", ["border_ring_effect", "leakage_cube", "route_fare_outliers"]
)
def test_joins_fall_back_to_shuffle_when_auto_broadcast_is_disabled(
    spark, odd_dir, plan, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = QUERIES[name](session, odd_dir)
    assert "Broadcast" not in plan(result)
    assert_matches_sql(result, odd_dir, sql.load_query_sql(name))
