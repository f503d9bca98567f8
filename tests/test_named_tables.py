"""Tests for audits that register catalog tables or use a custom toll zone."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cordon.arguments import settings_from_args, build_settings_parser
from cordon.cli import main
from cordon.operators.control_totals import column_totals
from cordon.operators.rows import union_all
from cordon.queries import runs, sql
from cordon.session import materialize
from cordon.settings import AuditSettings
from tests.building import write_landing_files, payload, trip, write_archive, zone
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.metering import metered

TRIPS = [
    *[trip(congestion_surcharge=0.0, dropoff_loc=142)] * 2,
    trip(congestion_surcharge=0.0, pickup_loc=142, dropoff_loc=10),
    trip(None, pickup_loc=None),
    trip(taxi_type="green", fare=2000.0, vendor_id=None),
    trip(datetime(2025, 2, 1), pickup_loc=7, dropoff_loc=8),
]
STATEMENTS = {
    "raw_trips": "normalize_trips",
    "trips_with_metrics": "trip_metrics",
    "processed_trips": "classify_fraud",
}


def test_control_totals_for_trips_with_metrics_need_no_extra_scan(spark, tmp_path):
    trips = [trip()] * 1000
    totals_df = runs.audit_catalog_run(
        spark, write_archive(tmp_path, trips), database="shared"
    )
    with metered(spark) as metrics:
        totals_df.collect()
    # One scan each for raw_trips, processed_trips and zone_trips.
    assert metrics["read"] == pytest.approx(3 * len(trips), abs=50)


def test_shared_scan_computes_per_view_totals_with_nulls_duplicates_and_empty_views(
    spark,
):
    rows = [(1, "a"), (1, "a"), (None, "b"), (5, None)]
    df = materialize(spark.createDataFrame(rows, "id long, label string"), "rows")
    views = {
        "all": df,
        "ids": df.select("id"),
        "some": df.filter("label = 'b'"),
        "none": df.filter("id < 0"),
    }
    assert_same_rows(
        collect_sorted_rows(
            union_all(
                column_totals(view, name, share_scan=True)
                for name, view in views.items()
            )
        ),
        [
            ("all", "id", 4, 1, 7.0),
            ("all", "label", 4, 1, None),
            ("ids", "id", 4, 1, 7.0),
            ("none", "id", 0, 0, None),
            ("none", "label", 0, 0, None),
            ("some", "id", 1, 1, None),
            ("some", "label", 1, 0, None),
        ],
    )


def test_register_fails_for_missing_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="no finished table"):
        main(["register", str(tmp_path / "absent")])


def test_border_locations_are_derived_from_custom_toll_zone(spark, tmp_path):
    zone_rows = [
        zone(161),
        zone(162),
        zone(142, neighbors=[161]),
        zone(10, neighbors=[142]),
        zone(8, neighbors=[162]),
    ]
    donor_trips = [
        trip(datetime(year, 12, day)) for year in (2023, 2024) for day in range(1, 20)
    ]
    data_dir = write_archive(tmp_path, TRIPS + donor_trips, places=zone_rows)
    report_values = {
        row[:3]: row[3] for row in runs.configured_audit_run(spark, data_dir).collect()
    }
    assert report_values["leakage_stats", "", "total_zone_trips"] == 3
    assert {
        key: value
        for (_, key, measure), value in report_values.items()
        if measure == "missing_count"
    } == {"161": 2}
    border_counts = {
        key: value
        for (report, key, _), value in report_values.items()
        if report == "border_stats"
    }
    assert border_counts == {"142|2025": 2, "8|2025": 1}


def test_zone_ids_are_sorted_and_deduplicated_and_omitted_settings_use_defaults():
    parse_args = build_settings_parser().parse_args
    assert settings_from_args(parse_args([])) == AuditSettings()
    assert settings_from_args(parse_args(["--zone-ids", "7, 4,7"])) == AuditSettings(
        toll_zone_ids=(4, 7)
    )


def test_empty_id_lists_match_no_trips(spark, tmp_path):
    paths = [write_landing_files(tmp_path / "raw", TRIPS), str(tmp_path / "out")]
    main(
        ["audit", *paths, "--zone-ids", "", "--border-ids", "", "--database", "nowhere"]
    )
    assert collect_sorted_rows(spark.table("nowhere.leakage_stats")) == [
        (0, None, None)
    ]
    assert (
        spark.table("nowhere.zone_trips").isEmpty()
        and spark.table("nowhere.border_stats").isEmpty()
    )
