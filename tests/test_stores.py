"""Stored tables reach the same final state despite out-of-order, replayed or interrupted updates."""

from datetime import date, datetime

import pytest

from cordon import schemas
from cordon.plans.stores import (
    DailyWeatherStore,
    MonthlyReport,
    MonthlyTripStore,
    write_by_pickup_month,
)
from cordon.sources.outputs import OutputFolder
from cordon.sources.versioned import VersionedTable
from tests.building import (
    as_published,
    make_classified_trips,
    make_df,
    payload,
    make_response,
    trip,
    trips,
    zone,
    zones,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.stopping import stop_at_update

TABLE_SCHEMA = {"part": "string", "key": "bigint", "value": "bigint"}
DELIVERY_SCHEMA = {
    "source_file": "string",
    "delivered_at": "timestamp_ntz",
    **schemas.get_service_schema("yellow"),
}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "my table"), TABLE_SCHEMA, "part")
    assert table.read().isEmpty()
    table.append(
        make_df(
            spark,
            [("a/b: *", 1, 1), ("a/b: *", None, 1), (None, 3, 1), ("c", 4, 1)],
            TABLE_SCHEMA,
        )
    )
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, [("a/b: *", None, 2), (None, 5, 2)], TABLE_SCHEMA),
        ["part", "key"],
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 3, 1),
        (None, 5, 2),
        ("a/b: *", None, 2),
        ("a/b: *", 1, 1),
        ("c", 4, 1),
    ]
    assert [
        "part=c" in path
        for path in set(snapshot_df.inputFiles()) & set(table.read().inputFiles())
    ] == [True]
    assert {row.value for row in snapshot_df.collect()} == {1}
    assert [
        "update=v1-" in path and "part=c" not in path for path in table.unused_folders()
    ] == [True, True]


def test_partitions_of_prunes_unrelated_partitions(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), {"month": "date", "value": "bigint"}, "month"
    )
    df = make_df(
        spark, [(date(2025, 1, 1), 1), (date(2025, 2, 1), 2), (None, 3)], table.layout
    )
    table.append(df)
    for file in tmp_path.glob("data/*/month=2025-02-01/*.parquet"):
        # Corrupt the file so that reading this partition would fail.
        file.write_bytes(b"not Parquet")
    assert collect_sorted_rows(
        table.partitions_of(df.filter("value <> 2")).select("value")
    ) == [(1,), (3,)]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), TABLE_SCHEMA, "part")
    df = make_df(spark, [("a", 1, 1)], TABLE_SCHEMA)
    with stop_at_update(1):
        table.append(df, batch=0)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 1):
        table.append(df, batch_id)
    assert table.read().count() == 2


def test_merge_keeps_latest_version_of_each_month(spark, tmp_path):
    def make_delivery(
        month: int, delivery_day: int | None, row_count: int
    ) -> list[dict]:
        return [
            as_published(trip(datetime(2025, month, 1)))
            | {"delivered_at": delivery_day and datetime(2026, 1, delivery_day)}
        ] * row_count

    def get_stored_versions() -> list[tuple]:
        versions = collect_sorted_rows(
            store.read().groupBy("source_file", "delivered_at").count()
        )
        return [
            (int(file_name[-10:-8]), delivered_at and delivered_at.day, row_count)
            for file_name, delivered_at, row_count in versions
        ]

    store = MonthlyTripStore(spark, str(tmp_path), "yellow")
    initial_df = make_df(
        spark, make_delivery(1, None, 2) + make_delivery(3, None, 2), DELIVERY_SCHEMA
    ).drop("delivered_at")
    store.initialize(initial_df)
    january_files = {path for path in store.read().inputFiles() if "2025-01" in path}
    redelivered_df = make_df(
        spark,
        make_delivery(3, 9, 3) + make_delivery(3, 2, 7) + make_delivery(12, 5, 1),
        DELIVERY_SCHEMA,
    )
    with stop_at_update(1):
        store.merge(redelivered_df)
    assert get_stored_versions() == [(1, None, 2), (3, None, 2)]

    store.merge(redelivered_df)
    files_after_merge = set(store.read().inputFiles())
    store.merge(make_df(spark, make_delivery(3, 4, 5), DELIVERY_SCHEMA))
    store.merge(redelivered_df)
    store.initialize(initial_df)
    assert get_stored_versions() == [(1, None, 2), (3, 9, 3), (12, 5, 1)]
    assert january_files < files_after_merge == set(store.read().inputFiles())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_weather_merge_never_overwrites_reading_with_null(spark, tmp_path, order):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
    batches = [
        [make_response(1, payload(days, [1, 1, None]))],
        [make_response(2, payload([*days, days[1]], [None, 3, None, 2]))],
        [make_response(3, payload(days, [9, 9, 9]), http_status=503)],
    ]
    store = DailyWeatherStore(spark, str(tmp_path))
    for index in order:
        store.merge(make_df(spark, batches[index], schemas.WEATHER_RESPONSE_SCHEMA))
    assert collect_sorted_rows(store.read().drop("site")) == [
        (days[0], 1.0, 1),
        (days[1], 2.0, 2),
        (days[2], None, None),
    ]


@pytest.mark.parametrize("stopped_update", [1, 2])
def test_late_arriving_rows_update_monthly_report_exactly_once(
    spark, tmp_path, stopped_update
):
    january_trips = [trip(), trip(pickup_loc=1, dropoff_loc=2, seconds=None)]
    late_trip = trip(
        seconds=900,
        congestion_surcharge=None,
        source_file="yellow_tripdata_2025-02.parquet",
    )
    fraud_trip = trip(datetime(2025, 3, 1), fare=2000.0)
    report = MonthlyReport(spark, str(tmp_path), zones(spark, [zone(161)]))
    report.update(trips(spark, january_trips))
    all_trips_df = trips(spark, [*january_trips, late_trip, fraud_trip])
    with stop_at_update(stopped_update):
        report.update(all_trips_df)
    report.update(all_trips_df)
    assert_same_rows(
        collect_sorted_rows(report.read()),
        [("yellow", date(2025, 1, 1), 3, 2, 1, 15.0)],
    )
    assert len(report.done_files()) == 3


def test_write_partitions_by_pickup_month_and_overwrites_all_partitions(
    spark, tmp_path
):
    outputs = OutputFolder(spark, str(tmp_path))
    write_by_pickup_month(
        make_classified_trips(spark, [trip(datetime(2009, 1, 1))]), outputs
    )
    rows = [trip(), trip(source_file="yellow_tripdata_2025-02.parquet"), trip(None)]
    stored_df = write_by_pickup_month(make_classified_trips(spark, rows), outputs)
    assert collect_sorted_rows(stored_df.select("year", "month")) == [
        (None, None),
        (2025, 1),
        (2025, 1),
    ]
    assert (
        spark.read.parquet(
            outputs.path("trips_by_month.parquet/taxi_type=yellow/year=2025/month=1")
        ).count()
        == 2
    )
