"""Streaming jobs produce the same result despite out-of-order micro-batches and mid-batch failures."""

import os
import random
from datetime import datetime, timedelta

import pytest

from cordon import schemas
from cordon.operators.fraud import flagged_trips
from cordon.operators.rows import ROWS_PER_CHUNK
from cordon.queries import live, sql
from cordon.sources.filesystem import Folder
from cordon.sources.landing import LandingFolder
from cordon.sources.versioned import VersionedTable
from cordon.streaming.trips import ingest_job, ingested_table
from tests.building import (
    NOON,
    append_to_table,
    append_trips,
    make_classified_trips,
    write_landing_files,
    make_edge_case_trips,
    make_page,
    payload,
    trip,
)
from tests.comparing import collect_sorted_rows
from tests.stopping import stop_at_update


def test_deduplicates_trips_with_extreme_or_null_timestamps(spark, tmp_path):
    rows = [
        trip(datetime(1, 1, 1)),
        trip(datetime(1582, 10, 10)),
        trip(datetime(9999, 12, 31)),
        trip(None),
    ]
    for _ in range(2):
        append_trips(tmp_path, rows)
        assert live.stream_dedup_trips(
            spark, str(tmp_path), str(tmp_path / "out")
        ).count() == len(rows)


def test_refunds_match_every_duplicate_charge_beyond_chunk_size(spark, tmp_path):
    append_trips(
        tmp_path, [trip()] * (ROWS_PER_CHUNK + 1) + [trip(total_amount=-25.5)] * 2
    )
    assert live.stream_refund_match(spark, str(tmp_path)).count() == 2 * (
        ROWS_PER_CHUNK + 1
    )


def test_late_arriving_trip_merges_two_bursts(spark, tmp_path):
    def append_and_get_bursts(*minute_offsets: float) -> list[tuple]:
        append_trips(
            tmp_path,
            [
                trip(NOON + timedelta(minutes=offset), seconds=0)
                for offset in minute_offsets
            ],
        )
        alerts = collect_sorted_rows(
            live.stream_fraud_bursts(spark, str(tmp_path), str(tmp_path / "out"))
        )
        return [
            ((start - NOON).seconds // 60, (end - NOON).seconds // 60, count)
            for *_, start, end, count in alerts
        ]

    assert append_and_get_bursts(0, 0, 30, 90, 100, 110, 140.001) == [
        (0, 30, 3),
        (90, 110, 3),
    ]
    assert append_and_get_bursts(60) == [(0, 110, 7)]


def test_late_arriving_page_updates_file_catalog(spark, tmp_path):
    def run_file_discovery() -> list[tuple]:
        return collect_sorted_rows(
            live.stream_file_discovery(spark, str(tmp_path), str(tmp_path / "out"))
        )

    older_page = make_page(1, "<a href=/a/green.parquet><a href=green.parquet>")
    newer_page = make_page(2, "<a href=green.parquet>")
    append_to_table(
        tmp_path, "listing_pages", [newer_page], schemas.LISTING_PAGE_SCHEMA
    )
    assert run_file_discovery() == [
        ("green.parquet", newer_page["fetched_at"], newer_page["fetched_at"], 1)
    ]
    append_to_table(
        tmp_path, "listing_pages", [older_page], schemas.LISTING_PAGE_SCHEMA
    )
    with stop_at_update(1):
        run_file_discovery()
    assert (
        run_file_discovery()
        == run_file_discovery()
        == [("green.parquet", older_page["fetched_at"], newer_page["fetched_at"], 2)]
    )


def test_ingest_appends_rows_exactly_once_to_table_and_fraud_log(spark, tmp_path):
    rows = make_edge_case_trips(300)
    raw_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    landing = LandingFolder(
        spark,
        write_landing_files(
            raw_dir, [row for row in rows if row["taxi_type"] == "yellow"]
        ),
    )
    with stop_at_update(2):
        ingest_job(landing, output_dir).catch_up()

    query = ingest_job(landing, output_dir).start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    write_landing_files(raw_dir, [row for row in rows if row["taxi_type"] == "green"])
    for restored_file in raw_dir.glob("green*"):
        os.utime(restored_file, (0, 0))
    processed_df = ingest_job(landing, output_dir).catch_up()
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(
        make_classified_trips(spark, rows).select(processed_df.columns)
    )
    assert collect_sorted_rows(
        ingested_table(spark, output_dir, "fraud_log").read().drop("batch")
    ) == collect_sorted_rows(flagged_trips(processed_df))


def test_filesystem_calls_per_batch_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    def open_table() -> VersionedTable:
        return ingested_table(spark, str(tmp_path), "processed_trips")

    def record_calls(method):
        return lambda *args: calls.append(args) or method(*args)

    table = open_table()
    calls = []
    calls_per_batch = []
    for method_name in ("exists", "names", "read_text"):
        monkeypatch.setattr(
            Folder, method_name, record_calls(getattr(Folder, method_name))
        )
    monkeypatch.setattr(
        table,
        "_write",
        lambda batch_id, target_dir: os.makedirs(
            table.folder.path(f"{target_dir}/batch={batch_id}")
        ),
    )
    monkeypatch.setattr(table, "_read", calls.extend)
    for batch_id in range(50):
        calls.clear()
        table.append(batch_id, batch_id)
        table.partitions([str(batch_id)])
        calls_per_batch.append(len(calls))
        assert not any(call[-1] == "manifests" for call in calls)
    assert calls_per_batch[49] == calls_per_batch[2]
    assert open_table().version == 50
