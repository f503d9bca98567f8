"""Tests for reading landing files and for writing and loading results."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cordon import schemas
from cordon.queries import trips as trip_queries
from cordon.queries import quality
from cordon.session import materialize, get_checkpoint_dir
from cordon.sources.archive import Archive
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder
from tests.building import (
    append_to_table,
    make_arrow_table,
    as_published,
    write_landing_files,
    trip,
)
from tests.comparing import collect_sorted_rows


def test_scan_selects_files_by_name_only(spark, tmp_path):
    out_of_period_trip = trip(
        datetime(2009, 1, 1), source_file="yellow_tripdata_2025-02.parquet"
    )
    renamed_file_trip = trip(source_file="late_yellow_2025.parquet")
    rows = [
        trip(),
        out_of_period_trip,
        renamed_file_trip,
        trip(datetime(2024, 1, 1)),
        trip(taxi_type="green"),
    ]
    landing = LandingFolder(spark, write_landing_files(tmp_path / "raw 2024", rows))

    def get_source_files(*scan_args):
        return sorted(row.source_file for row in landing.scan(*scan_args).collect())

    assert get_source_files("yellow", 2025) == sorted(
        row["source_file"] for row in rows[:3]
    )
    assert get_source_files("yellow", 2025, 2) == [out_of_period_trip["source_file"]]
    assert get_source_files("green", 2025) == ["green_tripdata_2025-01.parquet"]
    assert get_source_files("green", 2024) == get_source_files("yellow", 2025, 3) == []
    with pytest.raises(FileNotFoundError, match="mistyped"):
        LandingFolder(spark, str(tmp_path / "mistyped")).scan("yellow", 2025)


def test_scan_handles_schema_drift_in_id_type_column_case_and_extra_columns(
    spark, tmp_path
):
    write_landing_files(tmp_path, [trip()])
    drifted_table = make_arrow_table(
        [as_published(trip(pickup_loc=4))],
        {"pulocationid": "int", "vendorid": "int", "fare": "double"},
    )
    drifted_table = drifted_table.rename_columns(
        ["PULocationID", "VendorID", "airport_fee"]
    )
    pq.write_table(drifted_table, tmp_path / "yellow_tripdata_2025-02.parquet")
    scanned_df = LandingFolder(spark, str(tmp_path)).scan("yellow", 2025)
    assert collect_sorted_rows(
        scanned_df.select("pulocationid", "vendorid", "fare_amount")
    ) == [(4, 2, None), (161, 2, 20.0)]
    extended_df = LandingFolder(
        spark, str(tmp_path), further_columns={"airport_fee": "double"}
    ).scan("yellow", 2025)
    assert collect_sorted_rows(extended_df.select("airport_fee")) == [(None,), (20.0,)]


def test_unpack_restores_all_rows_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    archive = Archive(spark, odd_dir)
    landing = archive.unpack(str(tmp_path))
    with pytest.raises(FileExistsError):
        archive.unpack(str(tmp_path))
    assert collect_sorted_rows(landing.scan("green", 2025)) == collect_sorted_rows(
        archive.scan("green", 2025)
    )


def test_read_result_infers_format_from_extension(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path))
    numbers = spark.range(3)
    outputs.write_parquet("numbers", numbers)
    outputs.write_csv("numbers", numbers)
    outputs.write_text("numbers", numbers.selectExpr("string(id)"))
    (tmp_path / "single.csv").write_text("id\n7\n")
    (tmp_path / "numbers.xlsx").write_text("")
    (tmp_path / "unfinished.parquet").mkdir()
    assert collect_sorted_rows(
        outputs.read_result("numbers.parquet")
    ) == collect_sorted_rows(numbers)
    assert collect_sorted_rows(
        outputs.read_result("numbers.csv")
    ) == collect_sorted_rows(numbers)
    assert collect_sorted_rows(outputs.read_result("numbers.txt")) == [
        ("0",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(outputs.read_result("single.csv", "id double")) == [
        (7.0,)
    ]
    assert [
        outputs.read_result(name)
        for name in ("numbers.xlsx", "unfinished.parquet", "absent.csv")
    ] == [None] * 3


def test_catalog_table_write_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        trip_queries.normalize_trips(spark, odd_dir, str(tmp_path), table="all_trips")
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM all_trips")
    ) == collect_sorted_rows(Archive(spark, odd_dir).trips())


def test_invalid_rows_are_quarantined_with_their_verdict(spark, odd_dir, tmp_path):
    quality.validate_trips(spark, odd_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(
            str(tmp_path / "validated_trips.parquet" / f"outcome={outcome}")
        )
        for outcome in ("accepted", "quarantine")
    )
    assert accepted_df.filter("verdict <> 'accepted'").isEmpty()
    assert quarantined_df.filter("verdict = 'accepted'").isEmpty()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df).drop("verdict")
    ) == collect_sorted_rows(Archive(spark, odd_dir).trips("source_file"))

    quality.validate_weather_responses(spark, odd_dir, str(tmp_path))
    responses = Archive(spark, odd_dir).weather_responses()
    quarantined_responses = spark.read.parquet(
        str(tmp_path / "validated_responses.parquet" / "outcome=quarantine")
    )
    assert collect_sorted_rows(
        quarantined_responses.select(responses.columns)
    ) == collect_sorted_rows(responses.filter("response_id BETWEEN 3 AND 6"))


def test_validation_rejects_input_with_missing_column(spark, tmp_path):
    for service in ("yellow", "green"):
        schema = {"source_file": "string", **schemas.get_service_schema(service)}
        del schema["fare_amount"]
        append_to_table(tmp_path, f"{service}_trips", [], schema)
    with pytest.raises(ValueError, match="fare_amount"):
        quality.validate_trips(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "ids").inputFiles()
    assert {
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    } == {True}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
