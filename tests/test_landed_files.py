"""Tests for corrupt landing files and schema drift. All corruption here is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from cordon import schemas
from cordon.cli import main
from cordon.plans import stages
from cordon.plans.quarantine import quarantine_files
from cordon.sources.landing import QUARANTINE, LandingFolder
from cordon.sources.outputs import OutputFolder
from tests.building import write_landing_files, trip
from tests.comparing import sort_rows, collect_sorted_rows


def test_invalid_files_are_quarantined_unchanged_and_excluded_from_landing(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    outputs = OutputFolder(spark)
    landing = LandingFolder(
        spark,
        write_landing_files(
            raw_dir, [trip(datetime(2025, month, 1)) for month in range(1, 10)] * 2
        ),
    )
    files = [
        raw_dir / schemas.monthly_file_name("yellow", 2025, month)
        for month in range(1, 10)
    ]
    valid = files[0].read_bytes()
    table = pq.read_table(files[0])
    footer_pos = len(valid) - 8 - int.from_bytes(valid[-8:-4], "little")
    corrupt = [
        b"",
        b"<html>Not found</html>",
        valid[: len(valid) // 2],
        valid[:4] + bytes(footer_pos - 4) + valid[footer_pos:],
    ]
    for file, content in zip(files[:4], corrupt, strict=True):
        file.write_bytes(content)
    pq.write_table(table.drop_columns("fare_amount"), files[4])
    pq.write_table(table.drop_columns("fare_amount").slice(0, 0), files[5])
    pq.write_table(table.slice(0, 0), files[6])
    pq.write_table(
        table.rename_columns(
            [name.upper() for name in table.column_names]
        ).drop_columns("EXTRA"),
        files[7],
    )
    contents_before = {file.name: file.read_bytes() for file in files}

    failures = [("unreadable", None)] * 4 + [
        ("missing_column", 2),
        ("missing_column", 0),
        ("no_rows", 0),
    ]
    expected = [
        (file.name, *outcome)
        for file, outcome in zip(files, failures + [("usable", 2)] * 2, strict=True)
    ]
    assert collect_sorted_rows(quarantine_files(landing, outputs)) == expected
    assert {
        file.name: file.read_bytes() for file in raw_dir.rglob("*.parquet")
    } == contents_before
    quarantined = {
        (file.name, file.parents[1].name)
        for file in (raw_dir / QUARANTINE).rglob("*.parquet")
    }
    assert quarantined == {row[:2] for row in expected[:7]}
    assert collect_sorted_rows(landing.file_names()) == [
        (file.name,) for file in files[7:]
    ]
    assert stages.load_trips(landing, outputs).count() == 4

    files[0].write_bytes(b"")
    main(["validate", str(raw_dir), outputs.folder.root])
    assert collect_sorted_rows(outputs.table("validated_files")) == [
        expected[0],
        *expected[7:],
    ]
    assert len(list((raw_dir / QUARANTINE).rglob(files[0].name))) == 2


@pytest.mark.parametrize("content", [b"", b"PAR1 cut off"])
def test_one_corrupt_part_file_marks_whole_month_unreadable(spark, tmp_path, content):
    file_name = trip()["source_file"]
    month_dir = Path(write_landing_files(tmp_path / file_name, [trip()]))
    (month_dir / "z.parquet").write_bytes(content)
    validation_df = quarantine_files(
        LandingFolder(spark, str(tmp_path)), OutputFolder(spark)
    )
    assert collect_sorted_rows(validation_df) == [(file_name, "unreadable", None)]


def test_cluster_failure_does_not_quarantine_files(spark, tmp_path, monkeypatch):
    def raise_job_aborted(_):
        raise PySparkException("The job was aborted after its executors were lost.")

    landing = LandingFolder(spark, write_landing_files(tmp_path, [trip()]))
    monkeypatch.setattr(DataFrameWriter, "save", raise_job_aborted)
    with pytest.raises(PySparkException, match="aborted"):
        quarantine_files(landing, OutputFolder(spark))
    assert landing.has_month("yellow", 2025, 1)


def test_consolidate_handles_schema_drift_without_data_loss(spark, tmp_path):
    rows = [
        trip(
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            store_and_fwd_flag="n ",
            vendor_id=None,
        )
    ] * 2
    rows += [
        trip(vendor_id=2**62 + 1, cbd_congestion_fee=0.75),
        trip(taxi_type="green", trip_type=2),
    ]
    raw_dir = Path(write_landing_files(tmp_path, rows))
    outputs = OutputFolder(spark)
    for row, dtype in [(rows[0], pa.float64()), (rows[3], pa.int32())]:
        table = pq.read_table(raw_dir / row["source_file"]).drop_columns(
            "cbd_congestion_fee"
        )
        table = table.cast(
            pa.schema(
                [
                    f.with_type(dtype) if f.type == pa.int64() else f
                    for f in table.schema
                ]
            )
        )
        drifted_columns = {
            name.upper(): table[name] for name in reversed(table.column_names)
        }
        pq.write_table(
            pa.table(drifted_columns | {"REMARK": ["new"] * len(table)}),
            raw_dir / row["source_file"],
        )
    expected = sort_rows(tuple(map(row.get, schemas.FULL_TRIP_COLUMNS)) for row in rows)
    for _ in range(2):
        main(["consolidate", str(raw_dir), outputs.folder.root])
        assert collect_sorted_rows(outputs.table("all_trips")) == expected
