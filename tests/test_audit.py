"""Tests for the audit pipeline on a landing folder: stages, reruns, failure recovery and missing inputs."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from cordon import AuditSettings, FraudLimits, run_audit, schemas
from cordon.cli import main
from cordon.operators import fraud
from cordon.operators.zones import zone_trips
from cordon.plans import stages
from cordon.plans.audit import prepare_trips
from cordon.queries import runs, sql
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder
from tests.building import (
    make_arrow_table,
    make_df,
    write_landing_files,
    make_page,
    payload,
    make_response,
    trip,
)
from tests.comparing import (
    assert_same_rows,
    list_files,
    collect_sorted_rows,
    run_sql,
    select,
    to_tuples,
)
from tests.metering import metered

IMPUTATION_SOURCE_TRIPS = [
    trip(datetime(year, 12, 1 + i % 31, i % 24))
    for year in (2023, 2024)
    for i in range(100)
]
YEAR_TRIPS = [
    trip(datetime(2025, 1, 1)),
    *[trip(datetime(2025, 1, 2), congestion_surcharge=0.0, dropoff_loc=142)] * 2,
    trip(
        datetime(2025, 1, 2, 2, 30, 0, 123456),
        taxi_type="green",
        fare=2000.0,
        vendor_id=None,
    ),
]
RAIN_RESPONSE = make_response(1, payload([date(2025, 1, 1), date(2025, 1, 2)], [0, 4]))


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    raw_dir = tmp_path / "raw"
    write_landing_files(raw_dir, IMPUTATION_SOURCE_TRIPS + YEAR_TRIPS)
    pq.write_table(
        make_arrow_table([RAIN_RESPONSE], schemas.WEATHER_RESPONSE_SCHEMA),
        raw_dir / "weather_responses.parquet",
    )
    listing_page = make_page(
        1,
        "<a href=yellow_tripdata_2025-01.parquet><a href=yellow_tripdata_2025-02.parquet>",
    )
    pq.write_table(
        make_arrow_table([listing_page], schemas.LISTING_PAGE_SCHEMA),
        raw_dir / "listing_pages.parquet",
    )
    return LandingFolder(spark, str(raw_dir))


@pytest.fixture
def outputs(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


def test_rerun_is_idempotent_and_does_not_rewrite_imputed_month(
    spark, landing, outputs
):
    counts = dict(
        collect_sorted_rows(
            run_audit(spark, landing.folder.root, outputs.folder.root, 2025)
        )
    )
    imputed_count = outputs.table("imputed/yellow_tripdata_2025-12").count()
    assert 70 < imputed_count < 130
    assert counts.pop("velocity_heatmap") > 2
    assert counts == {
        "raw_trips": 4 + imputed_count,
        "processed_trips": 4 + imputed_count,
        "fraud_audit": 1,
        "leakage_stats": 1,
        "top_missing_surcharge_locs": 1,
        "yearly_comparison": 1,
        "border_stats": 1,
        "tip_stats": 2,
        "weather": 2,
        "rain_elasticity": 1,
    }
    assert collect_sorted_rows(outputs.read_result("rain_elasticity.txt")) == [
        ("Rain Elasticity Score: 1.0",)
    ]
    linked_sources_df = outputs.table("source_status").dropna(subset="link")
    assert collect_sorted_rows(linked_sources_df.select("month", "status")) == [
        (1, "present"),
        (2, "download"),
    ]

    imputed_files = list_files(outputs.path("imputed"))
    processed_rows = collect_sorted_rows(outputs.table("processed_trips"))
    rerun_counts = dict(
        collect_sorted_rows(
            run_audit(spark, landing.folder.root, outputs.folder.root, 2025)
        )
    )
    assert counts.items() <= rerun_counts.items()
    assert collect_sorted_rows(outputs.table("processed_trips")) == processed_rows
    assert list_files(outputs.path("imputed")) == imputed_files


def test_audits_another_year_without_green_trips_listing_pages_or_weather(
    spark, tmp_path, outputs
):
    raw_dir = write_landing_files(tmp_path / "raw", IMPUTATION_SOURCE_TRIPS)
    counts = dict(
        collect_sorted_rows(run_audit(spark, raw_dir, outputs.folder.root, 2024))
    )
    assert (counts["raw_trips"], counts["fraud_audit"], counts["border_stats"]) == (
        100,
        0,
        0,
    )
    assert not {"weather", "rain_elasticity"} & set(counts)


def test_real_data_replaces_imputed_month(landing, outputs):
    assert stages.load_trips(landing, outputs).filter("source_file IS NULL").count() > 0
    write_landing_files(Path(landing.folder.root), [trip(datetime(2025, 12, 24))])
    assert stages.load_trips(landing, outputs).count() == len(YEAR_TRIPS) + 1
    assert (
        stages.load_trips(landing, outputs, AuditSettings(extra_years=(2024,))).count()
        == len(YEAR_TRIPS) + 101
    )


def test_imputation_requires_both_source_months(spark, tmp_path, outputs):
    partial_landing = LandingFolder(
        spark, write_landing_files(tmp_path / "raw", IMPUTATION_SOURCE_TRIPS[:100])
    )
    assert stages.impute_missing_month(partial_landing, outputs) is None


def test_partially_written_imputed_month_is_rebuilt(landing, outputs):
    partial_dir = Path(outputs.path("imputed/yellow_tripdata_2025-12.parquet"))
    partial_dir.mkdir(parents=True)
    # Simulate a truncated part file.
    (partial_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert stages.impute_missing_month(landing, outputs).count() > 70


def test_resume_after_classification_failure_reuses_loaded_trips(
    spark, tmp_path, landing, outputs, monkeypatch
):
    original_classify = fraud.classify_trips
    with monkeypatch.context() as patch:
        failing_predicate = assert_true(
            col("taxi_type") == "yellow", "executor lost"
        ).isNull()
        patch.setattr(
            fraud,
            "classify_trips",
            lambda *args: original_classify(*args)
            .filter(failing_predicate)
            .repartition(1),
        )
        with pytest.raises(PySparkException, match="executor lost"):
            prepare_trips(landing, outputs)
    with pytest.raises(FileNotFoundError, match="processed_trips"):
        stages.build_reports(outputs)

    loaded_files = list_files(outputs.path("raw_trips.parquet"))
    expected_df = prepare_trips(
        landing, OutputFolder(spark, str(tmp_path / "unbroken"))
    )
    assert collect_sorted_rows(
        prepare_trips(landing, outputs, resume=True)
    ) == collect_sorted_rows(expected_df)
    assert list_files(outputs.path("raw_trips.parquet")) == loaded_files


def test_resume_recomputes_when_input_files_or_settings_change(landing, outputs):
    initial_count = prepare_trips(landing, outputs).count()
    write_landing_files(Path(landing.folder.root), [trip(datetime(2025, 2, 1))])
    assert prepare_trips(landing, outputs, resume=True).count() == initial_count + 1
    strict_settings = replace(AuditSettings(), limits=FraudLimits(max_fare=1))
    assert fraud.clean_trips(
        prepare_trips(landing, outputs, strict_settings, resume=True)
    ).isEmpty()


def test_fraud_log_has_header_and_preserves_microseconds_and_nulls(landing, outputs):
    stages.load_trips(landing, outputs)
    assert stages.check_fraud(outputs) == 1
    assert outputs.table("fraud_audit").columns == list(schemas.TRIP_METRICS_SCHEMA)
    part_files = Path(outputs.path("fraud_audit.csv")).glob("part-*")
    lines = {
        line for part_file in part_files for line in part_file.read_text().splitlines()
    }
    assert lines == {
        ",".join(schemas.CLASSIFIED_TRIP_SCHEMA),
        "2025-01-02 02:30:00.123456,2025-01-02 03:00:00.123456,"
        "161,162,5.0,2000.0,25.5,2.5,,green,30.0,10.0,1,High Fare",
    }


def test_failed_response_preserves_existing_weather(spark, landing, outputs):
    prepare_trips(landing, outputs)
    failed_response_df = make_df(
        spark, [RAIN_RESPONSE | {"http_status": 503}], schemas.WEATHER_RESPONSE_SCHEMA
    )
    stages.refresh_weather(failed_response_df, outputs)
    assert stages.score_rain(outputs) is None

    one_day_response_df = make_df(
        spark,
        [make_response(1, payload([date(2025, 1, 1)], [2]))],
        schemas.WEATHER_RESPONSE_SCHEMA,
    )
    stages.refresh_weather(one_day_response_df, outputs)
    stages.refresh_weather(failed_response_df, outputs)
    assert collect_sorted_rows(stages.score_rain(outputs)) == [(1, None)]
    assert collect_sorted_rows(outputs.read_result("rain_elasticity.txt")) == [
        ("Rain Elasticity Score: None",)
    ]


def test_load_keeps_real_trips_and_samples_source_months_by_weight(spark, any_dir):
    expected = select(
        any_dir,
        """SELECT taxi_type, month(pickup_date), count(*) FILTER (year(file_month) = 2025),
                  sum(fare) FILTER (year(file_month) = 2025),
                  count(*) FILTER (source_file = 'yellow_tripdata_2023-12.parquet'),
                  count(*) FILTER (source_file = 'yellow_tripdata_2024-12.parquet')
           FROM trips GROUP BY ALL""",
    )
    result = collect_sorted_rows(runs.trip_processing_run(spark, any_dir))
    assert_same_rows(
        [row[:4] for row in result if row[2]], [row[:4] for row in expected if row[2]]
    )
    imputed_counts = {row[:2]: row[4] for row in result}
    for *group_key, _, _, count_2023, count_2024 in expected:
        assert (
            abs(
                imputed_counts.pop(tuple(group_key), 0)
                - 0.3 * count_2023
                - 0.7 * count_2024
            )
            <= 5 * (0.21 * (count_2023 + count_2024)) ** 0.5
        )
    assert not imputed_counts


def test_full_run_includes_imputed_trips_in_every_stage(spark, data_dir, outputs):
    counts = dict(
        collect_sorted_rows(runs.full_audit_run(spark, data_dir, outputs.folder.root))
    )
    counts_sql = "SELECT count(*), count(fraud_reason) FROM classified WHERE year(file_month) = 2025"
    [(real_count, flagged_count)] = select(data_dir, counts_sql)
    imputed_df = outputs.table("processed_trips").filter("source_file IS NULL")
    assert imputed_df.count() == runs.impute_december(spark, data_dir).count()
    assert (
        counts["raw_trips"]
        == counts["processed_trips"]
        == real_count + imputed_df.count()
    )
    assert (
        counts["fraud_audit"] == flagged_count + fraud.flagged_trips(imputed_df).count()
    )
    assert counts["weather"] == len(select(data_dir, "SELECT * FROM rain"))
    daily_total = outputs.table("daily_trips").agg(F.sum("trip_count")).first()[0]
    assert daily_total == counts["raw_trips"] - counts["fraud_audit"]


def test_sensitivity_reports_imputation_effect_on_each_metric(spark, odd_dir, outputs):
    metric_rows = runs.imputation_sensitivity(
        spark, odd_dir, outputs.folder.root
    ).collect()
    reported_rows = collect_sorted_rows(
        stages.unpivot_reports(stages.build_reports(outputs))
    )
    real_only_rows = to_tuples(run_sql(odd_dir, sql.load_query_sql("report_suite_run")))
    for column, expected in [
        ("reported", reported_rows),
        ("real_only", real_only_rows),
    ]:
        actual = [
            (*row[:3], row[column]) for row in metric_rows if row[column] is not None
        ]
        assert_same_rows(actual, [row for row in expected if row[3] is not None])
    imputed_df = zone_trips(fraud.clean_trips(outputs.table("processed_trips"))).filter(
        "source_file IS NULL"
    )
    assert [row.shift for row in metric_rows if row.measure == "total_zone_trips"] == [
        imputed_df.count()
    ]


def test_cli_runs_each_stage_separately(landing, outputs, capsys):
    raw_dir = landing.folder.root
    out_dir = outputs.folder.root
    for argv, expected_output in [
        (["sources", raw_dir, out_dir], "download"),
        (["load", raw_dir, out_dir], "imputed_trips"),
        (["fraud", out_dir, "--max-fare", "5000"], "0 flagged trips"),
        (["reports", out_dir], "velocity_heatmap"),
        (["rain", raw_dir, out_dir], "pair_count"),
        (["show", out_dir, "rain_elasticity.txt"], "Rain Elasticity Score: 1.0"),
        (["audit", raw_dir, out_dir, "--resume"], "processed_trips"),
        (["ingest", raw_dir, f"{out_dir}/live"], "High Fare"),
    ]:
        main(argv)
        assert expected_output in capsys.readouterr().out
    with pytest.raises(SystemExit, match="not available"):
        main(["show", out_dir, "absent.parquet"])


def test_cli_runs_archive_jobs(spark, odd_dir, tmp_path, outputs, capsys):
    main(["list"])
    assert "leakage_stats: The share of" in capsys.readouterr().out
    for name in ("leakage_stats", "fraud_count"):
        main(["query", name, odd_dir, "--out-dir", outputs.folder.root])
        assert outputs.table(f"answers/{name}").count() == 1
    main(["monthly", odd_dir, str(tmp_path / "monthly")])
    assert "2025-03-01" in capsys.readouterr().out
    main(["unpack", odd_dir, str(tmp_path / "raw")])
    assert "green_tripdata_2025-03.parquet" in capsys.readouterr().out


def test_reports_use_two_scans_and_month_filter_prunes_partitions(
    spark, tmp_path, outputs
):
    rows = [trip(datetime(2025, month, 1)) for month in (1, 2, 3, 4)] * 500
    processed_df = prepare_trips(
        LandingFolder(spark, write_landing_files(tmp_path / "raw", rows)), outputs
    )
    for expected_scans, job in [
        (2, lambda: stages.build_reports(outputs)),
        (2, lambda: stages.imputation_sensitivity(outputs).collect()),
        (0.25, processed_df.filter("pickup_month = '2025-02-01'").collect),
    ]:
        with metered(spark) as metrics:
            job()
        assert metrics["read"] == pytest.approx(expected_scans * len(rows), abs=50)


def test_load_handles_double_typed_ids_in_imputation_source_and_monthly_files(
    landing, outputs
):
    expected = collect_sorted_rows(
        stages.load_trips(landing, OutputFolder(landing.spark))
    )
    for name in ("yellow_tripdata_2023-12.parquet", "yellow_tripdata_2025-01.parquet"):
        table = pq.read_table(landing.folder.path(name))
        drifted_fields = [
            field.with_type(pa.float64()) if field.name.endswith("id") else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(drifted_fields)), landing.folder.path(name))
    assert collect_sorted_rows(stages.load_trips(landing, outputs)) == expected
    write_landing_files(Path(landing.folder.root), [trip(datetime(2025, 2, 1))])
    assert (
        collect_sorted_rows(landing.scan("yellow", 2025).select("ratecodeid"))
        == [(1,)] * 4
    )


def test_cli_applies_location_options_and_registers_sql_tables(spark, landing, outputs):
    location_args = ["--zone-ids", "142,7", "--border-ids", "162", "--top", "0"]
    main(
        [
            "audit",
            landing.folder.root,
            outputs.folder.root,
            "--database",
            "toll",
            *location_args,
        ]
    )
    assert collect_sorted_rows(
        spark.sql("SELECT total_zone_trips FROM toll.leakage_stats")
    ) == [(2,)]
    assert collect_sorted_rows(
        spark.sql("SELECT DISTINCT dropoff_loc FROM toll.border_stats")
    ) == [(162,)]
    assert spark.table("toll.top_missing_surcharge_locs").isEmpty()
    flagged_count_sql = "SELECT sum(is_fraud) FROM toll.processed_trips WHERE pickup_month = '2025-01-01'"
    assert collect_sorted_rows(spark.sql(flagged_count_sql)) == [(1,)]
