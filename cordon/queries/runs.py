"""Entry points for running the full audit or individual stages against the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cordon import schemas
from cordon.arguments import audit_command, build_audit_parser
from cordon.operators import control_totals, zones
from cordon.operators.rows import create_literal_df, union_all
from cordon.operators.trips import union_services
from cordon.plans import stages
from cordon.plans.audit import describe_results, run_audit
from cordon.plans.views import (
    AUDIT_DATABASE,
    ROW_PRESERVING_TABLES,
    get_registered_tables,
)
from cordon.session import new_work_dir, run_concurrently
from cordon.settings import AUDIT_YEAR, BORDER_IDS, SERVICES, AuditSettings
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder

# The last two are never written. A dashboard page that requests them sees them as unavailable instead of failing.
DASHBOARD_RESULTS = (
    "border_stats.parquet",
    "velocity_heatmap.parquet",
    "fraud_audit.csv",
    "rain_elasticity.txt",
    "absent.parquet",
    "border_stats.xlsx",
)


def _load_audit_year_trips(archive: Archive) -> DataFrame:
    return union_services(
        {service: archive.scan(service, AUDIT_YEAR) for service in SERVICES},
        keep=["source_file"],
    )


def full_audit_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the required monthly files, run the audit, and return the row count of each output."""
    archive = Archive(spark, data_dir)
    return run_audit(
        spark,
        archive.unpack(only=AuditSettings().expected_files).folder.root,
        out_dir or new_work_dir(spark, "audit"),
        AUDIT_YEAR,
        pages=archive.listing_pages(),
        responses=archive.weather_responses(),
    )


def audit_catalog_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = AUDIT_DATABASE,
) -> DataFrame:
    """Run the audit without imputation, register its tables, and compute column control totals via the catalog."""
    archive = Archive(spark, data_dir)
    settings = AuditSettings(donors=())
    raw_dir = archive.unpack(only=settings.expected_files).folder.root
    out_dir = out_dir or new_work_dir(spark, "audit")
    run_audit(
        spark,
        raw_dir,
        out_dir,
        settings=settings,
        responses=archive.weather_responses(),
        database=database,
    )
    return union_all(
        control_totals.column_totals(
            df.drop("source_file", "pickup_month"),
            name,
            share_scan=name in ROW_PRESERVING_TABLES,
        )
        for name, df in get_registered_tables(spark, database).items()
    )


def configured_audit_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exempt: Sequence[int] = BORDER_IDS,
    top: int = 10,
) -> DataFrame:
    """Run the audit CLI with the ``exempt`` locations removed from the toll zone, and return the unpivoted reports."""
    archive = Archive(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    adjusted_zones_df = zones.exempt_locations(archive.zones(), exempt)
    locations = {
        "zone": adjusted_zones_df.filter("in_toll_zone"),
        "border": zones.border_locations(adjusted_zones_df),
    }
    options = [
        f"--{kind}-ids={','.join(map(str, zones.collect_location_ids(df)))}"
        for kind, df in locations.items()
    ]
    dir_args = [
        archive.unpack(only=AuditSettings(donors=()).expected_files).folder.root,
        outputs.folder.root,
    ]
    audit_command(
        spark,
        build_audit_parser().parse_args(
            [*dir_args, *options, f"--top={top}", "--no-impute"]
        ),
    )
    return stages.unpivot_reports(
        {name: outputs.table(name) for name in stages.REPORTS}
    )


def source_ingestion_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each expected monthly file is present, needs downloading, needs imputing or is pending."""
    archive = Archive(spark, data_dir)
    return stages.check_sources(
        archive.listing_pages(), archive, OutputFolder(spark, out_dir)
    )


def impute_december(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute the missing December of yellow taxi trips from the previous two Decembers.

    Return an empty DataFrame if the month has already landed or the donor months are missing.
    """
    imputed_df = stages.impute_missing_month(
        Archive(spark, data_dir), OutputFolder(spark, out_dir)
    )
    if imputed_df is None:
        schema = schemas.get_service_schema(AuditSettings.imputed_service)
        return create_literal_df(spark, [], {"donor_file": "string", **schema})
    return imputed_df


def trip_processing_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the audit year's monthly files into one table, and count real and imputed trips per month."""
    landing = Archive(spark, data_dir).unpack(only=AuditSettings().expected_files)
    return control_totals.summarize_real_and_imputed(
        stages.load_trips(landing, OutputFolder(spark, out_dir))
    )


def fraud_check_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run fraud checks on the audit year's non-imputed trips, and return the flagged trips from the CSV log."""
    outputs = OutputFolder(spark, out_dir)
    outputs.write_parquet(
        stages.RAW_TRIPS, _load_audit_year_trips(Archive(spark, data_dir))
    )
    stages.check_fraud(outputs)
    return stages.load_result(outputs, stages.FRAUD_LOG)


def report_suite_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the six standard reports for the audit year's non-imputed trips, and return them unpivoted."""
    outputs = OutputFolder(spark, out_dir)
    stages.write_processed_trips(
        _load_audit_year_trips(Archive(spark, data_dir)), outputs
    )
    return stages.unpivot_reports(stages.build_reports(outputs))


def imputation_sensitivity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the effect of the imputed December on each metric in the standard reports."""
    outputs = OutputFolder(spark, out_dir)
    stages.load_trips(Archive(spark, data_dir), outputs)
    stages.check_fraud(outputs)
    return stages.imputation_sensitivity(outputs)


def rain_elasticity_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate the audit year's daily non-imputed trip counts with rainfall and write the score.

    Return an empty DataFrame if no weather data is available.
    """
    archive = Archive(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    run_concurrently(
        spark,
        lambda: stages.write_processed_trips(_load_audit_year_trips(archive), outputs),
        lambda: stages.refresh_weather(archive.weather_responses(), outputs),
    )
    score_df = stages.score_rain(outputs)
    return (
        create_literal_df(
            spark, [], {"pair_count": "bigint", "rain_elasticity": "double"}
        )
        if score_df is None
        else score_df
    )


def read_stored_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: tuple[str, ...] = DASHBOARD_RESULTS,
) -> DataFrame:
    """Write the audit year's outputs without imputation, load those in ``names``, and report which are unavailable."""
    archive = Archive(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    outputs.write_parquet(stages.RAW_TRIPS, _load_audit_year_trips(archive))
    stages.check_fraud(outputs)
    stages.build_reports(outputs)
    stages.refresh_weather(archive.weather_responses(), outputs)
    stages.score_rain(outputs)
    return describe_results(
        spark, {name: stages.load_result(outputs, name) for name in names}
    )
