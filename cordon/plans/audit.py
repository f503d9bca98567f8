"""End-to-end audit pipeline, from the landing folder to the fraud log, standard reports and rain score."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cordon.operators.rows import create_literal_df, union_all
from cordon.plans import stages
from cordon.plans.views import register_tables
from cordon.session import run_concurrently
from cordon.settings import AuditSettings
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def run_audit(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    year: int | None = None,
    *,
    settings: AuditSettings = AuditSettings(),
    pages: DataFrame | None = None,
    responses: DataFrame | None = None,
    resume: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Audit one year of the monthly files in ``raw_dir``, and return the ``row_count`` of each stored ``output``.

    Listing ``pages`` and weather ``responses`` default to ``listing_pages.parquet`` and ``weather_responses.parquet``
    in ``raw_dir``; dependent stages are skipped if they are missing. A rerun overwrites every output except the
    imputed month. With ``resume``, completed trip tables built from the same files and settings are also reused.
    If ``database`` is set, each output table is registered for SQL queries as ``<database>.<table>``.
    """
    settings = settings if year is None else replace(settings, year=year)
    landing = LandingFolder(spark, raw_dir)
    outputs = OutputFolder(spark, out_dir)
    pages = landing.listing_pages() if pages is None else pages
    responses = landing.weather_responses() if responses is None else responses

    prep_tasks = [lambda: prepare_trips(landing, outputs, settings, resume)]
    if pages is not None:
        prep_tasks.append(
            lambda: stages.check_sources(pages, landing, outputs, settings)
        )
    if responses is not None:
        prep_tasks.append(lambda: stages.refresh_weather(responses, outputs, settings))
    processed_trips, *_ = run_concurrently(spark, *prep_tasks)
    run_concurrently(
        spark,
        lambda: _run_reporting_stages(outputs, settings),
        lambda: stages.log_fraud(processed_trips, outputs, settings),
    )
    if database is not None:
        register_tables(spark, out_dir, database)

    results = describe_results(spark, load_results(outputs, settings))
    return results.filter("available").select(col("name").alias("output"), "row_count")


def _run_reporting_stages(outputs: OutputFolder, settings: AuditSettings) -> None:
    summaries = stages.build_summaries(stages.load_clean_trips(outputs))
    run_concurrently(
        outputs.spark,
        lambda: stages.score_rain(outputs, settings, summaries),
        lambda: stages.build_reports(outputs, settings, summaries),
    )


def prepare_trips(
    landing: LandingFolder,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
    resume: bool = False,
) -> DataFrame:
    """Impute, load and classify trips, returning ``processed_trips``. Resumable, as these stages write every trip."""
    input_versions = [landing.versions(service) for service in settings.services]
    fingerprint = hashlib.sha256(repr((input_versions, settings)).encode()).hexdigest()

    def run_stage_if_needed(table: str, stage: Callable[[], object]) -> None:
        if resume and outputs.stamp(table) == fingerprint:
            log.info("Keeping %s from an earlier run.", table)
            return
        stage()
        outputs.set_stamp(table, fingerprint)

    run_stage_if_needed(
        stages.RAW_TRIPS, lambda: stages.load_trips(landing, outputs, settings)
    )
    run_stage_if_needed(
        stages.PROCESSED_TRIPS,
        lambda: stages.write_processed_trips(
            outputs.table(stages.RAW_TRIPS), outputs, settings
        ),
    )
    return outputs.table(stages.PROCESSED_TRIPS)


def load_results(
    outputs: OutputFolder, settings: AuditSettings = AuditSettings()
) -> dict[str, DataFrame | None]:
    """Load the audit outputs, keyed by name. Outputs that haven't been written map to ``None``."""
    files = {
        table: f"{table}.parquet"
        for table in (stages.RAW_TRIPS, stages.PROCESSED_TRIPS, *stages.REPORTS)
    } | {
        stages.FRAUD_AUDIT: stages.FRAUD_LOG,
        "weather": f"{stages.weather_table_name(settings)}.parquet",
        stages.RAIN_SCORE: f"{stages.RAIN_SCORE}.txt",
    }
    return {name: stages.load_result(outputs, file) for name, file in files.items()}


def describe_results(
    spark: SparkSession, results: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return each result's ``name``, whether it is ``available``, and if so its ``row_count`` and ``column_count``."""
    missing_results = [
        (name, False, None, None) for name, df in results.items() if df is None
    ]
    result_stats = [
        df.agg(
            lit(name).alias("name"),
            lit(True).alias("available"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in results.items()
        if df is not None
    ]
    schema = {
        "name": "string",
        "available": "boolean",
        "row_count": "bigint",
        "column_count": "int",
    }
    return union_all([*result_stats, create_literal_df(spark, missing_results, schema)])
