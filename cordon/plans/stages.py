"""Audit pipeline stages. Stages exchange data through persisted tables, so each can also run independently."""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from cordon import schemas
from cordon.functions import terms
from cordon.operators import deliveries, demand, fraud, listings, reports, weather
from cordon.operators.imputation import impute_month
from cordon.operators.rows import union_all
from cordon.operators.trips import normalize_trips
from cordon.operators.zones import zone_trips
from cordon.plans.stores import repartition_by_month
from cordon.session import materialize, map_concurrently, run_concurrently
from cordon.settings import SERVICES, AuditSettings, Donor
from cordon.sources.landing import LandingFolder
from cordon.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

RAW_TRIPS = "raw_trips"
PROCESSED_TRIPS = "processed_trips"
FRAUD_AUDIT = "fraud_audit"
FRAUD_LOG = f"{FRAUD_AUDIT}.csv"
RAIN_SCORE = "rain_elasticity"
SCORE_LABEL = "Rain Elasticity Score: "
HOURLY_SUMMARY = "sums-by-hour"
ROUTE_SUMMARY = "sums-by-route"
# Differences below this threshold are floating-point noise caused by summation order.
_ROUNDING_TOLERANCE = 1e-9


class TripFileSource(Protocol):
    """A source of monthly trip files, backed by a landing folder or the archive."""

    def has_month(self, service: str, year: int, month: int) -> bool: ...

    def scan(self, service: str, year: int, month: int | None = None) -> DataFrame: ...

    def file_names(self) -> DataFrame: ...


class Report(NamedTuple):
    """A standard report definition: key columns, source summary and a builder that takes clean trips or that summary."""

    keys: tuple[str, ...]
    summary: str
    build: Callable[[DataFrame, AuditSettings], DataFrame]


SUMMARIES = {HOURLY_SUMMARY: reports.sums_by_hour, ROUTE_SUMMARY: reports.sums_by_route}
REPORTS = {
    "leakage_stats": Report(
        (),
        ROUTE_SUMMARY,
        lambda df, settings: reports.leakage_stats(
            zone_trips(df, settings.toll_zone_ids)
        ),
    ),
    "top_missing_surcharge_locs": Report(
        ("pickup_loc",),
        ROUTE_SUMMARY,
        lambda df, settings: reports.top_missing_surcharge_locs(
            zone_trips(df, settings.toll_zone_ids), settings.top_locations
        ),
    ),
    "yearly_comparison": Report(
        ("year", "month", "taxi_type"),
        HOURLY_SUMMARY,
        lambda df, settings: reports.yearly_comparison(df, settings.comparison),
    ),
    "border_stats": Report(
        ("dropoff_loc", "year"),
        ROUTE_SUMMARY,
        lambda df, settings: reports.border_stats(df, settings.border_ids),
    ),
    "velocity_heatmap": Report(
        ("dow", "hour"), HOURLY_SUMMARY, lambda df, _: reports.velocity_heatmap(df)
    ),
    "tip_stats": Report(
        ("month",), HOURLY_SUMMARY, lambda df, _: reports.tip_stats(df)
    ),
}


def weather_table_name(settings: AuditSettings) -> str:
    return f"weather_{settings.year}"


def imputed_table_name(settings: AuditSettings) -> str:
    """Return the imputed table's name. It is stored apart from landed files so the real file can supersede it later."""
    return f"imputed/{settings.imputed_file.removesuffix('.parquet')}"


def check_sources(
    pages: DataFrame,
    source: TripFileSource,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Write ``source_status``, listing the files to download, impute or wait for. Missing files only log a warning."""
    links = listings.extract_file_links(pages, keywords=settings.services)
    resolved = listings.resolve_source_files(
        listings.expected_files(outputs.spark, settings), links, settings.services
    )
    status = outputs.write_parquet(
        "source_status", listings.source_status(resolved, source.file_names(), settings)
    )
    for file in status.filter(col("status") != "present").collect():
        log.warning("%s: %s", file.filename, file.status)
    return status


def load_donor_months(
    source: TripFileSource, settings: AuditSettings = AuditSettings()
) -> dict[Donor, DataFrame]:
    """Load the donor files used to impute the missing month."""
    service = settings.imputed_service
    month = settings.imputed_month
    return {
        donor: source.scan(service, settings.donor_year(donor), month)
        for donor in settings.donors
    }


def impute_missing_month(
    source: TripFileSource,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame | None:
    """Return imputed trips for the unpublished month with their ``donor_file``, writing the table only once.

    Return ``None`` if the real file has landed, or if the table does not exist yet and a donor month is missing.
    """
    service = settings.imputed_service
    month = settings.imputed_month
    table = imputed_table_name(settings)
    if (
        service not in settings.services
        or not settings.donors
        or source.has_month(service, settings.year, month)
    ):
        return None
    if outputs.has_table(table):
        return outputs.table(table)
    if not all(
        source.has_month(service, settings.donor_year(donor), month)
        for donor in settings.donors
    ):
        log.warning(
            "Nothing is imputed for %s, because a donor month has not landed.", table
        )
        return None
    imputed = impute_month(load_donor_months(source, settings), settings)
    return outputs.write_parquet(
        table, imputed.withColumnRenamed("source_file", "donor_file")
    )


def load_trips(
    source: TripFileSource,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Overwrite ``raw_trips`` with the audit year's real and imputed trips in the common schema.

    An extra ``source_file`` column records the lineage of real rows and is null for imputed rows.
    """
    service_years = [
        (service, year)
        for service in settings.services
        for year in settings.loaded_years
    ]
    service_dfs, imputed = run_concurrently(
        outputs.spark,
        lambda: [
            (service, source.scan(service, year)) for service, year in service_years
        ],
        lambda: impute_missing_month(source, outputs, settings),
    )
    if imputed is not None:
        service_dfs.append(
            (
                settings.imputed_service,
                imputed.withColumn("source_file", lit(None).cast("string")),
            )
        )
    trips = union_all(
        normalize_trips(df, service, keep=["source_file"])
        for service, df in service_dfs
    )
    return outputs.write_parquet(RAW_TRIPS, trips)


def load_all_files(landing: LandingFolder, outputs: OutputFolder) -> DataFrame:
    """Overwrite ``all_trips`` with all rows and published columns of every landed file, without a shuffle.

    Column types, case and order may differ between files. Columns missing from a file or service are null.
    """

    def load_service_trips(service: str) -> DataFrame:
        df = landing.scan(service)
        mapped_columns = schemas.get_column_mapping(service).values()
        return normalize_trips(
            df,
            service,
            keep=[name for name in df.columns if name not in mapped_columns],
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    trips = reduce(
        union_by_name, map_concurrently(outputs.spark, load_service_trips, SERVICES)
    )
    return outputs.write_parquet(
        "all_trips", trips.select(*schemas.FULL_TRIP_COLUMNS, *landing.further_columns)
    )


def write_processed_trips(
    trips: DataFrame, outputs: OutputFolder, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Classify trips and write ``processed_trips``, partitioned by ``pickup_month``. Requires ``source_file``."""
    partitioned = repartition_by_month(
        trips.withColumn("pickup_month", terms.pickup_month()), ["pickup_month"]
    )
    return outputs.write_parquet(
        PROCESSED_TRIPS,
        fraud.classify_trips(partitioned, settings.limits),
        ["pickup_month"],
    )


def check_fraud(
    outputs: OutputFolder, settings: AuditSettings = AuditSettings()
) -> int:
    """Classify ``raw_trips`` into ``processed_trips``, write the flagged trips and return their count."""
    return log_fraud(
        write_processed_trips(outputs.table(RAW_TRIPS), outputs, settings),
        outputs,
        settings,
    )


def log_fraud(
    processed_trips: DataFrame,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> int:
    """Write the flagged trips and return their count.

    The ``fraud_audit`` table contains the trips and their metrics. The CSV log of the same name adds the fraud flag
    and reason, and is built from that small table to avoid a second scan of all trips.
    """
    # Few trips are flagged, so rebalance to avoid writing one small file per scan task.
    flagged_trips = (
        fraud.flagged_trips(processed_trips)
        .select(*schemas.TRIP_METRICS_SCHEMA)
        .hint("rebalance")
    )
    flagged_trips = outputs.write_parquet(FRAUD_AUDIT, flagged_trips)
    write_fraud_csv(
        fraud.classify_fraud(flagged_trips, fraud.build_fraud_rules(settings.limits)),
        outputs,
    )
    flagged_count = flagged_trips.count()
    log.info("%d trips are flagged.", flagged_count)
    return flagged_count


def write_fraud_csv(classified_trips: DataFrame, outputs: OutputFolder) -> None:
    """Overwrite the fraud log with the flagged trips, their metrics and their fraud reasons."""
    outputs.write_csv(
        FRAUD_AUDIT,
        fraud.flagged_trips(classified_trips).select(*schemas.CLASSIFIED_TRIP_SCHEMA),
    )


def write_report(
    name: str,
    df: DataFrame,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Build a standard report from clean trips or their summary and overwrite its table."""
    return outputs.write_parquet(name, REPORTS[name].build(df, settings))


def build_summaries(
    clean_trips: DataFrame, *group_columns: str
) -> dict[str, DataFrame]:
    """Materialize the two aggregates that feed all reports. Their size scales with hours and routes, not trip count."""

    def materialize_summary(name: str) -> DataFrame:
        return materialize(SUMMARIES[name](clean_trips, *group_columns), name)

    return dict(
        zip(
            SUMMARIES,
            map_concurrently(clean_trips.sparkSession, materialize_summary, SUMMARIES),
            strict=True,
        )
    )


def load_clean_trips(outputs: OutputFolder) -> DataFrame:
    return fraud.clean_trips(outputs.table(PROCESSED_TRIPS))


def build_reports(
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
    summaries: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild and overwrite all standard reports from ``processed_trips`` or its precomputed ``summaries``."""
    summaries = summaries or build_summaries(load_clean_trips(outputs))

    def write_from_summary(name: str) -> DataFrame:
        return write_report(name, summaries[REPORTS[name].summary], outputs, settings)

    report_dfs = dict(
        zip(
            REPORTS,
            map_concurrently(outputs.spark, write_from_summary, REPORTS),
            strict=True,
        )
    )
    outputs.set_stamp("leakage_stats", json.dumps(settings.toll_zone_ids))
    return report_dfs


def load_reported_zone_ids(outputs: OutputFolder) -> list[int] | None:
    """Return the toll-zone location IDs used for the stored reports, or ``None`` if no reports have been built."""
    zone_ids_json = outputs.stamp("leakage_stats")
    return (
        [int(location_id) for location_id in json.loads(zone_ids_json)]
        if zone_ids_json
        else None
    )


def unpivot_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot standard reports, keyed by name, into one table of ``report``, ``row_key``, ``measure`` and ``value``."""
    return union_all(
        reports.unpivot_report(report, name, REPORTS[name].keys)
        for name, report in report_dfs.items()
    )


def compare_reports(
    clean_trips: DataFrame,
    variant_filters: Mapping[str, Column],
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Compute every standard report value for each filtered variant of the trips, with one column per variant.

    A value is null if the variant's report lacks that row, such as a location in only one variant's top three.
    """
    summaries = build_summaries(
        clean_trips.withColumns(dict(variant_filters)), *variant_filters
    )

    def build_variant_reports(variant: str) -> DataFrame:
        variant_summaries = {
            name: summary.filter(variant) for name, summary in summaries.items()
        }
        report_dfs = {
            name: report.build(variant_summaries[report.summary], settings)
            for name, report in REPORTS.items()
        }
        return unpivot_reports(report_dfs).withColumnRenamed("value", variant)

    return reduce(
        lambda left, right: left.join(right, ["report", "row_key", "measure"], "full"),
        map(build_variant_reports, variant_filters),
    )


def imputation_sensitivity(
    outputs: OutputFolder, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compare report values with (``reported``) and without (``real_only``) imputed trips; ``shift`` is the delta."""
    variant_filters = {
        "reported": lit(True),
        "real_only": col("source_file").isNotNull(),
    }
    comparison = compare_reports(load_clean_trips(outputs), variant_filters, settings)
    return comparison.withColumn("shift", col("reported") - col("real_only"))


def report_revisions(
    landed: DataFrame, delivered: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compare every standard report value before and after republished files replace the landed ones.

    ``change`` reflects only those corrections; ``value_with_new`` also includes months that had not landed before.
    """
    clean_trips = fraud.clean_trips(
        fraud.classify_trips(
            deliveries.get_first_and_latest_rows(landed, delivered), settings.limits
        )
    )
    is_first = col("is_first")
    is_latest = col("is_newest")
    variant_filters = {
        "value_before": is_first,
        "value_after": is_latest & col("had_landed"),
        "value_with_new": is_latest,
    }
    delta = col("value_after") - col("value_before")
    change = (
        when(F.abs(delta) < _ROUNDING_TOLERANCE, 0.0).otherwise(delta).alias("change")
    )
    comparison = compare_reports(clean_trips, variant_filters, settings)
    return comparison.select(
        "report",
        "row_key",
        "measure",
        "value_before",
        "value_after",
        change,
        "value_with_new",
    )


def refresh_weather(
    responses: DataFrame,
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
) -> None:
    """Overwrite the daily weather table from the latest valid response, or leave it unchanged if there is none."""
    latest_response = materialize(
        weather.get_latest_site_response(
            responses, settings.weather_site, settings.year
        ),
        "weather-response",
    )
    if latest_response.isEmpty():
        log.warning(
            "There is no usable weather response for %s in %d.",
            settings.weather_site,
            settings.year,
        )
    else:
        outputs.write_parquet(
            weather_table_name(settings), weather.daily_rain(latest_response)
        )


def score_rain(
    outputs: OutputFolder,
    settings: AuditSettings = AuditSettings(),
    summaries: Mapping[str, DataFrame] | None = None,
) -> DataFrame | None:
    """Write daily clean trip counts and, if the weather table exists, their correlation with rainfall."""
    trips_or_summary = (
        summaries[HOURLY_SUMMARY] if summaries else load_clean_trips(outputs)
    )
    daily_trips = outputs.write_parquet(
        "daily_trips", reports.daily_trips(trips_or_summary)
    )
    if not outputs.has_table(weather_table_name(settings)):
        log.warning("The rain score is skipped, because there is no weather table.")
        return None
    joined = demand.join_trips_with_weather(
        daily_trips, outputs.table(weather_table_name(settings))
    )
    weather_trips, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write_parquet("weather_trips", joined),
        lambda: write_score_text(demand.rain_elasticity(joined), outputs),
    )
    return demand.rain_elasticity(weather_trips)


def write_score_text(score: DataFrame, outputs: OutputFolder) -> None:
    """Overwrite the rain score text output with one labelled line. An undefined score is written as ``None``."""
    value = coalesce(col("rain_elasticity").cast("string"), lit("None"))
    outputs.write_text(RAIN_SCORE, score.select(concat(lit(SCORE_LABEL), value)))


def load_result(outputs: OutputFolder, name: str) -> DataFrame | None:
    """Load a result such as ``tip_stats.parquet`` with its column types, or return ``None`` if it is unavailable."""
    return outputs.read_result(
        name,
        schemas.to_ddl(schemas.CLASSIFIED_TRIP_SCHEMA) if name == FRAUD_LOG else None,
    )
