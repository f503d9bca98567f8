"""Standard reports over all clean trips in the archive. Each overwrites its output and returns the saved result."""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import demand, reports, weather
from cordon.plans.stages import write_report
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder


def _build_and_write_report(
    name: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return write_report(
        name, Archive(spark, data_dir).clean_trips(), OutputFolder(spark, out_dir)
    )


def _load_weather_trips(archive: Archive) -> DataFrame:
    rain_df = weather.daily_rain(
        weather.get_latest_site_response(archive.weather_responses())
    )
    return demand.join_trips_with_weather(
        reports.daily_trips(archive.clean_trips()), rain_df
    )


def leakage_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of clean toll-zone trips that paid the surcharge."""
    return _build_and_write_report("leakage_stats", spark, data_dir, out_dir)


def top_missing_surcharge_locs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the three pickup locations with the most toll-zone trips that paid no surcharge."""
    return _build_and_write_report(
        "top_missing_surcharge_locs", spark, data_dir, out_dir
    )


def yearly_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare Q1 trip counts by month and service before and after the toll was introduced."""
    return _build_and_write_report("yearly_comparison", spark, data_dir, out_dir)


def border_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count yearly drop-offs at the monitored border locations to check whether riders exit early to avoid the toll."""
    return _build_and_write_report("border_stats", spark, data_dir, out_dir)


def velocity_heatmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the average trip speed by weekday and hour."""
    return _build_and_write_report("velocity_heatmap", spark, data_dir, out_dir)


def tip_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average the surcharge, fare and implied tip by calendar month to check whether the toll reduces tips."""
    return _build_and_write_report("tip_stats", spark, data_dir, out_dir)


def daily_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count clean trips by pickup date."""
    daily_df = reports.daily_trips(Archive(spark, data_dir).clean_trips())
    return OutputFolder(spark, out_dir).write_parquet("daily_trips", daily_df)


def weather_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join daily trip counts with daily rainfall."""
    return OutputFolder(spark, out_dir).write_parquet(
        "weather_trips", _load_weather_trips(Archive(spark, data_dir))
    )


def rain_elasticity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate daily trip counts with rainfall, counting each day's trips across all source files."""
    score_df = demand.rain_elasticity(_load_weather_trips(Archive(spark, data_dir)))
    return OutputFolder(spark, out_dir).write_parquet("rain_elasticity", score_df)
