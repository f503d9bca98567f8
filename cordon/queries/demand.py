"""Queries on demand trends and the effect of rain on demand."""

from pyspark.sql import DataFrame, SparkSession

from cordon.functions import terms
from cordon.operators import demand, pricing, weather
from cordon.operators.zones import zone_trips
from cordon.settings import AUDIT_YEAR
from cordon.sources.archive import Archive


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trip counts per service, with a weekly mean and the prior year's same-weekday count."""
    return demand.daily_demand_trend(Archive(spark, data_dir).clean_trips())


def rain_elasticity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each location's daily pickups with rainfall at its nearest weather site."""
    archive = Archive(spark, data_dir)
    readings = weather.explode_readings(
        weather.get_latest_responses(archive.weather_responses(), AUDIT_YEAR)
    )
    return demand.rain_elasticity_by_location(
        archive.clean_trips(), archive.zones(), readings
    )


def wet_dry_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand and speed on days with no rain, light rain and heavy rain."""
    archive = Archive(spark, data_dir)
    rain = weather.max_daily_rain(
        weather.get_latest_site_response(archive.weather_responses())
    )
    return demand.wet_dry_hourly_demand(archive.clean_trips(), rain)


def rain_pricing_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project trips and toll revenue for a higher rainy-day surcharge under several assumed price elasticities."""
    archive = Archive(spark, data_dir)
    rain = weather.max_daily_rain(
        weather.get_latest_site_response(archive.weather_responses())
    )
    audit_year_trips = archive.clean_trips().filter(terms.pickup_year() == AUDIT_YEAR)
    return pricing.rain_pricing_scenarios(zone_trips(audit_year_trips), rain)
