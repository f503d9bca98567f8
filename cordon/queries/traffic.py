"""Queries for traffic flows between locations."""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import districts, traffic
from cordon.operators.balancing import balance_flows
from cordon.operators.occupancy import daily_occupancy
from cordon.operators.trips import normalize_trips
from cordon.plans.stages import load_donor_months
from cordon.settings import AuditSettings, Comparison
from cordon.sources.archive import Archive


def route_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with volume, share and median travel time per route."""
    archive = Archive(spark, data_dir)
    return traffic.route_flow_matrix(archive.clean_trips(), archive.zones())


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent toll-zone trips and their total vehicle-hours."""
    return daily_occupancy(
        Archive(spark, data_dir).clean_zone_trips(), *Comparison().years
    )


def toll_free_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest observed travel times between non-toll locations, overall and with no toll-zone stops."""
    archive = Archive(spark, data_dir)
    return traffic.toll_free_travel_times(archive.clean_trips(), archive.zones())


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's centrality in the trip graph before and after the toll."""
    return traffic.location_flow_rank(Archive(spark, data_dir).clean_trips())


def through_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute through traffic per location, including toll-zone crossings that start and end outside the zone."""
    archive = Archive(spark, data_dir)
    return traffic.through_traffic_load(archive.clean_trips(), archive.zones())


def balance_december_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale the imputed December's pre-toll route distribution to match November's pickups and drop-offs."""
    archive = Archive(spark, data_dir)
    settings = AuditSettings()
    service = settings.imputed_service
    donor_dfs = {
        donor: normalize_trips(df, service)
        for donor, df in load_donor_months(archive, settings).items()
    }
    november_df = archive.scan(service, settings.year, settings.imputed_month - 1)
    return balance_flows(donor_dfs, normalize_trips(november_df, service))


def travel_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into districts with mostly internal trips, for comparison with the toll boundary."""
    archive = Archive(spark, data_dir)
    return districts.detect_travel_districts(archive.clean_trips(), archive.zones())
