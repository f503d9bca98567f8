"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import estimates
from cordon.settings import SEED
from cordon.sources.archive import ROW_POSITION, Archive
from cordon.sources.outputs import OutputFolder


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, middle and upper trip speed quantiles per pickup location."""
    return estimates.speed_quantiles(Archive(spark, data_dir).clean_trips())


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sketch per file and estimate distinct trip counts per file, per service and overall."""
    sketches = estimates.build_file_sketches(
        Archive(spark, data_dir).trips("source_file")
    )
    return estimates.estimate_distinct_trips(
        OutputFolder(spark, out_dir).write_parquet("file_sketches", sketches)
    )


def approx_heavy_unpaid_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter vendor and route combinations among unpaid toll-zone trips."""
    return estimates.find_frequent_unpaid_routes(
        Archive(spark, data_dir).clean_zone_trips()
    )


def sampled_compliance_estimate(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Estimate surcharge compliance per service from a reproducible 10% sample, with a margin of error."""
    zone_trips = Archive(spark, data_dir).clean_zone_trips(ROW_POSITION)
    return estimates.estimate_compliance(
        zone_trips, ["taxi_type", "pickup_time", ROW_POSITION], seed=seed
    )
