"""Queries that analyze flagged trips and the fraud rules."""

from pyspark.sql import DataFrame, SparkSession

from cordon import schemas
from cordon.operators import fraud_patterns
from cordon.operators.fraud import flagged_trips
from cordon.operators.sampling import stratified_sample
from cordon.session import materialize
from cordon.settings import SEED
from cordon.sources.archive import Archive


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares for each combination of fraud rules."""
    return fraud_patterns.rule_overlap(Archive(spark, data_dir).classified_trips())


def vendor_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank meter vendors by their share of flagged trips in each month."""
    return fraud_patterns.vendor_ranking(Archive(spark, data_dir).classified_trips())


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the fraud count and compliance rate to the three fraud thresholds."""
    archive = Archive(spark, data_dir)
    return fraud_patterns.threshold_sweep(archive.classified_trips(), archive.zones())


def fraud_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = SEED
) -> DataFrame:
    """Draw a weighted random sample of equal size per vendor and fraud reason for manual review."""
    suspicious_trips = flagged_trips(
        Archive(spark, data_dir).classified_trips()
    ).select(*schemas.TRIP_SCHEMA, "fraud_reason")
    return stratified_sample(
        materialize(suspicious_trips, "suspicious"),
        ["vendor_id", "fraud_reason"],
        size,
        seed,
    )
