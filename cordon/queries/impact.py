"""Toll impact queries that compare the first quarter under the toll with the same quarter of the prior year."""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import impact, intervals
from cordon.settings import SEED, AuditSettings
from cordon.sources.archive import Archive


def zone_entry_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in yellow and green taxi trips entering the toll zone."""
    archive = Archive(spark, data_dir)
    return impact.zone_entry_decline(archive.clean_trips(), archive.zones())


def border_dropoff_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in drop-offs at each location just outside the toll zone."""
    archive = Archive(spark, data_dir)
    return impact.border_dropoff_change(archive.clean_trips(), archive.zones())


def border_ring_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the change in drop-offs decays with distance from the toll zone."""
    archive = Archive(spark, data_dir)
    return impact.border_ring_effect(archive.clean_trips(), archive.zones())


def zone_speed_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the speed heatmaps inside the toll zone before and after the toll."""
    archive = Archive(spark, data_dir)
    return impact.zone_speed_change(archive.clean_trips(), archive.zones())


def toll_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effect on speed by difference-in-differences between routes inside and outside the zone."""
    archive = Archive(spark, data_dir)
    return impact.toll_speed_effect(archive.clean_trips(), archive.zones())


def toll_effect_intervals(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap 95% confidence intervals for the before-and-after changes to show which exceed day-to-day noise."""
    return intervals.bootstrap_toll_effects(
        Archive(spark, data_dir).clean_trips(), AuditSettings(seed=seed)
    )
