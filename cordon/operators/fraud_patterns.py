"""Fraud rule analysis: rule overlap, vendor rankings and threshold sensitivity."""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    inline,
    lit,
    rank,
    struct,
    when,
)

from cordon.functions import terms
from cordon.functions.stats import percent, sum_if
from cordon.operators import fraud
from cordon.operators.fraud import FraudRule
from cordon.operators.rows import create_literal_df
from cordon.operators.zones import touches_zone, with_zone_flags


def rule_overlap(
    metrics: DataFrame, rules: Sequence[FraudRule] | None = None
) -> DataFrame:
    """Count trips and sum fares per combination of matching rules, since ``fraud_reason`` records only the first match."""
    flags = [
        rule.fires().alias(rule.reason.lower().replace(" ", "_"))
        for rule in fraud.rules_or_default(rules)
    ]
    return metrics.groupBy(flags).agg(
        count("*").alias("trip_count"), F.sum("fare").alias("fare_sum")
    )


def vendor_ranking(
    classified_trips: DataFrame, rules: Sequence[FraudRule] | None = None
) -> DataFrame:
    """Rank vendors within each month by their percentage of flagged trips, and report their most frequent reason.

    Equal percentages share a rank. Ties between reasons are broken by rule order.
    """
    reasons = [rule.reason for rule in fraud.rules_or_default(rules)]
    reason_counts = array(
        *[count_if(col("fraud_reason") == reason) for reason in reasons]
    )
    vendor_stats = (
        classified_trips.dropna(subset=["pickup_time", "vendor_id"])
        .groupBy(terms.pickup_month().alias("pickup_month"), "vendor_id")
        .agg(
            count("*").alias("trip_count"),
            count_if(fraud.flagged()).alias("flagged_trips"),
            reason_counts.cast("array<bigint>").alias("per_reason"),
        )
    )
    top_reason_position = array_position("per_reason", array_max("per_reason")).cast(
        "int"
    )
    return (
        vendor_stats.withColumn(
            "flagged_pct", percent(col("flagged_trips"), col("trip_count"))
        )
        .withColumn(
            "vendor_rank",
            rank().over(
                Window.partitionBy("pickup_month").orderBy(desc("flagged_pct"))
            ),
        )
        .withColumn(
            "top_reason",
            when(
                col("flagged_trips") > 0, element_at(lit(reasons), top_reason_position)
            ),
        )
        .drop("per_reason")
    )


def threshold_sweep(
    metrics: DataFrame,
    zones: DataFrame,
    max_speeds: Sequence[int] = (55, 65, 80),
    min_seconds: Sequence[int] = (30, 60, 120),
    max_fares: Sequence[int] = (250, 500, 1000),
) -> DataFrame:
    """Compute the flagged trip count and compliance rate for every combination of the three thresholds.

    Trips that violate the same thresholds are classified identically under every combination. A single pass
    pre-aggregates them into a few groups, and the combinations are evaluated per group instead of per trip.
    """
    conditions = {
        **{
            f"over_{mph}_mph": fraud.impossible_speed(mph).fires() for mph in max_speeds
        },
        **{
            f"under_{seconds}_s": fraud.short_duration(seconds / 60).fires()
            for seconds in min_seconds
        },
        **{f"over_{fare}_usd": fraud.high_fare(fare).fires() for fare in max_fares},
        "stationary": fraud.stationary_ride().fires(),
        "owes": touches_zone(),
        "paid": terms.is_paid(),
    }
    group_counts = (
        with_zone_flags(metrics, zones)
        .groupBy([condition.alias(name) for name, condition in conditions.items()])
        .count()
    )

    threshold_schema = {"max_speed": "int", "min_seconds": "int", "max_fare": "int"}
    combinations = list(product(max_speeds, min_seconds, max_fares))

    def evaluate_thresholds(mph: int, seconds: int, fare: int) -> Column:
        is_flagged = greatest(
            f"over_{mph}_mph", f"under_{seconds}_s", f"over_{fare}_usd", "stationary"
        )
        threshold_columns = [
            lit(value).alias(name)
            for name, value in zip(threshold_schema, (mph, seconds, fare), strict=True)
        ]
        return struct(*threshold_columns, is_flagged.alias("flagged"))

    trip_count = col("count")
    is_clean_zone_trip = col("owes") & ~col("flagged")
    results = (
        group_counts.select(
            "count",
            "owes",
            "paid",
            inline(array(*starmap(evaluate_thresholds, combinations))),
        )
        .groupBy(*threshold_schema)
        .agg(
            sum_if(col("flagged"), trip_count).alias("flagged_trips"),
            sum_if(is_clean_zone_trip, trip_count).alias("zone_trips"),
            percent(
                sum_if(is_clean_zone_trip & col("paid"), trip_count),
                sum_if(is_clean_zone_trip, trip_count),
            ).alias("compliance_rate"),
        )
    )
    threshold_grid = create_literal_df(
        metrics.sparkSession, combinations, threshold_schema
    )
    return threshold_grid.join(results, list(threshold_schema), "left").fillna(
        0, ["flagged_trips", "zone_trips"]
    )
