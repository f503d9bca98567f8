"""Simulate the effect of a rainy-day surcharge increase on trips and revenue."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when

from cordon.functions import terms
from cordon.operators.rows import create_literal_df

_SCENARIO_SCHEMA = {"min_rain": "int", "raise_pct": "int", "elasticity_pct": "int"}


def rain_pricing_scenarios(
    zone_trips: DataFrame,
    rain: DataFrame,
    rain_thresholds: Sequence[int] = (1, 5, 10),
    raise_pcts: Sequence[int] = (25, 50, 100),
    elasticities: Sequence[int] = (20, 50, 100),
) -> DataFrame:
    """Compute baseline and expected paid trips and surcharge revenue for every combination of scenario parameters.

    On days with at least ``min_rain`` mm of rain, the surcharge increases by ``raise_pct`` and demand responds to the
    change in total trip price with constant elasticity. ``rain`` has one reading per date; missing dates count as dry.
    Trips are scanned once, and only daily aggregates are shuffled.
    """
    responses = [
        _aggregate_price_response(*params)
        for params in product(raise_pcts, elasticities)
    ]
    daily_totals = (
        zone_trips.filter(terms.is_paid() & (col("total_amount") > 0))
        .groupBy(terms.pickup_date().alias("date"))
        .agg(
            count("*").alias("trips"),
            F.sum("congestion_surcharge").alias("revenue"),
            array(*responses).alias("responses"),
        )
    )
    is_rainy = col("precipitation") >= col("min_rain")
    scenario_totals = (
        daily_totals.join(rain, "date", "left")
        .select("trips", "revenue", "precipitation", inline("responses"))
        .withColumn("min_rain", explode(lit(list(rain_thresholds))))
        .groupBy(*_SCENARIO_SCHEMA)
        .agg(
            F.sum("trips").alias("base_trips"),
            F.sum("revenue").alias("base_revenue"),
            F.sum(when(is_rainy, col("trips"))).alias("wet_trips"),
            F.sum(when(is_rainy, col("raised_trips")).otherwise(col("trips"))).alias(
                "expected_trips"
            ),
            F.sum(
                when(is_rainy, col("raised_revenue")).otherwise(col("revenue"))
            ).alias("expected_revenue"),
        )
    )
    scenarios = create_literal_df(
        zone_trips.sparkSession,
        product(rain_thresholds, raise_pcts, elasticities),
        _SCENARIO_SCHEMA,
    )
    return scenarios.join(scenario_totals, list(_SCENARIO_SCHEMA), "left").fillna(0)


def _aggregate_price_response(raise_pct: int, elasticity_pct: int) -> Column:
    """Build an aggregate expression for the expected trips and surcharge revenue after a surcharge increase."""
    surcharge = col("congestion_surcharge")
    total = col("total_amount")
    increase = surcharge * (raise_pct / 100)
    demand_factor = F.pow(total / (total + increase), elasticity_pct / 100)
    return struct(
        lit(raise_pct).alias("raise_pct"),
        lit(elasticity_pct).alias("elasticity_pct"),
        F.sum(demand_factor).alias("raised_trips"),
        F.sum(demand_factor * (surcharge + increase)).alias("raised_revenue"),
    )
