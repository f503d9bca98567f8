"""Confidence intervals for the before-and-after measures, using a cluster bootstrap over days.

Trips on the same day share weather and events, so whole days are resampled. Every measure is a ratio of two sums.
These are pre-aggregated per day in a single pass, so the cost of resampling is independent of the trip count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    rank,
    sequence,
    try_divide,
    when,
)

from cordon.functions import terms
from cordon.functions.hashing import deterministic_uniform
from cordon.operators.rows import create_literal_df
from cordon.operators.zones import has_endpoint_in
from cordon.session import materialize
from cordon.settings import AuditSettings

# ID of the sample that holds the observed days without resampling.
_OBSERVED_SAMPLE_ID = 0


def bootstrap_toll_effects(
    clean_trips: DataFrame,
    settings: AuditSettings = AuditSettings(),
    num_resamples: int = 10_000,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Compute five measures for both comparison years, their ``change``, and its bootstrap percentile interval.

    A measure undefined in either year has a null change and interval. Resamples in which it is undefined are excluded.
    """
    ratios = _build_ratio_terms(settings)
    years = settings.comparison.years
    daily_sums = _daily_sums(
        clean_trips.filter(terms.in_comparison_period(settings.comparison)), ratios
    )
    before_col, after_col = value_cols = [f"value_{year}" for year in years]
    is_observed = col("draw") == _OBSERVED_SAMPLE_ID
    tail_prob = (1 - confidence_level) / 2
    intervals = (
        _resample_days(
            materialize(daily_sums, "daily-sums"), num_resamples, settings.seed
        )
        .groupBy("draw", "year")
        .agg(
            *[
                try_divide(F.sum(f"{name}_part"), F.sum(f"{name}_whole")).alias(name)
                for name in ratios
            ]
        )
        .unpivot(["draw", "year"], list(ratios), "measure", "value")
        .groupBy("measure", "draw")
        .agg(
            *[
                F.max(when(col("year") == year, col("value"))).alias(f"value_{year}")
                for year in years
            ]
        )
        .withColumn("change", col(after_col) - col(before_col))
        .withColumn("redrawn", when(~is_observed, col("change")))
        .groupBy("measure")
        .agg(
            *[
                F.max(when(is_observed, col(name))).alias(name)
                for name in (*value_cols, "change")
            ],
            expr(
                f"percentile_disc({tail_prob}D) WITHIN GROUP (ORDER BY redrawn)"
            ).alias("change_low"),
            expr(
                f"percentile_disc({1 - tail_prob}D) WITHIN GROUP (ORDER BY redrawn)"
            ).alias("change_high"),
        )
    )
    measures = create_literal_df(
        clean_trips.sparkSession, [(name,) for name in ratios], {"measure": "string"}
    )
    return measures.join(intervals, "measure", "left")


def _build_ratio_terms(settings: AuditSettings) -> dict[str, tuple[Column, Column]]:
    """Return the daily numerator and denominator aggregate expressions for each measure."""
    in_zone = has_endpoint_in(settings.toll_zone_ids)
    speed = when(in_zone, col("speed_mph"))
    tip = terms.tip_share()
    return {
        "zone_trips": (count_if(in_zone), lit(1)),
        "border_dropoffs": (
            count_if(col("dropoff_loc").isin(*settings.border_ids)),
            lit(1),
        ),
        "zone_speed": (F.sum(speed), count(speed)),
        "compliance_rate": (
            100 * count_if(in_zone & terms.is_paid()),
            count_if(in_zone),
        ),
        "tip_pct": (100 * F.sum(tip), count(tip)),
    }


def _daily_sums(
    trips: DataFrame, ratios: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Aggregate the ratio terms by date, adding a zero-based ``day`` index and the ``day_count`` within each year."""
    agg_exprs = [
        numerator.alias(f"{name}_part") for name, (numerator, _) in ratios.items()
    ]
    agg_exprs += [
        denominator.alias(f"{name}_whole") for name, (_, denominator) in ratios.items()
    ]
    year_window = Window.partitionBy("year")
    daily_sums = (
        trips.groupBy(terms.pickup_date().alias("date"))
        .agg(*agg_exprs)
        .withColumn("year", F.year("date"))
    )
    return daily_sums.withColumns(
        {
            "day": rank().over(year_window.orderBy("date")) - 1,
            "day_count": count("*").over(year_window),
        }
    )


def _resample_days(daily_sums: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Resample each year's days with replacement for every ``draw``, preserving the number of days per year."""
    sample_slots = daily_sums.select(
        "year",
        "day",
        "day_count",
        explode(sequence(lit(0), lit(num_resamples))).alias("draw"),
    )
    random_day = floor(
        deterministic_uniform(["year", "day", "draw"], seed) * col("day_count")
    ).cast("int")
    sampled_day = when(col("draw") == _OBSERVED_SAMPLE_ID, col("day")).otherwise(
        random_day
    )
    return sample_slots.select("draw", "year", sampled_day.alias("day")).join(
        daily_sums, ["year", "day"]
    )
