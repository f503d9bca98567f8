"""Counterfactual estimate of demand in the toll zone without the toll.

The pre-toll ratio of each zone location's pickups to those of comparable control locations outside the zone is
estimated per taxi type, for weekdays and weekends, wet and dry. Applying it to the controls' post-toll pickups gives
the expected demand without the toll. The controls account for seasonality, holidays and citywide trends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from cordon.functions import terms
from cordon.functions.clock import explode_date_range, is_weekend, month_start
from cordon.functions.stats import Z_95, percent_change, sum_if
from cordon.operators.zones import border_locations
from cordon.session import materialize
from cordon.settings import AUDIT_YEAR

WET_DAY_MM = 1
_HOURS_PER_DAYPART = 6
# Approximate relative drift of a control pool from the citywide trend per year, even if the counts don't show it.
_TYPICAL_DRIFT = 0.07


def toll_counterfactual_demand(
    clean_trips: DataFrame,
    zones: DataFrame,
    rain: DataFrame,
    toll_year: int = AUDIT_YEAR,
) -> DataFrame:
    """Return actual and counterfactual pickups, a 95% interval and the toll effect per toll-zone location and month.

    Each location's control blends outside locations that share its peak daypart with all outside locations. The former
    get ``matched_weight``, which grows with their pickups. Trips count in their pickup month regardless of source file;
    ``clean_trips`` needs ``source_file`` only to identify the delivered months. ``rain`` has one reading per site and
    date, and days without a reading form their own stratum. The interval assumes independent days with the residual
    variance of the pre-toll year.
    """
    daypart = floor(terms.pickup_hour() / _HOURS_PER_DAYPART).alias("daypart")
    pickups = (
        clean_trips.filter(terms.pickup_year().isin(toll_year - 1, toll_year))
        .groupBy(
            col("pickup_loc").alias("locationid"),
            "taxi_type",
            terms.pickup_date().alias("date"),
            daypart,
        )
        .agg(
            count("*").alias("count"), bool_or(terms.in_file_month()).alias("delivered")
        )
    )
    pickups = materialize(pickups, "pickups")
    location_pools = materialize(
        _assign_daypart_pools(pickups.filter(F.year("date") < toll_year)), "rhythms"
    )
    controls = _control_series(pickups, zones, location_pools)
    citywide = controls.groupBy("taxi_type", "date").agg(
        F.sum("matched_trips").alias("city_trips")
    )
    treated = zones.filter("in_toll_zone").join(location_pools, "locationid", "left")
    treated = treated.join(_pool_weights(controls, toll_year), "pool", "left").fillna(
        0, ["matched_weight", "to_city"]
    )
    treated = materialize(treated, "zone-places")

    weight = col("matched_weight")
    control_trips = weight * col("to_city") * col("matched_trips") + (1 - weight) * col(
        "city_trips"
    )
    weather = coalesce(
        (col("precipitation") >= WET_DAY_MM).cast("string"), lit("unknown")
    )
    actuals = pickups.groupBy("locationid", "taxi_type", "date").agg(
        F.sum("count").alias("trips")
    )
    panel = (
        treated.withColumnRenamed("weather_site", "site")
        .withColumn(
            "date",
            explode_date_range(date(toll_year - 1, 1, 1), date(toll_year, 12, 31)),
        )
        .join(pickups.select("date", "taxi_type").distinct(), "date")
        .join(actuals, ["locationid", "taxi_type", "date"], "left")
        .join(controls, ["pool", "taxi_type", "date"], "left")
        .join(citywide, ["taxi_type", "date"], "left")
        .join(rain, ["site", "date"], "left")
        .fillna(0, ["trips", "matched_trips", "city_trips"])
        .withColumns(
            {
                "control_trips": control_trips,
                "weekend": is_weekend(col("date")),
                "wet": weather,
            }
        )
    )
    delivered_months = (
        pickups.filter("delivered")
        .select(month_start(col("date")).alias("month"))
        .distinct()
    )
    monthly_estimates = _project_counterfactual(panel, toll_year).join(
        delivered_months, "month", "left_semi"
    )
    return monthly_estimates.join(
        treated.select("locationid", "matched_weight"), "locationid"
    )


def _assign_daypart_pools(history: DataFrame) -> DataFrame:
    """Assign each location a ``pool``: the daypart in which its share of citywide pickups is highest."""
    dayparts = history.groupBy("locationid", "daypart").agg(
        F.sum("count").alias("trips")
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("daypart"))
    peak_daypart = max_by("daypart", struct("share", "daypart"))
    return (
        dayparts.withColumn("share", share)
        .groupBy("locationid")
        .agg(peak_daypart.alias("pool"))
    )


def _control_series(
    pickups: DataFrame, zones: DataFrame, location_pools: DataFrame
) -> DataFrame:
    """Return daily pickups per control pool. Border locations are excluded because of spillover from toll avoidance."""
    control_locations = zones.filter(~col("in_toll_zone")).join(
        border_locations(zones), "locationid", "left_anti"
    )
    pooled = pickups.join(
        location_pools.join(control_locations, "locationid", "left_semi"), "locationid"
    )
    series = pooled.groupBy("pool", "taxi_type", "date").agg(
        F.sum("count").alias("matched_trips")
    )
    return materialize(series, "controls")


def _pool_weights(controls: DataFrame, toll_year: int) -> DataFrame:
    """Compute each pool's ``matched_weight`` and the ``to_city`` factor that scales it to the total of all pools.

    The weight trades off the pool's sampling variance against the bias of using the citywide control instead. That
    bias increases with the difference between their growth rates.
    """
    before, after = (
        sum_if(F.year("date") == year, col("matched_trips")) + 1
        for year in (toll_year - 1, toll_year)
    )
    city_before, city_after = controls.agg(before, after).first()
    squared_bias = (
        _TYPICAL_DRIFT**2 + log(after / before * city_before / city_after) ** 2
    )
    weight = squared_bias / (squared_bias + 1 / before + 1 / after)
    return controls.groupBy("pool").agg(
        weight.alias("matched_weight"), (city_before / before).alias("to_city")
    )


def _project_counterfactual(panel: DataFrame, toll_year: int) -> DataFrame:
    """Apply the pre-toll ratios to each month of the toll year, and sum the variances across strata."""
    y = col("trips").cast("double")
    x = col("control_trips").cast("double")
    moments = {"y": y, "x": x, "yy": y * y, "xy": x * y, "xx": x * x}
    month = when(F.year("date") == toll_year, month_start(col("date"))).alias("month")
    series = ["locationid", "taxi_type"]
    strata = ["weekend", "wet"]
    sums = panel.groupBy(*series, *strata, month).agg(
        *[F.sum(value).alias(name) for name, value in moments.items()]
    )

    def pre_toll_moment(name: str) -> Column:
        """Sum a pre-toll moment over the stratum, falling back to all days if the stratum has no control pickups."""

        def sum_over(keys: list[str], moment: str) -> Column:
            return F.sum(when(isnull("month"), col(moment))).over(
                Window.partitionBy(keys)
            )

        return when(
            sum_over(series + strata, "x") > 0, sum_over(series + strata, name)
        ).otherwise(sum_over(series, name))

    past_y, past_x, past_yy, past_xy, past_xx = (
        col(f"past_{name}") for name in moments
    )
    ratio = try_divide(past_y, past_x)
    dispersion = try_divide(
        greatest(past_yy - 2 * ratio * past_xy + ratio * ratio * past_xx, lit(0.0)),
        past_x,
    )
    # Residual variance for the month plus the estimation error of the ratio.
    variance = dispersion * col("x") * (1 + try_divide("x", past_x))
    actual = F.sum("y")
    expected = F.sum(ratio * col("x"))
    margin = Z_95 * sqrt(F.sum(variance))
    return (
        sums.withColumns({f"past_{name}": pre_toll_moment(name) for name in moments})
        .dropna(subset="month")
        .groupBy("locationid", "month")
        .agg(
            actual.cast("long").alias("actual_trips"),
            expected.alias("expected_trips"),
            (expected - least(margin, expected)).alias("expected_low"),
            (expected + margin).alias("expected_high"),
            percent_change(expected, actual).alias("effect_pct"),
        )
    )
