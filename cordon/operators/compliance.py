"""Surcharge compliance and revenue leakage metrics. ``zone_trips`` are clean trips subject to the surcharge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from cordon import schemas
from cordon.functions import terms
from cordon.functions.stats import percent, sum_if
from cordon.operators.zones import touches_zone, with_zone_flags
from cordon.settings import AUDIT_YEAR


def daily_compliance(zone_trips: DataFrame, group_column: str) -> DataFrame:
    """Compute total trips, compliant trips and the compliance rate per pickup date and ``group_column``."""
    return (
        zone_trips.dropna(subset=["pickup_time", group_column])
        .groupBy(terms.pickup_date().alias("date"), group_column)
        .agg(
            count("*").alias("zone_trips"),
            count_if(terms.is_paid()).alias("compliant_trips"),
        )
        .withColumn(
            "compliance_rate", percent(col("compliant_trips"), col("zone_trips"))
        )
    )


def leakage_cube(zone_trips: DataFrame) -> DataFrame:
    """Count paid, unpaid and unknown trips by month, service and vendor, including all subtotals.

    ``rolled_up`` is the grouping ID (month = 4, service = 2, vendor = 1) and distinguishes subtotals from null groups.
    Counts are pre-aggregated so that the cube does not expand every trip into its eight grouping sets.
    """
    dimensions = ["pickup_month", "taxi_type", "vendor_id"]
    conditions = {
        "paid_trips": terms.is_paid(),
        "unpaid_trips": terms.is_unpaid(),
        "unknown_trips": terms.is_payment_unknown(),
    }
    paid_count, unpaid_count, unknown_count = map(col, conditions)
    return (
        zone_trips.withColumn("pickup_month", terms.pickup_month())
        .groupBy(dimensions)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[F.sum(name).alias(name) for name in conditions]
        )
        .select(
            "rolled_up",
            *dimensions,
            *conditions,
            percent(paid_count, paid_count + unpaid_count + unknown_count).alias(
                "compliance_rate"
            )
        )
    )


def top_unpaid_routes(zone_trips: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by unpaid trips for each month, breaking ties by ascending location IDs."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        desc("missing_count"), *terms.ROUTE_COLUMNS
    )
    return (
        zone_trips.dropna(subset=["pickup_time", *terms.ROUTE_COLUMNS])
        .groupBy(terms.pickup_month().alias("pickup_month"), *terms.ROUTE_COLUMNS)
        .agg(
            count("*").alias("zone_trips"),
            count_if(terms.is_unpaid()).alias("missing_count"),
        )
        .filter(col("missing_count") > 0)
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= k)
        .select(
            "pickup_month",
            "route_rank",
            *terms.ROUTE_COLUMNS,
            "zone_trips",
            "missing_count"
        )
    )


def lost_surcharge_revenue(zone_trips: DataFrame) -> DataFrame:
    """Estimate lost revenue in dollars per service and month from the most common paid surcharge, excluding refunds.

    ``lost_low`` covers trips known to be unpaid; ``lost_high`` also includes trips with no recorded surcharge.
    """
    surcharge = col("congestion_surcharge")
    trip_count = col("count")
    modal_rate = col("going_rate")
    unpaid_count = col("unpaid_trips")
    unknown_count = col("unknown_trips")
    return (
        zone_trips.filter(
            col("pickup_time").isNotNull()
            & (terms.is_payment_unknown() | (surcharge >= 0))
        )
        .groupBy("taxi_type", terms.pickup_month().alias("pickup_month"), surcharge)
        .count()
        .groupBy("taxi_type", "pickup_month")
        .agg(
            sum_if(terms.is_paid(), surcharge * trip_count).alias("collected"),
            min_by(
                surcharge, when(terms.is_paid(), struct(-trip_count, surcharge))
            ).alias("going_rate"),
            sum_if(terms.is_unpaid(), trip_count).alias("unpaid_trips"),
            sum_if(terms.is_payment_unknown(), trip_count).alias("unknown_trips"),
        )
        .withColumns(
            {
                "lost_low": modal_rate * unpaid_count,
                "lost_high": modal_rate * (unpaid_count + unknown_count),
            }
        )
    )


def compliance_drop_alerts(
    zone_trips: DataFrame,
    baseline_days: int = 28,
    drop_points: int = 25,
    min_trips: int = 5,
) -> DataFrame:
    """Compare each vendor's daily compliance with its trailing baseline and set ``alert`` on sharp drops."""
    baseline_window = (
        Window.partitionBy("vendor_id")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_stats = daily_compliance(zone_trips, "vendor_id").withColumns(
        {
            "trips_before": F.sum("zone_trips").over(baseline_window),
            "paid_before": F.sum("compliant_trips").over(baseline_window),
        }
    )
    # Cross-multiply as decimals so that floating-point error cannot trigger an alert for a drop exactly at the threshold.
    trip_count, paid_count, baseline_trips, baseline_paid = (
        col(name).cast("decimal(16,0)")
        for name in ("zone_trips", "compliant_trips", "trips_before", "paid_before")
    )
    exceeds_threshold = (
        100 * (baseline_paid * trip_count - paid_count * baseline_trips)
        > drop_points * trip_count * baseline_trips
    )
    return daily_stats.select(
        "vendor_id",
        "date",
        "zone_trips",
        "compliance_rate",
        percent(col("paid_before"), col("trips_before")).alias("baseline_rate"),
        coalesce((trip_count >= min_trips) & exceeds_threshold, lit(False)).alias(
            "alert"
        ),
    )


def overcollection(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize surcharges on trips known to start and end outside the zone, per service, vendor and month.

    Records contain only trip endpoints, so trips passing through the zone are included and the amount is an upper bound.
    """
    outside_count = count("*")
    charged_count = count_if(terms.is_paid())
    return (
        with_zone_flags(clean_trips, zones)
        .filter(~touches_zone())
        .groupBy("taxi_type", "vendor_id", terms.pickup_month().alias("pickup_month"))
        .agg(
            outside_count.alias("outside_trips"),
            charged_count.alias("charged_trips"),
            percent(charged_count, outside_count).alias("charged_pct"),
            sum_if(terms.is_paid(), col("congestion_surcharge")).alias("overcollected"),
        )
    )


def adjusted_compliance(zone_trips: DataFrame) -> DataFrame:
    """Compute the reported compliance rate and a rate adjusted for data quality issues, per service and month.

    The reported rate includes duplicates, refunds and rows with no recorded surcharge, although none of these is a
    confirmed unpaid trip. They are excluded in that order; ``rides`` counts the remaining rows.
    """
    row_count = col("count")
    is_refund = (col("total_amount") < 0).eqNullSafe(True)
    ride_count = count_if(~is_refund & ~terms.is_payment_unknown())
    return (
        zone_trips.groupBy(*schemas.TRIP_SCHEMA)
        .count()
        .groupBy("taxi_type", terms.pickup_month().alias("pickup_month"))
        .agg(
            F.sum(row_count).alias("zone_trips"),
            percent(sum_if(terms.is_paid(), row_count), F.sum(row_count)).alias(
                "reported_rate"
            ),
            F.sum(row_count - 1).alias("repeated_rows"),
            count_if(is_refund).alias("refund_rows"),
            count_if(~is_refund & terms.is_payment_unknown()).alias("unknown_rows"),
            ride_count.alias("rides"),
            percent(count_if(~is_refund & terms.is_paid()), ride_count).alias(
                "adjusted_rate"
            ),
        )
    )


def second_fee_compliance(
    zone_trips: DataFrame, start_year: int = AUDIT_YEAR
) -> DataFrame:
    """Count zone trips by CBD congestion fee status and surcharge status, per service and month from ``start_year``.

    ``fee_compliance_rate`` covers the service's whole month. As with the surcharge, unrecorded fees lower the rate.
    """
    fee = col("cbd_congestion_fee")
    trip_count = col("trip_count")
    month_window = Window.partitionBy("taxi_type", "pickup_month")
    paid_count = when(col("fee_status") == "paid", trip_count).otherwise(0)
    return (
        zone_trips.filter(terms.pickup_year() >= start_year)
        .groupBy(
            "taxi_type",
            terms.pickup_month().alias("pickup_month"),
            terms.payment_status(fee).alias("fee_status"),
            terms.payment_status(col("congestion_surcharge")).alias("surcharge_status"),
        )
        .agg(count("*").alias("trip_count"), F.sum(fee).alias("fee_sum"))
        .withColumn(
            "fee_compliance_rate",
            percent(
                F.sum(paid_count).over(month_window),
                F.sum(trip_count).over(month_window),
            ),
        )
    )
