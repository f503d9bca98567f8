"""Revenue analysis: refund netting, reconciliation of totals, fare outliers and tips."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from cordon.functions import terms
from cordon.functions.stats import to_cents, correlation
from cordon.session import materialize

# A refund matches the original trip on these columns and negates its amounts.
TRIP_KEYS = [
    "taxi_type",
    "vendor_id",
    "pickup_time",
    "dropoff_time",
    "pickup_loc",
    "dropoff_loc",
]
# Components of the total other than the fare and surcharge.
ADDITIONAL_CHARGE_COLUMNS = (
    "extra",
    "tip_amount",
    "tolls_amount",
    "cbd_congestion_fee",
)
_CHARGE_COLUMNS = ("fare", "congestion_surcharge", *ADDITIONAL_CHARGE_COLUMNS)
_MAX_CENTS = 2**63 - 1
CARD_PAYMENT = 1
OUTLIER_IQR_MULTIPLIER = 3


def refund_netting(trips: DataFrame) -> DataFrame:
    """Count charges, refunds and orphan refunds, and sum the unrefunded charges, per service and month.

    Matching is one-to-one, so counts per trip key and amount are sufficient and no join is needed.
    """
    total = col("total_amount")
    transaction_counts = (
        trips.filter(total != 0)
        .groupBy(*TRIP_KEYS, F.abs(total).alias("amount"))
        .agg(count_if(total > 0).alias("charges"), count_if(total < 0).alias("refunds"))
    )
    matched_count = least("charges", "refunds")
    return transaction_counts.groupBy(
        "taxi_type", terms.pickup_month().alias("pickup_month")
    ).agg(
        F.sum("charges").alias("charges"),
        F.sum("refunds").alias("refunds"),
        F.sum(col("refunds") - matched_count).alias("orphan_refunds"),
        F.sum((col("charges") - matched_count) * col("amount")).alias("net_total"),
    )


def unreconciled_amount() -> Column:
    """Return a trip's total minus the sum of its charges, without rounding. Null charges are treated as 0."""
    return col("total_amount") - reduce(
        add, [coalesce(name, lit(0.0)) for name in _CHARGE_COLUMNS]
    )


def reconcile_totals(trips: DataFrame) -> DataFrame:
    """Reconcile totals against the sum of their charges, each in whole cents, and summarize per service and vendor.

    Trips whose cents overflow 64 bits are compared in dollars instead. ``gap_cents`` is null if it overflows.
    """
    charges_in_cents = {
        f"{name}_cents": to_cents(coalesce(name, lit(0.0))) for name in _CHARGE_COLUMNS
    }
    exact_gap = reduce(
        try_subtract, map(col, charges_in_cents), to_cents(col("total_amount"))
    )
    gap = col("gap")
    approx_gap = coalesce("gap", 100 * unreconciled_amount())
    surcharge_cents = coalesce(
        "congestion_surcharge_cents", 100 * col("congestion_surcharge")
    )
    reconciliation_result = (
        when(isnull("total_amount"), "no_total")
        .when(approx_gap == 0, "balanced")
        .when(approx_gap == -surcharge_cents, "surcharge_left_out")
        .when(approx_gap > 0, "over")
        .otherwise("under")
    )
    gap_cents = when(
        count(gap) == count("*"), F.sum(gap.cast("decimal(19,0)")).try_cast("long")
    )
    return (
        trips.withColumns(charges_in_cents)
        .withColumn("gap", coalesce(exact_gap, to_cents(unreconciled_amount())))
        .groupBy("taxi_type", "vendor_id", reconciliation_result.alias("verdict"))
        .agg(count("*").alias("trip_count"), gap_cents.alias("gap_cents"))
    )


def route_fare_outliers(clean_trips: DataFrame, min_trips: int = 8) -> DataFrame:
    """Return trips whose fare exceeds their route's upper fence, Q3 + 3 * IQR.

    Quartiles are exact. They come from a per-route histogram of fares in cents, which the fare limit keeps small
    even for a heavily skewed route.
    """
    fare_cents = coalesce(to_cents(col("fare")), lit(_MAX_CENTS))
    trips_with_fare = (
        clean_trips.dropna(subset=terms.ROUTE_COLUMNS)
        .filter(col("fare") > 0)
        .withColumn("cents", fare_cents)
    )
    route_window = Window.partitionBy(terms.ROUTE_COLUMNS)

    def quartile(n: int) -> Column:
        return F.min(when(4 * col("up_to") >= n * col("trips"), col("cents")))

    upper_fence = try_add(
        quartile(3),
        try_multiply(quartile(3) - quartile(1), lit(OUTLIER_IQR_MULTIPLIER)),
    )
    route_thresholds = (
        trips_with_fare.groupBy(*terms.ROUTE_COLUMNS, "cents")
        .count()
        .withColumns(
            {
                "trips": F.sum("count").over(route_window),
                "up_to": F.sum("count").over(route_window.orderBy("cents")),
            }
        )
        .filter(col("trips") >= min_trips)
        .groupBy(terms.ROUTE_COLUMNS)
        .agg(upper_fence.alias("fence_cents"))
    )
    return (
        trips_with_fare.join(
            materialize(route_thresholds, "fare-fences"), terms.ROUTE_COLUMNS
        )
        .filter(col("cents") > col("fence_cents"))
        .select(
            "taxi_type",
            "vendor_id",
            "pickup_time",
            *terms.ROUTE_COLUMNS,
            "fare",
            "fence_cents",
        )
    )


def compare_tips_by_surcharge(clean_trips: DataFrame) -> DataFrame:
    """Compare monthly tips, as a percentage of fare, with and without the surcharge. Only card tips are recorded."""
    card_trips = clean_trips.filter(
        (col("payment_type") == CARD_PAYMENT) & (col("fare") > 0)
    )
    tip_pct = 100 * col("tip_amount") / col("fare")
    return (
        card_trips.dropna(subset=["pickup_time", "tip_amount", "congestion_surcharge"])
        .groupBy(terms.pickup_month().alias("pickup_month"))
        .agg(
            count("*").alias("trip_count"),
            avg(when(terms.is_paid(), tip_pct)).alias("tolled_tip_pct"),
            avg(when(terms.is_unpaid(), tip_pct)).alias("untolled_tip_pct"),
            correlation(col("congestion_surcharge"), tip_pct).alias("correlation"),
        )
    )
