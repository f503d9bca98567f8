"""Control totals over stored trips, used to verify that a job has not dropped or duplicated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    isnull,
    lit,
    month,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cordon.functions import terms
from cordon.operators.fraud import flagged


def _trip_count() -> Column:
    return count("*").alias("trip_count")


def _total_sum() -> Column:
    return F.sum("total_amount").alias("total_sum")


def _flagged_trips() -> Column:
    return count_if(flagged()).alias("flagged_trips")


def summarize_files(trips: DataFrame, *group_columns: str) -> DataFrame:
    """Return the row count, pickup time range and distinct pickup location count per file."""
    return trips.groupBy("source_file", *group_columns).agg(
        count("*").alias("row_count"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        count_distinct("pickup_loc").alias("pickup_locations"),
    )


def summarize_real_and_imputed(raw_trips: DataFrame) -> DataFrame:
    """Return the real trip count, real fare total and imputed trip count per service and calendar month."""
    is_real = col("source_file").isNotNull()
    return raw_trips.groupBy("taxi_type", month("pickup_time").alias("month")).agg(
        count_if(is_real).alias("real_trips"),
        F.sum(when(is_real, col("fare"))).alias("real_fare"),
        count_if(~is_real).alias("imputed_trips"),
    )


def summarize_classified_trips(classified_trips: DataFrame) -> DataFrame:
    """Return the stored trip count, flagged trip count and total amount per file, excluding imputed trips."""
    real_trips = classified_trips.filter(col("source_file").isNotNull())
    return real_trips.groupBy("source_file").agg(
        count("*").alias("stored_trips"), _flagged_trips(), _total_sum()
    )


def summarize_fraud_reasons(classified_trips: DataFrame) -> DataFrame:
    """Return the trip count and total amount per file and fraud reason."""
    return classified_trips.groupBy("source_file", "fraud_reason").agg(
        _trip_count(), _total_sum()
    )


def summarize_file_versions(trips: DataFrame) -> DataFrame:
    """Return the trip count, count of trips that paid the surcharge, and total amount per file and delivery."""
    paid_count = count_if(terms.is_paid()).alias("paid_trips")
    return trips.groupBy("source_file", "delivered_at").agg(
        _trip_count(), paid_count, _total_sum()
    )


def summarize_monthly_arrivals(stored_trips: DataFrame) -> DataFrame:
    """Count total, flagged, late-arriving and early-arriving trips and their files, per service and pickup month."""
    return stored_trips.groupBy("taxi_type", "year", "month").agg(
        _trip_count(),
        _flagged_trips(),
        count_if(terms.file_month() > terms.pickup_month()).alias("late_trips"),
        count_if(terms.file_month() < terms.pickup_month()).alias("early_trips"),
        count_distinct("source_file").alias("file_count"),
    )


def column_totals(
    df: DataFrame, table_name: str, share_scan: bool = False
) -> DataFrame:
    """Compute each column's row count, null count and sum (numeric columns only) in a single pass.

    With ``share_scan`` the totals run as a scalar subquery, so Spark can merge subqueries on the same rows into one scan.
    """
    column_stats = [
        struct(
            lit(field.name),
            count("*"),
            count_if(isnull(field.name)),
            F.sum(
                (
                    col(field.name)
                    if isinstance(field.dataType, NumericType)
                    else lit(None)
                ).cast("double")
            ),
        )
        for field in df.schema
    ]
    summary = df.agg(array(*column_stats).alias("columns"))
    if share_scan:
        summary = df.sparkSession.range(1, numPartitions=1).select(
            summary.scalar().alias("columns")
        )
    totals = summary.select(lit(table_name), inline_outer("columns"))
    return totals.toDF(
        "table_name", "column_name", "row_count", "null_count", "value_sum"
    )
