"""The audit's business definitions, as column expressions over the common trip schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, substring, try_divide, when

from cordon.functions.clock import month_start, weekday, within_months
from cordon.settings import Comparison

ROUTE_COLUMNS = ["pickup_loc", "dropoff_loc"]


def is_paid() -> Column:
    """Check if the surcharge was collected."""
    return col("congestion_surcharge") > 0


def is_unpaid() -> Column:
    """Check if the surcharge is zero or negative (refunded)."""
    return col("congestion_surcharge") <= 0


def is_payment_unknown() -> Column:
    """Check if the surcharge is null. These trips lower the compliance rate but are never counted as unpaid."""
    return col("congestion_surcharge").isNull()


def payment_status(charge: Column) -> Column:
    """Classify a charge as ``paid``, ``unpaid`` or ``unknown``, using the same rules as for the surcharge."""
    return when(charge > 0, "paid").when(charge <= 0, "unpaid").otherwise("unknown")


def tip_share() -> Column:
    """Return the total minus fare and surcharge as a fraction of the fare, or 0 unless the total is positive."""
    implied_tip = col("total_amount") - col("fare") - col("congestion_surcharge")
    return when(col("total_amount") > 0, try_divide(implied_tip, "fare")).otherwise(0.0)


def pickup_date() -> Column:
    return col("pickup_time").cast("date")


def pickup_month() -> Column:
    """Return the first day of the pickup month."""
    return month_start(col("pickup_time"))


def pickup_year() -> Column:
    return F.year(pickup_date())


def pickup_weekday() -> Column:
    """Return the pickup day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return weekday(col("pickup_time"))


def pickup_hour() -> Column:
    return hour("pickup_time")


def file_month() -> Column:
    """Parse the month from a source file name such as ``..._2025-03.parquet`` and return its first day."""
    return substring("source_file", -len("YYYY-MM.parquet"), len("YYYY-MM")).try_cast(
        "date"
    )


def in_file_month() -> Column:
    """Check if the pickup month matches the file month, to exclude late-arriving rows and incorrect meter clocks."""
    return pickup_month() == file_month()


def in_comparison_period(comparison: Comparison) -> Column:
    """Check if the pickup falls in either period of a year-over-year comparison."""
    before, after = (
        within_months(
            col("pickup_time"), year, comparison.first_month, comparison.last_month
        )
        for year in comparison.years
    )
    return before | after
