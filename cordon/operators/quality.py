"""Data quality checks on the source feeds. Review these before relying on the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from cordon import schemas
from cordon.functions import terms
from cordon.functions.clock import SECONDS_PER_HOUR, seconds_between
from cordon.functions.stats import sum_if
from cordon.operators.deliveries import file_names
from cordon.operators.rows import create_literal_df, with_running_totals
from cordon.operators.zones import with_zone_flags
from cordon.session import materialize

ACCEPTED = "accepted"
PROFILED_COLUMNS = (
    "vendor_id",
    "pickup_loc",
    "dropoff_loc",
    "trip_distance",
    "fare",
    "total_amount",
    "congestion_surcharge",
)


def with_validation_result(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` with the row's first failed validation rule, or ``accepted``. Fraud rules are not applied."""
    validation_result = (
        when(isnull("pickup_time") | isnull("dropoff_time"), "missing_time")
        .when(~terms.in_file_month(), "outside_file_month")
        .when(isnull("pickup_in_zone") | isnull("dropoff_in_zone"), "unknown_location")
        .when(isnull("trip_distance") | (col("trip_distance") < 0), "bad_distance")
        .when(isnull("fare") | (col("fare") < 0), "bad_fare")
        .otherwise(ACCEPTED)
    )
    return with_zone_flags(trips, zones).select(
        *trips.columns, validation_result.alias("verdict")
    )


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per file: null, zero, negative and exact distinct counts, plus minimum and maximum.

    All statistics derive from value frequencies, so the data is scanned once and only those counts are shuffled.
    """

    def to_value_struct(name: str) -> Column:
        # Large IDs lose precision as doubles, so integer columns also keep their exact value.
        exact_value = (
            col(name)
            if isinstance(trips.schema[name].dataType, IntegralType)
            else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            col(name).cast("double").alias("value"),
            exact_value.cast("long").alias("exact"),
        )

    unpivoted = trips.select(
        "source_file", inline(array(*map(to_value_struct, columns)))
    )
    value, count = col("value"), col("count")
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("source_file", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            sum_if(value.isNull(), count).alias("null_count"),
            sum_if(value == 0, count).alias("zero_count"),
            sum_if(value < 0, count).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicated trips with their number of ``copies``, distinct source file count and first source file.

    Each monthly file maps to one bit, so a trip's files fit in a few bitmasks and the aggregation avoids a sort.
    """
    filenames = sorted(file_names(trips))
    file_index = create_literal_df(
        trips.sparkSession,
        enumerate(filenames),
        {"file": "int", "source_file": "string"},
    )
    word_indices = range(len(filenames) // 64 + 1)
    bitmasks = [
        bit_or(expr(f"IF(file DIV 64 = {word}, shiftleft(1L, file % 64), 0)"))
        for word in word_indices
    ]
    return (
        trips.join(file_index, "source_file", "left")
        .groupBy(*schemas.TRIP_SCHEMA)
        .agg(
            F.count("*").alias("copies"),
            sum(map(bit_count, bitmasks)).cast("long").alias("file_count"),
            get(lit(filenames).cast("array<string>"), F.min("file")).alias(
                "first_file"
            ),
        )
        .filter(col("copies") > 1)
    )


def vendor_feed_gaps(trips: DataFrame) -> DataFrame:
    """Find gaps of over 24 hours between pickups per service and vendor, ignoring timestamps outside the file's month.

    Such a gap always runs from the last pickup of one day to the first of another, so only those two are kept per day.
    The window then sorts one row per day regardless of the vendor's trip volume.
    """
    feed_keys = ["taxi_type", "vendor_id"]
    daily_bounds = (
        trips.filter(col("vendor_id").isNotNull() & terms.in_file_month())
        .groupBy(*feed_keys, terms.pickup_date().alias("date"))
        .agg(F.min("pickup_time").alias("first"), F.max("pickup_time").alias("last"))
    )
    previous_pickup = lag("last").over(Window.partitionBy(feed_keys).orderBy("date"))
    return (
        daily_bounds.select(
            *feed_keys,
            previous_pickup.alias("gap_start"),
            col("first").alias("gap_end"),
        )
        .withColumn(
            "gap_hours",
            seconds_between(col("gap_start"), col("gap_end")) / SECONDS_PER_HOUR,
        )
        .filter(col("gap_hours") > 24)
    )


def monthly_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the fares in each file and its service's previous file.

    Trips are pre-aggregated to counts per file and fare, and both cumulative distributions are built from the counts.
    """
    fare_counts = materialize(
        trips.dropna(subset="fare").groupBy("taxi_type", "source_file", "fare").count(),
        "fare-counts",
    )
    service_window = Window.partitionBy("taxi_type").orderBy("source_file")
    file_pairs = (
        fare_counts.groupBy("taxi_type", "source_file")
        .agg(F.sum("count").alias("fare_count"))
        .withColumn("previous_file", lag("source_file").over(service_window))
        .withColumn("previous_count", lag("fare_count").over(service_window))
        .dropna(subset="previous_file")
    )
    pair_cols = ["source_file", "previous_file", "fare_count", "previous_count"]
    is_current = col("file") == col("source_file")
    paired_counts = (
        file_pairs.select(
            *pair_cols, explode(array("source_file", "previous_file")).alias("file")
        )
        .join(
            fare_counts.select(col("source_file").alias("file"), "fare", "count"),
            "file",
        )
        .groupBy(*pair_cols, "fare")
        .agg(
            sum_if(is_current, col("count")).alias("now"),
            sum_if(~is_current, col("count")).alias("before"),
        )
    )
    running_totals = with_running_totals(
        paired_counts,
        pair_cols,
        "fare",
        floor("fare"),
        {"now_up_to": "now", "before_up_to": "before"},
    )
    distance = F.abs(
        col("now_up_to") / col("fare_count")
        - col("before_up_to") / col("previous_count")
    )
    return running_totals.groupBy("source_file", "previous_file", "fare_count").agg(
        F.max(distance).alias("ks_distance")
    )
