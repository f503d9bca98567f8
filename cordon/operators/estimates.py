"""Approximate aggregations in bounded memory, using Spark's mergeable sketches and sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    split,
    sqrt,
    try_divide,
)

from cordon import schemas
from cordon.functions import terms
from cordon.functions.hashing import row_hash, deterministic_uniform
from cordon.functions.stats import Z_95, percent
from cordon.operators.rows import with_column_once
from cordon.settings import SEED

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give a 16 KB distinct-count sketch with a standard error under 1%.
SKETCH_LOG2_REGISTERS = 14
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5


def speed_quantiles(clean_trips: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th speed percentiles per pickup location."""
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "speed_mph", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        clean_trips.dropna(subset="speed_mph")
        .groupBy("pickup_loc")
        .agg(
            count("*").alias("trip_count"),
            *[
                estimates[index].alias(f"speed_p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def build_file_sketches(trips: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of distinct trips for each file."""
    file_groups = with_column_once(
        trips, "trip", row_hash(schemas.TRIP_SCHEMA)
    ).groupBy("source_file", "taxi_type")
    return file_groups.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("trip", SKETCH_LOG2_REGISTERS).alias("sketch"),
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Merge file sketches into row counts and distinct trip estimates per file, per service and overall (``all``)."""
    scoped_sketches = sketches.withColumn(
        "scope", explode(array("source_file", "taxi_type", lit("all")))
    )
    return scoped_sketches.groupBy("scope").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trips"),
    )


def find_frequent_unpaid_routes(
    zone_trips: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find all vendor-route combinations with at least ``min_share`` of unpaid trips, and none with under half that.

    A single pass builds a frequent-items sketch with an error below ``min_share / 8``. The cutoff is the midpoint
    between ``min_share / 2`` and ``min_share``.
    """
    key_columns = ["vendor_id", *terms.ROUTE_COLUMNS]
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_share)
    top_items = call_function(
        "approx_top_k",
        concat_ws(" ", *key_columns),
        lit(num_candidates),
        lit(num_counters),
    )
    key_values = split("item", " ").cast("array<bigint>")
    return (
        zone_trips.filter(terms.is_unpaid())
        .dropna(subset=key_columns)
        .agg(count("*").alias("total"), top_items.alias("items"))
        .select("total", inline("items"))
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(
            *[key_values[index].alias(name) for index, name in enumerate(key_columns)],
            col("count").alias("unpaid_estimate"),
        )
    )


def estimate_compliance(
    zone_trips: DataFrame,
    key_columns: Sequence[str],
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate each service's compliance rate and its 95% margin of error from a deterministic sample.

    Sampling hashes ``key_columns``, which should distinguish duplicate rows. This avoids shuffling the trips.
    """
    is_sampled = col("draw") < fraction
    sample_size = count_if(is_sampled)
    rate = percent(count_if(is_sampled & terms.is_paid()), sample_size)
    return (
        zone_trips.withColumn("draw", deterministic_uniform(key_columns, seed))
        .groupBy("taxi_type")
        .agg(
            sample_size.alias("sample_trips"),
            rate.alias("rate_estimate"),
            (Z_95 * sqrt(try_divide(rate * (100 - rate), sample_size))).alias("margin"),
        )
    )
