"""Detect near-duplicate trips that a meter resent with slightly different timestamps.

Each row is a point (x, y) of pickup and drop-off time on a grid whose cell width equals the tolerance. Points in the
same cell always match, and points in non-adjacent cells never do. The graph therefore connects cells rather than pairs
of rows, so a trip resent a million times costs about as much as a million distinct trips.

For two adjacent cells, project each point's offsets within its cell onto the direction from the near (source) cell to
the far (destination) cell. Two points match if and only if neither offset of the far point exceeds the near point's.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cordon.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    start_of_day,
)
from cordon.operators.graph import connected_components
from cordon.operators.rows import split_skewed_keys, with_column_once
from cordon.session import materialize

# Columns that are identical between a trip and its resends.
MATCH_KEYS = [
    "taxi_type",
    "vendor_id",
    "pickup_loc",
    "dropoff_loc",
    "trip_distance",
    "fare",
]

_EPOCH = date(1970, 1, 1)
# Grid offsets (dx, dy) that cover each pair of adjacent cells exactly once.
_NEIGHBOR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def cluster_resent_trips(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Transitively cluster trips with equal match keys whose pickup and drop-off times are within the tolerance."""
    cell_width = tolerance_seconds * MICROS_PER_SECOND
    complete_trips = trips.select(*MATCH_KEYS, "pickup_time", "dropoff_time").dropna()
    points = materialize(
        _build_grid_points(
            _drop_isolated_trips(complete_trips, tolerance_seconds), cell_width
        ),
        "resent-candidates",
    )
    cell_pairs = materialize(
        _find_adjacent_cells(points, cell_width), "adjoining-cells"
    )
    edges = (
        cell_pairs.filter("certain")
        .select("src", "dst")
        .union(
            _find_diagonal_edges(cell_pairs.filter("NOT certain"), points, cell_width)
        )
    )
    return (
        points.join(
            connected_components(edges).withColumnRenamed("node", "cell"),
            "cell",
            "left",
        )
        .groupBy(coalesce("component", "cell").alias("cluster"))
        .agg(
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            F.sum("count").alias("row_count"),
        )
        .filter(col("row_count") > 1)
        .select(
            *[f"cluster.{name}" for name in MATCH_KEYS],
            "first_pickup",
            "last_pickup",
            "row_count",
        )
    )


def _drop_isolated_trips(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Drop trips with no matching pickup within the tolerance. This prefilter removes nearly all rows.

    Pickups are sorted per match key and day. Rows near midnight and rows with skewed keys are kept
    unconditionally.
    """
    pickup_time = col("pickup_time")
    second_of_day = col("second")
    partition_keys = ["date", *MATCH_KEYS]
    non_skewed, skewed = split_skewed_keys(
        trips.withColumn("date", pickup_time.cast("date")), partition_keys
    )
    # A hash sorts much faster than the key columns, and a collision only keeps extra rows.
    window = Window.partitionBy(xxhash64(*partition_keys)).orderBy(second_of_day)
    prev_second = lag(second_of_day, default=0).over(window)
    next_second = lead(second_of_day, default=24 * SECONDS_PER_HOUR).over(window)
    return (
        non_skewed.withColumn(
            "second", (pickup_time - start_of_day(pickup_time)).cast("long")
        )
        .withColumn(
            "nearest", least(second_of_day - prev_second, next_second - second_of_day)
        )
        .filter(col("nearest") <= tolerance_seconds)
        .select(skewed.columns)
        .unionByName(skewed)
    )


def _build_grid_points(trips: DataFrame, cell_width: int) -> DataFrame:
    """Count rows per ``cell`` and pickup time, with the pickup offset ``x`` and the min and max drop-off offsets."""
    pickup_micros, dropoff_micros = (
        micros_between(start_of_day(_EPOCH), col(name))
        for name in ("pickup_time", "dropoff_time")
    )
    x = pmod(pickup_micros, cell_width)
    y = pmod("end", cell_width)
    return (
        with_column_once(trips, "end", dropoff_micros)
        .groupBy("pickup_time", (col("end") - y).alias("bottom"), *MATCH_KEYS)
        .agg(
            count("*").alias("count"), F.min(y).alias("min_y"), F.max(y).alias("max_y")
        )
        .withColumns(
            {
                "x": x,
                "cell": struct(
                    (pickup_micros - x).alias("left"), "bottom", *MATCH_KEYS
                ),
            }
        )
        .drop("bottom", *MATCH_KEYS)
    )


def _project_range(
    direction_column: str, min_column: str, max_column: str
) -> tuple[Column, Column]:
    """Return the min and max of an offset range projected onto a direction."""
    bounds = [
        col(direction_column) * col(min_column),
        col(direction_column) * col(max_column),
    ]
    return least(*bounds), greatest(*bounds)


def _find_adjacent_cells(points: DataFrame, cell_width: int) -> DataFrame:
    """Find near (``src``) and far (``dst``) cells whose bounding boxes are within the tolerance on both axes.

    A pair is a ``certain`` edge if all its points are within the tolerance on one axis. This resolves nearly all pairs.
    """
    bounding_box = struct(F.min("x"), F.max("x"), F.min("min_y"), F.max("max_y"))
    cell_bounds = points.groupBy("cell").agg(
        bounding_box.cast("struct<min_x: long, max_x: long, min_y: long, max_y: long>")
    )
    neighbor_offsets = array(
        *[
            struct(lit(dx).alias("dx"), lit(dy).alias("dy"))
            for dx, dy in _NEIGHBOR_OFFSETS
        ]
    )
    far_cell = (
        col("src")
        .withField("left", col("src.left") + col("dx").cast("long") * cell_width)
        .withField("bottom", col("src.bottom") + col("dy").cast("long") * cell_width)
    )

    def build_tolerance_conditions(axis: str) -> tuple[Column, Column]:
        near_min, near_max = _project_range(
            f"d{axis}", f"near.min_{axis}", f"near.max_{axis}"
        )
        far_min, far_max = _project_range(
            f"d{axis}", f"far.min_{axis}", f"far.max_{axis}"
        )
        return far_min <= near_max, far_max <= near_min

    (any_match_x, all_match_x), (any_match_y, all_match_y) = build_tolerance_conditions(
        "x"
    ), build_tolerance_conditions("y")
    # A leading numeric join key makes the sort several times faster than the struct key alone.
    sort_key = xxhash64("dst")
    return (
        cell_bounds.toDF("src", "near")
        .select("*", inline(neighbor_offsets))
        .withColumn("dst", far_cell)
        .withColumn("sort_key", sort_key)
        .join(
            cell_bounds.toDF("dst", "far").withColumn("sort_key", sort_key),
            ["sort_key", "dst"],
        )
        .filter(any_match_x & any_match_y)
        .select("src", "dst", "dx", "dy", (all_match_x | all_match_y).alias("certain"))
    )


def _find_diagonal_edges(
    cell_pairs: DataFrame, points: DataFrame, cell_width: int
) -> DataFrame:
    """Find diagonal cell pairs in which the same two points are within the tolerance on both axes.

    Sweeps over x, first within narrow stripes and then across them, so a dense cell is spread over many tasks.
    """
    projected_min_y, projected_max_y = _project_range("dy", "min_y", "max_y")
    is_far_cell = col("cell") == col("dst")
    stripe_window = Window.partitionBy("stripe", "src", "dst").orderBy("x")
    preceding_stripes_window = (
        Window.partitionBy("src", "dst")
        .orderBy("stripe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cell_pairs.withColumn("cell", explode(array("src", "dst")))
        .join(points, "cell")
        .withColumns(
            {
                "near_y": when(~is_far_cell, projected_max_y),
                "far_y": when(is_far_cell, projected_min_y),
            }
        )
        .withColumn("stripe", floor(col("x") / math.isqrt(cell_width)))
        .withColumn("within", F.min("far_y").over(stripe_window) <= col("near_y"))
        .groupBy("stripe", "src", "dst")
        .agg(
            bool_or("within").alias("within"),
            F.max("near_y").alias("near_y"),
            F.min("far_y").alias("far_y"),
        )
        .withColumn(
            "across", F.min("far_y").over(preceding_stripes_window) <= col("near_y")
        )
        .filter(col("within") | col("across"))
        .select("src", "dst")
    )
