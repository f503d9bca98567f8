"""Community detection on the trip graph: find largely self-contained travel districts by modularity optimization."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    least,
    row_number,
    struct,
    when,
)

from cordon.functions.stats import sum_if
from cordon.functions.terms import ROUTE_COLUMNS
from cordon.operators.zones import with_zone_flags
from cordon.session import materialize


class _DistrictAssignment(NamedTuple):
    """An assignment of nodes to districts. ``links`` has one row per node for its own and each adjacent district."""

    links: DataFrame
    modularity: float
    best_gain: float
    movers: int

    def members(self) -> DataFrame:
        return self.links.filter(col("district") == col("target")).select(
            "node", "district", "degree"
        )


def detect_travel_districts(
    clean_trips: DataFrame, zones: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return each connected location's ``trip_ends`` and ``district``, labelled by the district's lowest location ID.

    The greedy search starts from the boroughs and only accepts improvements. It stops when neither moving one location
    nor merging two districts would increase modularity by more than ``tolerance``.
    """
    edges = materialize(_build_edges(clean_trips, zones), "edges")
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    borough_id = F.min("locationid").over(Window.partitionBy("borough"))
    assignment = _evaluate_assignment(
        edges,
        total_weight,
        zones.select(col("locationid").alias("node"), borough_id.alias("district")),
    )
    while True:
        if assignment.best_gain > tolerance:
            assignment = _move_locations(edges, total_weight, assignment, tolerance)
            continue
        merges = _find_disjoint_merges(assignment, total_weight, tolerance)
        if merges.isEmpty():
            break
        assignment = _evaluate_assignment(
            edges, total_weight, _reassign(assignment, merges, "district")
        )
    district_id = F.min("node").over(Window.partitionBy("district"))
    return assignment.members().select(
        col("node").alias("locationid"),
        col("degree").alias("trip_ends"),
        district_id.alias("district"),
    )


def _build_edges(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build edges in both directions per route, plus zero-weight self-loops that link each node to its own district."""
    route_counts = (
        clean_trips.filter(col("pickup_loc") != col("dropoff_loc"))
        .groupBy(ROUTE_COLUMNS)
        .count()
    )
    edge_structs = [
        struct(
            col(src).alias("node"),
            col(dst).alias("other"),
            (col("count") * int(src != dst)).alias("weight"),
        )
        for src in ROUTE_COLUMNS
        for dst in ROUTE_COLUMNS
    ]
    matched_routes = with_zone_flags(route_counts, zones).dropna()
    return (
        matched_routes.select(inline(array(*edge_structs)))
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )


def _evaluate_assignment(
    edges: DataFrame, total_weight: int, members: DataFrame
) -> _DistrictAssignment:
    """Compute an assignment's modularity and the ``gain`` from moving each node to each ``target`` district."""
    is_current_district = col("district") == col("target")
    node_window = Window.partitionBy("node")
    weight, degree, volume = (
        col(name) / total_weight for name in ("weight", "degree", "volume")
    )
    # Edge weight between a node and a district's other members, minus the weight expected under the null model.
    affinity = weight - degree * when(is_current_district, volume - degree).otherwise(
        volume
    )
    links = (
        edges.join(members, "node")
        .join(members.toDF("other", "target"), "other")
        .groupBy("node", "district", "target")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("volume", F.sum("weight").over(Window.partitionBy("target")))
        .withColumn("degree", F.sum("weight").over(node_window))
        .withColumn(
            "gain",
            2
            * (affinity - F.max(when(is_current_district, affinity)).over(node_window)),
        )
        .withColumn(
            "choice", row_number().over(node_window.orderBy(desc("gain"), "target"))
        )
        .withColumn("best_move", (col("choice") == 1) & (col("gain") > 0))
    )
    links = materialize(links, "district-links")
    modularity, best_gain, move_count = links.agg(
        sum_if(is_current_district, weight - degree * volume),
        F.max("gain"),
        count_if("best_move"),
    ).first()
    return _DistrictAssignment(links, modularity, best_gain or 0.0, move_count)


def _reassign(
    assignment: _DistrictAssignment, updates: DataFrame, join_key: str
) -> DataFrame:
    members_with_targets = assignment.members().join(
        updates.select(join_key, "target"), join_key, "left"
    )
    return members_with_targets.select(
        "node", coalesce("target", "district").alias("district")
    )


def _move_locations(
    edges: DataFrame,
    total_weight: int,
    assignment: _DistrictAssignment,
    tolerance: float,
) -> _DistrictAssignment:
    """Apply all improving moves in one batch. Moves can conflict, so retry with the top half, down to the single best."""
    moves = assignment.links.filter("best_move").orderBy(desc("gain"), "node")
    batch_size = assignment.movers
    while True:
        candidate = _evaluate_assignment(
            edges, total_weight, _reassign(assignment, moves.limit(batch_size), "node")
        )
        if batch_size == 1 or candidate.modularity > assignment.modularity + tolerance:
            return candidate
        batch_size //= 2


def _find_disjoint_merges(
    assignment: _DistrictAssignment, total_weight: int, tolerance: float
) -> DataFrame:
    """Find district pairs that are each other's best merge candidate. Pairs are disjoint, so their gains are additive."""
    district_window = Window.partitionBy("district")
    district_edges = assignment.links.groupBy("district", "target", "volume").agg(
        F.sum("weight").alias("weight")
    )
    district_volume = F.sum("weight").over(district_window)
    gain = 2 * (
        col("weight") / total_weight
        - (district_volume / total_weight) * (col("volume") / total_weight)
    )
    return (
        district_edges.withColumn("gain", gain)
        .filter((col("district") != col("target")) & (col("gain") > tolerance))
        .withColumn(
            "choice", row_number().over(district_window.orderBy(desc("gain"), "target"))
        )
        .filter(col("choice") == 1)
        .groupBy(
            greatest("district", "target").alias("district"),
            least("district", "target").alias("target"),
        )
        .count()
        .filter(col("count") == 2)
    )
