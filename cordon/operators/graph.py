"""Graph algorithms implemented as iterative joins and aggregations over ``src``/``dst`` edge lists.

Each algorithm runs to convergence with no iteration limit. State is materialized to shared storage between
iterations, which truncates the query plan and limits recomputation after an executor failure to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from cordon.functions.stats import sum_if
from cordon.operators.rows import union_all
from cordon.session import materialize

_RELAXATIONS_PER_PASS = 4
_WALK_STEPS_PER_PASS = 10
# Sentinel ID that does not collide with any location ID.
_HUB_NODE_ID = -(2**63)


def shortest_paths(
    edges: DataFrame, sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum total ``cost`` from each ``origin`` to every reachable ``node`` using Bellman-Ford.

    ``sources`` lists the start nodes of each origin. Edge costs must be non-negative. The ``by`` columns identify
    independent graphs. Only paths that improved in the previous relaxation are extended.
    """
    edges = materialize(edges, "edges")
    nodes = (
        sources.select(*by, "node")
        .unionByName(edges.select(*by, col("dst").alias("node")))
        .distinct()
    )
    out_edges = edges.select(
        *by,
        col("src").alias("node"),
        lit(True).alias("improved"),
        "dst",
        col("cost").alias("step_cost"),
    )
    # Self-loops carry existing paths forward, so each relaxation needs a single join and no union.
    self_loops = nodes.select(
        *by,
        "node",
        explode(lit([True, False])).alias("improved"),
        col("node").alias("dst"),
    )
    transitions = materialize(
        out_edges.unionByName(self_loops, allowMissingColumns=True), "moves"
    )

    min_cost = F.min(col("cost") + coalesce("step_cost", lit(0.0)))
    previous_cost = F.min(when(isnull("step_cost"), col("cost")))
    paths = sources.select(
        *by, "origin", "node", lit(0.0).alias("cost"), lit(True).alias("improved")
    )
    while not paths.filter("improved").isEmpty():
        # Origins are independent, so partitioning by origin avoids further shuffles within the iteration.
        paths = paths.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, *by, "origin"
        )
        for _ in range(_RELAXATIONS_PER_PASS):
            paths = (
                paths.join(transitions, [*by, "node", "improved"])
                .groupBy(*by, "origin", col("dst").alias("node"))
                .agg(
                    min_cost.alias("cost"),
                    (~min_cost.eqNullSafe(previous_cost)).alias("improved"),
                )
            )
        paths = materialize(paths, "paths")
    return paths.drop("improved")


def compute_transit_loads(
    edges: DataFrame, flows: DataFrame, load_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum the ``load_cols`` routed through each intermediate ``node`` by flows from ``src`` to ``dst``.

    Each flow is divided equally among its minimum-hop paths; flows with no path contribute nothing. Flows are split
    in two at intermediate nodes, longest first, until only single edges remain. Paths are never enumerated, and the
    iteration count is logarithmic in the longest path. The ``by`` columns group flows on the same graph.
    """

    def segment(src_col: str, dst_col: str) -> Column:
        return struct(col(src_col).alias("src"), col(dst_col).alias("dst"))

    # A node's transit load is stored as a self-loop flow, which is never split again.
    split_segments = array(
        segment("src", "via"), segment("via", "via"), segment("via", "dst")
    )
    segments = when(isnull("via"), array(segment("src", "dst"))).otherwise(
        split_segments
    )
    flows = flows.filter(col("src") != col("dst"))
    for waypoints in reversed(_build_waypoints(edges)):
        flows = (
            flows.join(waypoints, ["src", "dst"], "left")
            .select(
                *by,
                *load_cols,
                coalesce("share", lit(1.0)).alias("share"),
                inline(segments),
            )
            .groupBy(*by, "src", "dst")
            .agg(*[F.sum(col(name) * col("share")).alias(name) for name in load_cols])
        )
    transit_flows = flows.filter(col("src") == col("dst"))
    return transit_flows.select(
        *by, col("src").alias("node"), *[col(name).cast("double") for name in load_cols]
    )


def _build_waypoints(edges: DataFrame) -> list[DataFrame]:
    """Build a waypoint table for each ``hops`` in 1, 2, 4, ..., covering pairs at a distance in (hops, 2 * hops].

    Each pair has one row per ``via`` node reached after ``hops`` edges, with its ``share`` of the shortest paths.
    """
    not_self_loop = col("src") != col("dst")
    pair_window = Window.partitionBy("src", "dst")
    steps, path_count = col("steps"), col("ways")
    direct_paths = edges.filter(not_self_loop).select(
        "src", "dst", lit(1).alias("steps"), lit(1.0).alias("ways")
    )
    paths = materialize(direct_paths.distinct(), "chains")
    waypoint_levels = []
    hops = 1
    while not (prefixes := paths.filter(steps == hops)).isEmpty():
        waypoints = (
            prefixes.select(
                "src", col("dst").alias("via"), path_count.alias("head_ways")
            )
            .join(paths.withColumnRenamed("src", "via"), "via")
            .filter(not_self_loop)
            .join(paths.select("src", "dst"), ["src", "dst"], "left_anti")
            .select(
                "src",
                "via",
                "dst",
                (steps + hops).alias("steps"),
                (path_count * col("head_ways")).alias("ways"),
            )
            .withColumn("fewest", F.min(steps).over(pair_window))
            .filter(steps == col("fewest"))
            .select(
                "src",
                "via",
                "dst",
                steps,
                path_count,
                (path_count / F.sum(path_count).over(pair_window)).alias("share"),
            )
        )
        waypoint_levels.append(materialize(waypoints, "waypoints"))
        new_paths = (
            waypoint_levels[-1]
            .groupBy("src", "dst", "steps")
            .agg(F.sum(path_count).alias("ways"))
        )
        paths = materialize(paths.unionByName(new_paths), "chains")
        hops = 2 * hops
    return waypoint_levels


def page_rank(
    edges: DataFrame, by: Sequence[str], damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank of every ``node`` as ``rank``, for each graph identified by the ``by`` columns.

    Self-loops slow convergence, so the random walk only follows transitions to other nodes. A node's rank is its
    arrival probability weighted by its expected dwell time in steps.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(_compute_node_stats(edges, by, damping), "nodes")
    distribution = _compute_stationary_distribution(
        materialize(_build_transitions(edges, nodes, by, damping), "moves"),
        by,
        tolerance,
    )
    visits = distribution.join(nodes, [*by, "node"]).withColumn(
        "visits", col("mass") * col("dwell")
    )
    totals = visits.groupBy(*by).agg(F.sum("visits").alias("total"))
    return visits.join(totals, list(by)).select(
        *by, "node", (col("visits") / col("total")).alias("rank")
    )


def _compute_node_stats(
    edges: DataFrame, by: Sequence[str], damping: float
) -> DataFrame:
    """Compute each node's weighted out-degree (``outflow``) and mean steps per visit given self-loops (``dwell``)."""
    weight = col("weight")
    is_outgoing = col("node") == col("src")
    outflow = sum_if(is_outgoing, weight)
    self_loop_weight = sum_if(col("src") == col("dst"), weight)
    dwell = coalesce(
        try_divide(outflow, outflow - damping * self_loop_weight), lit(1.0)
    )
    endpoints = edges.withColumn("node", explode(array_distinct(array("src", "dst"))))
    return endpoints.groupBy(*by, "node").agg(
        outflow.alias("outflow"), dwell.alias("dwell")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, by: Sequence[str], damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) of moving to ``dst`` on leaving each ``node``.

    Teleports and all transitions from dangling nodes go through a virtual hub node, so each step is a plain join and
    sum with no global total to redistribute. The hub retains half of its mass to prevent oscillation in graphs
    made up mostly of dangling nodes.
    """
    graph_sizes = nodes.groupBy(*by).agg(count("*").alias("size"))
    hub = lit(_HUB_NODE_ID)
    outflow = col("outflow")
    dwell = col("dwell")
    out_edges = (
        edges.filter(col("src") != col("dst"))
        .withColumnRenamed("src", "node")
        .join(nodes, [*by, "node"])
    )
    return union_all(
        transitions.toDF(*by, "node", "dst", "chance")
        for transitions in (
            out_edges.select(
                *by, "node", "dst", dwell * damping * col("weight") / outflow
            ),
            nodes.select(
                *by,
                "node",
                hub,
                when(outflow > 0, dwell * (1 - damping)).otherwise(1.0),
            ),
            nodes.join(graph_sizes, list(by)).select(
                *by, hub, "node", 0.5 / col("size")
            ),
            graph_sizes.select(*by, hub, hub, lit(0.5)),
        )
    )


def _compute_stationary_distribution(
    transitions: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Run power iteration from the hub until the L1 change in mass over a full pass is below ``tolerance``."""
    join_keys = [*by, "node"]
    mass = transitions.filter(col("node") == _HUB_NODE_ID).select(
        *by, col("dst").alias("node"), col("chance").alias("mass")
    )
    while True:
        previous = mass.withColumnRenamed("mass", "previous")
        for _ in range(_WALK_STEPS_PER_PASS):
            contributions = mass.join(transitions, join_keys).groupBy(
                *by, col("dst").alias("node")
            )
            mass = contributions.agg(F.sum(col("mass") * col("chance")).alias("mass"))
        mass = materialize(mass, "walk")
        delta = (
            mass.join(previous, join_keys)
            .agg(F.sum(F.abs(col("mass") - col("previous"))))
            .first()[0]
            or 0.0
        )
        if delta < tolerance:
            return mass


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node in its ``component``.

    Nodes may be of any orderable type. Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). The iteration count is logarithmic in path length, and the edge count
    never grows.
    """
    oriented_edges = materialize(_orient_edges(edges, "src", "dst"), "links")
    while not _is_star_forest(oriented_edges):
        symmetric_edges = oriented_edges.unionByName(oriented_edges.toDF("dst", "src"))
        large_star = _orient_edges(
            _with_min_neighbor(symmetric_edges).filter(col("dst") > col("src")),
            "dst",
            "least",
        )
        small_star = _with_min_neighbor(large_star).withColumn(
            "member", explode(array("src", "dst"))
        )
        oriented_edges = materialize(
            _orient_edges(small_star, "member", "least"), "links"
        )
    members = oriented_edges.select(
        explode(array("src", "dst")).alias("node"), col("dst").alias("component")
    )
    return members.distinct()


def _orient_edges(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Orient each pair from its larger to its smaller node, dropping self-loops and duplicates."""
    edges = pairs.select(
        greatest(left_col, right_col).alias("src"),
        least(left_col, right_col).alias("dst"),
    )
    return edges.filter(col("src") != col("dst")).distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.join(
        edges.groupBy("src").agg(least("src", F.min("dst")).alias("least")), "src"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        bool_or(col("end") == 0).alias("points_down"), count("*").alias("degree")
    )
    return degrees.filter(col("points_down") & (col("degree") > 1)).isEmpty()
