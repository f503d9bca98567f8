"""Scale a historical origin-destination matrix to recent location totals using iterative proportional fitting."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, log, pmod, sequence

from cordon.functions.terms import ROUTE_COLUMNS
from cordon.operators.rows import union_all
from cordon.session import materialize
from cordon.settings import Donor

# Additive smoothing gives every route a non-zero prior, which guarantees that the fit converges.
SMOOTHING_TRIPS = 0.01
_ITERATIONS_PER_PASS = 6
_MAX_RELAXATION_FACTOR = 1.8
_GRID_BLOCKS = 16


def balance_flows(
    donor_trips: Mapping[Donor, DataFrame],
    recent_trips: DataFrame,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Scale the weighted donor route counts to match each location's pickup and drop-off totals in ``recent_trips``.

    Returns ``prior_trips`` and ``balanced_trips`` for every combination of origin and destination in ``recent_trips``.
    Trips are scanned once; fitting runs on the aggregated table, whose size depends on the number of locations.
    """
    historical_counts = union_all(
        _count_trips_by_route(trips).withColumn("count", col("count") * donor.fraction)
        for donor, trips in donor_trips.items()
    )
    prior = coalesce("history", lit(0.0)) + SMOOTHING_TRIPS
    od_matrix = (
        _build_target_grid(
            materialize(_count_trips_by_route(recent_trips), "recent-routes")
        )
        .join(
            historical_counts.groupBy(ROUTE_COLUMNS).agg(
                F.sum("count").alias("history")
            ),
            ROUTE_COLUMNS,
            "left",
        )
        .withColumns({"prior_trips": prior, "balanced_trips": prior})
        .drop("history")
    )
    return _fit_to_marginals(od_matrix, tolerance).select(
        *ROUTE_COLUMNS, "prior_trips", "balanced_trips"
    )


def _fit_to_marginals(od_matrix: DataFrame, tolerance: float) -> DataFrame:
    """Alternately rescale origins and destinations until all scaling factors are within ``tolerance`` of 1.

    A dominant route slows convergence, so factors are raised to an adaptive ``relaxation`` exponent. Whenever the
    error fails to decrease, the cap on that exponent is lowered towards 1, where convergence is guaranteed.
    """
    relaxation = 1.0
    max_relaxation = _MAX_RELAXATION_FACTOR
    previous_error = math.inf
    while True:
        for location_column in ROUTE_COLUMNS * _ITERATIONS_PER_PASS:
            marginal = F.sum("balanced_trips").over(Window.partitionBy(location_column))
            od_matrix = od_matrix.withColumn(
                "factor", col(f"{location_column}_target") / marginal
            )
            od_matrix = od_matrix.withColumn(
                "balanced_trips", col("balanced_trips") * F.pow("factor", relaxation)
            )
        od_matrix = materialize(od_matrix, "balanced-flows")
        error = od_matrix.agg(F.max(F.abs(log("factor")))).first()[0] or 0.0
        if error <= tolerance:
            return od_matrix
        convergence_rate = (error / previous_error) ** (1 / _ITERATIONS_PER_PASS)
        previous_error = error
        if convergence_rate >= 1:
            relaxation = 1.0
            max_relaxation = (1 + max_relaxation) / 2
        else:
            relaxation = min(
                _estimate_relaxation_factor(relaxation, convergence_rate),
                max_relaxation,
            )


def _estimate_relaxation_factor(relaxation: float, convergence_rate: float) -> float:
    """Apply Hageman and Young's adaptive over-relaxation rule. ``convergence_rate`` is the error ratio per iteration."""
    if convergence_rate <= (relaxation - 1) ** 0.75:
        return relaxation
    unrelaxed_rate = (convergence_rate + relaxation - 1) ** 2 / (
        convergence_rate * relaxation**2
    )
    return 2 / (1 + math.sqrt(max(1 - unrelaxed_rate, 0)))


def _count_trips_by_route(trips: DataFrame) -> DataFrame:
    return trips.dropna(subset=ROUTE_COLUMNS).groupBy(ROUTE_COLUMNS).count()


def _build_target_grid(route_counts: DataFrame) -> DataFrame:
    """Cross join origins and destinations with their target totals, in blocks so that no task holds the whole table."""
    origins, destinations = (
        route_counts.groupBy(column).agg(F.sum("count").alias(f"{column}_target"))
        for column in ROUTE_COLUMNS
    )
    all_block_ids = explode(sequence(lit(0), lit(_GRID_BLOCKS - 1)))
    block_id = pmod(F.hash("dropoff_loc"), lit(_GRID_BLOCKS))
    destination_blocks = destinations.withColumn("block", block_id)
    return (
        origins.withColumn("block", all_block_ids)
        .join(destination_blocks, "block")
        .drop("block")
    )
