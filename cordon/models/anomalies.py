"""Anomaly scoring for fraud that fixed thresholds miss: inflated fares, detours, idling meters and unusual charges.

Each signal compares one trip metric with a peer group, such as the fare with that of trips of the same distance and
rate code. Baselines use the median and a quantile-based spread, which are robust to outliers. Each group's baseline
is shrunk towards that of its parent group, more strongly for smaller groups, and an unseen group falls back to the
parent baseline.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

from cordon.functions.hashing import row_hash
from cordon.functions.terms import ROUTE_COLUMNS
from cordon.operators.revenue import ADDITIONAL_CHARGE_COLUMNS, unreconciled_amount
from cordon.operators.rows import union_all
from cordon.session import materialize

BASELINE_PARTITION_COLUMNS = ("signal", "depth")
SOURCE_COLUMNS = ("ratecodeid", "payment_type", *ADDITIONAL_CHARGE_COLUMNS)
# One-sided tail probability of a normal distribution at one standard deviation.
_ONE_SIGMA_TAIL = 0.1587
_BINS_PER_MIN_SPREAD = 5
# Distances within a bin differ by less than 20%.
_DISTANCE_BINS_PER_LOG_MILE = 6
# Trip counts at which a group's own centre or spread gets the same weight as its parent's.
_CENTRE_PRIOR_TRIPS = 5
_SPREAD_PRIOR_TRIPS = 20
_MAX_BROADCAST_BASELINES = 200_000


class Signal(NamedTuple):
    """A trip metric, the columns that define its nested peer groups from coarse to fine, and its minimum spread."""

    name: str
    value: Column
    peers: Sequence[Column]
    least_spread: float

    def groups(self) -> list[Column]:
        """Return a trip's peer group keys, from the global group to the most specific."""
        return [
            row_hash([lit(depth), *self.peers[:depth]])
            for depth in range(len(self.peers) + 1)
        ]


def _clipped_log(column: str, least: float) -> Column:
    """Return the log of ``column`` clipped below at ``least``. On a log scale, doubling and halving deviate equally."""
    return log(when(col(column) < least, least).otherwise(col(column)))


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log1p, which is nearly linear around zero and logarithmic for large magnitudes."""
    return signum(value) * log1p(F.least(F.abs(value), lit(sys.float_info.max)))


def build_signals() -> list[Signal]:
    """Return the anomaly signals. The fare and tip signals are null for refunds."""
    log_miles = _clipped_log("trip_distance", least=0.01)
    fare = col("fare")
    distance_bin = floor(_DISTANCE_BINS_PER_LOG_MILE * log_miles)
    # Divide fares and durations by miles + 1 (for fixed overhead), so trips of rare distances compare with all others.
    log_divisor = coalesce(log1p(exp(log_miles)), lit(0.0))
    return [
        Signal(
            "fare_for_distance",
            log(fare) - log_divisor,
            [distance_bin, col("ratecodeid")],
            0.1,
        ),
        Signal(
            "time_for_distance",
            _clipped_log("duration_minutes", least=0.01) - log_divisor,
            [distance_bin],
            0.1,
        ),
        Signal("distance_for_route", log_miles, list(map(col, ROUTE_COLUMNS)), 0.25),
        Signal("distance", log_miles, [col("taxi_type")], 0.25),
        Signal(
            "tip_share",
            when(fare > 0, _signed_log(col("tip_amount") / fare)),
            [col("payment_type")],
            0.1,
        ),
        Signal(
            "unexplained_total",
            _signed_log(unreconciled_amount()),
            [col("taxi_type")],
            0.5,
        ),
    ]


def fit_baselines(clean_trips: DataFrame) -> DataFrame:
    """Estimate the ``centre`` and ``spread`` of each ``signal`` per ``peers`` group, at every hierarchy ``depth``.

    A single pass builds fine-grained histograms for the most specific groups, which are rolled up to parent groups.
    """
    signal_bins = [
        struct(
            lit(signal.name).alias("signal"),
            lit(signal.least_spread).alias("least_spread"),
            array(*signal.groups()).alias("groups"),
            rint(signal.value * (_BINS_PER_MIN_SPREAD / signal.least_spread)).alias(
                "bin"
            ),
        )
        for signal in build_signals()
    ]
    binned = clean_trips.select(inline(array(*signal_bins))).dropna(subset="bin")
    keys = ["signal", "least_spread", "depth", "peers", "wider"]
    window = Window.partitionBy(keys)
    bin_value = col("bin") * col("least_spread") / _BINS_PER_MIN_SPREAD
    # Round ranks towards the median so that a single outlier never determines the spread of a small group.
    tail_count = ceil(_ONE_SIGMA_TAIL * col("trips"))
    ranks = (tail_count + 1, col("trips") / 2, col("trips") - tail_count)
    low, median, high = (F.min(when(col("up_to") >= rank, bin_value)) for rank in ranks)
    raw_baselines = (
        binned.groupBy(binned.columns)
        .count()
        .select("*", posexplode("groups").alias("depth", "peers"))
        .withColumn("wider", get("groups", col("depth") - 1))
        .groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "trips": F.sum("count").over(window),
                "up_to": F.sum("count").over(window.orderBy("bin")),
            }
        )
        .groupBy(*keys, "trips")
        .agg(
            median.alias("centre"),
            greatest((high - low) / 2, "least_spread").alias("spread"),
        )
    )
    return _shrink_to_parent_groups(materialize(raw_baselines, "own-norms"))


def _shrink_to_parent_groups(raw_baselines: DataFrame) -> DataFrame:
    def shrink(estimate: Column, prior: Column, prior_trips: int) -> Column:
        return prior + (estimate - prior) * col("trips") / (col("trips") + prior_trips)

    columns = [*BASELINE_PARTITION_COLUMNS, "peers", "centre", "spread"]
    centre = shrink(col("centre"), col("wider_centre"), _CENTRE_PRIOR_TRIPS)
    spread = exp(shrink(log("spread"), log("wider_spread"), _SPREAD_PRIOR_TRIPS))
    levels = [raw_baselines.filter(col("depth") == 0).select(columns)]
    for _ in range(max(len(signal.peers) for signal in build_signals())):
        parents = (
            levels[-1]
            .drop("depth")
            .toDF("signal", "wider", "wider_centre", "wider_spread")
        )
        shrunk = raw_baselines.join(parents, ["signal", "wider"]).withColumns(
            {"centre": centre, "spread": spread}
        )
        levels.append(shrunk.select(columns))
    return union_all(levels)


def score_trips(
    trips: DataFrame, baselines: DataFrame, threshold: float = 6
) -> DataFrame:
    """Add ``anomaly_score``, the ``main_signal`` that produced it, and an ``is_anomaly`` flag.

    The score is the largest absolute robust z-score against the most specific available baselines, or 0 if all signals
    are null. Coarse groups are few and hold most trips, so baselines are counted per level and small levels broadcast.
    """
    sizes = {
        (name, depth): count
        for name, depth, count in baselines.groupBy(*BASELINE_PARTITION_COLUMNS)
        .count()
        .collect()
    }
    scored = trips
    for signal in build_signals():
        joined, baseline_cols = scored, []
        for depth, key in enumerate(signal.groups()):
            level = baselines.filter(
                (col("signal") == signal.name) & (col("depth") == depth)
            )
            level = level.select(
                "peers", struct("centre", "spread").alias(f"norm_{depth}")
            )
            level = (
                broadcast(level)
                if sizes.get((signal.name, depth), 0) <= _MAX_BROADCAST_BASELINES
                else level
            )
            joined = joined.withColumn("peers", key).join(level, "peers", "left")
            baseline_cols = [f"norm_{depth}", *baseline_cols]
        baseline = coalesce(*baseline_cols)
        scored = joined.select(
            *scored.columns,
            (F.abs(signal.value - baseline.centre) / baseline.spread).alias(
                signal.name
            ),
        )
    signal_names = [signal.name for signal in build_signals()]
    score = col("anomaly_score")
    return scored.withColumn("anomaly_score", greatest(lit(0.0), *signal_names)).select(
        *trips.columns,
        score,
        coalesce(*[when(col(name) == score, name) for name in signal_names]).alias(
            "main_signal"
        ),
        (score >= threshold).alias("is_anomaly"),
    )
