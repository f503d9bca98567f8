"""Trip metrics and rule-based fraud detection."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from cordon.functions.clock import SECONDS_PER_HOUR, seconds_between
from cordon.operators.rows import with_column_once
from cordon.settings import FraudLimits


class FraudRule(NamedTuple):
    """A named predicate on a trip and its metrics."""

    reason: str
    test: Column

    def fires(self) -> Column:
        """Return the rule's predicate, treating null as false."""
        return coalesce(self.test, lit(False))


def impossible_speed(max_mph: float) -> FraudRule:
    return FraudRule("Impossible Speed", col("speed_mph") > max_mph)


def short_duration(min_minutes: float) -> FraudRule:
    """Build a rule that flags trips shorter than ``min_minutes``, including zero and negative durations."""
    return FraudRule("Short Duration", col("duration_minutes") < min_minutes)


def stationary_ride() -> FraudRule:
    return FraudRule("Stationary Ride", (col("trip_distance") == 0) & (col("fare") > 0))


def high_fare(max_fare: float) -> FraudRule:
    return FraudRule("High Fare", col("fare") > max_fare)


def build_fraud_rules(limits: FraudLimits = FraudLimits()) -> list[FraudRule]:
    """Build the four default rules, in order of precedence for ``fraud_reason``."""
    return [
        impossible_speed(limits.max_speed_mph),
        short_duration(limits.min_duration_minutes),
        stationary_ride(),
        high_fare(limits.max_fare),
    ]


def rules_or_default(rules: Sequence[FraudRule] | None) -> Sequence[FraudRule]:
    """Return ``rules``, or the default rules if it is ``None``. An empty list flags nothing."""
    return build_fraud_rules() if rules is None else rules


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` and ``speed_mph``. Zero duration gives speed 0; nulls and negative values propagate."""
    trips_with_duration = with_column_once(
        trips, "_seconds", seconds_between(col("pickup_time"), col("dropoff_time"))
    )
    seconds = col("_seconds")
    speed = when(seconds == 0, 0.0).otherwise(
        try_divide("trip_distance", seconds / SECONDS_PER_HOUR)
    )
    return trips_with_duration.withColumns(
        {"duration_minutes": seconds / 60, "speed_mph": speed}
    ).drop("_seconds")


def classify_fraud(
    metrics: DataFrame, rules: Sequence[FraudRule] | None = None
) -> DataFrame:
    """Add ``is_fraud`` (0 or 1) and ``fraud_reason``, taken from the first matching rule."""
    reasons = [when(rule.test, rule.reason) for rule in rules_or_default(rules)]
    first_reason = coalesce(*reasons, lit(None).cast("string"))
    return metrics.withColumns(
        {"is_fraud": first_reason.isNotNull().cast("int"), "fraud_reason": first_reason}
    )


def classify_trips(trips: DataFrame, limits: FraudLimits = FraudLimits()) -> DataFrame:
    """Compute metrics for trips in the common schema and classify them with the default fraud rules."""
    return classify_fraud(trip_metrics(trips), build_fraud_rules(limits))


def fraud_audit(
    metrics: DataFrame, rules: Sequence[FraudRule] | None = None
) -> DataFrame:
    """Return the trips in ``metrics`` that match at least one rule."""
    return metrics.filter(
        reduce(or_, (rule.test for rule in rules_or_default(rules)), lit(False))
    )


def flagged() -> Column:
    return col("is_fraud") == 1


def flagged_trips(classified_trips: DataFrame) -> DataFrame:
    return classified_trips.filter(flagged())


def clean_trips(classified_trips: DataFrame) -> DataFrame:
    """Return the trips not flagged as fraud, which are the input to every report."""
    return classified_trips.filter(col("is_fraud") == 0)


def fraud_count(classified_trips: DataFrame) -> DataFrame:
    """Return a single row with the number of flagged trips."""
    return classified_trips.agg(count_if(flagged()).alias("fraud_count"))
