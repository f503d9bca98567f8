"""Models that are fitted on earlier trips, stored, and applied to later ones.

Trips are read once, into one weighted row per combination of factors, and the solver iterates over those rows.
A null or unseen value of a factor has no effect on a prediction.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, floor, log, log2

from cordon.functions import terms
from cordon.functions.clock import is_weekend
from cordon.operators.rows import create_literal_df
from cordon.session import materialize

RISK_FACTORS = (
    "taxi_type",
    "vendor_id",
    "ratecodeid",
    "payment_type",
    "pickup_loc",
    "pickup_in_zone",
    "dropoff_in_zone",
    "time_of_day",
    "length_class",
)
DURATION_CATEGORICAL_COLUMNS = (
    "taxi_type",
    "pickup_loc",
    "dropoff_loc",
    "time_of_day",
    "weekend",
    "length_class",
)
# Longer durations come from meters that were left running.
MAX_PLAUSIBLE_MINUTES = 180
_ASSUMED_MINUTES_PER_MILE = 5
# Far more than the factors have values, so that few of them share a slot.
_NUM_FEATURES = 2**15


def filter_plausible_durations(clean: DataFrame) -> DataFrame:
    """The trips that moved, and whose duration is known and believable."""
    return clean.filter(
        (col("trip_distance") > 0) & (col("duration_minutes") <= MAX_PLAUSIBLE_MINUTES)
    )


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Replace the model at ``path`` and return the stored copy."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def fit_unpaid_risk(zone_trips: DataFrame) -> PipelineModel:
    """A logistic regression of whether the surcharge went unpaid, on trips with zone flags where that is known.

    It sees no dollar amount, as any of them would give the answer away.
    """
    labelled = zone_trips.filter(~terms.is_payment_unknown()).withColumn(
        "label", terms.is_unpaid().cast("double")
    )
    cells = _with_derived_features(labelled).groupBy(*RISK_FACTORS, "label").count()
    one_of_each = [{"label": 0.0}, {"label": 1.0}]
    return _fit(
        LogisticRegression(regParam=0.01, tol=1e-4), cells, RISK_FACTORS, one_of_each
    )


def score_unpaid_risk(model: PipelineModel, zone_trips: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted chance that the surcharge goes unpaid."""
    scored = model.transform(_with_derived_features(zone_trips))
    return scored.select(
        *zone_trips.columns, vector_to_array("probability")[1].alias("risk")
    )


def fit_trip_duration(timed: DataFrame) -> PipelineModel:
    """A regression of log duration on log distance, with factors for service, time and place.

    Logarithms make slow traffic a multiple of the usual time, and the prediction a median rather than a mean.
    """
    cells = (
        _with_derived_features(timed)
        .groupBy(*DURATION_CATEGORICAL_COLUMNS)
        .agg(
            avg("log_miles").alias("log_miles"),
            avg(log("duration_minutes")).alias("label"),
            count("*").alias("count"),
        )
    )
    one_mile = [{"log_miles": 0.0, "label": math.log(_ASSUMED_MINUTES_PER_MILE)}]
    return _fit(
        LinearRegression(regParam=0.001, tol=1e-4),
        cells,
        DURATION_CATEGORICAL_COLUMNS,
        one_mile,
    )


def predict_trip_duration(model: PipelineModel, timed: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, which is always positive."""
    scored = model.transform(_with_derived_features(timed))
    return scored.select(*timed.columns, exp("prediction").alias("predicted_minutes"))


def _with_derived_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "time_of_day": floor(terms.pickup_hour() / 2),
            "weekend": is_weekend(col("pickup_time")),
            "length_class": floor(log2("trip_distance")),
            "log_miles": log("trip_distance"),
        }
    )


def _fit(
    regression: LinearRegression | LogisticRegression,
    cells: DataFrame,
    factors: Sequence[str],
    imagined: Sequence[Mapping[str, float]],
) -> PipelineModel:
    """Fit on cells that stand for ``count`` trips each.

    The ``imagined`` trips act as a prior: they keep the fit defined if the history is empty or all of one kind.
    """
    prior = [
        [{"count": 1, **trip}.get(name) for name in cells.columns] for trip in imagined
    ]
    cells = cells.unionByName(
        create_literal_df(cells.sparkSession, prior, dict(cells.dtypes))
    )
    cells = materialize(cells, "training-cells")
    inputs = [name for name in cells.columns if name not in ("label", "count")]
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=inputs,
        categoricalCols=list(factors),
        outputCol="features",
    )
    return Pipeline(stages=[hasher, regression.setWeightCol("count")]).fit(cells)
