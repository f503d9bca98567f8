"""Cluster pickup locations by hourly demand profile to find comparable locations inside and outside the toll zone."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, avg, col, lit, sqrt, zip_with

from cordon.functions import terms
from cordon.functions.stats import sum_if
from cordon.session import materialize, map_concurrently
from cordon.settings import SEED

_SHARE_COLUMNS = [f"share_{hour}" for hour in range(24)]
_NUM_RUNS = 3
_MAX_RUNS = 30
_MAX_ITERATIONS = 1000


def cluster_location_profiles(
    clean_trips: DataFrame, num_clusters: int = 4, min_trips: int = 30, seed: int = SEED
) -> DataFrame:
    """Cluster locations with at least ``min_trips`` pickups using k-means on their 24 hourly pickup shares.

    Each ``cluster`` is labelled by its lowest location ID. ``centre_distance`` is the Euclidean distance to its centroid.
    """
    profiles = materialize(_build_hourly_profiles(clean_trips, min_trips), "profiles")
    k = profiles.select(_SHARE_COLUMNS).distinct().limit(num_clusters).count()
    if k < 2:
        predictions = profiles.withColumn("prediction", lit(0))
    else:
        features = VectorAssembler(
            inputCols=_SHARE_COLUMNS, outputCol="features"
        ).transform(profiles)
        predictions = _fit_best_kmeans(features, k, seed).transform(features)

    centroids = predictions.groupBy("prediction").agg(
        F.min("pickup_loc").alias("cluster"),
        array(*map(avg, _SHARE_COLUMNS)).alias("centre"),
    )
    squared_diffs = zip_with(
        array(*_SHARE_COLUMNS), "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return predictions.join(centroids, "prediction").select(
        "pickup_loc", "trip_count", "cluster", distance.alias("centre_distance")
    )


def _build_hourly_profiles(clean_trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute hourly pickup shares, sorted by location because k-means initialization depends on row order."""
    hourly_groups = clean_trips.dropna(subset=["pickup_time", "pickup_loc"]).groupBy(
        "pickup_loc", terms.pickup_hour().alias("hour")
    )
    trip_count = F.sum("count")
    shares = [
        (sum_if(col("hour") == hour, col("count")) / trip_count).alias(name)
        for hour, name in enumerate(_SHARE_COLUMNS)
    ]
    profiles = (
        hourly_groups.count()
        .groupBy("pickup_loc")
        .agg(trip_count.alias("trip_count"), *shares)
    )
    return profiles.filter(col("trip_count") >= min_trips).orderBy("pickup_loc")


def _fit_best_kmeans(features: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence with several seeds and return the lowest-cost model with no empty clusters."""

    def fit_with_seed(run_seed: int) -> KMeansModel:
        return KMeans(k=k, seed=run_seed, tol=0.0, maxIter=_MAX_ITERATIONS).fit(
            features
        )

    for first_seed in range(seed, seed + _MAX_RUNS, _NUM_RUNS):
        models = map_concurrently(
            features.sparkSession,
            fit_with_seed,
            range(first_seed, first_seed + _NUM_RUNS),
        )
        valid_models = [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == k
        ]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"None of {_MAX_RUNS} k-means runs found {k} non-empty clusters."
    )
