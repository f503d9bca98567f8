"""Toll impact in and around the zone, comparing the same months year over year. All trip inputs must be cleaned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
)

from cordon.functions import terms
from cordon.functions.stats import percent_change, sum_if
from cordon.operators.graph import shortest_paths
from cordon.operators.rows import create_literal_df
from cordon.operators.zones import (
    border_locations,
    filter_trips_within_zone,
    neighbor_pairs,
    with_zone_flags,
)
from cordon.settings import SERVICES, Comparison


def _in_year(year: int) -> Column:
    return terms.pickup_year() == year


def _with_yearly_counts(
    groups: DataFrame, trips: DataFrame, key: str, prefix: str, comparison: Comparison
) -> DataFrame:
    """Add a ``<prefix>_<year>`` trip count to ``groups`` for each comparison year, defaulting to 0."""
    count_exprs = {
        f"{prefix}_{year}": count_if(_in_year(year)) for year in comparison.years
    }
    period_trips = trips.filter(terms.in_comparison_period(comparison))
    counts = period_trips.groupBy(key).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return groups.join(counts, key, "left").fillna(0, list(count_exprs))


def _with_percent_change(
    df: DataFrame, prefix: str, comparison: Comparison
) -> DataFrame:
    return df.withColumn(
        "change_pct",
        percent_change(*[col(f"{prefix}_{year}") for year in comparison.years]),
    )


def _with_dropoff_counts(
    locations: DataFrame, trips: DataFrame, comparison: Comparison
) -> DataFrame:
    dropoffs = trips.withColumnRenamed("dropoff_loc", "locationid")
    return _with_yearly_counts(
        locations, dropoffs, "locationid", "dropoffs", comparison
    )


def _yearly_speeds(trips: DataFrame, keys: list, comparison: Comparison) -> DataFrame:
    """Compute ``trips_<year>`` and ``avg_speed_<year>`` per key for comparison-period trips with a non-null speed."""
    trips_with_speed = trips.filter(
        terms.in_comparison_period(comparison) & col("speed_mph").isNotNull()
    )
    return trips_with_speed.groupBy(keys).agg(
        *[count_if(_in_year(year)).alias(f"trips_{year}") for year in comparison.years],
        *[
            avg(when(_in_year(year), col("speed_mph"))).alias(f"avg_speed_{year}")
            for year in comparison.years
        ],
    )


def zone_entry_decline(
    trips: DataFrame, zones: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compare yearly toll zone entries per service. Locations missing from the lookup count as outside the zone."""
    starts_outside = col("pickup_loc").isNotNull() & ~col("pickup_in_zone").eqNullSafe(
        True
    )
    inbound_trips = with_zone_flags(trips, zones).filter(
        starts_outside & col("dropoff_in_zone")
    )
    services = create_literal_df(
        trips.sparkSession,
        [(service,) for service in SERVICES],
        {"taxi_type": "string"},
    )
    return _with_percent_change(
        _with_yearly_counts(services, inbound_trips, "taxi_type", "trips", comparison),
        "trips",
        comparison,
    )


def border_dropoff_change(
    trips: DataFrame, zones: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compare yearly drop-off counts at each outside location adjacent to the toll zone."""
    border = border_locations(zones).select("locationid", "zone_name")
    return _with_percent_change(
        _with_dropoff_counts(border, trips, comparison), "dropoffs", comparison
    )


def zone_rings(zones: DataFrame) -> DataFrame:
    """Compute each location's ``ring``: its hop distance to the toll zone via listed neighbors, null if unreachable."""
    edges = neighbor_pairs(zones).select(
        col("neighbor").alias("src"),
        col("locationid").alias("dst"),
        lit(1.0).alias("cost"),
    )
    sources = zones.filter("in_toll_zone").select(
        lit("toll zone").alias("origin"), col("locationid").alias("node")
    )
    distances = shortest_paths(edges, sources)
    rings = distances.select(
        col("node").alias("locationid"), col("cost").cast("int").alias("ring")
    )
    return zones.select("locationid").join(rings, "locationid", "left")


def border_ring_effect(
    trips: DataFrame, zones: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compare yearly drop-off counts per ring around the toll zone to show how far the effect extends."""
    dropoff_sums = [
        F.sum(f"dropoffs_{year}").alias(f"dropoffs_{year}") for year in comparison.years
    ]
    locations = _with_dropoff_counts(zone_rings(zones), trips, comparison)
    rings = locations.groupBy("ring").agg(
        count("*").alias("location_count"), *dropoff_sums
    )
    return _with_percent_change(rings, "dropoffs", comparison)


def zone_speed_change(
    trips: DataFrame, zones: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Build both years' speed heatmaps for trips within the toll zone, with a row for every hour of the week."""
    group_cols = [
        terms.pickup_weekday().alias("dow"),
        terms.pickup_hour().alias("hour"),
    ]
    week_grid = create_literal_df(
        trips.sparkSession,
        [divmod(hour, 24) for hour in range(7 * 24)],
        {"dow": "int", "hour": "int"},
    )
    speeds = _yearly_speeds(
        filter_trips_within_zone(trips, zones), group_cols, comparison
    )
    return week_grid.join(speeds, ["dow", "hour"], "left").fillna(
        0, [f"trips_{year}" for year in comparison.years]
    )


def toll_speed_effect(
    trips: DataFrame, zones: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compute the difference-in-differences in speed between in-zone routes and control routes entirely outside it.

    Changes are computed per route and weighted by baseline trip count, so shifts in route mix do not bias the result.
    """
    before, after = comparison.years
    routes = _yearly_speeds(trips, terms.ROUTE_COLUMNS, comparison).filter(
        least(f"trips_{before}", f"trips_{after}") > 0
    )
    weight = col(f"trips_{before}")
    change = col(f"avg_speed_{after}") - col(f"avg_speed_{before}")
    in_zone = col("pickup_in_zone") & col("dropoff_in_zone")
    is_control = ~col("pickup_in_zone") & ~col("dropoff_in_zone")

    def mean_change(condition: Column) -> Column:
        return try_divide(sum_if(condition, weight * change), sum_if(condition, weight))

    return with_zone_flags(routes, zones).agg(
        count_if(in_zone).alias("zone_routes"),
        count_if(is_control).alias("control_routes"),
        mean_change(in_zone).alias("zone_change_mph"),
        mean_change(is_control).alias("control_change_mph"),
        (mean_change(in_zone) - mean_change(is_control)).alias("effect_mph"),
    )
