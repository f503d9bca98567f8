"""Traffic analysis: origin-destination flows and travel times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    when,
)

from cordon.functions import terms
from cordon.operators.graph import page_rank, shortest_paths, compute_transit_loads
from cordon.operators.rows import with_running_totals
from cordon.operators.zones import (
    neighbor_pairs,
    touches_zone,
    with_endpoint_attribute,
    with_zone_flags,
)
from cordon.session import materialize
from cordon.settings import Comparison


def route_flow_matrix(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each route's boroughs, trip count, share of its pickup location's trips, and exact median duration.

    Two passes avoid sorting a route's trips. The first builds a histogram of one-minute buckets to locate the
    middle ranks, and the second counts exact durations within only those buckets.
    """
    bucketed_trips = clean_trips.dropna(subset=terms.ROUTE_COLUMNS).withColumn(
        "minute", floor("duration_minutes")
    )
    medians = _exact_medians(
        bucketed_trips, materialize(_find_median_buckets(bucketed_trips), "routes")
    )
    pickup_share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("pickup_loc")
    )
    return with_endpoint_attribute(medians, zones, "borough", "borough").select(
        *terms.ROUTE_COLUMNS,
        "pickup_borough",
        "dropoff_borough",
        "trip_count",
        pickup_share.alias("pickup_share"),
        "median_minutes"
    )


def _lower_median(value: Column) -> Column:
    """Return the lower median of a histogram with cumulative count ``up_to`` and total count ``timed``."""
    return F.min(when(2 * col("up_to") >= col("timed"), value))


def _upper_median(value: Column) -> Column:
    return F.min(when(2 * col("up_to") > col("timed"), value))


def _find_median_buckets(bucketed_trips: DataFrame) -> DataFrame:
    """Find each route's median buckets and count its trips: all, with a duration, and in lower buckets."""
    minute, count = col("minute"), col("count")
    route_window = Window.partitionBy(terms.ROUTE_COLUMNS)
    duration_count = F.sum(when(minute.isNotNull(), count))
    return (
        bucketed_trips.groupBy(*terms.ROUTE_COLUMNS, minute)
        .count()
        .withColumns(
            {
                "timed": duration_count.over(route_window),
                "up_to": duration_count.over(route_window.orderBy(minute)),
            }
        )
        .groupBy(*terms.ROUTE_COLUMNS, "timed")
        .agg(
            F.sum(count).alias("trip_count"),
            _lower_median(minute).alias("first_minute"),
            _upper_median(minute).alias("last_minute"),
            _lower_median(col("up_to") - count).alias("shorter"),
        )
    )


def _exact_medians(bucketed_trips: DataFrame, median_buckets: DataFrame) -> DataFrame:
    """Compute exact medians. Running totals use 10 ms blocks, as a minute may hold millions of distinct durations."""
    duration_minutes = col("duration_minutes")
    histogram = (
        bucketed_trips.join(median_buckets, terms.ROUTE_COLUMNS)
        .filter(
            col("minute").between(col("first_minute"), col("last_minute"))
            | isnull("timed")
        )
        .groupBy(
            *terms.ROUTE_COLUMNS, "trip_count", "timed", "shorter", duration_minutes
        )
        .count()
    )
    histogram = materialize(histogram, "middle-durations")
    block = coalesce(floor(6000 * duration_minutes), lit(0))
    return (
        with_running_totals(
            histogram,
            terms.ROUTE_COLUMNS,
            "duration_minutes",
            block,
            {"up_to": "count"},
        )
        .withColumn("up_to", col("shorter") + col("up_to"))
        .groupBy(*terms.ROUTE_COLUMNS, "trip_count")
        .agg(
            (
                (_lower_median(duration_minutes) + _upper_median(duration_minutes)) / 2
            ).alias("median_minutes")
        )
    )


def toll_free_travel_times(
    clean_trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute shortest travel times between locations outside the toll zone, with and without stops inside it.

    Edges are routes between two known locations with at least ``min_trips`` durations, weighted by mean duration.
    """
    trips_by_route = clean_trips.filter(
        col("pickup_loc") != col("dropoff_loc")
    ).groupBy(terms.ROUTE_COLUMNS)
    routes = trips_by_route.agg(
        F.count("duration_minutes").alias("trips"),
        avg("duration_minutes").alias("cost"),
    )
    eligible_routes = with_zone_flags(
        routes.filter(col("trips") >= min_trips), zones
    ).dropna()
    toll_free_flags = when(touches_zone(), lit([False])).otherwise(lit([False, True]))
    edges = eligible_routes.select(
        explode(toll_free_flags).alias("toll_free"),
        col("pickup_loc").alias("src"),
        col("dropoff_loc").alias("dst"),
        "cost",
    )
    non_toll_nodes = zones.filter(~col("in_toll_zone")).select(
        col("locationid").alias("node")
    )
    source_nodes = non_toll_nodes.select(
        explode(lit([False, True])).alias("toll_free"),
        col("node").alias("origin"),
        "node",
    )
    return (
        shortest_paths(edges, source_nodes, by=["toll_free"])
        .filter(col("origin") != col("node"))
        .join(non_toll_nodes, "node", "left_semi")
        .groupBy(col("origin").alias("from_loc"), col("node").alias("to_loc"))
        .agg(
            F.min("cost").alias("fastest_minutes"),
            F.min(when(col("toll_free"), col("cost"))).alias("toll_free_minutes"),
        )
    )


def location_flow_rank(
    clean_trips: DataFrame, years: Sequence[int] = Comparison().years
) -> DataFrame:
    """Compute each location's PageRank centrality per year, with routes weighted by trip count."""
    edges = (
        clean_trips.dropna(subset=terms.ROUTE_COLUMNS)
        .filter(terms.pickup_year().isin(*years))
        .groupBy(
            terms.pickup_year().alias("year"),
            col("pickup_loc").alias("src"),
            col("dropoff_loc").alias("dst"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, by=["year"]).withColumnsRenamed(
        {"node": "locationid", "rank": "flow_rank"}
    )


def through_traffic_load(
    clean_trips: DataFrame, zones: DataFrame, years: Sequence[int] = Comparison().years
) -> DataFrame:
    """Estimate through traffic per year and location, assuming trips take the fewest hops between adjacent locations.

    ``unaudited_trips`` have neither endpoint in the toll zone; ``unaudited_unpaid_trips`` also paid no surcharge.
    Trips are pre-aggregated by route, so the cost of the graph computation depends only on the locations.
    """
    route_counts = (
        clean_trips.filter(terms.pickup_year().isin(*years))
        .groupBy(terms.pickup_year().alias("year"), *terms.ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), count_if(terms.is_unpaid()).alias("unpaid"))
    )
    load_columns = {
        "through_trips": col("trips"),
        "unaudited_trips": when(~touches_zone(), col("trips")),
        "unaudited_unpaid_trips": when(~touches_zone(), col("unpaid")),
    }
    endpoint_renames = {"pickup_loc": "src", "dropoff_loc": "dst"}
    flows = (
        with_zone_flags(route_counts, zones)
        .withColumns(load_columns)
        .withColumnsRenamed(endpoint_renames)
    )
    edges = neighbor_pairs(zones).withColumnsRenamed(
        {"locationid": "src", "neighbor": "dst"}
    )
    transit_loads = compute_transit_loads(
        edges, flows, list(load_columns), by=["year"]
    ).withColumnRenamed("node", "locationid")
    location_years = zones.select(
        explode(lit(list(years))).alias("year"), "locationid", "in_toll_zone"
    )
    return location_years.join(transit_loads, ["year", "locationid"], "left").fillna(
        0.0, list(load_columns)
    )
