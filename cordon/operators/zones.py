"""Flag and filter trips by toll zone membership, using a list of ids or the location lookup.

Lookup joins have no broadcast hint, so Spark can check the table's size and fall back to a shuffle if it is too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode

from cordon.settings import TOLL_ZONE_IDS


def zone_trips(trips: DataFrame, zone_ids: Sequence[int] = TOLL_ZONE_IDS) -> DataFrame:
    """Return trips that start or end in ``zone_ids``; the other endpoint may be null."""
    return trips.filter(has_endpoint_in(zone_ids))


def has_endpoint_in(location_ids: Sequence[int]) -> Column:
    return col("pickup_loc").isin(*location_ids) | col("dropoff_loc").isin(
        *location_ids
    )


def collect_location_ids(zones: DataFrame) -> list[int]:
    """Collect the distinct location ids into a sorted list, for use as a setting."""
    return sorted(zones.agg(collect_set("locationid")).first()[0])


def exempt_locations(zones: DataFrame, location_ids: Sequence[int]) -> DataFrame:
    """Return the lookup with the given locations marked as outside the toll zone."""
    return zones.withColumn(
        "in_toll_zone", col("in_toll_zone") & ~col("locationid").isin(*location_ids)
    )


def with_endpoint_attribute(
    trips: DataFrame, zones: DataFrame, column: str, suffix: str
) -> DataFrame:
    """Add ``column`` from the lookup as ``pickup_<suffix>`` and ``dropoff_<suffix>``; null for unknown locations."""
    for endpoint in ("pickup", "dropoff"):
        lookup = zones.select(
            col("locationid").alias(f"{endpoint}_loc"),
            col(column).alias(f"{endpoint}_{suffix}"),
        )
        trips = trips.join(lookup, f"{endpoint}_loc", "left")
    return trips


def with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_in_zone`` and ``dropoff_in_zone``, which are null for locations missing from the lookup."""
    return with_endpoint_attribute(trips, zones, "in_toll_zone", "in_zone")


def touches_zone() -> Column:
    """Check whether a trip starts or ends in the toll zone and therefore owes the surcharge. Requires zone flags."""
    return col("pickup_in_zone") | col("dropoff_in_zone")


def filter_trips_touching_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips that start or end in the toll zone."""
    return with_zone_flags(trips, zones).filter(touches_zone())


def filter_trips_within_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips that both start and end in the toll zone."""
    return with_zone_flags(trips, zones).filter(
        col("pickup_in_zone") & col("dropoff_in_zone")
    )


def neighbor_pairs(zones: DataFrame) -> DataFrame:
    """Return ``locationid``, ``neighbor`` and ``neighbor_in_zone`` for each listed neighbor present in the lookup."""
    neighbor_lookup = zones.select(
        col("locationid").alias("neighbor"),
        col("in_toll_zone").alias("neighbor_in_zone"),
    )
    return zones.select("locationid", explode("neighbors").alias("neighbor")).join(
        neighbor_lookup, "neighbor"
    )


def border_locations(zones: DataFrame) -> DataFrame:
    """Return locations outside the toll zone that list a neighbor inside it."""
    adjacent_to_zone = neighbor_pairs(zones).filter("neighbor_in_zone")
    return zones.filter(~col("in_toll_zone")).join(
        adjacent_to_zone, "locationid", "left_semi"
    )
