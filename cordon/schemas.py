"""Input schemas and the common trip schema, defined as ordered mappings from column name to SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

TRIP_SCHEMA = {
    "pickup_time": "timestamp_ntz",
    "dropoff_time": "timestamp_ntz",
    "pickup_loc": "bigint",
    "dropoff_loc": "bigint",
    "trip_distance": "double",
    "fare": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "vendor_id": "bigint",
    "taxi_type": "string",
}
TRIP_METRICS_SCHEMA = {
    **TRIP_SCHEMA,
    "duration_minutes": "double",
    "speed_mph": "double",
}
CLASSIFIED_TRIP_SCHEMA = {
    **TRIP_METRICS_SCHEMA,
    "is_fraud": "int",
    "fraud_reason": "string",
}
# All source columns across services, using the common schema names where available.
FULL_TRIP_COLUMNS = (
    "source_file",
    "taxi_type",
    "vendor_id",
    "pickup_time",
    "dropoff_time",
    "pickup_loc",
    "dropoff_loc",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "trip_type",
    "fare",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

LISTING_PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "html": "string",
}
WEATHER_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "site": "string",
    "request_year": "int",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "payload": "string",
}
ZONE_SCHEMA = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "in_toll_zone": "boolean",
    "weather_site": "string",
    "neighbors": "array<bigint>",
}

# Pickup and drop-off timestamp columns for each service.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}
_SERVICE_SPECIFIC_COLUMNS = {"green": {"trip_type": "bigint"}}


def get_service_schema(service: str) -> dict[str, str]:
    """Return the schema of a service's monthly files. IDs are ``bigint``, which also reads files with 32-bit IDs."""
    pickup_col, dropoff_col = TIME_COLUMNS[service]
    return {
        "vendorid": "bigint",
        pickup_col: "timestamp_ntz",
        dropoff_col: "timestamp_ntz",
        "passenger_count": "bigint",
        "trip_distance": "double",
        "ratecodeid": "bigint",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "cbd_congestion_fee": "double",
        **_SERVICE_SPECIFIC_COLUMNS.get(service, {}),
    }


def get_column_mapping(service: str) -> dict[str, str]:
    """Map common schema column names to a service's source column names."""
    pickup_col, dropoff_col = TIME_COLUMNS[service]
    return {
        "pickup_time": pickup_col,
        "dropoff_time": dropoff_col,
        "pickup_loc": "pulocationid",
        "dropoff_loc": "dolocationid",
        "trip_distance": "trip_distance",
        "fare": "fare_amount",
        "total_amount": "total_amount",
        "congestion_surcharge": "congestion_surcharge",
        "vendor_id": "vendorid",
    }


def monthly_file_name(service: str, year: int, month: int) -> str:
    """Return the published file name for a service, year and month."""
    return f"{service}_tripdata_{year}-{month:02d}.parquet"


def monthly_file_pattern(services: Iterable[str]) -> str:
    """Return a regex matching the names that :func:`monthly_file_name` generates for these services."""
    return rf"(?:{'|'.join(services)})_tripdata_\d{{4}}-\d{{2}}\.parquet"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` if a required column is missing. Case-insensitive, since casing varies by publisher."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Required columns are missing from {source_name}: {', '.join(missing_columns)}"
        )
