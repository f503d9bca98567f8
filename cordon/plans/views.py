"""Catalog views that expose the audit tables to SQL analysts.

The views read the stored files directly, so creating or dropping one never copies or deletes data.
"""

from pyspark.sql import DataFrame, SparkSession

from cordon import schemas
from cordon.plans import stages
from cordon.session import map_concurrently
from cordon.sources.outputs import OutputFolder

AUDIT_DATABASE = "toll_audit"
TRIP_TABLES = (
    stages.RAW_TRIPS,
    "trips_with_metrics",
    stages.FRAUD_AUDIT,
    stages.PROCESSED_TRIPS,
    "zone_trips",
)
AUDIT_TABLES = (*TRIP_TABLES, *stages.REPORTS, "daily_trips", "weather_trips")
# Views that project different columns from the same stored rows.
ROW_PRESERVING_TABLES = ("trips_with_metrics", stages.PROCESSED_TRIPS)


def register_tables(
    spark: SparkSession, out_dir: str, database: str = AUDIT_DATABASE
) -> list[str]:
    """Register each completed table in ``out_dir`` as a ``<database>.<table>`` view and return the table names.

    This can run in any later session without the audit's settings. Stale views for tables missing from this audit
    are dropped, so a database never mixes two audits.
    """
    definitions = _build_table_definitions(OutputFolder(spark, out_dir))
    if not definitions:
        raise FileNotFoundError(f"{out_dir} holds no finished table.")

    def sync_view(table: str) -> None:
        view = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
        if table in definitions:
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {definitions[table]}")
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    map_concurrently(spark, sync_view, {*definitions, *AUDIT_TABLES})
    return sorted(definitions)


def get_registered_tables(
    spark: SparkSession, database: str = AUDIT_DATABASE
) -> dict[str, DataFrame]:
    """Return the audit tables that exist in the catalog, keyed by name."""
    views = {table: f"{_quote_identifier(database)}.{table}" for table in AUDIT_TABLES}
    existing_views = {
        table: view for table, view in views.items() if spark.catalog.tableExists(view)
    }
    return dict(
        zip(
            existing_views,
            map_concurrently(spark, spark.table, existing_views.values()),
            strict=True,
        )
    )


def _build_table_definitions(outputs: OutputFolder) -> dict[str, str]:
    sources = {
        name: f"parquet.{_quote_identifier(outputs.folder.qualified(f'{name}.parquet'))}"
        for name in outputs.table_names()
    }
    definitions = {
        table: f"SELECT * FROM {source}" for table, source in sources.items()
    }
    processed_source = sources.get(stages.PROCESSED_TRIPS)
    zone_ids = stages.load_reported_zone_ids(outputs)
    if processed_source:
        definitions["trips_with_metrics"] = (
            f"SELECT {', '.join(schemas.TRIP_METRICS_SCHEMA)} FROM {processed_source}"
        )
    if processed_source and zone_ids is not None:
        zone_ids_sql = ", ".join(map(str, zone_ids)) or "NULL"
        definitions["zone_trips"] = (
            f"SELECT {', '.join(schemas.CLASSIFIED_TRIP_SCHEMA)} FROM {processed_source} "
            f"WHERE is_fraud = 0 AND (pickup_loc IN ({zone_ids_sql}) OR dropoff_loc IN ({zone_ids_sql}))"
        )
    return definitions


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
