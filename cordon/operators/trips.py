"""Normalize service-specific columns to a common trip schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_ym_interval

from cordon import schemas
from cordon.operators.rows import union_all


def normalize_trips(
    df: DataFrame,
    service: str,
    keep: Sequence[str] = (),
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Map one service's rows to the ten common columns, followed by the source columns in ``keep``.

    All rows and values are preserved. Pass a ``mapping`` from common to source names to support another service.
    """
    mapping = mapping or schemas.get_column_mapping(service)
    schemas.require_columns(df, [*mapping.values(), *keep], f"{service} trips")
    source_exprs = {name: f"`{column}`" for name, column in mapping.items()} | {
        "taxi_type": repr(service)
    }
    cast_exprs = [
        f"CAST({source_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in schemas.TRIP_SCHEMA.items()
    ]
    return df.selectExpr(*cast_exprs, *keep)


def union_services(
    sources: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize and union the trips of every service in ``sources``, keeping duplicates."""
    return union_all(
        normalize_trips(df, service, keep) for service, df in sources.items()
    )


def shift_years(df: DataFrame, columns: Sequence[str], years: int) -> DataFrame:
    """Shift timestamps by calendar years, preserving time of day. 29 February becomes the 28th in non-leap years."""
    return df.withColumns(
        {name: col(name) + make_ym_interval(lit(years)) for name in columns}
    )
