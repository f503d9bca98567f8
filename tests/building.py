"""Builders for small test inputs. All trips, zones, pages and weather data are synthetic."""

import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cordon import schemas
from cordon.operators.fraud import classify_trips
from cordon.settings import SERVICES, TOLL_ZONE_IDS

NOON = datetime(2025, 1, 6, 12)
TRIP = {
    **schemas.TRIP_SCHEMA,
    "source_file": "string",
    "ratecodeid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(
        ["extra", "tip_amount", "tolls_amount", "cbd_congestion_fee"], "double"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def make_arrow_table(rows: Iterable[Mapping], schema: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable, schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from dictionaries, or from tuples in the column order of ``schema``."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(records, schema), schemas.to_ddl(schema)
    )


def trip(
    pickup: datetime | None = NOON, seconds: float | None = 1800, **changes
) -> dict:
    """Build a valid paid trip within the toll zone, in its pickup month's file. ``changes`` overrides the defaults."""
    base_time = pickup or NOON
    return {
        "pickup_time": pickup,
        "dropoff_time": (
            None if seconds is None else base_time + timedelta(seconds=seconds)
        ),
        "pickup_loc": 161,
        "dropoff_loc": 162,
        "trip_distance": 5.0,
        "fare": 20.0,
        "total_amount": 25.5,
        "congestion_surcharge": 2.5,
        "vendor_id": 2,
        "taxi_type": "yellow",
        "source_file": schemas.monthly_file_name(
            changes.get("taxi_type", "yellow"), base_time.year, base_time.month
        ),
        "ratecodeid": 1,
        "payment_type": 1,
        "tip_amount": 3.0,
    } | changes


def trips(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, TRIP)


def make_classified_trips(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return classify_trips(trips(spark, rows))


def as_published(row: Mapping) -> dict:
    """Return the trip with its service-specific source columns added."""
    return {
        **row,
        **{
            source: row[name]
            for name, source in schemas.get_column_mapping(row["taxi_type"]).items()
        },
    }


def zone(locationid: int, **changes) -> dict:
    return {
        "locationid": locationid,
        "borough": "Middle",
        "zone_name": f"Place {locationid}",
        "in_toll_zone": locationid in TOLL_ZONE_IDS,
        "weather_site": "central",
        "neighbors": [],
    } | changes


def zones(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.ZONE_SCHEMA)


def make_page(page_id: int, html: str | None, **changes) -> dict:
    fetched_at = NOON + timedelta(days=page_id)
    row = {
        "page_id": page_id,
        "url": "https://example.com/a/b",
        "fetched_at": fetched_at,
        "http_status": 200,
    }
    return row | {"html": html} | changes


def payload(days: Iterable, readings: Iterable) -> str:
    return json.dumps(
        {"daily": {"time": list(days), "precipitation_sum": list(readings)}},
        default=str,
    )


def make_response(response_id: int, body: str | None, **changes) -> dict:
    fetched_at = NOON + timedelta(days=response_id)
    row = {
        "response_id": response_id,
        "site": "central",
        "request_year": 2025,
        "fetched_at": fetched_at,
    }
    return row | {"http_status": 200, "payload": body} | changes


def append_to_table(
    archive_dir: Path, table: str, rows: Iterable[Mapping], schema: Mapping[str, str]
) -> None:
    """Append rows to an archive table as a new Parquet file."""
    table_dir = archive_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def append_trips(archive_dir: Path, rows: Iterable[Mapping]) -> None:
    rows = list(map(as_published, rows))
    for service in SERVICES:
        schema = {"source_file": "string", **schemas.get_service_schema(service)}
        append_to_table(
            archive_dir,
            f"{service}_trips",
            [row for row in rows if row["taxi_type"] == service],
            schema,
        )


def write_archive(
    archive_dir: Path,
    trip_rows=(),
    redelivered_rows=(),
    pages=(),
    responses=(),
    places=(),
) -> str:
    append_trips(archive_dir, trip_rows)
    delivery_schema = {
        "source_file": "string",
        "delivered_at": "timestamp_ntz",
        **schemas.get_service_schema("yellow"),
    }
    append_to_table(
        archive_dir,
        "yellow_redeliveries",
        map(as_published, redelivered_rows),
        delivery_schema,
    )
    append_to_table(archive_dir, "listing_pages", pages, schemas.LISTING_PAGE_SCHEMA)
    append_to_table(
        archive_dir, "weather_responses", responses, schemas.WEATHER_RESPONSE_SCHEMA
    )
    append_to_table(archive_dir, "taxi_zones", places, schemas.ZONE_SCHEMA)
    return str(archive_dir)


def write_landing_files(landing_dir: Path, rows: Iterable[Mapping]) -> str:
    """Write trips to one monthly Parquet file per ``source_file`` value."""
    landing_dir.mkdir(exist_ok=True)
    rows = list(map(as_published, rows))
    for file_name, service in {(row["source_file"], row["taxi_type"]) for row in rows}:
        file_rows = [row for row in rows if row["source_file"] == file_name]
        pq.write_table(
            make_arrow_table(file_rows, schemas.get_service_schema(service)),
            landing_dir / file_name,
        )
    return str(landing_dir)


EDGE_CASE_ZONES = [
    zone(161, neighbors=[142, 10]),
    zone(142, neighbors=[161], weather_site="north"),
    zone(238, neighbors=None, zone_name=None),
    zone(10, neighbors=[161, 161, None, 999], borough="Île"),
    zone(11, neighbors=[10, 11], borough="Île", weather_site="North"),
    zone(12, neighbors=[11], borough=None, weather_site=None),
    zone(13, neighbors=[], borough=None),
]


def make_edge_case_trips(count: int = 1500, seed: int = 1) -> list[dict]:
    """Generate trips with nulls, boundary values, DST changes, out-of-month dates, refunds, resends and duplicates."""
    choice = random.Random(seed).choice
    days = [
        *(
            datetime(*day)
            for day in [
                (2023, 12, 31),
                (2024, 2, 29),
                (2024, 3, 10),
                (2024, 12, 5),
                (2024, 12, 31),
            ]
        ),
        *(
            datetime(2025, *day)
            for day in [(1, 1), (3, 9), (3, 10), (3, 31), (8, 30), (9, 2), (11, 2)]
        ),
    ]
    zone_ids = [161, 161, 161, 142, 238, 10, 10, 11, 12, 13, 999]
    rows = []
    for _ in range(count):
        day, service = choice(days), choice(["yellow", "yellow", "green"])
        time = timedelta(
            hours=choice([0, 1, 2, 3, 23]),
            minutes=choice([0, 15, 30, 59]),
            seconds=choice([0, 0, 0.25, 59]),
        )
        row = trip(
            choice([day] * 30 + [datetime(2009, 1, 1), day - timedelta(40)]) + time,
            choice(
                [600, 600, 900, 1800, 1800.5, 3600, 60, 59.999999, 30, 0, -120, 200_000]
            ),
            taxi_type=service,
            source_file=schemas.monthly_file_name(service, day.year, day.month),
            pickup_loc=choice(zone_ids),
            dropoff_loc=choice(zone_ids),
            vendor_id=choice([1, 2, 2, 6]),
            trip_distance=choice([0.5, 0.5, 1.0, 1.0, 2.2, 5.0, 65.0, 0.0, -1.0]),
            fare=choice(
                [
                    8.0,
                    8.0,
                    8.7,
                    8.7,
                    9.4,
                    9.4,
                    10.1,
                    10.125,
                    0.0,
                    -8.0,
                    300.0,
                    1000.0,
                    1000.01,
                ]
            ),
            total_amount=choice([13.5, 13.5, 11.0, 14.2, 20.0, 0.0]),
            congestion_surcharge=choice([2.5, 2.5, 2.5, 2.75, 0.0, -2.5]),
            tip_amount=choice([3.0, 3.0, 0.0, 1.125]),
        )
        for column in sorted(set(row) - {"source_file", "taxi_type"}):
            row[column] = choice([row[column]] * 24 + [None])
        rows.append(row)
    for row in rows[: count // 5]:
        source_file = choice(
            [row["source_file"], schemas.monthly_file_name(row["taxi_type"], 2025, 4)]
        )
        delay = timedelta(seconds=choice([20, 60, 61]))
        resend = {
            name: row[name] and row[name] + delay
            for name in ("pickup_time", "dropoff_time")
        }
        refund = {"total_amount": row["total_amount"] and -row["total_amount"]}
        rows += [
            row | {"source_file": source_file} | choice([{}, resend, refund])
        ] * choice([1, 1, 2])
    return rows + [trip(datetime(2024, 12, 5, 9))] * (count // 5)


def write_edge_case_archive(archive_dir: Path) -> str:
    rows = make_edge_case_trips()
    march_rows = [
        row for row in rows if row["source_file"] == "yellow_tripdata_2025-03.parquet"
    ]
    december_rows = [trip(datetime(2025, 12, day)) for day in (5, 5, 31)] + [trip(None)]
    redelivered_rows = [
        *(
            row | {"delivered_at": datetime(2025, 7, 1)}
            for row in march_rows[20:] + march_rows[-5:]
        ),
        *(row | {"delivered_at": datetime(2025, 6, 1)} for row in march_rows[:-10]),
        *(
            row
            | {
                "source_file": "yellow_tripdata_2025-12.parquet",
                "delivered_at": datetime(2026, 1, day),
            }
            for day in (1, 2)
            for row in december_rows[2 - day :]
        ),
    ]
    days = [
        date(2025, *day) for day in [(1, 1), (3, 9), (3, 9), (3, 10), (3, 31), (5, 5)]
    ]
    responses = [
        make_response(1, payload(days[:2], [3, 3])),
        make_response(2, payload(days, [0, 10, 0.5, None, 2.25, 7])),
        make_response(3, payload(days, [1] * 6)[:-9]),
        make_response(4, payload(days, [1] * 6), http_status=503),
        make_response(5, payload(days, [1, 1, "n/a", 1, 1, 1])),
        make_response(6, None, http_status=None),
        make_response(
            7,
            payload(days, [None, 4, 4, 0, 1, None]),
            site="north",
            fetched_at=datetime(2026, 1, 1),
        ),
        make_response(8, payload([date(2024, 12, 5)], [12]), request_year=2024),
    ]
    links = '<a href="/yellow_tripdata_2025-03.parquet"><a href=green_tripdata_2025-06.parquet>'
    pages = [make_page(1, links), make_page(2, None)]
    return write_archive(
        archive_dir, rows, redelivered_rows, pages, responses, EDGE_CASE_ZONES
    )
