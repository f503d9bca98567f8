"""Streaming jobs that store individual trips. Every table commits each batch exactly once, even after a failure."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from cordon import schemas
from cordon.functions import terms
from cordon.operators.fraud import classify_trips, flagged_trips
from cordon.operators.revenue import TRIP_KEYS
from cordon.operators.rows import repeat_rows, null_safe_anti_join
from cordon.operators.trips import union_services
from cordon.session import cached
from cordon.settings import SERVICES, FraudLimits
from cordon.sources.landing import LandingFolder
from cordon.sources.versioned import VersionedTable
from cordon.streaming.history import DateRanges, prefilter_by_keys
from cordon.streaming.job import StreamJob

_DATE_SCHEMA = {"pickup_day": "int", "pickup_month": "date"}
# Put the most selective join key first to speed up comparisons in the join's sort.
_PAYMENT_KEYS = [
    "pickup_time",
    "total_amount",
    *(name for name in TRIP_KEYS if name != "pickup_time"),
]


def ingested_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """Open the ``processed_trips`` or ``fraud_log`` table of the ingest job under ``root``."""
    schema = {
        **schemas.CLASSIFIED_TRIP_SCHEMA,
        "source_file": "string",
        "batch": "bigint",
    }
    return VersionedTable(
        spark, f"{root}/{name}", schema, partition_by="batch", cluster_rows=False
    )


def ingest_job(
    landing: LandingFolder, root: str, limits: FraudLimits = FraudLimits()
) -> StreamJob:
    """Build a job that normalizes, classifies and stores all incoming trips, and copies flagged ones to a fraud log."""
    trips = union_services(
        {service: landing.stream(service) for service in SERVICES}, keep=["source_file"]
    )
    processed = ingested_table(landing.spark, root, "processed_trips")
    fraud_log = ingested_table(landing.spark, root, "fraud_log")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed.append(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        fraud_log.append(flagged_trips(processed.partitions([str(batch_id)])), batch_id)

    return StreamJob(
        classify_trips(trips, limits),
        root,
        apply_batch,
        read=lambda: processed.read().drop("batch"),
    )


def dedup_job(trips: DataFrame, root: str) -> StreamJob:
    """Build a job that deduplicates trips, however late a duplicate arrives. The output table serves as its state."""
    table = _open_partitioned_table(
        trips.sparkSession, f"{root}/distinct_trips", schemas.TRIP_SCHEMA
    )
    keys = list(schemas.TRIP_SCHEMA)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as batch_df:
            new_trips = batch_df.distinct()
            if table.version:
                new_trips = null_safe_anti_join(
                    new_trips,
                    prefilter_by_keys(
                        _read_matching_dates(table, batch_df), batch_df, keys
                    ),
                    keys,
                )
            table.append(_add_date_columns(new_trips), batch_id)

    return StreamJob(
        trips.select(keys),
        root,
        apply_batch,
        read=lambda: table.read().drop(*_DATE_SCHEMA),
    )


def refund_match_job(trips: DataFrame, root: str) -> StreamJob:
    """Build a job that pairs a trip's charges and refunds with opposite totals, regardless of arrival order or delay.

    Charges and refunds are stored in separate tables. Each batch joins its charges to all refunds, and its refunds to
    earlier charges, on the same dates. Matches are stored with a pair count and expanded to one row per pair on read.
    """
    payment_schema = {
        name: schemas.TRIP_SCHEMA[name] for name in (*TRIP_KEYS, "total_amount")
    }
    spark = trips.sparkSession
    charge_schema = {
        **payment_schema,
        "congestion_surcharge": "double",
        "charge_file": "string",
    }
    match_schema = {
        **charge_schema,
        "refund_file": "string",
        "pairs": "bigint",
        "batch": "bigint",
    }
    charges = _open_partitioned_table(
        spark, f"{root}/charges", charge_schema | {"batch": "bigint"}
    )
    refunds = _open_partitioned_table(
        spark,
        f"{root}/refunds",
        payment_schema | {"refund_file": "string", "refunds": "bigint"},
    )
    matches = VersionedTable(
        spark, f"{root}/matches", match_schema, "batch", cluster_rows=False
    )
    total = col("total_amount")

    def match_refunds(charges_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
        """Join charges to refunds. Both sides are pre-aggregated to counts, so duplicates don't fan out the join."""
        charge_counts = (
            prefilter_by_keys(charges_df, refunds_df, _PAYMENT_KEYS)
            .groupBy(*charge_schema)
            .count()
        )
        joined = charge_counts.join(refunds_df.drop(*_DATE_SCHEMA), _PAYMENT_KEYS)
        return joined.withColumn("pairs", col("count") * col("refunds"))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_charges = batch_df.filter(total > 0).withColumnRenamed(
            "source_file", "charge_file"
        )
        new_refunds = (
            batch_df.filter(total < 0)
            .groupBy(*TRIP_KEYS, -total, "source_file")
            .count()
        )
        with cached(batch_df), cached(
            new_refunds.toDF(*payment_schema, "refund_file", "refunds")
        ) as new_refunds:
            refunds.append(_add_date_columns(new_refunds), batch_id)
            new_matches = match_refunds(
                new_charges, _read_matching_dates(refunds, new_charges)
            )
            if charges.version:
                earlier_charges = _read_matching_dates(charges, new_refunds).filter(
                    col("batch") < batch_id
                )
                new_matches = new_matches.unionByName(
                    match_refunds(earlier_charges, new_refunds)
                )
            charges.append(
                _add_date_columns(new_charges).withColumn("batch", lit(batch_id)),
                batch_id,
            )
            matches.append(new_matches.withColumn("batch", lit(batch_id)), batch_id)

    def read_matches() -> DataFrame:
        return repeat_rows(matches.read().drop("batch"), "pairs").drop("copy")

    payments = (
        trips.dropna(subset=TRIP_KEYS)
        .filter(total != 0)
        .select(*payment_schema, "congestion_surcharge", "source_file")
    )
    return StreamJob(payments, root, apply_batch, read_matches)


def _open_partitioned_table(
    spark: SparkSession, root: str, schema: Mapping[str, str]
) -> VersionedTable:
    return VersionedTable(
        spark,
        root,
        {**schema, **_DATE_SCHEMA},
        partition_by="pickup_month",
        sort_by="pickup_day",
    )


def _add_date_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "pickup_day": unix_date(terms.pickup_date()),
            "pickup_month": terms.pickup_month(),
        }
    )


def _read_matching_dates(table: VersionedTable, trips: DataFrame) -> DataFrame:
    date_ranges = DateRanges(trips, terms.pickup_date())
    return table.partitions(date_ranges.months).filter(
        date_ranges.meet(col("pickup_day"), col("pickup_day"))
    )
