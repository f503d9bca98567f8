"""Tables updated incrementally from new, redelivered and corrected files and responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    month,
    struct,
    try_divide,
    when,
    year,
)

from cordon import schemas
from cordon.functions import terms
from cordon.operators import deliveries, weather
from cordon.operators.fraud import classify_trips, flagged
from cordon.operators.zones import touches_zone, with_zone_flags
from cordon.session import materialize
from cordon.settings import FraudLimits
from cordon.sources.outputs import OutputFolder
from cordon.sources.versioned import VersionedTable


def repartition_by_month(
    trips: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Prepare trips for a write partitioned by pickup month, using ``partition_columns``.

    Imputed rows and rows in their source file's month are already colocated and are written without a shuffle.
    Only the few remaining rows are shuffled, so that each task doesn't write small files to dozens of partitions.
    """
    is_colocated = terms.in_file_month().eqNullSafe(True) | isnull("source_file")
    return trips.filter(is_colocated).unionByName(
        trips.filter(~is_colocated).hint("rebalance", *partition_columns)
    )


def write_by_pickup_month(
    classified_trips: DataFrame, outputs: OutputFolder, table: str = "trips_by_month"
) -> DataFrame:
    """Overwrite a table partitioned by ``taxi_type`` and pickup ``year`` and ``month``, regardless of source file."""
    partition_columns = ["taxi_type", "year", "month"]
    trips_with_month = classified_trips.withColumns(
        {"year": terms.pickup_year(), "month": month("pickup_time")}
    )
    return outputs.write_parquet(
        table,
        repartition_by_month(trips_with_month, partition_columns),
        partition_by=partition_columns,
    )


class MonthlyTripStore:
    """A trip table for one service that keeps only the latest version of each monthly file."""

    def __init__(self, spark: SparkSession, root: str, service: str):
        schema = {
            "source_file": "string",
            "delivered_at": "timestamp_ntz",
            **schemas.get_service_schema(service),
        }
        # Rows arrive grouped by file, so they are written without a shuffle.
        self.table = VersionedTable(
            spark, root, schema, partition_by="source_file", cluster_rows=False
        )

    def initialize(self, landed: DataFrame) -> None:
        """Load the originally landed files, unless the table is already initialized."""
        if self.table.version == 0:
            self.table.append(deliveries.as_first_delivery(landed))

    def merge(self, delivered: DataFrame) -> None:
        """Atomically upsert the files that are new or newer in ``delivered``. Other partitions are not rewritten."""
        incoming_versions = materialize(
            deliveries.get_latest_versions(delivered), "offered-versions"
        )
        stored_versions = deliveries.get_latest_versions(
            self.table.partitions_of(incoming_versions)
        ).toDF("source_file", "stored_at")
        is_newer = isnull("stored_at") | (col("delivered_at") > col("stored_at"))
        newer_versions = incoming_versions.join(
            stored_versions, "source_file", "left"
        ).filter(is_newer)
        self.table.replace_partitions(
            deliveries.filter_to_versions(delivered, newer_versions)
        )

    def read(self) -> DataFrame:
        return self.table.read()


class DailyWeatherStore:
    """A weather table that keeps the latest non-null reading for each site and date.

    Merges take the maximum over each reading's lineage columns, so they are idempotent and independent of batch order.
    """

    _ORIGIN = {"fetched_at": "timestamp_ntz", "response_id": "bigint", "pos": "int"}

    def __init__(self, spark: SparkSession, root: str):
        schema = {
            "year": "int",
            "site": "string",
            "date": "date",
            "precipitation": "double",
            **self._ORIGIN,
        }
        self.table = VersionedTable(spark, root, schema, partition_by="year")

    def merge(self, responses: DataFrame) -> None:
        """Upsert readings by site and date, ignoring invalid responses."""
        readings = weather.flatten_daily_weather(responses).withColumn(
            "year", year("date")
        )
        incoming = materialize(self._latest(readings), "offered-readings")
        self.table.replace_partitions(
            self._latest(self.table.partitions_of(incoming).unionByName(incoming))
        )

    def read(self) -> DataFrame:
        """Return each reading with its source ``response_id``. Both are null for dates with only null readings."""
        response_id = when(col("precipitation").isNotNull(), col("response_id"))
        return self.table.read().select(
            "site", "date", "precipitation", response_id.alias("response_id")
        )

    def _latest(self, readings: DataFrame) -> DataFrame:
        sort_key = struct(
            col("precipitation").isNotNull().alias("known"),
            *self._ORIGIN,
            "precipitation",
        )
        latest_readings = readings.groupBy("year", "site", "date").agg(
            F.max(sort_key).alias("latest")
        )
        return latest_readings.select("year", "site", "date", "latest.*").drop("known")


class MonthlyReport:
    """Compliance and speed per service and pickup month, updated incrementally from new files.

    Each file's monthly partial aggregates are appended to a ledger table. The ledger also tracks processed files,
    so a failure cannot leave the two out of sync. The report is aggregated from the ledger without rescanning trips.
    """

    _MONTH = {"taxi_type": "string", "pickup_month": "date"}
    _COUNTS = {
        "clean_trips": "bigint",
        "zone_trips": "bigint",
        "compliant_trips": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: DataFrame,
        limits: FraudLimits = FraudLimits(),
    ):
        ledger_schema = {
            "source_file": "string",
            **self._MONTH,
            **self._COUNTS,
            "speed_sum": "double",
            "speed_count": "bigint",
        }
        report_schema = {**self._MONTH, **self._COUNTS, "avg_speed": "double"}
        self.ledger = VersionedTable(
            spark, f"{root}/ledger", ledger_schema, partition_by="taxi_type"
        )
        self.report = VersionedTable(
            spark, f"{root}/report", report_schema, partition_by="taxi_type"
        )
        self.zones = zones
        self.limits = limits

    def done_files(self) -> set[str]:
        """Return the names of the monthly files already processed."""
        return deliveries.file_names(self.ledger.read())

    def update(self, trips: DataFrame) -> None:
        """Ingest complete trip files in the common schema plus ``source_file``, skipping files already processed."""
        # Filtering on the new file names lets the scan prune the rest; excluding processed files would still read them.
        new_files = deliveries.file_names(trips) - self.done_files()
        self.ledger.append(self._sums(trips.filter(col("source_file").isin(new_files))))
        monthly_stats = (
            self.ledger.read()
            .groupBy(*self._MONTH)
            .agg(
                *[F.sum(name).alias(name) for name in self._COUNTS],
                try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
            )
        )
        self.report.replace_partitions(
            monthly_stats.filter(col("clean_trips") > 0), batch=self.ledger.version
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def _sums(self, trips: DataFrame) -> DataFrame:
        """Compute partial aggregates per source file, service and pickup month.

        Flagged trips are grouped but not counted, so a file with no clean trips is still recorded as processed.
        """
        is_clean = ~flagged()
        speed = when(is_clean, col("speed_mph"))
        return (
            with_zone_flags(classify_trips(trips, self.limits), self.zones)
            .groupBy(
                "source_file", "taxi_type", terms.pickup_month().alias("pickup_month")
            )
            .agg(
                count_if(is_clean).alias("clean_trips"),
                count_if(is_clean & touches_zone()).alias("zone_trips"),
                count_if(is_clean & touches_zone() & terms.is_paid()).alias(
                    "compliant_trips"
                ),
                F.sum(speed).alias("speed_sum"),
                count(speed).alias("speed_count"),
            )
        )
