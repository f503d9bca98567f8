"""Impute an unpublished month from the same month in earlier years, and backtest the result."""

import calendar
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, try_divide

from cordon import schemas
from cordon.functions.clock import within_months
from cordon.operators.rows import union_all
from cordon.operators.sampling import sample_fraction
from cordon.operators.trips import shift_years
from cordon.settings import AuditSettings, Donor


def impute_month(
    donors: Mapping[Donor, DataFrame], settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Sample each donor at its fraction and shift its timestamps to the audit year. Other columns are unchanged.

    The donors and the result use the service's source schema, so the result can replace the missing file.
    """
    time_cols = schemas.TIME_COLUMNS[settings.imputed_service]
    return union_all(
        shift_years(
            sample_fraction(donor_df, donor.fraction, settings.seed),
            time_cols,
            donor.years_back,
        )
        for donor, donor_df in donors.items()
    )


def imputation_backtest(
    donors: Mapping[Donor, DataFrame],
    actual: DataFrame,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Compare the trip counts estimated from the donors with the actual counts for each day of the imputed month."""
    pickup = col(schemas.TIME_COLUMNS[settings.imputed_service][0])
    month = settings.imputed_month

    def count_by_day(df: DataFrame, year: int) -> DataFrame:
        return (
            df.filter(within_months(pickup, year, month, month))
            .groupBy(day(pickup).alias("day"))
            .count()
        )

    weighted_counts = union_all(
        count_by_day(donor_df, settings.donor_year(donor)).withColumn(
            "count", col("count") * donor.fraction
        )
        for donor, donor_df in donors.items()
    )
    day_count = calendar.monthrange(settings.year, month)[1]
    days = actual.sparkSession.range(1, day_count + 1, numPartitions=1).select(
        col("id").cast("int").alias("day")
    )
    return (
        days.join(
            weighted_counts.groupBy("day").agg(F.sum("count").alias("expected_trips")),
            "day",
            "left",
        )
        .join(
            count_by_day(actual, settings.year).withColumnRenamed(
                "count", "actual_trips"
            ),
            "day",
            "left",
        )
        .fillna(0)
        .withColumn("expected_to_actual", try_divide("expected_trips", "actual_trips"))
    )
