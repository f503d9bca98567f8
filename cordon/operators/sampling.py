"""Deterministic sampling that depends only on the seed and row contents, not on row order or partitioning.

Trips have no id, and a content hash would keep or drop all duplicates of a row together. Duplicates are therefore
counted and numbered first, at the cost of one shuffle, so that each is sampled independently.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, struct

from cordon.functions.hashing import deterministic_uniform
from cordon.operators.rows import number_duplicates
from cordon.session import materialize
from cordon.settings import SEED

# The probability of too few candidates in a stratum is below exp(-_OVERSAMPLING_MARGIN), about 1e-22.
_OVERSAMPLING_MARGIN = 50


def with_random_value(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, an independent uniform value in [0, 1) for every row, including duplicates."""
    return number_duplicates(df).select(
        *df.columns, deterministic_uniform([*df.columns, "copy"], seed).alias("draw")
    )


def sample_fraction(
    df: DataFrame,
    fraction: float,
    seed: int = SEED,
    key_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``, without replacement.

    With ``key_columns``, no shuffle is needed and rows with equal keys are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A fraction lies between 0 and 1, not at {fraction}.")
    if key_columns:
        return df.filter(deterministic_uniform(key_columns, seed) < fraction)
    return with_random_value(df, seed).filter(col("draw") < fraction).drop("draw")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer; ``weight`` is the inverse sampling fraction.

    Selects the rows with the smallest random values. Only slightly more than ``sample_size`` candidates are ranked, so
    no task gets a whole large stratum (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    stratum = struct(*strata).alias("_stratum")
    row_count = col("_rows")
    stratum_sizes = materialize(
        df.groupBy(*strata).agg(count("*").alias("_rows")).select(stratum, row_count),
        "strata",
    )
    expected_candidates = (
        sample_size
        + _OVERSAMPLING_MARGIN
        + math.sqrt(_OVERSAMPLING_MARGIN**2 + 2 * _OVERSAMPLING_MARGIN * sample_size)
    )
    return (
        with_random_value(df, seed)
        .select("*", stratum)
        .join(stratum_sizes, "_stratum")
        .filter(col("draw") * row_count < expected_candidates)
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy(*strata).orderBy("draw", *df.columns)),
        )
        .filter(col("_rank") <= sample_size)
        .select(
            *df.columns,
            (row_count / least(row_count, lit(sample_size))).alias("weight"),
        )
    )
