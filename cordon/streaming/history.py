"""Filters that prune a job's history to the rows a batch can affect, however late its data arrives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, unix_date

from cordon.functions.clock import month_start
from cordon.functions.hashing import row_hash

_MAX_RANGES = 128
_MAX_BROADCAST_KEYS = 1_000_000


class DateRanges:
    """The dates in a column, as ranges for Parquet predicate pushdown, and their ``months`` as strings.

    Dates are compared as ``unix_date`` integers, since bad timestamps can overflow Python dates and pushed filters.
    """

    def __init__(self, rows: DataFrame, day: Column):
        dates = rows.select(day.alias("day")).distinct()
        date_rows = dates.select(
            unix_date("day"), month_start(col("day")).cast("string")
        ).collect()
        self.months = {month for _, month in date_rows}
        epoch_days = sorted(
            epoch_day for epoch_day, _ in date_rows if epoch_day is not None
        )
        # Split ranges only at the widest gaps to limit the size of the predicate.
        gaps = [
            (start, end)
            for start, end in zip(epoch_days, epoch_days[1:])
            if end > start + 1
        ]
        gaps.sort(key=lambda gap: gap[0] - gap[1])
        bounds = sorted(
            [
                *epoch_days[:1],
                *(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
                *epoch_days[-1:],
            ]
        )
        self._ranges = list(zip(bounds[::2], bounds[1::2]))

    def meet(self, start: Column, end: Column) -> Column:
        """Return a predicate for whether ``[start, end]`` overlaps any range. A null ``start`` matches a null date."""
        predicates = [(start <= high) & (end >= low) for low, high in self._ranges]
        return _any_of(
            [*predicates, start.isNull() if None in self.months else lit(False)]
        )


def prefilter_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``lookup_df`` and, if it is small, drop unmatched rows before a join without shuffling them."""
    if lookup_df.count() > _MAX_BROADCAST_KEYS:
        return rows
    key_hashes = broadcast(lookup_df.select(row_hash(keys).alias("_wanted")))
    return rows.join(key_hashes, row_hash(keys) == col("_wanted"), "left_semi")


def _any_of(predicates: Sequence[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
