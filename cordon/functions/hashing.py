"""Row hashes and deterministic pseudorandom values derived from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def row_hash(columns: Iterable[Column | str]) -> Column:
    """Hash the columns to 64 bits. ``xxhash64`` skips nulls, so flags distinguish ``(null, 5)`` from ``(5, null)``."""
    return xxhash64(*[part for column in columns for part in (column, isnull(column))])


def deterministic_uniform(columns: Iterable[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) based only on the seed and the columns, so it is stable across task retries."""
    bits = xxhash64(lit(seed).cast("long"), row_hash(columns))
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def hash_shard(columns: Iterable[str], n_shards: int = 4) -> Column:
    """Return a stable shard ID in [0, ``n_shards``), for tables with no natural partition column such as a month."""
    return pmod(F.hash(*columns), lit(n_shards))
