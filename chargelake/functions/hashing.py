"""Deterministic hash keys and digests that are stable across loads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

DIGEST_TYPE = StructType(
    [StructField("high", LongType()), StructField("low", LongType())]
)

_SEPARATOR = "||"
_NULL_SENTINEL = "<null>"


def concat_key_columns(*columns: str) -> Column:
    """Concatenate natural key columns. Nulls are replaced with a sentinel, so (a, null) differs from (null, a)."""
    return concat_ws(
        _SEPARATOR,
        *(coalesce(col(name).cast("string"), lit(_NULL_SENTINEL)) for name in columns)
    )


def hash_key(*columns: str) -> Column:
    """Return the SHA-256 hex digest of a natural key."""
    return sha2(concat_key_columns(*columns), 256)


def long_hash_key(*columns: str) -> Column:
    """Return the first 60 bits of :func:`hash_key` as a non-negative bigint."""
    return conv(substring(hash_key(*columns), 1, 15), 16, 10).cast("long")


def row_digest(*columns: Column | str) -> Column:
    """Compute a 128-bit row fingerprint to use in place of the full values in shuffles or deduplication state.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so add null flags to encode their positions.
    inputs = [*columns, *map(isnull, columns)]
    return struct(
        xxhash64(lit(1), *inputs).alias("high"), xxhash64(lit(2), *inputs).alias("low")
    )


def set_digest(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent checksum."""
    digest = row_digest(*columns)
    return struct(
        *(
            F.sum(digest[field].cast("decimal(20, 0)")).alias(field)
            for field in DIGEST_TYPE.names
        )
    )
