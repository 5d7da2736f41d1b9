"""Deduplication and top-N selection per key. Most operators reduce map-side, so hot keys shuffle little data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from chargelake.operators.joins import fits_broadcast
from chargelake.operators.placement import (
    count_rows_by_key,
    deduplicate_and_repartition,
)
from chargelake.runtime import materialize

Order = Sequence[Column | str]


def drop_sparse_duplicates(
    df: DataFrame, id_columns: Sequence[str], partition_key: str
) -> DataFrame:
    """Return the distinct rows, shuffling full rows only where the ``id_columns`` values are duplicated.

    The other rows keep their stored order, which also keeps their files small. If there are too many duplicate ids
    to broadcast, all rows are shuffled once, in slices of ``partition_key``.
    """
    # Hash collisions are harmless: they only send a few extra rows to the exact deduplication.
    hashed = df.withColumn("_id", xxhash64(*id_columns))
    duplicate_ids = materialize(
        hashed.groupBy("_id").count().filter("count > 1").select("_id")
    )
    if not fits_broadcast(duplicate_ids):
        return deduplicate_and_repartition(
            df, partition_key, count_rows_by_key(df, partition_key).sizes
        )
    unique, candidates = (
        hashed.join(broadcast(duplicate_ids), "_id", how).drop("_id")
        for how in ("anti", "semi")
    )
    return unique.union(candidates.distinct())


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key. Nulls sort first, and null keys form a group."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls sort first, and null keys form a group."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, agg: Callable[..., Column]
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg(values, struct(*order_by)).alias("_picked"))
        .select(*keys, "_picked.*")
    )


def last_per_step(
    df: DataFrame, keys: Sequence[str], step_column: str, order_by: Order
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key and non-null ``step_column`` value.

    The result stays sorted, so windows partitioned by the keys and ordered by step need no further shuffle. The
    tradeoff is that all rows for a key go to one task, so use this only on data that has already been reduced.
    """
    next_step = lead(step_column).over(
        Window.partitionBy(*keys).orderBy(step_column, *order_by)
    )
    return (
        df.withColumn("_is_last", ~next_step.eqNullSafe(col(step_column)))
        .filter("_is_last")
        .drop("_is_last")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_column``.

    Spark applies the limit on both sides of the shuffle, so a key's task reads at most ``n`` rows per input partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)
