"""MERGE-style inserts and upserts as DataFrame operations. Key matching is null-safe, so reruns are idempotent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from chargelake.operators.dedup import Order, last_per_key
from chargelake.operators.joins import join_null_safe


def find_new_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``incoming`` that are not in ``stored``.

    A single aggregation removes both duplicates and existing keys, whereas ``distinct`` plus an anti join would
    shuffle the incoming keys twice.
    """
    all_keys = incoming.selectExpr(*keys, "false AS _stored").union(
        stored.selectExpr(*keys, "true AS _stored")
    )
    return (
        all_keys.groupBy(*keys)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def find_new_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, as an insert-only merge would add them.

    If ``incoming`` has non-key columns, it must already be deduplicated by key, since only the caller knows which
    row to keep.
    """
    if set(incoming.columns) == set(keys):
        return find_new_keys(stored, incoming, keys)
    return join_null_safe(incoming, stored.select(*keys), keys, "anti")


def upserted(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], precedence: Order
) -> DataFrame:
    """Return the upsert result: the row with the highest ``precedence`` per key across both inputs.

    Stored and incoming rows are ranked together, so replaying an old batch cannot overwrite newer data.
    """
    return last_per_key(stored.unionByName(incoming), keys, precedence)


def get_upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Order,
    id_column: str,
) -> DataFrame:
    """Return only the incoming rows that an upsert would insert or update, one per key.

    ``id_column`` holds the stored row's id for updates and null for inserts. Only the key, id and ``precedence``
    columns are read from ``stored``.
    """
    rank = struct(*precedence)
    stored_ranks = stored.select(*keys, id_column, rank.alias("_stored_rank"))
    joined = join_null_safe(
        last_per_key(incoming, keys, precedence), stored_ranks, keys, "left"
    )
    return joined.filter(isnull(id_column) | (rank > col("_stored_rank"))).drop(
        "_stored_rank"
    )
