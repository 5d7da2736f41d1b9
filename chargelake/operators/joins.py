"""Null-safe joins, with broadcast and scan-pruning helpers that reduce join cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from chargelake.operators.columns import quoted
from chargelake.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_FILTER_VALUES = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    ``how`` is inner, left, semi or anti. Spark broadcasts the right side if its measured size is small enough;
    otherwise it shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return True if ``df``, serialized as JSON, takes at most ``MAX_BROADCAST_BYTES``."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if its measured size is small enough.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other side before
    discovering that it could broadcast. A large input is returned without a hint, for a shuffle join.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df


def build_pruning_filter(
    df: DataFrame, id_column: str, max_values: int = MAX_FILTER_VALUES
) -> Column:
    """Build a predicate that can be pushed down to a file scan to skip ids that are not in ``df``.

    This is only an optimization: with more than ``max_values`` ids, or a null id, the predicate matches every row.
    """
    ids = [
        value
        for (value,) in df.select(id_column).distinct().limit(max_values + 1).collect()
    ]
    if len(ids) > max_values or None in ids:
        return lit(True)
    return col(id_column).isin(ids)
