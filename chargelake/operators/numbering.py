"""Assign sequential ids at any scale, avoiding the single-task bottleneck of an unpartitioned window."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from chargelake.operators.dedup import Order
from chargelake.runtime import materialize


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


def assign_sequential_ids(
    df: DataFrame, id_column: str, order_by: Order = (), after: int = 0
) -> NumberedRows:
    """Assign consecutive ids starting at ``after + 1``, ascending by ``order_by`` with nulls first.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions. Positions
    are checkpointed before they are counted, so a task retry cannot change a row's id.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    indexed_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_partition").agg(F.min("_position"), count("*")).collect()
    )

    offsets, next_id = {}, after + 1
    for partition, first_position, n_rows in partition_stats:
        offsets[partition] = next_id - first_position
        next_id += n_rows

    offsets_sql = ", ".join(
        f"{offsets.get(partition, 0)}L"
        for partition in range(max(offsets, default=0) + 1)
    )
    row_id = expr(f"_position + array({offsets_sql})[_partition]")
    return NumberedRows(
        indexed_df.select(row_id.alias(id_column), *df.columns), next_id - after - 1
    )


def greatest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id in use, or 0 if there is none."""
    return df.agg(F.max(id_column)).first()[0] or 0
