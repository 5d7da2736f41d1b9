"""Repartitioning helpers, mainly for writes that are partitioned by a key.

Shuffling by the key alone would send the largest key to a single task, while skipping the shuffle can produce a small
file per key and task. Rows are therefore counted by key first: a small key gets one task and one file, and a large key
is split across as many as it needs.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegerType

from chargelake.operators.columns import quoted
from chargelake.runtime import create_literal_df
from chargelake.schemas import build_schema

# Each task sorts its whole partition, so partition size is limited by row width as well as row count.
ROWS_PER_TASK = 4_000_000
VALUES_PER_TASK = 8_000_000
SLICES_PER_TASK = 2
MIN_ROWS_PER_SLICE = 2_000

# Data is considered clustered if writing it without a shuffle averages at least this many rows per file.
CLUSTERED_ROWS_PER_FILE = 100_000

# A row with more duplicates than this is treated as skew, which is detected by counting rows in small hash buckets.
MAX_SHUFFLED_DUPLICATES = 100_000
ROWS_PER_BUCKET = 1_000


class KeyCounts(NamedTuple):
    sizes: dict[str, int]
    gathered: bool


def repartition_across_cores(rows: DataFrame, column: str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, since Spark would pack it into few tasks by size."""
    # Hash the column, because Spark would skip the shuffle if the data was last grouped by that column.
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, xxhash64(column)
    )


def count_rows_by_key(
    rows: DataFrame, column: str, rows_per_file: int = CLUSTERED_ROWS_PER_FILE
) -> KeyCounts:
    """Count rows per partition key and check whether they are clustered well enough to skip the shuffle."""
    partition_counts = rows.groupBy(column, spark_partition_id()).count()
    key_counts = (
        partition_counts.groupBy(column)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_pieces"))
        .collect()
    )
    sizes = {row[column]: row.n_rows for row in key_counts}
    return KeyCounts(
        sizes,
        sum(sizes.values()) >= rows_per_file * sum(row.n_pieces for row in key_counts),
    )


def repartition_by_key(
    rows: DataFrame, column: str, sizes: Mapping[str, int], salt: Column | None = None
) -> DataFrame:
    """Shuffle rows into evenly sized partitions that each contain few keys.

    ``sizes`` can be approximate, and rows whose key is missing from it are preserved. Large keys are split into
    slices by ``salt``. The default salt includes the source partition ID, so it also spreads exact duplicates. It
    does not depend on row order, so a retried task sends every row to the same partition.
    """
    salt = F.hash("*").cast("long") + spark_partition_id() if salt is None else salt
    return _in_slices(rows, column, sizes, salt).drop("_slice")


def deduplicate_and_repartition(
    rows: DataFrame, column: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Drop exact duplicates and repartition like :func:`repartition_by_key`, in a single shuffle.

    ``distinct`` would hold all rows of a file split in one task, regardless of its uncompressed size. Here duplicates
    are shuffled to the same slice, and the deduplication sort also leaves the rows ordered by partition key.
    """
    value_columns = [quoted(name) for name in rows.columns if name != column]
    content = xxhash64(column, *value_columns)
    sliced_df = _in_slices(
        _reduce_skewed_duplicates(rows, column, sizes, content), column, sizes, content
    )
    row_number = F.row_number().over(
        Window.partitionBy(column, "_slice", *value_columns).orderBy(column)
    )
    return (
        sliced_df.withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy", "_slice")
    )


def _reduce_skewed_duplicates(
    rows: DataFrame, column: str, sizes: Mapping[str, int], content: Column
) -> DataFrame:
    """Deduplicate heavily repeated rows map-side, so that no single task receives all of their duplicates."""
    large_keys = [key for key, size in sizes.items() if size > MAX_SHUFFLED_DUPLICATES]
    if not large_keys:
        return rows
    bucket = pmod(content, math.ceil(sum(sizes.values()) / ROWS_PER_BUCKET))
    bucket_counts = rows.filter(col(column).isin(large_keys)).groupBy(bucket).count()
    skewed_ids = [
        bucket_id
        for bucket_id, _ in bucket_counts.filter(
            col("count") > MAX_SHUFFLED_DUPLICATES
        ).collect()
    ]
    return (
        rows.filter(~bucket.isin(skewed_ids)).union(
            rows.filter(bucket.isin(skewed_ids)).distinct()
        )
        if skewed_ids
        else rows
    )


def _in_slices(
    rows: DataFrame, column: str, sizes: Mapping[str, int], salt: Column
) -> DataFrame:
    spark = rows.sparkSession
    n_rows = sum(sizes.values())
    rows_per_task = min(ROWS_PER_TASK, VALUES_PER_TASK // len(rows.columns))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task)
    )
    rows_per_slice = max(n_rows // (n_tasks * SLICES_PER_TASK), MIN_ROWS_PER_SLICE)

    slice_ranges, n_slices = [], 0
    for key in sorted(sizes, key=sizes.get, reverse=True):
        n_key_slices = math.ceil(sizes[key] / rows_per_slice) or 1
        slice_ranges.append((key, n_slices, n_key_slices))
        n_slices += n_key_slices

    schema = build_schema(
        (column, "_first", "_count"), _first=IntegerType(), _count=IntegerType()
    )
    return (
        rows.withColumn("_salt", salt)
        # The lookup has one row per partition key, so it is small enough to broadcast.
        .join(broadcast(create_literal_df(spark, slice_ranges, schema)), column, "left")
        .select(
            *rows.columns,
            expr("int(coalesce(_first + pmod(_salt, _count), 0)) AS _slice"),
        )
        .repartitionById(min(n_tasks, n_slices) or 1, "_slice")
    )
