"""Exact medians for groups of any size.

Spark's built-in ``median`` buffers an entire group in one task's memory. Here, groups are counted first and only
the small ones are sorted in memory. Large groups are never collected: histograms iteratively narrow the range
containing the median until only the middle values remain.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    when,
    width_bucket,
)

from chargelake.operators.joins import broadcast_if_small, join_null_safe
from chargelake.runtime import materialize

MAX_SORTED_ROWS = 1_000_000
HISTOGRAM_BINS = 16_384


def compute_group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Compute ``n_values``, ``lower_median`` and ``median`` per key, ignoring null values.

    For an even count, the median is the mean of the two middle values and the lower median is the smaller one.
    """
    values = df.select(*keys, value.cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    ranges = values.groupBy(*keys).agg(
        count("*").alias("n_values"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    large_groups = materialize(ranges.filter(col("n_values") > max_sorted_rows))

    if large_groups.isEmpty():
        bounds = _find_middle_values_by_sort(values, keys)
    else:
        small_groups = join_null_safe(
            values, broadcast_if_small(large_groups.select(*keys)), keys, "anti"
        )
        bounds = _find_middle_values_by_sort(small_groups, keys).unionByName(
            _find_middle_values_by_histogram(values, keys, large_groups)
        )
    return bounds.selectExpr(
        *keys, "n_values", "_low AS lower_median", "_low / 2 + _high / 2 AS median"
    )


def _find_middle_values_by_sort(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        sort_array(collect_list("_value")).alias("_sorted")
    )
    return groups.selectExpr(
        *keys,
        "bigint(size(_sorted)) AS n_values",
        "_sorted[(size(_sorted) - 1) div 2] AS _low",
        "_sorted[size(_sorted) div 2] AS _high",
    )


def _find_middle_values_by_histogram(
    values: DataFrame, keys: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Narrow each range [_low, _high] until its bounds are the group's two middle values."""
    ranges = ranges.withColumn("_below", lit(0).cast("long"))
    converged = []
    while not ranges.isEmpty():
        in_range = join_null_safe(values, broadcast_if_small(ranges), keys).filter(
            "_value BETWEEN _low AND _high"
        )
        narrowed = materialize(_find_median_bins(in_range, keys))
        converged.append(
            narrowed.filter("_settled").select(*keys, "n_values", "_low", "_high")
        )
        ranges = narrowed.filter("NOT _settled").drop("_settled")
    return reduce(DataFrame.union, converged)


def _find_median_bins(values_in_range: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's range to the one or two histogram bins that contain its middle ranks."""
    bins = values_in_range.groupBy(
        *keys, "n_values", "_below", _assign_histogram_bin().alias("_bin")
    ).agg(
        count("*").alias("_size"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_most"),
    )
    last_rank = col("_below") + F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_bin")
    )
    median_bins = bins.withColumn("_below", last_rank - col("_size")).filter(
        "_below <= n_values div 2 AND _below + _size > (n_values - 1) div 2"
    )
    # If the middle ranks span two bins, their values are the max of the first bin and the min of the second.
    return median_bins.groupBy(*keys, "n_values").agg(
        expr("if(count(*) = 2, min(_most), min(_least)) AS _low"),
        expr("if(count(*) = 2, max(_least), max(_most)) AS _high"),
        expr("min(_below) AS _below"),
        expr("count(*) = 2 OR min(_least) = max(_most) AS _settled"),
    )


def _assign_histogram_bin() -> Column:
    """Assign a value to a bin. Each bound gets its own bin, so every iteration narrows even an infinite range."""
    inner_bin = width_bucket("_value", "_low", "_high", lit(HISTOGRAM_BINS))
    return (
        when(col("_value") == col("_low"), float("-inf"))
        .when(col("_value") == col("_high"), float("inf"))
        .otherwise(coalesce(inner_bin, lit(0)))
    )
