"""Two-phase means and standard deviations, for pre-aggregating before a join or keeping state between batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)


def compute_partial_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Iterable[str],
    spreads: Iterable[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and partial aggregates of ``measures`` per key, to be combined across keys later.

    ``spreads`` lists the measures that also need a standard deviation.
    """
    agg_exprs = [
        f"{agg}({measure}) AS {agg}_{measure}"
        for measure in measures
        for agg in ("sum", "count")
    ]
    for measure in spreads:
        agg_exprs += [
            f"{agg}({measure}) AS {agg}_{measure}" for agg in ("var_pop", "min", "max")
        ]
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *map(expr, agg_exprs))


def combined_mean(measure: str) -> Column:
    """Combine partial aggregates into the mean of a measure, or null if it has no values."""
    return expr(f"try_divide(sum(sum_{measure}), sum(count_{measure}))")


def combined_stddev(measure: str) -> Column:
    """Combine partial aggregates into the sample standard deviation of a measure, exactly 0 if it is constant.

    Adds the within-group and between-group sums of squares. The latter is derived from covariances, which avoids
    the loss of precision from subtracting raw sums of squares.
    """
    count = col(f"count_{measure}")
    total = col(f"sum_{measure}")
    mean = try_divide(total, count)
    ss_within = F.sum(col(f"var_pop_{measure}") * count)
    ss_between = F.count(mean) * (
        covar_pop(total, mean) - combined_mean(measure) * covar_pop(count, mean)
    )
    is_constant = F.min(f"min_{measure}") == F.max(f"max_{measure}")
    ss_total = when(is_constant, 0.0).otherwise(
        ss_within + greatest(ss_between, lit(0.0))
    )
    return when(F.sum(count) > 1, sqrt(ss_total / (F.sum(count) - 1)))
