"""Operators that unpivot groups of columns into rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from chargelake.operators.columns import quoted


def unpivot_groups(
    df: DataFrame,
    label_column: str,
    groups: Mapping[str, Mapping[str, str]],
    keep_rows: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and column group, skipping all-null groups. Requires no shuffle.

    ``groups`` maps each value of the new ``label_column`` to that group's {output column: source column}. With
    ``keep_rows``, an input row whose groups are all null is preserved, with nulls in the new columns.
    """

    def any_not_null(sources: Iterable[str]) -> Column:
        return expr(" OR ".join(f"{quoted(source)} IS NOT NULL" for source in sources))

    def build_struct(
        name: str | None, columns: Mapping[str, str], keep: Column
    ) -> Column:
        values = (
            col(quoted(source)).alias(target) for target, source in columns.items()
        )
        return struct(keep.alias("_keep"), lit(name).alias(label_column), *values)

    value_columns = [
        source for columns in groups.values() for source in columns.values()
    ]
    structs = [
        build_struct(name, columns, any_not_null(columns.values()))
        for name, columns in groups.items()
    ]
    if keep_rows:
        structs.append(
            build_struct(
                None, next(iter(groups.values())), ~any_not_null(value_columns)
            )
        )
    id_columns = (quoted(name) for name in df.columns if name not in value_columns)
    return df.select(*id_columns, inline(array(*structs))).filter("_keep").drop("_keep")


def profile_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    metrics_fn: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Apply the same aggregates to many columns in one pass, returning one row per key and ``column_name``.

    Columns are unpivoted after aggregation to avoid exploding the input.
    """
    profiles = (
        struct(
            lit(name).alias("column_name"),
            *(
                metric.alias(metric_name)
                for metric_name, metric in metrics_fn(col(quoted(name))).items()
            ),
        )
        for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(array(*profiles).alias("_profiles"))
        .select(*keys, inline("_profiles"))
    )
