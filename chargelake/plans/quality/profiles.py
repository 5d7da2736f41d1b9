"""Column profiles of the data before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    initcap,
    lit,
    stddev_samp,
    trim,
    when,
)
from pyspark.sql.types import DoubleType

from chargelake.functions.amounts import is_finite, parse_amount
from chargelake.functions.dates import parse_date
from chargelake.functions.hashing import row_digest
from chargelake.functions.payers import match_payer_keyword, standard_payer
from chargelake.functions.text import fold
from chargelake.operators.columns import get_columns_by_type, quoted
from chargelake.operators.reshape import profile_columns
from chargelake.schemas import AMOUNTS, CHARGE_COLUMNS, METHODOLOGY, PLAN_COLUMNS
from chargelake.sources.tables import read_input

CATEGORY_COLUMNS = ("setting", *PLAN_COLUMNS, METHODOLOGY)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in map(quoted, df.columns))
    )


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and blank values per hospital in each of ``columns``."""

    def build_metrics(column: Column) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "n_null": count_if(column.isNull()),
            "n_blank": count_if(trim(column) == ""),
        }

    return profile_columns(df, ["hospital_key"], columns, build_metrics)


def profile_amounts(df: DataFrame) -> DataFrame:
    """Compute summary statistics per hospital over the finite values of every double column."""

    def build_metrics(amount: Column) -> dict[str, Column]:
        count = F.count(amount)
        min_value = F.min(amount)
        max_value = F.max(amount)
        return {
            "n_values": count,
            "n_negative": count_if(amount < 0),
            "min_value": min_value,
            "max_value": max_value,
            "mean_value": avg(amount),
            "stddev_value": when((count > 1) & (min_value == max_value), 0.0).otherwise(
                stddev_samp(amount)
            ),
        }

    amount_columns = get_columns_by_type(df, DoubleType)
    finite_amounts = df.withColumns(
        {name: when(is_finite(col(name)), col(name)) for name in amount_columns}
    )
    return profile_columns(
        finite_amounts, ["hospital_key"], amount_columns, build_metrics
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Count each hospital's total rows, distinct rows, and distinct rows after trimming and lowercasing.

    Row hashes are shuffled instead of full rows.
    """
    value_columns = [name for name in df.columns if name != "hospital_key"]
    normalized_counts = (
        df.groupBy(
            "hospital_key",
            row_digest(*map(fold, value_columns)).alias("folded"),
            row_digest(*value_columns),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("hospital_key", "folded")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
            F.max("copies").alias("max_copies"),
        )
    )
    return normalized_counts.groupBy("hospital_key").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count("*").alias("n_distinct_folded"),
        F.max("max_copies").alias("max_copies"),
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows, hospitals and raw spellings for each normalized value in ``columns``."""
    unpivoted = df.unpivot("hospital_key", list(columns), "column_name", "spelling")
    spelling_counts = unpivoted.groupBy(
        "column_name", "spelling", "hospital_key"
    ).count()
    return spelling_counts.groupBy(
        "column_name", fold("spelling").alias("folded_value")
    ).agg(
        F.sum("count").alias("n_rows"),
        count_distinct("hospital_key").alias("n_hospitals"),
        greatest(count_distinct("spelling"), lit(1)).alias("n_spellings"),
    )


def find_unparseable_values(silver: DataFrame) -> DataFrame:
    """Count unparseable non-blank amounts and dates per hospital and column, with the most frequent as an example."""
    value = trim("value")
    is_unparseable = when(
        col("column_name") == "last_updated_on", parse_date(value).isNull()
    ).otherwise(parse_amount(value).isNull())
    # All parseable values in a column collapse into one group, so the shuffle holds little beyond the parse failures.
    counts = (
        silver.unpivot(
            "hospital_key", ["last_updated_on", *AMOUNTS], "column_name", "value"
        )
        .filter(value != "")
        .groupBy(
            "hospital_key", "column_name", when(is_unparseable, value).alias("failure")
        )
        .agg(F.count("*").alias("n"))
    )
    report = counts.groupBy("hospital_key", "column_name").agg(
        expr("sum(n) AS n_checked"),
        expr("sum(n) FILTER (WHERE failure IS NOT NULL) AS n_unreadable"),
        expr(
            "min_by(failure, struct(-n, failure)) FILTER (WHERE failure IS NOT NULL) AS example"
        ),
    )
    return report.filter("n_unreadable > 0")


def map_payer_names(silver: DataFrame) -> DataFrame:
    """Map each raw payer name to its standardized name, with row and hospital counts."""
    raw_name = col("raw_name")
    name_counts = silver.groupBy(col("payer_name").alias("raw_name")).agg(
        F.count("*").alias("n_rows"),
        count_distinct("hospital_key").alias("n_hospitals"),
    )
    return name_counts.select(
        raw_name,
        initcap(standard_payer(raw_name)).alias("standard_name"),
        match_payer_keyword(raw_name).isNotNull().alias("matched"),
        "n_rows",
        "n_hospitals",
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per hospital in every silver column."""
    return profile_missing_values(
        read_input(spark, data_dir, "silver_charges"), CHARGE_COLUMNS
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, range, mean and standard deviation of every staged amount column per hospital."""
    return profile_amounts(read_input(spark, data_dir, "stage_charges"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts per hospital in silver, both exact and after trimming and lowercasing."""
    return count_duplicates(read_input(spark, data_dir, "silver_charges"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each setting, payer, plan and methodology in silver."""
    return count_values(read_input(spark, data_dir, "silver_charges"), CATEGORY_COLUMNS)


def unreadable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts and dates in silver that cleaning would silently convert to null."""
    return find_unparseable_values(read_input(spark, data_dir, "silver_charges"))


def payer_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw payer name in silver is standardized during cleaning."""
    return map_payer_names(read_input(spark, data_dir, "silver_charges"))
