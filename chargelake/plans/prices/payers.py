"""Compare negotiated rates with list and cash prices, and across payers and care settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lower,
    when,
)

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.joins import join_null_safe
from chargelake.operators.medians import compute_group_medians
from chargelake.plans.prices.market import get_current_prices
from chargelake.plans.stage.editions import current_rows
from chargelake.runtime import materialize
from chargelake.schemas import (
    CASH,
    DOLLAR,
    GROSS,
    LINE_KEY,
    METHODOLOGY,
    PLAN_COLUMNS,
    RATE_KEY,
)
from chargelake.sources.tables import read_input

# Maps each payer matrix column to its standardized payer name.
MAJOR_PAYERS = {
    "aetna": "Aetna",
    "blue_cross": "Blue Cross",
    "cigna": "Cigna",
    "kaiser": "Kaiser",
    "unitedhealth": "Unitedhealth",
}


def _aggregate_with_median_ratio(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Group ``df`` by ``key`` and compute ``agg_exprs`` plus the exact median of ``ratio``."""
    df = materialize(df)
    medians = compute_group_medians(df, [key], col("ratio")).selectExpr(
        key, "median AS median_ratio"
    )
    return join_null_safe(df.groupBy(key).agg(*agg_exprs), medians, [key])


def compute_payer_discounts(stage: DataFrame) -> DataFrame:
    """Compute negotiated-to-list price ratios per payer over distinct current rates."""
    rates = (
        current_rows(stage)
        .filter(is_valid_price(GROSS) & is_valid_price(DOLLAR))
        .select(*RATE_KEY, GROSS, DOLLAR)
        .distinct()
    )
    return _aggregate_with_median_ratio(
        rates.selectExpr(
            "payer_name", "hospital_key", GROSS, DOLLAR, f"{DOLLAR} / {GROSS} AS ratio"
        ),
        "payer_name",
        count("*").alias("n_rates"),
        count_distinct("hospital_key").alias("n_hospitals"),
        (F.sum(DOLLAR) / F.sum(GROSS)).alias("weighted_ratio"),
        count_if(col(DOLLAR) > col(GROSS)).alias("n_above_gross"),
    ).select(
        "payer_name",
        "n_rates",
        "n_hospitals",
        "median_ratio",
        "weighted_ratio",
        "n_above_gross",
    )


def compute_cash_advantage(stage: DataFrame) -> DataFrame:
    """Count services per hospital whose lowest cash price is below all, or some, of their negotiated rates."""
    services = (
        current_rows(stage)
        .filter(is_valid_price(CASH) & is_valid_price(DOLLAR))
        .groupBy("hospital_key", "cpt_code", "description", "setting")
        .agg(
            (F.min(CASH) < F.min(DOLLAR)).alias("beats_all"),
            (F.min(CASH) < F.max(DOLLAR)).alias("beats_some"),
            (F.min(CASH) / F.min(DOLLAR)).alias("ratio"),
        )
    )
    return _aggregate_with_median_ratio(
        services.select("hospital_key", "beats_all", "beats_some", "ratio"),
        "hospital_key",
        count("*").alias("n_services"),
        count_if("beats_all").alias("cash_beats_all"),
        count_if("beats_some").alias("cash_beats_some"),
    )


def compute_setting_gaps(stage: DataFrame) -> DataFrame:
    """Compare the lowest inpatient and outpatient rates for each code within the same hospital and plan."""
    min_inpatient, min_outpatient = (
        F.min(when(lower("setting") == setting, col(DOLLAR)))
        for setting in ("inpatient", "outpatient")
    )
    rate_pairs = (
        get_current_prices(stage)
        .groupBy("hospital_key", "cpt_code", *PLAN_COLUMNS)
        .agg(
            (min_inpatient / min_outpatient).alias("ratio"),
            (min_inpatient > min_outpatient).alias("inpatient_higher"),
        )
        .filter("ratio IS NOT NULL")
    )
    return _aggregate_with_median_ratio(
        rate_pairs.drop(*PLAN_COLUMNS),
        "cpt_code",
        count("*").alias("n_pairs"),
        count_distinct("hospital_key").alias("n_hospitals"),
        count_if("inpatient_higher").alias("n_inpatient_higher"),
    )


def build_rate_matrix(stage: DataFrame) -> DataFrame:
    """Pivot the lowest current rate per hospital and code into one column per major payer and one for all others."""
    payer = col("payer_name")
    min_rate = col("lowest")
    payer_rates = (
        get_current_prices(stage)
        .groupBy("hospital_key", "cpt_code", "payer_name")
        .agg(F.min(DOLLAR).alias("lowest"))
    )
    return payer_rates.groupBy("hospital_key", "cpt_code").agg(
        *(
            F.min(when(payer == name, min_rate)).alias(column)
            for column, name in MAJOR_PAYERS.items()
        ),
        F.min(
            when(payer.isNull() | ~payer.isin(*MAJOR_PAYERS.values()), min_rate)
        ).alias("other_payers"),
        count(payer).alias("n_payers"),
    )


def build_price_cube(stage: DataFrame) -> DataFrame:
    """Aggregate current lines into a cube over payer, setting and methodology.

    The cube expands each input row eightfold, and distinct counts expand it further. To limit this, the lines are
    pre-aggregated into two grouping sets: one by hospital, which holds the counts and sums, and one by code.
    """
    dimensions = ["payer_name", "setting", "methodology"]
    lines = (
        get_current_prices(stage)
        .withColumns({"setting": lower("setting"), "methodology": lower(METHODOLOGY)})
        .select(*LINE_KEY, *dimensions, "hospital_key", "cpt_code", DOLLAR)
        .distinct()
    )
    grouping_sets = [[*dimensions, "hospital_key"], [*dimensions, "cpt_code"]]
    preaggregated = lines.groupingSets(
        grouping_sets, *dimensions, "hospital_key", "cpt_code"
    ).agg(
        expr("if(grouping(cpt_code) = 1, count(*), 0) AS n_lines"),
        expr(f"if(grouping(cpt_code) = 1, sum({DOLLAR}), 0) AS total"),
        F.min(DOLLAR).alias("lowest"),
        F.max(DOLLAR).alias("highest"),
    )
    totals = preaggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("n_lines").alias("n_lines"),
        count_distinct("hospital_key").alias("n_hospitals"),
        count_distinct("cpt_code").alias("n_codes"),
        (F.sum("total") / F.sum("n_lines")).alias("avg_dollar"),
        F.min("lowest").alias("min_dollar"),
        F.max("highest").alias("max_dollar"),
    )
    return totals.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def payer_discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payer's negotiated rates as a share of list price, and how often they exceed it."""
    return compute_payer_discounts(read_input(spark, data_dir, "stage_charges"))


def cash_vs_negotiated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each hospital's cash price is below its negotiated rates for the same service."""
    return compute_cash_advantage(read_input(spark, data_dir, "stage_charges"))


def setting_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gap between inpatient and outpatient rates for each code."""
    return compute_setting_gaps(read_input(spark, data_dir, "stage_charges"))


def payer_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest rate per hospital and code, with one column per major payer."""
    return build_rate_matrix(read_input(spark, data_dir, "stage_charges"))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard aggregates of negotiated prices by payer, setting and methodology, with all subtotals."""
    return build_price_cube(read_input(spark, data_dir, "stage_charges"))
