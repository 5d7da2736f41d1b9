"""Compare current prices for the same procedure codes across hospitals.

Charge lines are first aggregated to one price per hospital and code. Each code then has at most one row per
hospital regardless of input size, so Spark's exact percentiles and window functions are safe to use.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    median,
    percentile,
    row_number,
    substring,
    try_divide,
    when,
)

from chargelake.functions.addresses import extract_zip_code
from chargelake.functions.amounts import is_valid_price
from chargelake.operators.medians import compute_group_medians
from chargelake.plans.stage.editions import current_rows
from chargelake.runtime import materialize
from chargelake.schemas import DOLLAR, GROSS
from chargelake.sources.tables import read_input

NUM_CHEAPEST_HOSPITALS = 3
MIN_HOSPITALS_FOR_MARKET = 3
BASKET_SIZE = 20


def get_current_prices(stage: DataFrame, amount_col: str = DOLLAR) -> DataFrame:
    """Return rows from the latest editions that have a code and a positive, finite value in ``amount_col``."""
    return current_rows(stage).filter(
        col("cpt_code").isNotNull() & is_valid_price(amount_col)
    )


def compute_hospital_prices(stage: DataFrame) -> DataFrame:
    """Compute ``price``, the median current negotiated amount, for each hospital and code."""
    medians = compute_group_medians(
        get_current_prices(stage), ["hospital_key", "cpt_code"], col(DOLLAR)
    )
    return medians.selectExpr("hospital_key", "cpt_code", "median AS price")


def compute_price_spread(prices: DataFrame) -> DataFrame:
    """Compute each code's price range and quartiles from the output of :func:`compute_hospital_prices`."""
    quartiles = percentile("price", [0.25, 0.5, 0.75])
    return prices.groupBy("cpt_code").agg(
        count("*").alias("n_hospitals"),
        F.min("price").alias("min_price"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("p25", "median_price", "p75"))
        ),
        F.max("price").alias("max_price"),
        (F.max("price") / F.min("price")).alias("spread"),
    )


def price_index(prices: DataFrame) -> DataFrame:
    """Compute the geometric mean of each hospital's prices relative to the market median for the same code."""
    code_window = Window.partitionBy("cpt_code")
    with_market = prices.withColumns(
        {
            "market": median("price").over(code_window),
            "n_hospitals": count("*").over(code_window),
        }
    )
    return (
        with_market.filter(col("n_hospitals") >= MIN_HOSPITALS_FOR_MARKET)
        .groupBy("hospital_key")
        .agg(
            count("*").alias("n_codes"),
            expr("exp(avg(ln(price) - ln(market))) AS price_index"),
        )
    )


def compute_basket_costs(
    prices: DataFrame, basket_size: int = BASKET_SIZE
) -> DataFrame:
    """Compute each hospital's total cost for the ``basket_size`` most widely offered codes.

    Missing prices are imputed with the market median.
    """
    prices = materialize(prices)
    market_medians = prices.groupBy("cpt_code").agg(
        count("*").alias("n_hospitals"), median("price").alias("market")
    )
    basket = dict(
        market_medians.orderBy(desc("n_hospitals"), "cpt_code")
        .limit(basket_size)
        .select("cpt_code", "market")
        .collect()
    )

    item_prices = (
        coalesce(F.max(when(col("cpt_code") == code, col("price"))), lit(market_price))
        for code, market_price in basket.items()
    )
    costs = (
        prices.filter(col("cpt_code").isin(*basket))
        .groupBy("hospital_key")
        .agg(
            count("*").alias("n_priced"),
            sum(item_prices, lit(0.0)).alias("basket_cost"),
        )
    )
    return costs.withColumn(
        "vs_market", try_divide("basket_cost", lit(sum(basket.values(), 0.0)))
    )


def rank_cheapest_hospitals(
    stage: DataFrame, top_n: int = NUM_CHEAPEST_HOSPITALS
) -> DataFrame:
    """Rank the ``top_n`` hospitals with the lowest current negotiated amount for each code and non-null payer."""
    min_prices = (
        get_current_prices(stage)
        .filter("payer_name IS NOT NULL")
        .groupBy("cpt_code", "payer_name", "hospital_key")
        .agg(F.min(DOLLAR).alias("price"))
    )
    rank_window = Window.partitionBy("cpt_code", "payer_name").orderBy(
        "price", "hospital_key"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = min_prices.select(
        "cpt_code",
        "payer_name",
        row_number().over(rank_window).alias("price_rank"),
        "hospital_key",
        "price",
        count("*").over(unbounded_window).alias("n_hospitals"),
    )
    return ranked.filter(col("price_rank") <= top_n)


def compute_regional_prices(stage: DataFrame) -> DataFrame:
    """Compute each code's mean current list price by three-digit ZIP prefix, and its ratio to the overall mean."""
    list_prices = (
        get_current_prices(stage, GROSS)
        .select("hospital_key", "hospital_location", "cpt_code", GROSS)
        .distinct()
    )
    zip3 = substring(extract_zip_code(col("hospital_location")), 1, 3)
    regional_prices = (
        list_prices.groupBy(zip3.alias("zip3"), "cpt_code", "hospital_key")
        .agg(expr(f"avg(DISTINCT {GROSS}) AS price"))
        .groupBy("zip3", "cpt_code")
        .agg(count("*").alias("n_hospitals"), avg("price").alias("mean_gross"))
    )
    code_window = Window.partitionBy("cpt_code")
    overall_mean = F.sum(expr("mean_gross * n_hospitals")).over(code_window) / F.sum(
        "n_hospitals"
    ).over(code_window)
    return regional_prices.withColumn("vs_overall", col("mean_gross") / overall_mean)


def code_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spread of negotiated prices across hospitals for each procedure code."""
    return compute_price_spread(
        compute_hospital_prices(read_input(spark, data_dir, "stage_charges"))
    )


def hospital_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's price index relative to the market for the same codes, where 1 is market level."""
    return price_index(
        compute_hospital_prices(read_input(spark, data_dir, "stage_charges"))
    )


def service_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's cost for a basket of the twenty most widely offered codes."""
    return compute_basket_costs(
        compute_hospital_prices(read_input(spark, data_dir, "stage_charges"))
    )


def cheapest_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three cheapest hospitals for each procedure code and payer."""
    return rank_cheapest_hospitals(read_input(spark, data_dir, "stage_charges"))


def regional_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the list price of each procedure code across regions."""
    return compute_regional_prices(read_input(spark, data_dir, "stage_charges"))
