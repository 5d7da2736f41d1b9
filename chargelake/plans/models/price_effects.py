"""Estimate each hospital's price level, controlling for its procedure mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, broadcast, col, count, exp, expr, lit, ln

from chargelake.operators.joins import fits_broadcast
from chargelake.plans.prices.market import get_current_prices
from chargelake.runtime import materialize
from chargelake.schemas import DOLLAR
from chargelake.sources.tables import read_input

NUM_ITERATIONS = 10


def fit_price_effects(
    stage: DataFrame, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Fit the two-way fixed effects model log price = hospital effect + code effect by alternating group means.

    Hospital effects start at zero. The log prices, one per hospital and code, are cached partitioned and sorted
    by code, so each iteration computes code effects within partitions and shuffles only partial sums per hospital.
    """
    log_prices = (
        get_current_prices(stage)
        .select("hospital_key", "cpt_code", DOLLAR)
        .distinct()
        .groupBy("hospital_key", "cpt_code")
        .agg(avg(ln(DOLLAR)).alias("log_price"))
        .repartition(stage.sparkSession.sparkContext.defaultParallelism, "cpt_code")
        .sortWithinPartitions("cpt_code")
        .persist()
    )
    code_effect = avg(expr("log_price - effect")).over(Window.partitionBy("cpt_code"))
    try:
        effects = materialize(
            log_prices.select("hospital_key", lit(0.0).alias("effect")).distinct()
        )
        can_broadcast = fits_broadcast(effects)
        for _ in range(num_iterations):
            joined = log_prices.join(
                broadcast(effects) if can_broadcast else effects, "hospital_key"
            )
            by_hospital = joined.withColumn(
                "residual", col("log_price") - code_effect
            ).groupBy("hospital_key")
            effects = materialize(
                by_hospital.agg(
                    count("*").alias("n_codes"), avg("residual").alias("effect")
                )
            )
    finally:
        log_prices.unpersist()
    mean_effect = effects.agg(avg("effect")).first()[0]
    return effects.select(
        "hospital_key",
        "n_codes",
        exp(col("effect") - lit(mean_effect)).alias("price_factor"),
    )


def hospital_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's price multiplier relative to the average hospital for the same procedures."""
    return fit_price_effects(read_input(spark, data_dir, "stage_charges"))
