"""The six summary marts.

Each mart is built from partial aggregates of the fact table, which keeps dimension joins small and avoids key skew.
Averages are unweighted means over all fact rows, ignoring nulls. Intermediate results include ``n_facts``, the number
of fact rows aggregated into each row; a full refresh stores its per-mart sums alongside the marts for control totals.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit
from pyspark.sql.types import LongType

from chargelake.operators.partial_totals import (
    combined_mean,
    combined_stddev,
    compute_partial_aggregates,
)
from chargelake.plans.warehouse.star import Star, read_stored_star
from chargelake.runtime import materialize, resolve_output_folder, run_concurrently
from chargelake.schemas import (
    CASH,
    DOLLAR,
    ESTIMATE,
    GROSS,
    METHODOLOGY,
    PERCENTAGE,
    PLAN_COLUMNS,
    build_schema,
)
from chargelake.storage.tables import Table, publish, commit_tables

# All six marts can be rolled up from partial aggregates at these two grains.
_SERVICE_GRAIN = ("hospital_id", "code_id")
_CONTRACT_GRAIN = ("hospital_id", "setting_id", "plan_id", METHODOLOGY)


def _aggregate_facts(star: Star, grain: Sequence[str]) -> DataFrame:
    if grain == _SERVICE_GRAIN:
        return compute_partial_aggregates(
            star.charge, grain, [GROSS, DOLLAR], spreads=[DOLLAR]
        )
    return compute_partial_aggregates(
        star.charge, grain, [GROSS, CASH, DOLLAR, PERCENTAGE, ESTIMATE]
    )


def _fact_count(name: str = "n_facts") -> Column:
    return F.sum("n_rows").alias(name)


def _summarize_hospitals(totals: DataFrame, star: Star) -> DataFrame:
    """Return one row per hospital ID that has facts. IDs that share a name are not merged."""
    summary = totals.groupBy("hospital_id").agg(
        _fact_count("num_services"),
        combined_mean(GROSS).alias("avg_gross_charge"),
        combined_mean(CASH).alias("avg_cash_price"),
        combined_mean(DOLLAR).alias("avg_negotiated_rate"),
        combined_mean(ESTIMATE).alias("avg_estimated_paid"),
        _fact_count(),
    )
    return star.hospital.select("hospital_id", "hospital_name").join(
        summary, "hospital_id"
    )


def _summarize_procedures(totals: DataFrame, star: Star) -> DataFrame:
    """Give a row per code and description, across the hospitals that each store it under an id of their own."""
    return (
        totals.join(
            star.procedure.select("code_id", "cpt_code", "description"), "code_id"
        )
        .groupBy("cpt_code", "description")
        .agg(
            count_distinct("hospital_id").alias("num_hospitals_offering"),
            combined_mean(GROSS).alias("avg_gross_charge"),
            combined_mean(DOLLAR).alias("avg_negotiated_rate"),
            combined_stddev(DOLLAR).alias("stddev_negotiated"),
            _fact_count(),
        )
    )


def _summarize_payers(totals: DataFrame, star: Star) -> DataFrame:
    """Return one row per payer and plan, aggregated across all plan IDs for that pair."""
    return (
        totals.join(star.plan, "plan_id")
        .groupBy(*PLAN_COLUMNS)
        .agg(
            count_distinct("hospital_id").alias("num_hospitals"),
            combined_mean(DOLLAR).alias("avg_negotiated_dollar"),
            combined_mean(PERCENTAGE).alias("avg_negotiated_pct"),
            _fact_count(),
        )
    )


def _summarize_hospital_procedures(totals: DataFrame, star: Star) -> DataFrame:
    """Return one row per hospital and procedure ID."""
    summary = totals.groupBy(*_SERVICE_GRAIN).agg(
        combined_mean(GROSS).alias("avg_gross_charge"),
        combined_mean(DOLLAR).alias("avg_negotiated_rate"),
        _fact_count(),
    )
    enriched = summary.join(
        star.procedure.select("code_id", "cpt_code"), "code_id"
    ).join(star.hospital, "hospital_id")
    return enriched.select(
        "hospital_id",
        "hospital_name",
        "code_id",
        "cpt_code",
        "avg_gross_charge",
        "avg_negotiated_rate",
        "n_facts",
    )


def _summarize_settings(totals: DataFrame, star: Star) -> DataFrame:
    """Return one row per care setting ID that has facts."""
    return (
        totals.join(star.setting, "setting_id")
        .groupBy("setting_id", "setting")
        .agg(
            count_distinct("hospital_id").alias("num_hospitals"),
            combined_mean(GROSS).alias("avg_gross_charge"),
            combined_mean(CASH).alias("avg_cash_price"),
            combined_mean(DOLLAR).alias("avg_negotiated_rate"),
            _fact_count(),
        )
    )


def _summarize_methodologies(totals: DataFrame, _: Star) -> DataFrame:
    """Return one row per pricing methodology value, including null. Spelling variants are not merged."""
    return totals.groupBy(col(METHODOLOGY).alias("methodology")).agg(
        _fact_count("num_records"),
        combined_mean(DOLLAR).alias("avg_negotiated_rate"),
        combined_mean(ESTIMATE).alias("avg_estimated_paid"),
        _fact_count(),
    )


class Mart(NamedTuple):
    """A mart definition: the coarsest ``grain`` of partial aggregates it can use, and its rollup function."""

    grain: tuple[str, ...]
    from_totals: Callable[[DataFrame, Star], DataFrame]

    def rows(self, star: Star) -> DataFrame:
        """Compute this mart independently, reading only the fact columns it needs."""
        return self.from_totals(_aggregate_facts(star, self.grain), star)


MARTS = {
    "hospital_summary": Mart(("hospital_id",), _summarize_hospitals),
    "procedure_summary": Mart(_SERVICE_GRAIN, _summarize_procedures),
    "payer_summary": Mart(("hospital_id", "plan_id"), _summarize_payers),
    "hospital_procedure": Mart(_SERVICE_GRAIN, _summarize_hospital_procedures),
    "setting_summary": Mart(("hospital_id", "setting_id"), _summarize_settings),
    "methodology_summary": Mart((METHODOLOGY,), _summarize_methodologies),
}


def refresh_marts(star: Star, path: str) -> dict[str, Table]:
    """Rebuild all six marts under ``path`` with two fact table scans. If any mart fails, none are overwritten."""
    spark = star.charge.sparkSession
    service_totals, contract_totals = run_concurrently(
        spark,
        *(
            partial(materialize, _aggregate_facts(star, grain))
            for grain in (_SERVICE_GRAIN, _CONTRACT_GRAIN)
        ),
    )
    mart_dfs = {
        name: mart.from_totals(
            service_totals if mart.grain == _SERVICE_GRAIN else contract_totals, star
        )
        for name, mart in MARTS.items()
    }
    output_dfs = {name: df.drop("n_facts") for name, df in mart_dfs.items()}
    tables = {
        name: Table(spark, f"{path}/{name}", df.schema)
        for name, df in output_dfs.items()
    }
    counts = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("mart"), "n_facts")
            for name, df in mart_dfs.items()
        ),
    )
    counts = counts.groupBy("mart").agg(F.sum("n_facts").alias("n_facts"))
    commit_tables(
        {_fact_counts_table(spark, path): counts}
        | {tables[name]: output_dfs[name] for name in MARTS}
    )
    return tables


def _fact_counts_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        f"{path}/facts_at_last_refresh",
        build_schema(("mart", "n_facts"), n_facts=LongType()),
    )


def compute_control_totals(
    marts: dict[str, Table], fact_counts: DataFrame
) -> DataFrame:
    """Return the row count, fact count and mean of the average negotiated prices for each written mart."""

    def summarize_mart(name: str, df: DataFrame) -> DataFrame:
        rate_col = (
            "avg_negotiated_rate"
            if "avg_negotiated_rate" in df.columns
            else "avg_negotiated_dollar"
        )
        return df.agg(
            lit(name).alias("mart"),
            count("*").alias("n_rows"),
            avg(rate_col).alias("mean_of_rates"),
        )

    mart_stats = reduce(
        DataFrame.union,
        (summarize_mart(name, table.read()) for name, table in marts.items()),
    )
    control_totals = mart_stats.join(fact_counts, "mart", "left")
    return control_totals.selectExpr(
        "mart", "n_rows", "coalesce(n_facts, 0) AS n_facts", "mean_of_rates"
    )


def _refresh_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    mart_df = MARTS[name].rows(read_stored_star(spark, data_dir)).drop("n_facts")
    return publish(mart_df, f"{resolve_output_folder(spark, output_dir)}/marts/{name}")


def hospital_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the hospital mart: charge count and average gross, cash, negotiated and estimated prices."""
    return _refresh_mart(spark, data_dir, output_dir, "hospital_summary")


def procedure_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the procedure mart: hospital count, average prices and standard deviation of negotiated prices."""
    return _refresh_mart(spark, data_dir, output_dir, "procedure_summary")


def payer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the payer mart: hospital count and average negotiated dollar amount and percentage per plan."""
    return _refresh_mart(spark, data_dir, output_dir, "payer_summary")


def hospital_procedure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the hospital-procedure mart: average gross and negotiated prices per hospital and procedure."""
    return _refresh_mart(spark, data_dir, output_dir, "hospital_procedure")


def setting_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the care setting mart: hospital count and average prices."""
    return _refresh_mart(spark, data_dir, output_dir, "setting_summary")


def methodology_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the pricing methodology mart: rate count and average negotiated and estimated prices."""
    return _refresh_mart(spark, data_dir, output_dir, "methodology_summary")


def mart_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all six marts together from the stored star schema and return their control totals."""
    path = f"{resolve_output_folder(spark, output_dir)}/marts"
    return compute_control_totals(
        refresh_marts(read_stored_star(spark, data_dir), path),
        _fact_counts_table(spark, path).read(),
    )
