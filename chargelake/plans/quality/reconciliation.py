"""Reconciliation checks across the data layers and against the control list."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    trim,
    when,
)

from chargelake.functions.codes import CODE_SLOTS, CPT, SPOT_CHECK_CODES
from chargelake.functions.hashing import row_digest
from chargelake.plans.warehouse.star import Star, named_facts, read_stored_star
from chargelake.runtime import create_literal_df
from chargelake.schemas import MEASURES, PLAN_COLUMNS, build_schema
from chargelake.sources.control import is_enabled
from chargelake.sources.tables import read_input


def get_delivery_status(
    control: DataFrame, lines: DataFrame, silver: DataFrame, stage: DataFrame
) -> DataFrame:
    """Return each hospital's delivery status with its file, row and load counts."""
    control_flags = control.select(
        "hospital_key",
        lit(True).alias("listed"),
        is_enabled().alias("to_run"),
        (trim("file_link") != "").alias("has_link"),
    )
    layer_counts = (
        lines.groupBy("hospital_key").agg(count_distinct("file_id").alias("n_files")),
        silver.groupBy("hospital_key").agg(count("*").alias("silver_rows")),
        stage.groupBy("hospital_key").agg(
            count("*").alias("stage_rows"), count_distinct("load_id").alias("n_loads")
        ),
    )
    hospitals = reduce(
        lambda acc, df: acc.join(df, "hospital_key", "full"),
        layer_counts,
        control_flags,
    )
    status = (
        when(~col("listed"), "unlisted")
        .when(~col("to_run"), "paused")
        .when(expr("n_files + silver_rows + stage_rows = 0"), "missing")
        .when(col("stage_rows") == 0, "pending")
        .otherwise("loaded")
    )
    return hospitals.fillna(0).fillna(False).withColumn("status", status).drop("listed")


def reconcile(stage: DataFrame, star: Star) -> DataFrame:
    """Count each hospital's distinct charges in stage only, the star schema only, or both, matching on row hash."""
    charge_cols = (
        "hospital_name",
        "cpt_code",
        "description",
        "setting",
        *PLAN_COLUMNS,
        *MEASURES,
    )
    combined = stage.selectExpr(*charge_cols, "true AS staged").union(
        named_facts(star).selectExpr(*charge_cols, "false AS staged")
    )
    charges = (
        combined.withColumn("setting", lower("setting"))
        .groupBy("hospital_name", row_digest(*charge_cols))
        .agg(expr("max(staged) AS in_stage"), expr("NOT min(staged) AS in_star"))
    )
    return charges.groupBy("hospital_name").agg(
        expr("count_if(in_stage AND in_star) AS in_both"),
        expr("count_if(NOT in_star) AS only_stage"),
        expr("count_if(NOT in_stage) AS only_star"),
    )


def trace_codes(layers: Mapping[str, DataFrame], codes: Sequence[str]) -> DataFrame:
    """Count rows, hospitals and descriptions per layer and code, with zeros for missing codes.

    Each layer must have ``hospital_key``, ``cpt_code`` and ``description`` columns.
    """
    spark = next(iter(layers.values())).sparkSession
    tagged_layers = (
        df.select(
            lit(layer).alias("layer"),
            trim("cpt_code").alias("cpt_code"),
            "hospital_key",
            "description",
        )
        for layer, df in layers.items()
    )
    matched = reduce(DataFrame.union, tagged_layers).filter(
        col("cpt_code").isin(*codes)
    )
    counts = matched.groupBy("layer", "cpt_code").agg(
        count("*").alias("n_rows"),
        count_distinct("hospital_key").alias("n_hospitals"),
        count_distinct("description").alias("n_descriptions"),
    )
    layer_code_pairs = create_literal_df(
        spark, product(layers, sorted(set(codes))), build_schema(["layer", "cpt_code"])
    )
    return layer_code_pairs.join(counts, ["layer", "cpt_code"], "left").fillna(0)


def control_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the control list with the ingested data to find missing and unlisted hospitals."""
    tables = ("control_list", "csv_lines", "silver_charges", "stage_charges")
    return get_delivery_status(*(read_input(spark, data_dir, name) for name in tables))


def stage_star_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's charges that are loaded, pending, or only in the persisted star schema."""
    return reconcile(
        read_input(spark, data_dir, "stage_charges"), read_stored_star(spark, data_dir)
    )


def code_trace_layers(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = SPOT_CHECK_CODES
) -> DataFrame:
    """Trace the given procedure codes through bronze, silver, stage and the star schema."""
    slot_codes = (
        when(col(f"code_{slot}_type") == CPT, trim(f"code_{slot}"))
        for slot in CODE_SLOTS
    )
    row_codes = array_distinct(array(*slot_codes))
    star = read_stored_star(spark, data_dir)
    facts = star.charge.selectExpr("code_id", "string(hospital_id) AS hospital_key")
    layers = {
        "bronze": read_input(spark, data_dir, "bronze_tall").withColumn(
            "cpt_code", explode(row_codes)
        ),
        "silver": read_input(spark, data_dir, "silver_charges"),
        "stage": read_input(spark, data_dir, "stage_charges"),
        "star": facts.join(star.procedure, "code_id"),
    }
    return trace_codes(layers, codes)
