"""Approximate aggregates over all loads, using sketches whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    xxhash64,
    year,
)
from pyspark.sql.types import BinaryType, LongType

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.joins import broadcast_if_small, build_pruning_filter
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import DOLLAR, build_schema
from chargelake.sources.tables import read_input
from chargelake.storage.tables import AppendTable, commit_tables

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits each quantile's rank error to 1/1000 of the row count.
QUANTILE_ACCURACY = 1000

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCHES_SCHEMA = build_schema(
    ("payer_name", "load_period", "n_rows", "services"),
    n_rows=LongType(),
    services=BinaryType(),
)


def estimate_quantiles(stage: DataFrame) -> DataFrame:
    """Estimate quantiles of the positive, finite negotiated dollar amounts for each code."""
    estimates = percentile_approx(DOLLAR, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        stage.filter(col("cpt_code").isNotNull() & is_valid_price(DOLLAR))
        .groupBy("cpt_code")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


class ServiceSketches:
    """Persisted HyperLogLog sketches of distinct services per payer and load quarter."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(spark, f"{path}/sketches", _SKETCHES_SCHEMA)
        self.loads = AppendTable(
            spark, f"{path}/loads", build_schema(("load_id", "count"), count=LongType())
        )

    def update(self, stage: DataFrame) -> None:
        """Append sketches for new loads, reading only ``load_id`` for loads already processed.

        Sketches do not support deletes, so all are rebuilt if a processed load was removed or its row count changed.
        """
        load_counts = materialize(stage.groupBy("load_id").count())
        processed_loads = self.loads.read()
        if (
            not self.loads.exists()
            or not processed_loads.subtract(load_counts).isEmpty()
        ):
            commit_tables({self.table: self._sketch(stage), self.loads: load_counts})
        elif not (new_loads := load_counts.subtract(processed_loads)).isEmpty():
            new_rows = stage.filter(build_pruning_filter(new_loads, "load_id")).join(
                broadcast_if_small(new_loads), "load_id", "semi"
            )
            commit_tables(
                {},
                appending={self.table: self._sketch(new_rows), self.loads: new_loads},
            )

    def estimates(self) -> DataFrame:
        """Merge the stored sketches into distinct counts per payer and quarter, plus an 'all' rollup per payer."""
        period_sketches = self.table.read().withColumn(
            "load_period", explode(array("load_period", lit("all")))
        )
        return period_sketches.groupBy("payer_name", "load_period").agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("services")).alias("n_services"),
        )

    @staticmethod
    def _sketch(stage: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so include a flag to distinguish a null code from a null description.
        service_hash = xxhash64(
            "hospital_key", isnull("cpt_code"), "cpt_code", "description"
        )
        quarter = concat_ws("-Q", year("loaded_at"), F.quarter("loaded_at"))
        return stage.groupBy("payer_name", quarter.alias("load_period")).agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(service_hash, SKETCH_BITS).alias("services"),
        )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate negotiated price quantiles per code over all loads, with at most 0.1% rank error."""
    return estimate_quantiles(read_input(spark, data_dir, "stage_charges"))


def approx_distinct_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many distinct services each payer has rates for, per quarter and overall."""
    sketches = ServiceSketches(
        spark, f"{resolve_output_folder(spark, output_dir)}/service_sketches"
    )
    sketches.update(read_input(spark, data_dir, "stage_charges"))
    return sketches.estimates()
