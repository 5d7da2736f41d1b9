"""Editions and loads of a hospital's price list.

An edition is the set of rows a hospital published with the same ``last_updated_on``. It arrives in one or more
loads, and editions may arrive out of order.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, lit, percentile_approx

from chargelake.operators.joins import broadcast_if_small, join_null_safe
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import STAGE
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    filter_by_hospitals,
    count_rows_per_hospital,
)

EDITION_KEY = ("hospital_key", "last_updated_on")


def load_precedence() -> list[Column]:
    """Return sort keys whose maximum identifies the preferred row: latest load, then lowest line number."""
    return [col("load_id"), bitwise_not("line_no").alias("earliness")]


def current_rows(stage: DataFrame) -> DataFrame:
    """Filter to each hospital's latest edition. If all of a hospital's dates are null, all its rows are kept."""
    latest_editions = stage.groupBy("hospital_key").agg(
        F.max("last_updated_on").alias("last_updated_on")
    )
    return join_null_safe(
        stage, broadcast_if_small(latest_editions), EDITION_KEY, "semi"
    )


def split_into_batches(stage: DataFrame, runs: int) -> Iterator[DataFrame]:
    """Split a backlog into at most ``runs`` batches of whole loads, oldest first, to be applied sequentially."""
    quantiles = [run / runs for run in range(1, runs)]
    if not quantiles:
        yield stage
        return
    boundaries = (
        stage.select("load_id")
        .distinct()
        .agg(percentile_approx("load_id", quantiles))
        .first()[0]
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or ())), None]
    ):
        batch = (
            stage if lower_bound is None else stage.filter(col("load_id") > lower_bound)
        )
        yield (
            batch
            if upper_bound is None
            else batch.filter(col("load_id") <= upper_bound)
        )


def update_latest_editions(partitions: HospitalPartitions, loads: DataFrame) -> None:
    """Merge ``loads`` into partitions that hold only each hospital's latest edition.

    A newer edition replaces a hospital's rows, while another load of the same edition adds to them. A partition is
    rewritten only if it has new rows, so late-arriving older editions and replays are no-ops.
    """
    incoming = loads.select(*STAGE.names)
    row_counts = count_rows_per_hospital(loads)
    if not partitions.exists():
        partitions.replace_hospitals(current_rows(incoming).distinct(), row_counts)
        return
    combined = incoming.withColumn("is_new", lit(True)).union(
        partitions.read(row_counts).withColumn("is_new", lit(False))
    )
    merged = materialize(
        current_rows(combined)
        .groupBy(*STAGE.names)
        .agg(F.min("is_new").alias("is_new"))
    )
    hospital_stats = merged.groupBy("hospital_key").agg(
        count("*"), F.max("is_new").alias("gains")
    )
    changed_hospitals = dict(hospital_stats.filter("gains").drop("gains").collect())
    if changed_hospitals:
        partitions.replace_hospitals(
            filter_by_hospitals(merged, changed_hospitals).drop("is_new"),
            changed_hospitals,
        )


def stage_latest_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Maintain one partition per hospital with only its latest edition, applying the loads in incremental batches."""
    partitions = HospitalPartitions(
        spark, f"{resolve_output_folder(spark, output_dir)}/stage_latest", STAGE
    )
    for batch in split_into_batches(read_input(spark, data_dir, "stage_charges"), runs):
        update_latest_editions(partitions, batch)
    return partitions.read()
