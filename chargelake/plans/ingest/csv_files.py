"""Ingestion of CSV charge files, with one job per layout.

Each job writes one partition per hospital and quarantines rejected records. A rerun overwrites only the partitions
of the hospitals that it reads.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from chargelake.operators.placement import repartition_by_key
from chargelake.plans.ingest.delivery import QUARANTINE_SCHEMA, Delivery
from chargelake.plans.ingest.layouts import (
    FIXED,
    FIXED_COLUMNS,
    GROUPED,
    LABELLED,
    TALL,
    WIDE,
    Layout,
)
from chargelake.plans.silver.conform import labelled_to_silver, silver_folders
from chargelake.runtime import (
    resolve_output_folder,
    run_concurrently,
    materialize_to_scratch,
)
from chargelake.sources.csv_records import get_file_extents
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import HospitalPartitions, filter_by_hospitals

# Adjacent records share most of their values, so they are shuffled in blocks to improve compression.
_LINES_PER_BLOCK = 256


def bronze_folders(
    spark: SparkSession, lake_dir: str, layout: Layout
) -> HospitalPartitions:
    return HospitalPartitions(spark, f"{lake_dir}/bronze/{layout.name}", layout.schema)


def quarantine_folders(spark: SparkSession, lake_dir: str) -> HospitalPartitions:
    return HospitalPartitions(spark, f"{lake_dir}/quarantine/csv", QUARANTINE_SCHEMA)


def load_csv_files(
    lines: DataFrame,
    control_list: DataFrame,
    targets: Mapping[Layout, HospitalPartitions],
    quarantine: HospitalPartitions,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write each layout's accepted rows to its target after applying ``transform``, and the rest to ``quarantine``.

    Only reads files for hospitals that ``control_list`` assigns to one of the target layouts.
    """
    hospitals = control_list.filter(
        col("file_layout").isin([layout.name for layout in targets])
    )
    extents = materialize_to_scratch(
        get_file_extents(lines).join(hospitals, "hospital_key", "semi")
    )
    line_counts = (
        extents.join(hospitals, "hospital_key")
        .groupBy("hospital_key", "file_layout")
        .sum("n_lines")
        .collect()
    )
    n_lines = {hospital: count for hospital, _, count in line_counts}

    delivery = Delivery.parse(filter_by_hospitals(lines, n_lines), hospitals, extents)
    delivery = delivery.with_declared_width(FIXED.name, len(FIXED_COLUMNS))
    block_salt = expr(f"xxhash64(file_id, line_no div {_LINES_PER_BLOCK})")

    def load_accepted(layout: Layout) -> None:
        # Repartition the raw text first, so that parsing is balanced across tasks as well as writing.
        sizes = {
            hospital: count
            for hospital, file_layout, count in line_counts
            if file_layout == layout.name
        }
        records = repartition_by_key(
            delivery.of_layout(layout.name).records, "hospital_key", sizes, block_salt
        )
        targets[layout].replace_gathered(
            transform(layout.bronze_rows(replace(delivery, records=records))), n_lines
        )

    run_concurrently(
        lines.sparkSession,
        lambda: quarantine.replace_hospitals(delivery.rejected(), n_lines),
        *(partial(load_accepted, layout) for layout in targets),
    )


def _load_bronze(
    spark: SparkSession,
    data_dir: str,
    layout: Layout,
    output_dir: str | None,
    hospital: str | None,
) -> DataFrame:
    lake_dir = resolve_output_folder(spark, output_dir)
    lines = read_input(spark, data_dir, "csv_lines", hospital)
    control_list = read_input(spark, data_dir, "control_list")
    bronze = bronze_folders(spark, lake_dir, layout)
    load_csv_files(
        lines, control_list, {layout: bronze}, quarantine_folders(spark, lake_dir)
    )
    return bronze.read()


def ingest_tall_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load files with one record per service and plan into bronze, enriched with hospital metadata."""
    return _load_bronze(spark, data_dir, TALL, output_dir, hospital)


def ingest_fixed_schema_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load files with a fixed 22-column positional schema into bronze, parsing amounts as numbers."""
    return _load_bronze(spark, data_dir, FIXED, output_dir, hospital)


def ingest_grouped_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load files with commercial, Medicare and Medicaid column groups into bronze, normalizing column names."""
    return _load_bronze(spark, data_dir, GROUPED, output_dir, hospital)


def ingest_wide_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load files with payer and plan names in the header into bronze, unpivoted to one row per service and plan."""
    return _load_bronze(spark, data_dir, WIDE, output_dir, hospital)


def ingest_labelled_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load files with custom column labels directly into silver, using defaults for missing columns."""
    lake_dir = resolve_output_folder(spark, output_dir)
    lines = read_input(spark, data_dir, "csv_lines", hospital)
    control_list = read_input(spark, data_dir, "control_list")
    silver = silver_folders(spark, lake_dir)
    load_csv_files(
        lines,
        control_list,
        {LABELLED: silver},
        quarantine_folders(spark, lake_dir),
        labelled_to_silver,
    )
    return silver.read()
