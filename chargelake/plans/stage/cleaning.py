"""Cleaning strategies for silver charges: standard, filled and strict.

Exact duplicates are dropped before any strategy is applied. Rows that only become identical after cleaning are
kept, since the hospital published them as distinct lines.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, trim, when
from pyspark.sql.types import StringType

from chargelake.functions.addresses import normalize_address
from chargelake.functions.amounts import parse_amount
from chargelake.functions.dates import ISO_FORMAT, to_iso_date_string, parse_date
from chargelake.functions.payers import standard_payer
from chargelake.operators.columns import get_columns_by_type, map_text_columns
from chargelake.operators.placement import deduplicate_and_repartition
from chargelake.plans.quality.profiles import count_nulls
from chargelake.runtime import resolve_output_folder
from chargelake.schemas import AMOUNTS, METHODOLOGY, STAGE
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    count_rows_per_hospital,
)
from chargelake.storage.run_log import RunLog
from chargelake.storage.tables import publish

logger = logging.getLogger(__name__)

# Fill values for null strings and amounts in the filled strategy.
TEXT_FILL = "NA"
AMOUNT_FILL = 0.0

# Defaults for null labels in the strict strategy.
STRICT_DEFAULTS = {
    "payer_name": "Unknown",
    "plan_name": "Unknown",
    METHODOLOGY: "Not Provided",
}

CleaningStrategy = Callable[[DataFrame], DataFrame]


def stage_folders(spark: SparkSession, lake_path: str) -> HospitalPartitions:
    return HospitalPartitions(spark, f"{lake_path}/stage", STAGE)


def _trim_and_cast(silver: DataFrame) -> DataFrame:
    string_amount_cols = (
        name for name in get_columns_by_type(silver, StringType) if name in AMOUNTS
    )
    typed = silver.withColumns(
        {name: parse_amount(col(name)) for name in string_amount_cols}
    )
    return map_text_columns(typed, trim, skip=["hospital_key"])


def standard_style(silver: DataFrame) -> DataFrame:
    """Trim strings, cast amounts, and standardize dates, payers, hospital names and addresses, row by row."""
    return _trim_and_cast(silver).withColumns(
        {
            "hospital_name": initcap("hospital_name"),
            "hospital_location": normalize_address(col("hospital_location")),
            "last_updated_on": to_iso_date_string(col("last_updated_on")),
            "payer_name": initcap(standard_payer(col("payer_name"))),
        }
    )


def filled_style(silver: DataFrame) -> DataFrame:
    """Trim strings, cast amounts, standardize payer names in lowercase, and fill all nulls."""
    cleaned = _trim_and_cast(silver).withColumn(
        "payer_name", standard_payer(col("payer_name"))
    )
    return cleaned.fillna(TEXT_FILL).fillna(AMOUNT_FILL)


def strict_style(silver: DataFrame) -> DataFrame:
    """Trim strings, null out negative amounts and non-ISO dates, and fill a missing payer, plan or methodology."""
    non_negative_amounts = {name: when(col(name) >= 0, col(name)) for name in AMOUNTS}
    date = parse_date(col("last_updated_on"), [ISO_FORMAT])
    return (
        _trim_and_cast(silver)
        .withColumns({**non_negative_amounts, "last_updated_on": date})
        .fillna(STRICT_DEFAULTS)
    )


def clean(
    silver: DataFrame,
    strategy: CleaningStrategy = standard_style,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Drop exact duplicates and apply ``strategy``. The result is partitioned by hospital.

    ``sizes`` holds approximate row counts per hospital. If omitted, the counts are computed first.
    """
    return strategy(
        deduplicate_and_repartition(
            silver,
            "hospital_key",
            count_rows_per_hospital(silver) if sizes is None else sizes,
        )
    )


def clean_and_write(
    silver: DataFrame, lake_path: str, layer: str, strategy: CleaningStrategy
) -> DataFrame:
    """Clean ``silver``, overwrite its hospitals' partitions in the layer, log row counts, and return the layer."""
    spark = silver.sparkSession
    row_counts = count_rows_per_hospital(silver)
    cleaned = clean(silver, strategy, row_counts)
    partitions = HospitalPartitions(spark, f"{lake_path}/{layer}", cleaned.schema)
    partitions.replace_gathered(cleaned, row_counts)
    RunLog(spark, f"{lake_path}/logs/{layer}").record(loaded=row_counts)
    return partitions.read()


def stage_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Clean silver into stage, with numeric amounts and standardized dates, payers, names and addresses."""
    silver = read_input(spark, data_dir, "silver_charges", hospital)
    return clean_and_write(
        silver, resolve_output_folder(spark, output_dir), "stage", standard_style
    )


def stage_clean_filled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Clean silver for consumers that cannot handle nulls, and publish null counts to confirm that none remain."""
    lake_path = resolve_output_folder(spark, output_dir)
    stage = clean_and_write(
        read_input(spark, data_dir, "silver_charges", hospital),
        lake_path,
        "stage_filled",
        filled_style,
    )
    report = publish(count_nulls(stage), f"{lake_path}/audit/stage_filled_nulls")
    logger.info("Nulls left after filling: %s", report.first().asDict())
    return stage


def stage_clean_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Clean silver with typed dates, no negative amounts, and defaults for a missing payer, plan or methodology."""
    silver = read_input(spark, data_dir, "silver_charges", hospital)
    return clean_and_write(
        silver, resolve_output_folder(spark, output_dir), "stage_strict", strict_style
    )
