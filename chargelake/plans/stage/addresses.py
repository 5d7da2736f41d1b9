"""Add or drop parsed hospital address columns in the charge partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargelake.functions.addresses import (
    ADDRESS_PARTS,
    parse_address,
    normalize_address,
)
from chargelake.runtime import resolve_output_folder
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import HospitalPartitions


def with_address_parts(charges: DataFrame) -> DataFrame:
    """Normalize ``hospital_location`` and add its four components, keeping the original as ``raw_location``."""
    location = col("hospital_location")
    normalized = charges.withColumns(
        {"raw_location": location, "hospital_location": normalize_address(location)}
    )
    return normalized.withColumns(parse_address(location))


def drop_address_parts(spark: SparkSession, path: str) -> None:
    """Rewrite the hospital partitions at ``path`` in place without the columns added by :func:`with_address_parts`."""
    partitions = HospitalPartitions(spark, path)
    if partitions.folders():
        partitions.replace_from(partitions.read().drop("raw_location", *ADDRESS_PARTS))


def stage_address_parts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_parts: bool = True,
) -> DataFrame:
    """Write the charges with street, city, state and ZIP code, and return each hospital's parsed addresses.

    If ``keep_parts`` is false, the partitions are then rewritten without the added columns.
    """
    silver = read_input(spark, data_dir, "silver_charges")
    path = f"{resolve_output_folder(spark, output_dir)}/stage_addresses"
    HospitalPartitions(spark, path).replace_from(silver, with_address_parts)
    if not keep_parts:
        drop_address_parts(spark, path)
    addresses = with_address_parts(
        silver.select("hospital_key", "hospital_location").distinct()
    )
    return addresses.select(
        "hospital_key", "raw_location", "hospital_location", *ADDRESS_PARTS
    )
