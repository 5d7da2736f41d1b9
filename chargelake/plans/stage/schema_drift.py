"""Handle schema drift across deliveries and hospital partitions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, collect_set, sort_array
from pyspark.sql.types import StructType

from chargelake.operators.columns import cast_to_text
from chargelake.plans.quality.folder_schemas import file_schemas, list_files
from chargelake.runtime import resolve_output_folder
from chargelake.schemas import LINE_KEY, STAGE, build_schema
from chargelake.sources.tables import find_input, read_input
from chargelake.storage.folders import SPARK_ERRORS, Folder
from chargelake.storage.hospital_folders import (
    HospitalPartitions,
    count_rows_per_hospital,
)
from chargelake.storage.tables import AppendTable

STAGE_TEXT_SCHEMA = build_schema((*LINE_KEY, *STAGE.names))


def append_deliveries(
    spark: SparkSession, path: str, deliveries: Iterable[DataFrame]
) -> DataFrame:
    """Append each delivery with its own schema, and return the table with the merged schema.

    Existing files are never rewritten; columns missing from them are read as null.
    """
    table = AppendTable(spark, path)
    for delivery in deliveries:
        table.append(delivery)
    return table.read()


def _read_folder_schema(spark: SparkSession, folder: Folder) -> StructType:
    return HospitalPartitions(spark, folder.path).read().schema


def _read_by_schema(layer: HospitalPartitions) -> list[DataFrame]:
    """Read all partitions in one scan, falling back to one scan per distinct schema if schema merging fails."""
    try:
        return [layer.read()]
    except SPARK_ERRORS as error:
        if "CANNOT_MERGE" not in str(error):
            raise

    folders = layer.folders()
    files = file_schemas(list_files(layer), "location").filter("NOT ignored")
    schemas_by_hospital = files.groupBy("hospital_key").agg(
        sort_array(collect_set("columns")).alias("schemas")
    )
    return [
        HospitalPartitions(
            layer.spark,
            layer.path,
            _read_folder_schema(layer.spark, folders[hospital_keys[0]]),
        ).read(hospital_keys)
        for _, hospital_keys in schemas_by_hospital.groupBy("schemas")
        .agg(collect_list("hospital_key"))
        .collect()
    ]


def rewrite_as_text(spark: SparkSession, path: str) -> None:
    """Rewrite the hospital partitions at ``path`` in place, casting all charge columns to string."""
    layer = HospitalPartitions(spark, path)
    if layer.folders():
        string_dfs = (cast_to_text(df, skip=LINE_KEY) for df in _read_by_schema(layer))
        layer.replace_from(
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                string_dfs,
            )
        )


def stage_rewrite_as_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unify the schema across hospitals by rewriting a working copy of the typed stage partitions as strings.

    Each run rebuilds the copy from ``stage_charges``. If that table is missing, the existing partitions are used.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/stage_text"
    working_copy = HospitalPartitions(spark, path)
    if find_input(spark, data_dir, "stage_charges") or not working_copy.exists():
        stage = read_input(spark, data_dir, "stage_charges").select(
            *STAGE_TEXT_SCHEMA.names
        )
        working_copy.replace_hospitals(
            stage, count_rows_per_hospital(stage, working_copy.folders())
        )
    rewrite_as_text(spark, path)
    return HospitalPartitions(spark, path, STAGE_TEXT_SCHEMA).read()
