"""Locate and read the jobs' input tables.

A data directory stores each table as a file or directory named ``<name>.parquet``, or with another format's
extension. A lake written by the jobs also works as a data directory: if there is no such entry, the table is read
from its lake location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargelake import schemas
from chargelake.operators.placement import repartition_across_cores
from chargelake.storage.folders import Folder
from chargelake.storage.formats import PARQUET, get_format_options, has_format
from chargelake.storage.swaps import recover_swaps

INPUT_SCHEMAS = {
    "control_list": schemas.CONTROL_LIST,
    "csv_lines": schemas.CSV_LINES,
    "json_files": schemas.JSON_FILES,
    "folder_files": schemas.FOLDER_FILES,
    "bronze_tall": schemas.BRONZE_TALL,
    "bronze_wide": schemas.BRONZE_GROUPED,
    "silver_charges": schemas.SILVER,
    "stage_charges": schemas.STAGE_LOADS,
    "wh_hospital": schemas.STAR_HOSPITAL,
    "wh_procedure": schemas.STAR_PROCEDURE,
    "wh_setting": schemas.STAR_SETTING,
    "wh_plan": schemas.STAR_PLAN,
    "wh_charge": schemas.STAR_CHARGE,
}

LAKE_LOCATIONS = {
    "bronze_tall": "bronze/tall",
    "bronze_wide": "bronze/grouped",
    "silver_charges": "silver",
    "stage_charges": "stage_loads",
    "wh_hospital": "star/dim_hospital",
    "wh_procedure": "star/dim_procedure",
    "wh_setting": "star/dim_setting",
    "wh_plan": "star/dim_plan",
    "wh_charge": "star/fact_charge",
}

_BYTES_PER_SPLIT = 128 * 1024 * 1024


def _get_candidate_paths(name: str, table_format: str) -> list[str]:
    lake_paths = (
        [LAKE_LOCATIONS[name]]
        if name in LAKE_LOCATIONS and table_format == PARQUET
        else []
    )
    return [f"{name}.{table_format}", *lake_paths]


def find_input(
    spark: SparkSession, data_dir: str, name: str, table_format: str = PARQUET
) -> Folder | None:
    """Return an input table's location, or None if it is missing, after recovering any interrupted swap."""
    for relative_path in _get_candidate_paths(name, table_format):
        recover_swaps(table := Folder.at(spark, data_dir) / relative_path)
        if table.exists():
            return table
    return None


def is_external_input(
    spark: SparkSession, data_dir: str, name: str, internal_folder: Folder
) -> bool:
    """Return whether the input table exists and resolves to a location other than ``internal_folder``."""
    location = find_input(spark, data_dir, name)
    return location is not None and location.uri() != internal_folder.uri()


def _locate(
    spark: SparkSession, data_dir: str, name: str, table_format: str = PARQUET
) -> Folder:
    if (table := find_input(spark, data_dir, name, table_format)) is None:
        raise FileNotFoundError(
            f"{data_dir} holds no {' or '.join(_get_candidate_paths(name, table_format))}"
        )
    return table


def _is_delta(spark: SparkSession, table: Folder) -> bool:
    """Return whether this is a Delta table. Its files may contain deleted rows, so the Delta source is required."""
    is_delta = not table.is_file() and (table / "_delta_log").exists()
    if is_delta and not has_format(spark, "delta"):
        raise ValueError(
            f"{table.path} is a Delta table. Add Delta Lake to the session, or export it as Parquet."
        )
    return is_delta


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    hospital_key: str | None = None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered to one ``hospital_key``."""
    schema = INPUT_SCHEMAS[name]
    table = _locate(spark, data_dir, name, table_format)
    if _is_delta(spark, table):
        reader = spark.read.format("delta")
    else:
        reader = (
            spark.read.format(table_format)
            .options(**get_format_options(table_format))
            .schema(schema)
        )
    df = reader.load(table.path).to(schema)
    return (
        df if hospital_key is None else df.filter(col("hospital_key") == hospital_key)
    )


def read_json_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``json_files``, repartitioning if the table has too few input splits to use every core.

    Parsing a file is far more expensive than shuffling it.
    """
    files = read_input(spark, data_dir, "json_files")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(files.inputFiles()) < cores
        and _locate(spark, data_dir, "json_files").n_bytes() < cores * _BYTES_PER_SPLIT
    ):
        return repartition_across_cores(files, "file_id")
    return files


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    schema = INPUT_SCHEMAS[name]
    table = _locate(spark, data_dir, name)
    reader = spark.readStream
    reader = (
        reader.format("delta")
        if _is_delta(spark, table)
        else reader.format(PARQUET).schema(schema)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    path = (table.parent / f"{{{table.name}}}").path if table.is_file() else table.path
    return reader.load(path).to(schema)
