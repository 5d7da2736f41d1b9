"""Ingest raw hospital files into the jobs' input tables.

The raw directory has one subdirectory per hospital, named by ``hospital_key``, containing its CSV and JSON files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    url_decode,
    xxhash64,
)

from chargelake.functions.text import strip_bom
from chargelake.operators.columns import conform_to_schema
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize
from chargelake.schemas import CONTROL_LIST, CSV_LINES, JSON_FILES
from chargelake.storage.tables import Table, commit_tables

# Maps control list columns to the alternative headers a spreadsheet may use.
CONTROL_HEADERS = {
    "hospital_key": "HospitalName",
    "run_flag": "Run",
    "file_type": "FileType",
    "file_link": "Link",
}


def _read_text(
    spark: SparkSession, raw_dir: str, extension: str, whole: bool = False
) -> DataFrame:
    glob_pattern = f"*.{{{extension},{extension.upper()}}}{{,.gz}}"
    return spark.read.text(
        raw_dir, wholetext=whole, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path").alias("file_id")


def read_csv_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all CSV files as numbered lines. Large files are read in parallel as multiple input splits.

    The lines are checkpointed before counting rows per split, because a second scan might split the files
    differently if executors have been added or removed.
    """
    parent_dir = regexp_extract("_metadata.file_path", "([^/]*)/[^/]*$", 1)
    raw_lines = _read_text(spark, raw_dir, "csv").select(
        _file_id(),
        url_decode(replace(parent_dir, lit("+"), lit("%2B"))).alias("hospital_key"),
        col("_metadata.file_block_start").alias("stretch"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    lines = materialize(raw_lines)
    splits = lines.groupBy("file_id", "stretch").agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_id").orderBy("stretch"))
    offsets = splits.select(
        "file_id", "stretch", (last_line_no - col("last")).alias("shift")
    )
    joined = lines.join(broadcast_if_small(offsets), ["file_id", "stretch"])
    return conform_to_schema(
        joined.withColumn("line_no", col("position") + col("shift")), CSV_LINES
    )


def read_json_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return one row per JSON file with its full text, stripped of any byte-order mark."""
    files = _read_text(spark, raw_dir, "json", whole=True)
    text = strip_bom("value").alias("json_text")
    received_at = col("_metadata.file_modification_time").alias("received_at")
    return conform_to_schema(files.select(_file_id(), received_at, text), JSON_FILES)


def read_control_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a control list CSV with a header, requiring unique, non-null hospital keys. Missing columns are null."""
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    header_mapping = {
        column: header
        for column, header in CONTROL_HEADERS.items()
        if header in raw_df.columns
    }
    control_df = conform_to_schema(raw_df, CONTROL_LIST, header_mapping)
    if (
        invalid := control_df.groupBy("hospital_key")
        .count()
        .filter("hospital_key IS NULL OR count > 1")
        .first()
    ):
        raise ValueError(
            f"The control list has {invalid['count']} rows for the hospital {invalid.hospital_key!r}"
        )
    return control_df


def land_files(
    spark: SparkSession, raw_dir: str, control_path: str, data_dir: str
) -> None:
    """Overwrite ``control_list``, ``csv_lines`` and ``json_files`` in the data directory from the raw files."""
    tables = {
        "control_list": read_control_list(spark, control_path),
        "csv_lines": read_csv_lines(spark, raw_dir),
        "json_files": read_json_files(spark, raw_dir),
    }
    commit_tables(
        {Table(spark, f"{data_dir}/{name}.parquet"): df for name, df in tables.items()}
    )
