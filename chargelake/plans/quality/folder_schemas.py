"""Detect schema drift from the 17 expected string columns in each hospital's silver Parquet files.

Only the footers are inspected, in parallel tasks, and no files are modified.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    arrow_udf,
    bool_and,
    col,
    inline,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargelake.plans.silver.conform import silver_folders
from chargelake.runtime import create_literal_df, resolve_output_folder
from chargelake.schemas import CHARGE_COLUMNS, build_schema
from chargelake.sources.tables import find_input, read_input
from chargelake.storage.hospital_folders import HospitalPartitions
from chargelake.storage.tables import publish

_FOOTER_SCHEMA = "struct<columns: array<struct<column_name: string, found_type: string>>, error: string>"

# Maps Parquet unsigned integer types to the types Spark reads them as.
_UNSIGNED_TYPES = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}


def _read_footer(source: Column) -> Column:
    """Read a Parquet footer from file bytes or a URI, returning its ``columns`` or the read ``error``."""

    def open_file(source: bytes | str | None) -> pa.NativeFile:
        if not isinstance(source, str):
            return pa.BufferReader(source or b"")
        filesystem, path = FileSystem.from_uri(quote(source, safe="/:@"))
        return filesystem.open_input_file(path)

    def get_spark_type_name(field: pa.Field) -> str:
        return (
            _UNSIGNED_TYPES.get(str(field.type))
            or from_arrow_type(field.type).simpleString()
        )

    def read_file_schema(source: bytes | str | None) -> dict:
        try:
            with open_file(source) as file:
                return {
                    "columns": [
                        (field.name, get_spark_type_name(field))
                        for field in pq.read_schema(file)
                    ]
                }
        except (pa.ArrowException, OSError, TypeError, UnicodeError) as error:
            return {"error": str(error)}

    @arrow_udf(_FOOTER_SCHEMA)
    def read_footers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        column_type = pa.struct({"column_name": pa.string(), "found_type": pa.string()})
        footer_type = pa.struct(
            {"columns": pa.list_(column_type), "error": pa.string()}
        )
        return (
            pa.array(
                [read_file_schema(source.as_py()) for source in batch], footer_type
            )
            for batch in batches
        )

    return read_footers(source)


def file_schemas(files: DataFrame, source_column: str = "content") -> DataFrame:
    """Return each file's ``columns`` or read ``error``. Marker and checksum files are ``ignored`` and have neither."""
    is_ignored = col("file_name").isNull() | col("file_name").rlike(r"\A[_.]")
    footer = when(~is_ignored, _read_footer(when(~is_ignored, col(source_column))))
    return files.select(
        *files.drop("content").columns,
        is_ignored.alias("ignored"),
        inline(array(footer)),
    )


def list_files(layer: HospitalPartitions) -> DataFrame:
    """List the ``location`` of every data file in a layer. An empty partition yields one row with null file columns."""
    files = layer.spark.read.load(
        layer.path, "binaryFile", recursiveFileLookup=True
    ).select(
        regexp_extract("path", r".*/(hospital_key=[^/]*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        col("path").alias("location"),
    )
    folder_rows = [
        (hospital, folder.name) for hospital, folder in layer.folders().items()
    ]
    folders = create_literal_df(
        layer.spark, folder_rows, build_schema(("hospital_key", "folder"))
    )
    return folders.join(files, "folder", "left").drop("folder").repartition("location")


def summarize_schema_findings(schemas: DataFrame) -> DataFrame:
    """Count the files per partition that are valid, are unreadable, or have a missing, extra or mistyped column."""

    def build_finding(
        kind: Column | str, name: Column | None = None, found_type: Column | None = None
    ) -> Column:
        finding_schema = (
            "struct<finding: string, column_name: string, found_type: string>"
        )
        return struct(lit(kind), lit(name), lit(found_type)).cast(finding_schema)

    def check_column(column: Column) -> Column:
        name = column["column_name"]
        found_type = column["found_type"]
        kind = when(~name.isin(*CHARGE_COLUMNS), "extra").when(
            found_type != "string", "wrong_type"
        )
        return when(kind.isNotNull(), build_finding(kind, name, found_type))

    missing_columns = array_except(lit(list(CHARGE_COLUMNS)), "columns.column_name")
    missing_findings = transform(
        missing_columns, lambda name: build_finding("missing", name)
    )
    differences = array_union(
        array_compact(transform("columns", check_column)), missing_findings
    )
    findings = (
        when(isnull("columns"), array(build_finding("unreadable")))
        .when(size(differences) == 0, array(build_finding("ok")))
        .otherwise(differences)
    )
    schema_counts = (
        schemas.where("NOT ignored").groupBy("hospital_key", "columns").count()
    )
    finding_rows = schema_counts.select("hospital_key", inline(findings), "count")
    finding_counts = finding_rows.groupBy(*finding_rows.drop("count").columns).agg(
        F.sum("count").alias("n_files")
    )
    empty_partitions = (
        schemas.groupBy("hospital_key")
        .agg(bool_and("ignored").alias("is_empty"))
        .where("is_empty")
    )
    return finding_counts.union(
        empty_partitions.selectExpr("hospital_key", "'empty'", "NULL", "NULL", "0")
    )


def folder_schema_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report unreadable files and deviations from the silver schema for each hospital partition.

    Files come from ``folder_files``, falling back to the lake's silver layer if that table is missing. Each
    file's columns or read error are written to the audit folder.
    """
    silver = silver_folders(spark, data_dir)
    if find_input(spark, data_dir, "folder_files") or not silver.exists():
        schemas = file_schemas(read_input(spark, data_dir, "folder_files"))
    else:
        schemas = file_schemas(list_files(silver), "location")
    return summarize_schema_findings(
        publish(
            schemas, f"{resolve_output_folder(spark, output_dir)}/audit/file_schemas"
        )
    )
