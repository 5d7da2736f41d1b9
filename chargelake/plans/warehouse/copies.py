"""Copy the stored star schema to other table formats, register the copies in the catalog, and build a data dictionary."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from chargelake.operators.columns import quoted
from chargelake.plans.warehouse.star import Star
from chargelake.runtime import resolve_output_folder
from chargelake.sources.tables import read_input
from chargelake.storage.catalog import Database, open_lake_database
from chargelake.storage.formats import PARQUET, require_format
from chargelake.storage.tables import Table, publish, commit_tables

STAR_TABLES = tuple(f"wh_{name}" for name in Star._fields)


def register_copies(
    sources: Mapping[str, DataFrame], database: Database, path: str, table_format: str
) -> list[Table]:
    """Write all ``sources`` to ``<path>/<name>`` in a single commit and register them in the catalog."""
    tables = [
        Table(database.spark, f"{path}/{name}", df.schema, table_format)
        for name, df in sources.items()
    ]
    commit_tables(dict(zip(tables, sources.values(), strict=True)))
    for table in tables:
        database.register(table.folder.name, table)
    return tables


def compare_reads(
    source_df: DataFrame, dfs_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile a copy with its source, returning summary metrics and a mismatched row count per read method."""
    tagged_dfs = (
        df.select(struct("*").alias("row"), lit(method).alias("way"))
        for method, df in dfs_by_method.items()
    )
    combined_df = reduce(DataFrame.union, tagged_dfs).union(
        source_df.select(struct("*"), lit("source"))
    )
    counts = (
        count_if(col("way") == method).alias(method)
        for method in ("source", *dfs_by_method)
    )
    fields = [col("row")[name] for name in source_df.columns]
    non_null_count = sum(field.isNotNull().cast("int") for field in fields)
    metrics = (
        struct(
            lit(method).alias("read_by"),
            zeroifnull(F.sum(method)).alias("n_rows"),
            zeroifnull(F.sum(col(method) * non_null_count)).alias("n_values"),
            F.max(when(col(method) > 0, fields[0])).alias("max_id"),
            zeroifnull(F.sum(F.abs(col(method) - col("source")))).alias("n_differing"),
        )
        for method in dfs_by_method
    )
    return (
        combined_df.groupBy("row")
        .agg(*counts)
        .agg(array(*metrics).alias("ways"))
        .select(inline("ways"))
    )


def build_data_dictionary(database: Database, tables: Sequence[str]) -> DataFrame:
    """Return the catalog metadata, row count and null count for each column of the given registered tables."""
    spark = database.spark

    def profile_columns(table: str) -> DataFrame:
        qualified_name = database.qualified(table)
        table_type = spark.catalog.getTable(qualified_name).tableType
        entries = (
            struct(
                lit(table).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(position).alias("column_position"),
                lit(column.dataType).alias("data_type"),
                lit(table_type).alias("table_type"),
                count("*").alias("n_rows"),
                count_if(isnull(quoted(column.name))).alias("n_nulls"),
            )
            for position, column in enumerate(
                spark.catalog.listColumns(qualified_name), 1
            )
        )
        return (
            spark.table(qualified_name)
            .agg(array(*entries).alias("entries"))
            .select(inline("entries"))
        )

    return reduce(DataFrame.union, map(profile_columns, tables))


def star_format_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_format: str = "orc",
    source_format: str = PARQUET,
) -> DataFrame:
    """Copy the stored star schema to another format and compare it with the source, reading by path and by table name.

    Both formats must have a data source in the session. Unsupported formats are rejected before anything is written.
    """
    table_format, source_format = require_format(spark, table_format), require_format(
        spark, source_format
    )
    sources = {
        name: read_input(spark, data_dir, name, table_format=source_format)
        for name in STAR_TABLES
    }
    db_name = f"star_{table_format}".replace(".", "_")
    path = f"{resolve_output_folder(spark, output_dir)}/copies/{db_name}"
    database = open_lake_database(spark, db_name, path, is_scratch=not output_dir)

    def reconcile_copy(name: str, table: Table) -> DataFrame:
        dfs_by_method = {
            "path": table.read(),
            "name": spark.table(database.qualified(name)),
        }
        return compare_reads(sources[name], dfs_by_method).withColumn(
            "table_name", lit(name)
        )

    report_df = reduce(
        DataFrame.union,
        map(
            reconcile_copy,
            sources,
            register_copies(sources, database, path, table_format),
        ),
    )
    metric_columns = ("n_rows", "n_values", "max_id", "n_differing")
    return report_df.select(
        "table_name",
        "read_by",
        lit(table_format).alias("table_format"),
        *metric_columns,
    )


def catalog_describe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    tables: Sequence[str] = STAR_TABLES,
) -> DataFrame:
    """Return a data dictionary for registered tables and write their formats and locations to an audit table.

    If ``database`` is omitted, the tables are first copied from ``data_dir`` and registered under ``warehouse``.
    """
    lake_path = resolve_output_folder(spark, output_dir)
    db_name = database or "warehouse"
    if database:
        target_db = Database(spark, database)
    else:
        path = f"{lake_path}/copies/{db_name}"
        target_db = open_lake_database(spark, db_name, path, is_scratch=not output_dir)
        register_copies(
            {name: read_input(spark, data_dir, name) for name in tables},
            target_db,
            path,
            PARQUET,
        )
    metadata_dfs = (
        target_db.describe(name).select(lit(name).alias("table_name"), "*")
        for name in tables
    )
    publish(
        reduce(DataFrame.union, metadata_dfs).coalesce(1),
        f"{lake_path}/audit/table_descriptions",
    )
    return build_data_dictionary(target_db, tables).select(
        lit(db_name).alias("database_name"), "*"
    )
