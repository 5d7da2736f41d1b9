"""Register the six-dimension star schema and its marts in the catalog for SQL access."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chargelake.plans.marts.summaries import refresh_marts
from chargelake.plans.warehouse.methodology_star import MethodologyStar
from chargelake.runtime import resolve_output_folder
from chargelake.sources.tables import read_input
from chargelake.storage.catalog import Database, open_lake_database
from chargelake.storage.tables import Table

_ROW_COUNT = "SELECT ? AS database_name, ? AS table_name, count(*) AS row_count FROM IDENTIFIER(?)"


def register_and_count(
    database: Database, label: str, tables: Mapping[str, Table]
) -> DataFrame:
    """Register any tables missing from the catalog, then query each table by name for its row count."""
    for name, table in tables.items():
        database.register(name, table)
    row_counts = (
        database.spark.sql(_ROW_COUNT, [label, name, database.qualified(name)])
        for name in tables
    )
    return reduce(DataFrame.union, row_counts)


def catalog_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and register the six-dimension star schema (``warehouse``) and marts (``gold``), and return row counts.

    Without ``output_dir``, the run writes to a scratch directory and both database names get a unique suffix, so
    they never replace the production databases.
    """
    lake_path = resolve_output_folder(spark, output_dir)
    paths = {
        "warehouse": f"{lake_path}/methodology_star",
        "gold": f"{lake_path}/methodology_marts",
    }
    star = MethodologyStar(spark, paths["warehouse"])
    star.insert(read_input(spark, data_dir, "stage_charges"))
    marts = refresh_marts(star.as_star(), paths["gold"])

    def register_tables(label: str, tables: Mapping[str, Table]) -> DataFrame:
        return register_and_count(
            open_lake_database(spark, label, paths[label], is_scratch=not output_dir),
            label,
            tables,
        )

    return register_tables("warehouse", star.tables).union(
        register_tables("gold", marts)
    )
