"""Catalog databases and tables that can be queried by name in SQL."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargelake.operators.columns import quoted, require_schema
from chargelake.runtime import create_literal_df
from chargelake.storage.folders import Folder
from chargelake.storage.formats import get_format_options
from chargelake.storage.tables import Table


def database_name(prefix: str, lake_path: str) -> str:
    """Build a deterministic database name that is unique to the lake path."""
    return f"{prefix}_{hashlib.sha256(lake_path.encode()).hexdigest()[:12]}"


class Database:
    """A session catalog database. If ``location`` is given, a missing database is created there."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        if location:
            create_sql = (
                f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :location"
            )
            spark.sql(create_sql, {"location": Folder.at(spark, location).uri()})
        self.folder = Folder.at(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )

    def qualified(self, table_name: str) -> str:
        """Return the fully qualified table name, quoted for use in SQL."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def register(self, name: str, table: Table) -> None:
        """Register an external table in the catalog, or update its location if it already exists."""
        catalog = self.spark.catalog
        full_name = self.qualified(name)
        location = table.folder.uri()
        if catalog.tableExists(full_name):
            self.spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION :location",
                {"location": location},
            )
        else:
            options = {
                **get_format_options(table.format),
                "recursiveFileLookup": "true",
            }
            catalog.createTable(
                full_name, location, table.format, table.schema, **options
            )

    def describe(self, name: str) -> DataFrame:
        """List a table's columns, type, format and location."""
        return self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(name)}")


def open_lake_database(
    spark: SparkSession, name: str, location: str, is_scratch: bool
) -> Database:
    """Open a job's database. Scratch runs get a name suffix to avoid colliding with a real database."""
    return Database(
        spark, database_name(name, location) if is_scratch else name, location
    )


class ManagedTable:
    """A table stored in its database's directory. It reads as empty until the first write creates it.

    If it is partitioned by ``column``, input rows should be sorted or clustered by that column.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        column: str | None = None,
    ):
        self.spark = database.spark
        self.name = database.qualified(name)
        self.schema = schema
        self.column = column
        self.folder = database.folder / name
        if not self.exists() and self.folder.exists():
            self._adopt()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return (
            self.spark.table(self.name)
            if self.exists()
            else create_literal_df(self.spark, [], self.schema)
        )

    def append(self, df: DataFrame) -> None:
        writer = require_schema(df, self.schema).write.format("parquet").mode("append")
        if self.column:
            # This option is stored with the table, so later overwrites replace only the partitions they write.
            writer = writer.partitionBy(self.column).option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.saveAsTable(self.name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        if self.exists():
            require_schema(df, self.read().schema).write.insertInto(
                self.name, overwrite=True
            )
        else:
            self.append(df)

    def record_size(self) -> None:
        """Update the table's size statistics. Spark never broadcasts a partitioned table of unknown size."""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def _adopt(self) -> None:
        """Register files from an earlier session, since catalog entries do not persist without a metastore."""
        partition_clause = f"PARTITIONED BY ({self.column})" if self.column else ""
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({self.schema.toDDL()}) USING parquet {partition_clause}
            OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :location""",
            {"location": self.folder.path},
        )
        if self.column:
            self.spark.catalog.recoverPartitions(self.name)
