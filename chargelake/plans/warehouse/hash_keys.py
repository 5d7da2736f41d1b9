"""A warehouse that hashes natural keys into surrogate keys, avoiding lookups and sequential ID assignment on load."""

from collections.abc import Callable
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_distinct, lit
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from chargelake.functions.hashing import (
    hash_key,
    concat_key_columns,
    long_hash_key,
    row_digest,
)
from chargelake.operators.dedup import first_per_key
from chargelake.plans.warehouse.keyed_tables import (
    Appendable,
    insert_new_rows,
    build_scope_filter,
)
from chargelake.runtime import materialize, resolve_output_folder, run_concurrently
from chargelake.schemas import (
    ALGORITHM,
    AMOUNTS,
    DOLLAR,
    ESTIMATE,
    HOSPITAL_COLUMNS,
    LINE_KEY,
    LIST_PRICES,
    PERCENTAGE,
    build_schema,
)
from chargelake.sources.tables import read_input
from chargelake.storage.catalog import Database, ManagedTable, database_name
from chargelake.storage.tables import AppendTable

# Maps each ID column to the columns hashed to produce it.
ID_SOURCES = {
    "hospital_id": ("hospital_name", "hospital_location"),
    "payer_id": ("payer_name",),
    "plan_id": ("plan_name", "payer_id"),
    "charge_id": ("hospital_id", "cpt_code", "setting"),
}

_TERM_NAMES = {
    DOLLAR: "negotiated_dollar",
    PERCENTAGE: "negotiated_percentage",
    ALGORITHM: "negotiated_algorithm",
}

# Maps each table name to (key columns, value columns).
_TABLES = {
    "hospital": (("hospital_id",), HOSPITAL_COLUMNS),
    "procedure_code": (("cpt_code",), ("description",)),
    "payer": (("payer_id",), ("payer_name",)),
    "plan": (("plan_id",), ("plan_name", "payer_id")),
    "charge": (("charge_id",), ("hospital_id", "cpt_code", "setting", *LIST_PRICES)),
    "negotiated_charge": (
        ("charge_id", "plan_id"),
        ("hospital_id", "payer_id", *_TERM_NAMES.values(), ESTIMATE),
    ),
}


class HashKeyWarehouse:
    """Six insert-only tables, each keeping the first row seen for every key."""

    def __init__(
        self,
        table_factory: Callable[[str, StructType], Appendable],
        hash_fn: Callable[..., Column],
        id_type: DataType,
    ):
        column_types = {
            _TERM_NAMES.get(name, name): DoubleType() for name in AMOUNTS
        } | dict.fromkeys(ID_SOURCES, id_type)
        self._key_of = hash_fn
        self.tables = {
            name: table_factory(
                name, build_schema((*keys, *value_columns), **column_types)
            )
            for name, (keys, value_columns) in _TABLES.items()
        }

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Self:
        """Create a warehouse stored under ``path``, with full SHA-256 string IDs."""
        return cls(
            lambda name, schema: AppendTable(spark, f"{path}/{name}", schema),
            hash_key,
            StringType(),
        )

    @classmethod
    def in_catalog(cls, database: Database) -> Self:
        """Create a warehouse of managed tables with 60-bit IDs. Collisions become likely at about a billion keys."""
        return cls(partial(ManagedTable, database), long_hash_key, LongType())

    def load(self, stage_df: DataFrame) -> None:
        """Insert the staged rows with new keys into each table."""
        deduped_df = materialize(self._first_lines(stage_df))
        hospital_filter = build_scope_filter(
            self.tables["hospital"], deduped_df, "hospital_id"
        )

        def load_table(name: str) -> None:
            keys, value_columns = _TABLES[name]
            df = deduped_df.select(*keys, *value_columns, *LINE_KEY)
            df = (
                df if name == "negotiated_charge" else first_per_key(df, keys, LINE_KEY)
            )
            scope = hospital_filter if "hospital_id" in df.columns else None
            insert_new_rows(self.tables[name], df.drop(*LINE_KEY), keys, scope)

        run_concurrently(
            stage_df.sparkSession, *(partial(load_table, name) for name in _TABLES)
        )

    def _first_lines(self, stage_df: DataFrame) -> DataFrame:
        """Return the first row for each charge and plan, with its hash keys added.

        The result includes the first row for every table's key, so all six tables can share it. Deduplicating on a
        cheap digest of the natural keys leaves far fewer rows for the more expensive key hashing.
        """
        key_strings = (
            concat_key_columns(
                *(name for name in source_columns if name not in ID_SOURCES)
            )
            for source_columns in ID_SOURCES.values()
        )
        renamed_df = stage_df.withColumnsRenamed(_TERM_NAMES).drop(
            "hospital_key", "loaded_at"
        )
        deduped_df = first_per_key(
            renamed_df.withColumn("key", row_digest(array(*key_strings))),
            ["key"],
            LINE_KEY,
        ).drop("key")
        for id_column, source_columns in ID_SOURCES.items():
            deduped_df = deduped_df.withColumn(id_column, self._key_of(*source_columns))
        return deduped_df

    def require_ids(self) -> None:
        """Raise ``ValueError`` if any stored ID is null."""

        def find_null_ids(name: str, df: DataFrame) -> DataFrame:
            null_predicate = " OR ".join(
                f"{column} IS NULL" for column in ID_SOURCES if column in df.columns
            )
            return df.filter(null_predicate or "false").select(lit(name))

        violations_df = reduce(
            DataFrame.union,
            (find_null_ids(name, table.read()) for name, table in self.tables.items()),
        )
        if invalid_tables := sorted(
            name for (name,) in violations_df.distinct().collect()
        ):
            raise ValueError(f"Null ids are stored in: {', '.join(invalid_tables)}")

    def charges_with_plan_counts(self) -> DataFrame:
        """Return each charge with its distinct plan count and minimum plan ID."""
        plans_by_charge = self.tables["negotiated_charge"].read().groupBy("charge_id")
        plan_counts_df = plans_by_charge.agg(
            count_distinct("plan_id").alias("n_plans"),
            F.min("plan_id").alias("first_plan_id"),
        )
        return self.tables["charge"].read().join(plan_counts_df, "charge_id")


def hash_key_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load staged charges into the warehouse with SHA-256 string keys and return its negotiated charges."""
    warehouse = HashKeyWarehouse.in_folder(
        spark, f"{resolve_output_folder(spark, output_dir)}/hash_keys"
    )
    warehouse.load(read_input(spark, data_dir, "stage_charges", hospital))
    return warehouse.tables["negotiated_charge"].read()


def hash_long_key_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load staged charges into managed tables with 60-bit hash keys, check for null IDs, and return the charges."""
    lake_path = resolve_output_folder(spark, output_dir)
    db_name = database or database_name("hashed_charges", lake_path)
    warehouse = HashKeyWarehouse.in_catalog(
        Database(spark, db_name, f"{lake_path}/hashed_charges")
    )
    warehouse.load(read_input(spark, data_dir, "stage_charges", hospital))
    warehouse.require_ids()
    return warehouse.charges_with_plan_counts()
