"""Star schema for charges: a fact table of distinct prices with hospital, procedure, setting and plan dimensions."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower
from pyspark.sql.types import StructType

from chargelake import schemas
from chargelake.operators.dedup import last_per_key
from chargelake.plans.warehouse.keyed_tables import (
    SurrogateKeyTable,
    Scope,
    build_scope_filter,
)
from chargelake.runtime import materialize, resolve_output_folder, run_concurrently
from chargelake.schemas import (
    HOSPITAL_COLUMNS,
    LIST_PRICES,
    NEGOTIATED_TERMS,
    PLAN_COLUMNS,
    STAR_IDS,
)
from chargelake.sources.control import list_enabled_hospitals
from chargelake.sources.tables import read_input
from chargelake.storage.hospital_folders import (
    filter_by_hospitals,
    count_rows_per_hospital,
)
from chargelake.storage.run_log import DEFAULT_RUN, RunLog
from chargelake.storage.tables import AppendTable, commit_tables

PROCEDURE_KEY = ("hospital_id", "cpt_code", "description")
FACT_KEY = (*STAR_IDS, *LIST_PRICES, *NEGOTIATED_TERMS)


class Star(NamedTuple):
    """A snapshot of the fact and dimension tables."""

    charge: DataFrame
    procedure: DataFrame
    hospital: DataFrame
    setting: DataFrame
    plan: DataFrame


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from the input tables ``wh_charge``, ``wh_hospital`` and so on."""
    return Star(*(read_input(spark, data_dir, f"wh_{name}") for name in Star._fields))


class StarWarehouse:
    """A star schema stored in a folder. Loads are append-only and can safely be rerun or resumed."""

    def __init__(self, spark: SparkSession, path: str):
        def open_keyed_table(
            name: str, schema: StructType, keys: Sequence[str]
        ) -> SurrogateKeyTable:
            return SurrogateKeyTable(
                AppendTable(spark, f"{path}/{name}", schema), keys, may_repeat=True
            )

        self.spark = spark
        self.archive = AppendTable(spark, f"{path}/retired_charge", schemas.STAR_CHARGE)
        self.charge = replace(
            open_keyed_table("fact_charge", schemas.STAR_CHARGE, FACT_KEY),
            archive=self.archive,
        )
        self.procedure = open_keyed_table(
            "dim_procedure", schemas.STAR_PROCEDURE, PROCEDURE_KEY
        )
        self.hospital = open_keyed_table(
            "dim_hospital", schemas.STAR_HOSPITAL, ["hospital_name"]
        )
        self.setting = open_keyed_table(
            "dim_setting", schemas.STAR_SETTING, ["setting"]
        )
        self.plan = open_keyed_table("dim_plan", schemas.STAR_PLAN, PLAN_COLUMNS)
        self._tables = [getattr(self, name).table for name in Star._fields]

    def read(self) -> Star:
        """Read the fact table before the dimensions, so that foreign keys resolve even during a concurrent load."""
        return Star(*(table.read() for table in self._tables))

    def replace(self, star: Star) -> None:
        """Replace all five tables, or none if computing any of them fails."""
        commit_tables(dict(zip(self._tables, star, strict=True)))

    def load(self, charges: DataFrame) -> DataFrame:
        """Insert new dimension rows and facts from ``charges`` and return the inserted facts."""
        scope = self.load_dimensions(charges)
        facts = self.setting.with_id(charges.withColumn("setting", lower("setting")))
        facts = self.procedure.with_id(
            self.hospital.with_id(self.plan.with_id(facts)), scope
        )
        return self.charge.insert(facts.select(*FACT_KEY), scope)

    def load_dimensions(self, charges: DataFrame) -> Scope:
        """Insert new dimension rows and return a scope filter for the hospitals in ``charges``.

        A new hospital gets the address from its latest edition. ``charges`` is scanned once for procedures and
        once for all other dimensions.
        """
        contracts = materialize(
            charges.select(*HOSPITAL_COLUMNS, *PLAN_COLUMNS, "setting").distinct()
        )

        def insert_hospitals_and_procedures() -> Scope:
            editions = contracts.select(*HOSPITAL_COLUMNS)
            self.hospital.insert(
                last_per_key(
                    editions,
                    ["hospital_name"],
                    ["last_updated_on", "hospital_location"],
                )
            )
            scope = build_scope_filter(
                self.procedure.table, self.hospital.with_id(editions), "hospital_id"
            )
            self.procedure.insert(
                self.hospital.with_id(charges).select(*PROCEDURE_KEY), scope
            )
            return scope

        scope, *_ = run_concurrently(
            self.spark,
            insert_hospitals_and_procedures,
            lambda: self.setting.insert(
                contracts.select(lower("setting").alias("setting"))
            ),
            lambda: self.plan.insert(contracts.select(*PLAN_COLUMNS)),
        )
        return scope


def load_hospitals(
    warehouse: StarWarehouse,
    stage: DataFrame,
    hospitals: Sequence[str],
    log: RunLog,
    hospitals_per_run: int,
) -> None:
    """Load hospitals not yet recorded in ``log`` in batches, logging each batch after its facts are written.

    Hospitals with no rows are not logged, so that a later run picks up their late-arriving data.
    """
    row_counts = count_rows_per_hospital(
        filter_by_hospitals(stage, set(hospitals) - log.counts("star").keys())
    )
    for batch in batched(hospitals, hospitals_per_run):
        if pending := {
            hospital: row_counts[hospital]
            for hospital in batch
            if hospital in row_counts
        }:
            warehouse.load(filter_by_hospitals(stage, pending))
            log.record(star=pending)


def named_facts(star: Star) -> DataFrame:
    """Left join facts to their dimensions. Facts with a null or unmatched foreign key get null attributes."""
    return (
        star.charge.join(star.procedure.drop("hospital_id"), "code_id", "left")
        .join(star.hospital, "hospital_id", "left")
        .join(star.setting, "setting_id", "left")
        .join(star.plan, "plan_id", "left")
    )


def open_working_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    needed: Sequence[str] = Star._fields,
) -> StarWarehouse:
    """Open the star schema in the output folder, copying any missing ``needed`` tables from the input tables."""
    warehouse = StarWarehouse(spark, f"{resolve_output_folder(spark, output_dir)}/star")
    tables = {name: getattr(warehouse, name).table for name in needed}
    if missing := [name for name in needed if not tables[name].exists()]:
        commit_tables(
            {
                tables[name]: read_input(spark, data_dir, f"wh_{name}")
                for name in missing
            }
        )
    return warehouse


def star_first_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Build the star schema from stage, assigning ids from 1 in natural key order, and return the fact table."""
    warehouse = StarWarehouse(spark, f"{resolve_output_folder(spark, output_dir)}/star")
    warehouse.load(read_input(spark, data_dir, "stage_charges", hospital))
    return warehouse.charge.read()


def star_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load stage into a working copy of the star schema without changing existing rows, and return the new facts."""
    return open_working_copy(spark, data_dir, output_dir).load(
        read_input(spark, data_dir, "stage_charges", hospital)
    )


def star_batch_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    runs: int = 2,
    run_name: str = DEFAULT_RUN,
) -> DataFrame:
    """Load one hospital, or all enabled hospitals, in resumable batches and return the denormalized facts."""
    lake_dir = resolve_output_folder(spark, output_dir)
    hospitals = (
        list_enabled_hospitals(read_input(spark, data_dir, "control_list"))
        if hospital is None
        else [hospital]
    )
    warehouse = StarWarehouse(spark, f"{lake_dir}/star")
    log = RunLog(spark, f"{lake_dir}/logs/star/{run_name}")
    load_hospitals(
        warehouse,
        read_input(spark, data_dir, "stage_charges"),
        hospitals,
        log,
        len(hospitals) // runs + 1,
    )
    return named_facts(warehouse.read()).select(
        "charge_id",
        "hospital_name",
        "cpt_code",
        "description",
        "setting",
        *PLAN_COLUMNS,
        *schemas.MEASURES,
    )
