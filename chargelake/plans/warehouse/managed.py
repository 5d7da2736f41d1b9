"""Managed tables that hold the most recently delivered charge for each hospital, procedure code and plan."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.plans.stage.editions import load_precedence, split_into_batches
from chargelake.plans.warehouse.keyed_tables import (
    SurrogateKeyTable,
    deduplicate_contract_lines,
    insert_payers_and_plans,
    insert_new_rows,
    build_scope_filter,
    with_shard,
)
from chargelake.runtime import resolve_output_folder, run_concurrently
from chargelake.schemas import (
    AMOUNT_TYPES,
    HOSPITAL_COLUMNS,
    LINE_KEY,
    MEASURES,
    build_schema,
)
from chargelake.sources.tables import read_input
from chargelake.storage.catalog import Database, ManagedTable, database_name

_CHARGE_KEY = ("hospital_id", "cpt_code", "plan_id")
_CHARGE_COLUMNS = (*_CHARGE_KEY, "description", "setting", *MEASURES, *LINE_KEY)

_CURRENT_CHARGES = """
    SELECT hospital_name, cpt_code, payer_name, plan_name, hospital_location, description, setting,
           standard_charge_gross, standard_charge_negotiated_dollar
    FROM {charge} JOIN {hospital} USING (hospital_id) JOIN {plan} USING (plan_id) JOIN {payer} USING (payer_id)
"""


class ManagedWarehouse:
    """A warehouse of managed tables. Hospitals and charges are upserted; codes, payers and plans are insert-only."""

    def __init__(self, database: Database):
        def define_table(name: str, *columns: str) -> ManagedTable:
            partition_column = "shard_id" if "shard_id" in columns else None
            return ManagedTable(
                database, name, build_schema(columns, **AMOUNT_TYPES), partition_column
            )

        self.database = database
        self.hospital = SurrogateKeyTable(
            define_table(
                "hospital", "hospital_id", *HOSPITAL_COLUMNS, *LINE_KEY, "shard_id"
            ),
            ["hospital_name"],
        )
        self.procedure_code = define_table("procedure_code", "cpt_code")
        self.payer = SurrogateKeyTable(
            define_table("payer", "payer_id", "payer_name"), ["payer_name"]
        )
        self.plan = SurrogateKeyTable(
            define_table("plan", "plan_id", "payer_id", "plan_name"),
            ["payer_id", "plan_name"],
        )
        self.charge = SurrogateKeyTable(
            define_table("charge", "charge_id", *_CHARGE_COLUMNS, "shard_id"),
            _CHARGE_KEY,
        )

    def merge(self, stage_df: DataFrame) -> None:
        """Merge staged rows into all five tables, creating them if needed. Rows with a null code produce no charge."""
        with_code_df = stage_df.filter("cpt_code IS NOT NULL")
        contracts_df = deduplicate_contract_lines(stage_df)
        run_concurrently(
            self.database.spark,
            lambda: insert_payers_and_plans(self.payer, self.plan, contracts_df),
            lambda: self.hospital.upsert(
                contracts_df.select(*HOSPITAL_COLUMNS, *LINE_KEY), load_precedence()
            ),
            lambda: insert_new_rows(
                self.procedure_code, with_code_df.select("cpt_code"), ["cpt_code"]
            ),
        )
        self.hospital.table.record_size()

        shard_filter = build_scope_filter(
            self.charge.table,
            with_shard(self.hospital.with_id(contracts_df)),
            "shard_id",
        )
        charges_df = self.plan.with_id(
            self.payer.with_id(self.hospital.with_id(with_code_df))
        ).select(*_CHARGE_COLUMNS)
        self.charge.upsert(charges_df, load_precedence(), shard_filter)

    def current_charges(self) -> DataFrame:
        qualified_names = {
            name: self.database.qualified(name)
            for name in ("charge", "hospital", "plan", "payer")
        }
        return self.database.spark.sql(_CURRENT_CHARGES.format(**qualified_names))


def managed_tables_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    database: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Merge the loads, oldest first, into five managed tables and query the current charges with Spark SQL."""
    lake_path = resolve_output_folder(spark, output_dir)
    db_name = database or database_name("current_charges", lake_path)
    warehouse = ManagedWarehouse(
        Database(spark, db_name, f"{lake_path}/current_charges")
    )
    for batch_df in split_into_batches(
        read_input(spark, data_dir, "stage_charges", hospital), runs
    ):
        warehouse.merge(batch_df)
    return warehouse.current_charges()
