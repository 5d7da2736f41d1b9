"""A six-dimension star schema with a grain of one fact per hospital edition, procedure, plan and setting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from chargelake.operators.dedup import first_per_key
from chargelake.plans.stage.editions import load_precedence, split_into_batches
from chargelake.plans.warehouse.keyed_tables import (
    SurrogateKeyTable,
    Scope,
    deduplicate_contract_lines,
    insert_payers_and_plans,
    build_scope_filter,
    with_shard,
)
from chargelake.plans.warehouse.star import Star, named_facts
from chargelake.runtime import resolve_output_folder, run_concurrently
from chargelake.schemas import (
    ALGORITHM,
    AMOUNTS,
    CASH,
    DOLLAR,
    ESTIMATE,
    GROSS,
    HOSPITAL_COLUMNS,
    LINE_KEY,
    MAXIMUM,
    METHODOLOGY,
    MINIMUM,
    PERCENTAGE,
    PLAN_COLUMNS,
    build_schema,
)
from chargelake.sources.tables import read_input
from chargelake.storage.tables import AppendTable, PartitionedTable, Table

# Maps staging measure columns to their names in this model.
MEASURE_NAMES = {
    GROSS: "gross_charge",
    CASH: "discounted_cash",
    MINIMUM: "min_charge",
    MAXIMUM: "max_charge",
    DOLLAR: "negotiated_dollar",
    PERCENTAGE: "negotiated_pct",
    ALGORITHM: "negotiated_algorithm",
    ESTIMATE: "estimated_amount",
}

_COLUMN_RENAMES = {
    "charge_id": "fact_id",
    "code_id": "procedure_id",
    METHODOLOGY: "methodology",
    **MEASURE_NAMES,
}
_FACT_KEY = ("hospital_id", "procedure_id", "plan_id", "setting_id")
_FACT_COLUMNS = (*_FACT_KEY, "methodology_id", *MEASURE_NAMES.values(), *LINE_KEY)
_FACT_SCHEMA = build_schema(
    ("fact_id", *_FACT_COLUMNS, "shard_id"),
    **{MEASURE_NAMES[name]: DoubleType() for name in AMOUNTS},
)


class MethodologyStar:
    """Six dimension tables and a fact table stored under ``path``. Each fact records its source line for lineage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.fact = SurrogateKeyTable(
            PartitionedTable(spark, f"{path}/fact_charge", _FACT_SCHEMA, "shard_id"),
            _FACT_KEY,
        )
        self.tables: dict[str, Table] = {"fact_charge": self.fact.table}

        def add_dimension(name: str, *keys: str) -> SurrogateKeyTable:
            table = AppendTable(
                spark, f"{path}/dim_{name}", build_schema((f"{name}_id", *keys))
            )
            self.tables[f"dim_{name}"] = table
            return SurrogateKeyTable(table, keys)

        self.hospital = add_dimension("hospital", *HOSPITAL_COLUMNS)
        self.procedure = add_dimension("procedure", "cpt_code", "description")
        self.payer = add_dimension("payer", "payer_name")
        self.plan = add_dimension("plan", "payer_id", "plan_name")
        self.setting = add_dimension("setting", "setting")
        self.methodology = add_dimension("methodology", "methodology")

    def insert(self, stage_df: DataFrame) -> None:
        """Insert a fact from the first staged row for each new key. Existing facts are never updated."""
        facts_df, shard_filter = self._keyed_lines(stage_df)
        self.fact.insert(first_per_key(facts_df, _FACT_KEY, LINE_KEY), shard_filter)

    def upsert(self, stage_df: DataFrame) -> None:
        """Insert facts with new keys and update existing facts from later loads, preserving their ``fact_id``."""
        facts_df, shard_filter = self._keyed_lines(stage_df)
        self.fact.upsert(facts_df, load_precedence(), shard_filter)

    def as_star(self) -> Star:
        """Return the tables with the charge star schema's column names, so its marts and exports can be reused."""
        inverse_renames = {
            model_name: star_name for star_name, model_name in _COLUMN_RENAMES.items()
        }
        return Star(
            charge=self.fact.read()
            .join(self.methodology.read(), "methodology_id")
            .withColumnsRenamed(inverse_renames),
            procedure=self.procedure.read().withColumnsRenamed(inverse_renames),
            hospital=self.hospital.read(),
            setting=self.setting.read(),
            plan=self.plan.read().join(self.payer.read(), "payer_id"),
        )

    def named_facts(self) -> DataFrame:
        """Return each fact with its dimension attributes."""
        attribute_columns = (
            *HOSPITAL_COLUMNS,
            "cpt_code",
            "description",
            *PLAN_COLUMNS,
            "setting",
            "methodology",
        )
        facts_df = named_facts(self.as_star()).withColumnsRenamed(_COLUMN_RENAMES)
        return facts_df.select("fact_id", *attribute_columns, *MEASURE_NAMES.values())

    def _keyed_lines(self, stage_df: DataFrame) -> tuple[DataFrame, Scope]:
        """Insert new dimension members, then return fact rows with dimension keys and a filter for the affected shards."""
        charges_df = stage_df.withColumnsRenamed(_COLUMN_RENAMES)
        contracts_df = deduplicate_contract_lines(charges_df, "setting", "methodology")
        small_dimensions = (self.hospital, self.setting, self.methodology)
        run_concurrently(
            self.spark,
            partial(self.procedure.insert, charges_df.select(*self.procedure.keys)),
            partial(insert_payers_and_plans, self.payer, self.plan, contracts_df),
            *(
                partial(dimension.insert, contracts_df.select(*dimension.keys))
                for dimension in small_dimensions
            ),
        )
        for dimension in (self.payer, self.plan, *small_dimensions, self.procedure):
            charges_df = dimension.with_id(charges_df)
        shard_filter = build_scope_filter(
            self.fact.table, with_shard(self.hospital.with_id(contracts_df)), "shard_id"
        )
        return charges_df.select(*_FACT_COLUMNS), shard_filter


def methodology_star_insert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Insert the loads, oldest first, into the six-dimension star schema, keeping the first price seen for each key."""
    star = MethodologyStar(
        spark, f"{resolve_output_folder(spark, output_dir)}/methodology_star"
    )
    for batch_df in split_into_batches(
        read_input(spark, data_dir, "stage_charges", hospital), runs
    ):
        star.insert(batch_df)
    return star.named_facts()


def methodology_star_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Upsert the loads, oldest first, into the six-dimension star schema, overwriting prices with later corrections."""
    star = MethodologyStar(
        spark, f"{resolve_output_folder(spark, output_dir)}/methodology_star"
    )
    for batch_df in split_into_batches(
        read_input(spark, data_dir, "stage_charges", hospital), runs
    ):
        star.upsert(batch_df)
    return star.named_facts()
