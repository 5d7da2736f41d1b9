"""Snowflake schema that stores each list price once, with each plan's negotiated terms in a second fact table."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators.dedup import first_per_key
from chargelake.plans.warehouse.keyed_tables import (
    SurrogateKeyTable,
    deduplicate_contract_lines,
    insert_payers_and_plans,
    insert_new_rows,
    build_scope_filter,
)
from chargelake.runtime import materialize, resolve_output_folder, run_concurrently
from chargelake.schemas import (
    AMOUNT_TYPES,
    LINE_KEY,
    LIST_PRICES,
    MEASURES,
    NEGOTIATED_TERMS,
    build_schema,
)
from chargelake.sources.tables import read_input
from chargelake.storage.tables import AppendTable, publish

_SERVICE_IDS = ("hospital_id", "setting_id", "procedure_id")
_CHARGE_KEY = (*_SERVICE_IDS, *LIST_PRICES)

# hospital_id is denormalized from the charge, so that a load can skip the negotiated terms of other hospitals.
_NEGOTIATED_KEY = ("charge_id", "hospital_id", "plan_id", *NEGOTIATED_TERMS)


class TwoFactWarehouse:
    """Five dimensions and two fact tables stored in a folder. Loads append only new rows."""

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, *columns: str) -> AppendTable:
            return AppendTable(
                spark, f"{path}/{name}", build_schema(columns, **AMOUNT_TYPES)
            )

        def open_keyed_table(
            name: str, id_column: str, *keys: str
        ) -> SurrogateKeyTable:
            return SurrogateKeyTable(open_table(name, id_column, *keys), keys)

        self.spark = spark
        self.hospital = SurrogateKeyTable(
            open_table(
                "dim_hospital", "hospital_id", "hospital_name", "hospital_location"
            ),
            ["hospital_name"],
        )
        self.setting = open_keyed_table("dim_setting", "setting_id", "setting")
        self.procedure = open_keyed_table(
            "dim_procedure", "procedure_id", "cpt_code", "description"
        )
        self.payer = open_keyed_table("dim_payer", "payer_id", "payer_name")
        self.plan = open_keyed_table("dim_plan", "plan_id", "plan_name", "payer_id")
        self.charge = open_keyed_table("fact_charge", "charge_id", *_CHARGE_KEY)
        self.negotiated = open_table("fact_negotiated_charge", *_NEGOTIATED_KEY)

    def load(self, stage: DataFrame) -> None:
        """Insert new dimension rows and facts. Negotiated terms link only to the list price from their source row."""
        self._load_dimensions(stage)
        facts = stage
        for dimension in (
            self.hospital,
            self.setting,
            self.payer,
            self.plan,
            self.procedure,
        ):
            facts = dimension.with_id(facts)
        facts = materialize(
            facts.select(*_CHARGE_KEY, "plan_id", *NEGOTIATED_TERMS).distinct()
        )

        scope = build_scope_filter(self.charge.table, facts, "hospital_id")
        self.charge.insert(facts.select(*_CHARGE_KEY), scope)
        terms = self.charge.with_id(facts, scope).select(*_NEGOTIATED_KEY)
        insert_new_rows(self.negotiated, terms, _NEGOTIATED_KEY, scope)

    def _load_dimensions(self, stage: DataFrame) -> None:
        contracts = deduplicate_contract_lines(stage, "setting")
        hospitals = first_per_key(contracts, ["hospital_name"], LINE_KEY)
        run_concurrently(
            self.spark,
            lambda: insert_payers_and_plans(self.payer, self.plan, contracts),
            lambda: self.hospital.insert(
                hospitals.select("hospital_name", "hospital_location")
            ),
            lambda: self.setting.insert(contracts.select(*self.setting.keys)),
            lambda: self.procedure.insert(stage.select(*self.procedure.keys)),
        )

    def terms(self) -> DataFrame:
        """Join list prices to each plan's negotiated terms by id. Every list price has terms, possibly all null."""
        facts = self.negotiated.read().join(
            self.charge.read(), ["charge_id", "hospital_id"]
        )
        return facts.join(self.plan.read(), "plan_id")

    def flattened(self) -> DataFrame:
        """Return :meth:`terms` denormalized with its dimension attributes."""
        facts = self.terms()
        for dimension in (self.procedure, self.hospital, self.setting, self.payer):
            facts = facts.join(dimension.read(), dimension.id_column, "left")
        attrs = (
            "hospital_name",
            "hospital_location",
            "setting",
            "cpt_code",
            "description",
            "plan_name",
            "payer_name",
        )
        return facts.select(
            "charge_id", *_SERVICE_IDS, "plan_id", "payer_id", *attrs, *MEASURES
        )


def _load_warehouse(
    spark: SparkSession, data_dir: str, lake_dir: str, hospital: str | None
) -> TwoFactWarehouse:
    warehouse = TwoFactWarehouse(spark, f"{lake_dir}/two_facts")
    warehouse.load(read_input(spark, data_dir, "stage_charges", hospital))
    return warehouse


def two_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load stage into the two-fact model and return the negotiated terms with all their ids."""
    terms = _load_warehouse(
        spark, data_dir, resolve_output_folder(spark, output_dir), hospital
    ).terms()
    return terms.select(
        "charge_id", "plan_id", *_SERVICE_IDS, "payer_id", *NEGOTIATED_TERMS
    )


def two_fact_flatten(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hospital: str | None = None,
) -> DataFrame:
    """Load the two-fact model and publish it as one wide table, overwriting any previous schema."""
    lake_dir = resolve_output_folder(spark, output_dir)
    return publish(
        _load_warehouse(spark, data_dir, lake_dir, hospital).flattened(),
        f"{lake_dir}/exports/charges_with_terms",
    )
