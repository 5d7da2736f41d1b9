"""Recover bronze charges that would be missed by reading only one code slot or one plan group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from chargelake.functions.codes import (
    CODE_SLOTS,
    CPT,
    get_slot_code,
    get_slot_code_system,
)
from chargelake.operators.reshape import unpivot_groups
from chargelake.schemas import (
    DOLLAR,
    GROSS,
    PLAN_GROUP_FIELDS,
    PLAN_COLUMNS,
    PLAN_GROUPS,
)
from chargelake.sources.control import resolve_cpt_slot
from chargelake.sources.tables import read_input


def find_cpt_codes(bronze: DataFrame) -> DataFrame:
    """Filter to rows with a CPT code in any slot.

    Adds ``cpt_slot`` and ``cpt_code`` for the first match, and the number of matches as ``n_cpt_slots``.
    """
    codes_by_slot = {slot: get_slot_code(slot, CPT) for slot in CODE_SLOTS}
    cpt_cols = {
        "cpt_slot": coalesce(
            *(when(code.isNotNull(), slot) for slot, code in codes_by_slot.items())
        ),
        "cpt_code": coalesce(*codes_by_slot.values()),
        "n_cpt_slots": sum(
            code.isNotNull().cast("int") for code in codes_by_slot.values()
        ),
    }
    return bronze.withColumns(cpt_cols).filter("cpt_code IS NOT NULL")


def profile_code_slots(bronze: DataFrame, control: DataFrame) -> DataFrame:
    """Count each hospital's codes by slot and code system, flagging the slot that silver reads CPT codes from."""
    slots = (
        struct(lit(slot).alias("slot"), get_slot_code_system(slot).alias("code_system"))
        for slot in CODE_SLOTS
    )
    counts = (
        bronze.groupBy("hospital_key", *(f"code_{slot}_type" for slot in CODE_SLOTS))
        .count()
        .select("hospital_key", inline(array(*slots)), "count")
        .filter("code_system != ''")
        .groupBy("hospital_key", "slot", "code_system")
        .agg(F.sum("count").alias("n_rows"))
    )
    with_cpt_slot = counts.join(
        control.select("hospital_key", "cpt_slot"), "hospital_key", "left"
    )
    return with_cpt_slot.withColumn(
        "is_cpt_slot", col("slot") == resolve_cpt_slot()
    ).drop("cpt_slot")


def unpivot_plan_groups(bronze: DataFrame, keep_unpriced: bool = False) -> DataFrame:
    """Unpivot to one row per service and plan group with any non-null value, using the group as ``plan_name``.

    With ``keep_unpriced``, a service whose groups are all null is kept as one row with a null plan.
    """
    groups = {
        group: {field: f"{group}_{field}" for field in PLAN_GROUP_FIELDS}
        for group in PLAN_GROUPS
    }
    return unpivot_groups(bronze, "plan_name", groups, keep_rows=keep_unpriced)


def cpt_any_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the CPT code from each tall bronze row, searching all code slots."""
    return find_cpt_codes(read_input(spark, data_dir, "bronze_tall")).select(
        "hospital_key",
        "cpt_slot",
        "cpt_code",
        "n_cpt_slots",
        "description",
        "setting",
        *PLAN_COLUMNS,
        GROSS,
        DOLLAR,
    )


def code_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile code systems by hospital and slot, to help configure ``cpt_slot`` in the control list."""
    return profile_code_slots(
        read_input(spark, data_dir, "bronze_tall"),
        read_input(spark, data_dir, "control_list"),
    )


def wide_groups_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the commercial, Medicare and Medicaid columns of grouped bronze into rows."""
    service_cols = (
        "description",
        "code_1",
        "code_1_type",
        "setting",
        "gross_charge",
        "discounted_cash_charge",
    )
    plans = unpivot_plan_groups(read_input(spark, data_dir, "bronze_wide"))
    return plans.select("hospital_key", *service_cols, "plan_name", *PLAN_GROUP_FIELDS)
