"""Column groups and table schemas shared by all layers."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GROSS = "standard_charge_gross"
CASH = "standard_charge_discounted_cash"
DOLLAR = "standard_charge_negotiated_dollar"
PERCENTAGE = "standard_charge_negotiated_percentage"
ALGORITHM = "standard_charge_negotiated_algorithm"
ESTIMATE = "estimated_amount"
METHODOLOGY = "standard_charge_methodology"
MINIMUM = "standard_charge_min"
MAXIMUM = "standard_charge_max"

AMOUNTS = (GROSS, CASH, DOLLAR, PERCENTAGE, ESTIMATE, MINIMUM, MAXIMUM)
MEASURES = (
    GROSS,
    CASH,
    DOLLAR,
    PERCENTAGE,
    ALGORITHM,
    ESTIMATE,
    METHODOLOGY,
    MINIMUM,
    MAXIMUM,
)
LIST_PRICES = (GROSS, CASH, METHODOLOGY, MINIMUM, MAXIMUM)
NEGOTIATED_TERMS = (DOLLAR, PERCENTAGE, ALGORITHM, ESTIMATE)
HOSPITAL_COLUMNS = ("hospital_name", "hospital_location", "last_updated_on")
PLAN_COLUMNS = ("payer_name", "plan_name")
CHARGE_COLUMNS = (
    *HOSPITAL_COLUMNS,
    "description",
    "cpt_code",
    "setting",
    *PLAN_COLUMNS,
    *MEASURES,
)

# LINE_KEY identifies a source line of a load. RATE_KEY identifies a hospital's price for a service under a plan.
LINE_KEY = ("load_id", "line_no")
RATE_KEY = ("hospital_key", "cpt_code", "description", "setting", *PLAN_COLUMNS)

# Column prefixes in the grouped file layout, and the fields that each group contains.
PLAN_GROUPS = ("commercial", "medicare", "medicaid")
PLAN_GROUP_FIELDS = (
    "negotiated_dollar",
    "negotiated_percentage",
    "negotiated_algorithm",
    "estimated_amount",
    "methodology",
    "payer_notes",
)

AMOUNT_TYPES = dict.fromkeys(AMOUNTS, DoubleType())


def build_schema(columns: Iterable[str], **types: DataType) -> StructType:
    """Build a schema with ``*_id`` as bigint, ``line_no`` as int and the rest as string, unless set in ``types``."""
    types = {"line_no": IntegerType(), **types}
    return StructType(
        [
            StructField(
                c, types.get(c, LongType() if c.endswith("_id") else StringType())
            )
            for c in columns
        ]
    )


def get_code_columns(n_slots: int) -> tuple[str, ...]:
    """Return the code and code type column names for the first ``n_slots`` code slots."""
    return tuple(
        f"code_{slot}{suffix}"
        for slot in range(1, n_slots + 1)
        for suffix in ("", "_type")
    )


CONTROL_LIST = build_schema(
    (
        "hospital_key",
        "run_flag",
        "file_type",
        "file_link",
        "file_layout",
        "cpt_slot",
        *HOSPITAL_COLUMNS,
    ),
    cpt_slot=IntegerType(),
)
CSV_LINES = build_schema(("file_id", "hospital_key", "line_no", "line_text"))
JSON_FILES = build_schema(
    ("file_id", "received_at", "json_text"), received_at=TimestampNTZType()
)
FOLDER_FILES = build_schema(
    ("file_id", "hospital_key", "file_name", "content"), content=BinaryType()
)

BRONZE_TALL = build_schema(
    (
        "hospital_key",
        "hospital_name",
        "last_updated_on",
        "hospital_location",
        "description",
        *get_code_columns(4),
        "setting",
        "drug_unit_of_measurement",
        "drug_type_of_measurement",
        GROSS,
        CASH,
        *PLAN_COLUMNS,
        "modifiers",
        DOLLAR,
        PERCENTAGE,
        ALGORITHM,
        ESTIMATE,
        METHODOLOGY,
        MINIMUM,
        MAXIMUM,
        "additional_generic_notes",
    )
)
BRONZE_GROUPED = build_schema(
    (
        "hospital_key",
        "hospital_name",
        "hospital_location",
        "last_updated",
        "description",
        *get_code_columns(2),
        "setting",
        "drug_unit",
        "drug_type",
        "gross_charge",
        "discounted_cash_charge",
        "modifiers",
        *(f"{group}_{field}" for group in PLAN_GROUPS for field in PLAN_GROUP_FIELDS),
        MINIMUM,
        MAXIMUM,
        "generic_notes",
    )
)

SILVER = build_schema(("hospital_key", *CHARGE_COLUMNS))
STAGE = build_schema(SILVER.names, **AMOUNT_TYPES)
STAGE_LOADS = build_schema(
    (*LINE_KEY, "loaded_at", *STAGE.names), loaded_at=TimestampNTZType(), **AMOUNT_TYPES
)

STAR_IDS = ("hospital_id", "code_id", "setting_id", "plan_id")
STAR_HOSPITAL = build_schema(("hospital_id", *HOSPITAL_COLUMNS))
STAR_PROCEDURE = build_schema(("code_id", "hospital_id", "cpt_code", "description"))
STAR_SETTING = build_schema(("setting_id", "setting"))
STAR_PLAN = build_schema(("plan_id", *PLAN_COLUMNS))
STAR_CHARGE = build_schema(("charge_id", *STAR_IDS, *MEASURES), **AMOUNT_TYPES)
