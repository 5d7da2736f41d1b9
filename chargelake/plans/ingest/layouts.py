"""The five CSV charge file layouts and their mappings to bronze columns.

Every file has its own header, so column names are resolved to cell positions once per file and stored as data. This
lets a single query plan read all files of a layout, even when their columns differ.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    forall,
    lit,
    map_from_arrays,
    regexp_extract,
    sequence,
    size,
    split_part,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from chargelake.functions.amounts import parse_amount
from chargelake.plans.ingest.delivery import Delivery
from chargelake.schemas import (
    ALGORITHM,
    AMOUNT_TYPES,
    AMOUNTS,
    BRONZE_GROUPED,
    BRONZE_TALL,
    CASH,
    DOLLAR,
    ESTIMATE,
    GROSS,
    HOSPITAL_COLUMNS,
    MAXIMUM,
    METHODOLOGY,
    MINIMUM,
    PERCENTAGE,
    PLAN_COLUMNS,
    PLAN_GROUPS,
    get_code_columns,
    build_schema,
)

_METADATA_COLUMNS = ("hospital_key", *HOSPITAL_COLUMNS, "last_updated")
_DRUG_COLUMNS = ("drug_unit_of_measurement", "drug_type_of_measurement")

# Columns of the fixed layout, in positional order.
FIXED_COLUMNS = (
    "description",
    *get_code_columns(3),
    "modifiers",
    "setting",
    *_DRUG_COLUMNS,
    GROSS,
    CASH,
    *PLAN_COLUMNS,
    DOLLAR,
    PERCENTAGE,
    ALGORITHM,
    ESTIMATE,
    METHODOLOGY,
    MINIMUM,
    MAXIMUM,
)

# Maps headers in the labelled layout to bronze column names.
LABELS = {
    "Description": "description",
    "Code": "code_1",
    "Code Type": "code_1_type",
    "Setting": "setting",
    "Payer Name": "payer_name",
    "Plan Name": "plan_name",
    "Gross Charge": GROSS,
    "Standard Charge": DOLLAR,
    "Charge %": PERCENTAGE,
    "Methodology": ALGORITHM,
    "Min Charge": MINIMUM,
    "Max Charge": MAXIMUM,
}

# Maps headers in the grouped layout to their shorter bronze column names.
GROUPED_SHORT_NAMES = {
    "drug_unit_of_measurement": "drug_unit",
    "drug_type_of_measurement": "drug_type",
    "standard_charge|gross": "gross_charge",
    "standard_charge|discounted_cash": "discounted_cash_charge",
    "additional_generic_notes": "generic_notes",
}

# Maps each per-plan field in the wide and grouped layouts to the header prefix and suffix around "payer|plan".
PAYER_HEADERS = {
    "negotiated_dollar": ("standard_charge|", "|negotiated_dollar"),
    "negotiated_percentage": ("standard_charge|", "|negotiated_percentage"),
    "negotiated_algorithm": ("standard_charge|", "|negotiated_algorithm"),
    "estimated_amount": ("estimated_amount|", ""),
    "methodology": ("standard_charge|", "|methodology"),
    "additional_payer_notes": ("additional_payer_notes|", ""),
}

WIDE_SERVICE_COLUMNS = (
    "description",
    *get_code_columns(6),
    "modifiers",
    "setting",
    *_DRUG_COLUMNS,
    GROSS,
    CASH,
    MINIMUM,
    MAXIMUM,
)

_BRONZE_FIXED_SCHEMA = build_schema(
    (
        "hospital_key",
        "hospital_name",
        "last_updated_on",
        "hospital_location",
        *FIXED_COLUMNS,
    ),
    **AMOUNT_TYPES,
)
_BRONZE_WIDE_SCHEMA = build_schema(
    ("hospital_key", *WIDE_SERVICE_COLUMNS, *PLAN_COLUMNS, *PAYER_HEADERS)
)
_BRONZE_LABELLED_SCHEMA = build_schema(
    ("hospital_key", *HOSPITAL_COLUMNS, *LABELS.values())
)


@dataclass(frozen=True, eq=False)
class Layout:
    """A ``file_layout`` from the control list, with its bronze schema and reader."""

    name: str
    schema: StructType
    read_cells: Callable[[Delivery], DataFrame]

    def bronze_rows(self, delivery: Delivery) -> DataFrame:
        """Return the delivery's accepted records for this layout, projected to the bronze columns."""
        return self.read_cells(delivery.of_layout(self.name)).selectExpr(
            *self.schema.names
        )


def _cell_exprs(columns: Sequence[str], positions_col: str = "positions") -> list[str]:
    """Build SQL expressions that select each column by 1-based position. Missing columns and empty cells are null."""
    return [
        f"nullif(get(cells, int({positions_col}[{i}]) - 1), '') AS {name}"
        for i, name in enumerate(columns)
    ]


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _normalize_header(header_name: Column) -> Column:
    return translate(header_name, "|", "_")


def _payer_header_pattern(field: str, plan_pattern: str = "[^|]*") -> str:
    """Build a regex that matches the header of ``field`` for any payer and captures "payer|plan"."""
    prefix, suffix = map(re.escape, PAYER_HEADERS[field])
    return rf"\A{prefix}([^|]*\|{plan_pattern}){suffix}\z"


def _read_by_name(
    delivery: Delivery,
    columns: Sequence[str],
    map_header: Callable[[Column], Column],
    **file_columns: Column,
) -> DataFrame:
    """Read ``columns`` by header name. If ``map_header`` maps several headers to one column, use the leftmost."""
    data_columns = [name for name in columns if name not in _METADATA_COLUMNS]
    mapped_delivery = replace(
        delivery,
        files=delivery.files.withColumn("offered", transform("header", map_header)),
    )
    positions = array(
        *(expr(f"array_position(offered, '{name}')") for name in data_columns)
    )
    return mapped_delivery.accepted(positions=positions, **file_columns).selectExpr(
        "*", *_cell_exprs(data_columns)
    )


def _read_tall(delivery: Delivery) -> DataFrame:
    return _read_by_name(delivery, BRONZE_TALL.names, _normalize_header)


def _read_labelled(delivery: Delivery) -> DataFrame:
    return _read_by_name(
        delivery, list(LABELS.values()), lambda label: _lookup(LABELS, label)
    )


def _read_fixed(delivery: Delivery) -> DataFrame:
    records = delivery.accepted(positions=sequence(lit(1), lit(len(FIXED_COLUMNS))))
    df = records.selectExpr("*", *_cell_exprs(FIXED_COLUMNS))
    return df.withColumns({name: parse_amount(col(name)) for name in AMOUNTS})


def _grouped_column_name(header_name: Column) -> Column:
    """Return the bronze column name for a grouped-layout header, or null if it has no mapping."""
    columns_by_pattern = {
        _payer_header_pattern(
            field, rf"\[{group.upper()}\]"
        ): f"{group}_{field.removeprefix('additional_')}"
        for group in PLAN_GROUPS
        for field in PAYER_HEADERS
    }
    normalized = _normalize_header(header_name)
    return coalesce(
        when(
            normalized.isin(
                "description",
                *get_code_columns(2),
                "setting",
                "modifiers",
                MINIMUM,
                MAXIMUM,
            ),
            normalized,
        ),
        _lookup(GROUPED_SHORT_NAMES, header_name),
        *(
            when(header_name.rlike(pattern), column)
            for pattern, column in columns_by_pattern.items()
        ),
    )


def _read_grouped(delivery: Delivery) -> DataFrame:
    df = _read_by_name(delivery, BRONZE_GROUPED.names, _grouped_column_name)
    return df.withColumnRenamed("last_updated_on", "last_updated")


def _parse_header_plans() -> Column:
    """Return an array of the header's distinct payer/plan pairs, each with the positions of its fields."""

    def extract_pair(header_name: Column) -> Column:
        return concat(
            *(
                regexp_extract(header_name, _payer_header_pattern(field), 1)
                for field in PAYER_HEADERS
            )
        )

    def build_plan_struct(pair: Column) -> Column:
        header_names = (
            concat(lit(prefix), pair, lit(suffix))
            for prefix, suffix in PAYER_HEADERS.values()
        )
        return struct(
            substring_index(pair, "|", 1).alias("payer_name"),
            substring_index(pair, "|", -1).alias("plan_name"),
            array(*(array_position("header", name) for name in header_names)).alias(
                "positions"
            ),
        )

    return transform(
        array_remove(array_distinct(transform("header", extract_pair)), ""),
        build_plan_struct,
    )


def _read_wide(delivery: Delivery) -> DataFrame:
    services = _read_by_name(
        delivery, WIDE_SERVICE_COLUMNS, _normalize_header, plans=_parse_header_plans()
    )
    plan_field_exprs = _cell_exprs(list(PAYER_HEADERS), "plan.positions")
    service_plans = services.withColumn("plan", explode_outer("plans"))
    return service_plans.selectExpr(
        "*", "plan.payer_name", "plan.plan_name", *plan_field_exprs
    )


TALL = Layout("tall", BRONZE_TALL, _read_tall)
FIXED = Layout("fixed", _BRONZE_FIXED_SCHEMA, _read_fixed)
GROUPED = Layout("grouped", BRONZE_GROUPED, _read_grouped)
WIDE = Layout("wide", _BRONZE_WIDE_SCHEMA, _read_wide)
LABELLED = Layout("labelled", _BRONZE_LABELLED_SCHEMA, _read_labelled)

LAYOUTS = (TALL, FIXED, GROUPED, WIDE, LABELLED)


def infer_layout(first_record: Column, header: Column) -> Column:
    """Infer a file's layout from its first record and the header after the preamble, or return "unknown"."""
    payer_headers = F.filter(
        header, lambda name: name.rlike(r"\Astandard_charge(\|[^|]*){3}\z")
    )
    group_labels = [f"[{group.upper()}]" for group in PLAN_GROUPS]
    is_grouped = forall(
        payer_headers,
        lambda name: split_part(name, lit("|"), lit(3)).isin(group_labels),
    )
    return (
        when(array_contains(first_record, "Description"), LABELLED.name)
        .when(~array_contains(header, "description").eqNullSafe(True), "unknown")
        .when(
            size(payer_headers) > 0, when(is_grouped, GROUPED.name).otherwise(WIDE.name)
        )
        .when(
            transform(header, _normalize_header) == lit(list(FIXED_COLUMNS)), FIXED.name
        )
        .otherwise(TALL.name)
    )
