"""Generate a fuzzed copy of the sample tables with nulls, edge-case values and duplicates, keeping keys valid."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from chargelake.sources.tables import INPUT_SCHEMAS
from tests.support import add_input

NULL_FRACTION = 0.03
EDGE_CASE_FRACTION = 0.02
DUPLICATE_FRACTION = 0.05

# Tables copied unchanged, tables that allow duplicate rows, and columns excluded from fuzzing.
_VERBATIM_TABLES = ("csv_lines", "json_files", "folder_files")
_TABLES_ALLOWING_DUPLICATES = (
    "bronze_tall",
    "bronze_wide",
    "silver_charges",
    "stage_charges",
)
_NON_NULLABLE_COLUMNS = (
    "hospital_key",
    "load_id",
    "line_no",
    "loaded_at",
    "hospital_id",
    "code_id",
)

# Synthetic corrupt values for testing.
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "NaN",
    "<null>",
    "a||b",
    " Él  niño ",
    "two\nlines",
    "\t",
    "-0",
    "1e400",
)
_EDGE_CASE_AMOUNTS = (0.0, -0.0, -12.5, 1e-6, 999_999_999.0)
_NON_FINITE_AMOUNTS = (math.nan, math.inf, -math.inf)


def write_fuzzed_copy(source_dir: Path, target_dir: Path) -> str:
    rng = random.Random(7)
    for table_name in INPUT_SCHEMAS:
        rows = pq.read_table(source_dir / f"{table_name}.parquet").to_pylist()
        add_input(
            target_dir,
            table_name,
            (
                rows
                if table_name in _VERBATIM_TABLES
                else _fuzz_rows(table_name, rows, rng)
            ),
        )
    return str(target_dir)


def _fuzz_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    schema = INPUT_SCHEMAS[table_name]
    edge_cases_by_type = {"string": _EDGE_CASE_TEXTS, "double": _EDGE_CASE_AMOUNTS}
    if table_name == "stage_charges":
        rows = list({(row["load_id"], row["line_no"]): row for row in rows}.values())
        edge_cases_by_type["double"] += _NON_FINITE_AMOUNTS

    for field in schema.fields[1:]:
        edge_cases = edge_cases_by_type.get(field.dataType.simpleString())
        for row in rows if field.name not in _NON_NULLABLE_COLUMNS else ():
            draw = rng.random()
            if draw < NULL_FRACTION:
                row[field.name] = None
            elif edge_cases and draw < NULL_FRACTION + EDGE_CASE_FRACTION:
                row[field.name] = rng.choice(edge_cases)

    if table_name in _TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=math.ceil(len(rows) * DUPLICATE_FRACTION))
        rows += [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows
