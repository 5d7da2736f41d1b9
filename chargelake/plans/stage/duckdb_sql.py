"""DuckDB reference queries for the stage jobs. Tests compare each job's output against them."""

from chargelake.functions.duckdb_sql import (
    normalize_address_sql,
    parse_amount_sql,
    parse_date_sql,
    parse_iso_date_sql,
    standardize_payer_sql,
    title_case_sql,
)
from chargelake.schemas import AMOUNTS, CHARGE_COLUMNS, METHODOLOGY
from chargelake.sources.duckdb_sql import IS_ENABLED_SQL

# Defines the ``current_rows`` CTE.
CURRENT_ROWS_CTE = """
current_rows AS (
    SELECT * FROM stage_charges
    QUALIFY last_updated_on IS NOT DISTINCT FROM max(last_updated_on) OVER (PARTITION BY hospital_key)
)"""

_TYPED_EXPRS = {
    name: parse_amount_sql(name) if name in AMOUNTS else f"trim({name}, ' ')"
    for name in CHARGE_COLUMNS
}


def _build_cleaning_sql(**overrides: str) -> str:
    columns = ", ".join(
        f"{expr} AS {name}" for name, expr in {**_TYPED_EXPRS, **overrides}.items()
    )
    return (
        f"SELECT hospital_key, {columns} FROM (SELECT DISTINCT * FROM silver_charges)"
    )


CLEANED_CHARGES_SQL = _build_cleaning_sql(
    hospital_name=title_case_sql(_TYPED_EXPRS["hospital_name"]),
    hospital_location=normalize_address_sql("hospital_location"),
    last_updated_on=f"({parse_date_sql(_TYPED_EXPRS['last_updated_on'])})::VARCHAR",
    payer_name=title_case_sql(standardize_payer_sql("payer_name")),
)

FILLED_CHARGES_SQL = _build_cleaning_sql(
    **{
        name: f"coalesce({expr}, {0 if name in AMOUNTS else repr('NA')})"
        for name, expr in _TYPED_EXPRS.items()
    }
    | {"payer_name": standardize_payer_sql("payer_name")}
)

STRICT_CHARGES_SQL = _build_cleaning_sql(
    last_updated_on=parse_iso_date_sql(_TYPED_EXPRS["last_updated_on"]),
    payer_name=f"coalesce({_TYPED_EXPRS['payer_name']}, 'Unknown')",
    plan_name=f"coalesce({_TYPED_EXPRS['plan_name']}, 'Unknown')",
    standard_charge_methodology=f"coalesce({_TYPED_EXPRS[METHODOLOGY]}, 'Not Provided')",
    **{
        name: f"CASE WHEN {_TYPED_EXPRS[name]} >= 0 THEN {_TYPED_EXPRS[name]} END"
        for name in AMOUNTS
    },
)

CLEANING_REPORT_SQL = f"""
WITH copies AS (SELECT *, count(*) AS n FROM silver_charges GROUP BY ALL),
counts AS (SELECT hospital_key, sum(n)::BIGINT AS loaded, count(*) AS written FROM copies GROUP BY ALL)
SELECT hospital_key, if(loaded > 0, 'cleaned', 'missing') AS status, coalesce(loaded, 0) AS rows_loaded,
       coalesce(written, 0) AS rows_written, coalesce(loaded - written, 0) AS rows_dropped
FROM counts FULL JOIN (SELECT hospital_key FROM control_list WHERE {IS_ENABLED_SQL}) USING (hospital_key)
"""

ADDRESS_PARTS_SQL = rf"""
WITH addresses AS (
    SELECT DISTINCT hospital_key, hospital_location AS raw_location, {normalize_address_sql("hospital_location")} AS tidy,
           string_split(tidy, ', ') AS pieces
    FROM silver_charges
)
SELECT hospital_key, raw_location, tidy AS hospital_location, nullif({title_case_sql("pieces[1]")}, '') AS hospital_street,
       nullif({title_case_sql("pieces[2]")}, '') AS hospital_city,
       nullif(regexp_extract(tidy, '(^| )([A-Z][A-Z])[ ,]*\d{{5}}(-\d{{4}})?$', 2), '') AS hospital_state,
       nullif(regexp_extract(tidy, '\d{{5}}(-\d{{4}})?$'), '') AS hospital_zip
FROM addresses
"""

LATEST_EDITION_SQL = f"WITH {CURRENT_ROWS_CTE} SELECT DISTINCT hospital_key, {', '.join(CHARGE_COLUMNS)} FROM current_rows"

FIRST_LOADS_SQL = f"""
SELECT row_number() OVER (ORDER BY hospital_key) AS load_id, hospital_key, max(last_updated_on) AS last_updated_on,
       count(*) AS n_lines
FROM ({CLEANED_CHARGES_SQL}) GROUP BY hospital_key
"""
