"""DuckDB reference queries for the end-to-end pipelines. Tests compare each job's output against them."""

from chargelake.functions.duckdb_sql import (
    parse_amount_sql,
    standardize_payer_sql,
    title_case_sql,
)
from chargelake.plans.ingest.duckdb_sql import CSV_FILES, cell
from chargelake.plans.silver.duckdb_sql import JSON_SILVER_SQL
from chargelake.schemas import ALGORITHM, AMOUNTS, METHODOLOGY
from chargelake.sources.duckdb_sql import IS_ENABLED_SQL

_CODE = "'code|' || if(cpt_slot BETWEEN 1 AND 4, cpt_slot, 2)"

LOADED_TALL_PRICES_SQL = f"""
WITH {CSV_FILES}, charges AS (
    SELECT {title_case_sql("trim(hospital_name, ' ')")} AS hospital_name, trim({cell(_CODE)}, ' ') AS cpt_code,
           lower(trim({cell("'setting'")}, ' ')) AS setting, trim({cell("'description'")}, ' ') AS description,
           {parse_amount_sql(cell("'standard_charge|negotiated_dollar'"))} AS dollar
    FROM accepted WHERE file_layout = 'tall' AND {IS_ENABLED_SQL} AND {cell(_CODE + " || '|type'")} = 'CPT'
)
SELECT hospital_name, cpt_code, setting, count(DISTINCT description) AS n_descriptions, min(dollar) AS min_dollar,
       max(dollar) AS max_dollar
FROM charges GROUP BY ALL
"""

LOADED_JSON_HOSPITALS_SQL = f"""
WITH facts AS (
    SELECT DISTINCT {title_case_sql("trim(hospital_name, ' ')")} AS hospital_name,
           [trim(cpt_code, ' '), trim(description, ' ')] AS service, lower(trim(setting, ' ')),
           [{title_case_sql(standardize_payer_sql("payer_name"))}, trim(plan_name, ' ')] AS plan,
           trim({ALGORITHM}, ' '), trim({METHODOLOGY}, ' '), {", ".join(AMOUNTS)}
    FROM ({JSON_SILVER_SQL})
)
SELECT hospital_name, count(*) AS n_facts, count(DISTINCT service) AS n_procedures, count(DISTINCT plan) AS n_plans,
       count(estimated_amount) AS n_estimates
FROM facts GROUP BY ALL
"""
