"""DuckDB reference queries for the deterministic parts of the models. Tests compare job output against them."""

from chargelake.functions.duckdb_sql import price
from chargelake.plans.prices.duckdb_sql import PRICED_ROWS_CTE
from chargelake.schemas import GROSS

_ITERATION_CTES = ",".join(f"""
sweep_{iteration + 1} AS (
    SELECT hospital_key, cpt_code, y, avg(y - code_effect) OVER (PARTITION BY hospital_key) AS effect
    FROM (SELECT *, avg(y - effect) OVER (PARTITION BY cpt_code) AS code_effect FROM sweep_{iteration})
)""" for iteration in range(10))

PRICE_EFFECTS_SQL = f"""
WITH {PRICED_ROWS_CTE},
sweep_0 AS (
    SELECT hospital_key, cpt_code, avg(ln(dollar)) AS y, 0 AS effect
    FROM (SELECT DISTINCT hospital_key, cpt_code, dollar FROM priced) GROUP BY hospital_key, cpt_code
), {_ITERATION_CTES}
SELECT hospital_key, count(*) AS n_codes, exp(min(effect) - avg(min(effect)) OVER ()) AS price_factor
FROM sweep_10 GROUP BY hospital_key
"""

PRICING_FEATURES_SQL = f"""
WITH {PRICED_ROWS_CTE}
SELECT hospital_key, median({GROSS} / market) AS gross_level, median(dollar / {GROSS}) AS paid_share
FROM (SELECT *, median({GROSS}) OVER (PARTITION BY cpt_code) AS market FROM priced WHERE {price(GROSS)}) GROUP BY ALL
"""
