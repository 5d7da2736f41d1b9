"""DuckDB reference queries that tests compare with each streaming job's output once all input is processed."""

from chargelake.functions.duckdb_sql import parse_iso_date_sql, price
from chargelake.plans.prices.duckdb_sql import RATE_KEY_LIST
from chargelake.plans.warehouse.duckdb_sql import MEASURE_LIST
from chargelake.schemas import DOLLAR, ESTIMATE, GROSS, PERCENTAGE
from chargelake.sources.duckdb_sql import JSON_DOCUMENTS

JSON_REGISTER_SQL = f"""
WITH {JSON_DOCUMENTS},
texts AS (SELECT sha256(json_text) AS text_sha256, min(file_id) AS first_file_id, count(*) AS n_copies
          FROM json_files GROUP BY ALL)
SELECT texts.*, if(doc IS NULL, 'broken', 'ok') AS status, doc->>'hospital_name' AS hospital_name,
       len(doc->'$.standard_charge_information[*]') AS n_items,
       len(doc->'$.standard_charge_information[*].standard_charges[*]') AS n_charges,
       len(doc->'$.standard_charge_information[*].standard_charges[*].payers_information[*]') AS n_payer_rates
FROM texts LEFT JOIN documents ON file_id = first_file_id
"""

PROCEDURE_USAGE_SQL = f"""
SELECT hospital_name, cpt_code, description, count(*) AS n_facts, count(DISTINCT [payer_name, plan_name]) AS n_plans
FROM (SELECT DISTINCT hospital_name, cpt_code, description, lower(setting), payer_name, plan_name, {MEASURE_LIST}
      FROM stage_charges)
GROUP BY ALL
"""

CURRENT_RATES_SQL = f"""
SELECT {RATE_KEY_LIST}, last_updated_on, load_id, {GROSS}, {DOLLAR}, {PERCENTAGE}, {ESTIMATE} FROM stage_charges
QUALIFY row_number() OVER (PARTITION BY {RATE_KEY_LIST} ORDER BY last_updated_on DESC NULLS LAST, load_id DESC, line_no) = 1
"""

LIVE_PAYER_SUMMARY_SQL = f"""
SELECT payer_name, plan_name, count(*) AS n_lines, count(DISTINCT hospital_key) AS num_hospitals,
       avg({DOLLAR}) AS avg_negotiated_dollar, avg({PERCENTAGE}) AS avg_negotiated_pct
FROM (SELECT DISTINCT * FROM stage_charges) GROUP BY ALL
"""

WEEKLY_LOAD_VOLUME_SQL = f"""
SELECT date_trunc('week', loaded_at)::DATE AS week_start, hospital_key, count(*) AS n_rows,
       count(DISTINCT (load_id, line_no)) AS n_lines, count(DISTINCT load_id) AS n_loads,
       count(DISTINCT (load_id, line_no))
           FILTER (loaded_at::DATE - ({parse_iso_date_sql("last_updated_on")}) > 90) AS n_late_lines
FROM stage_charges GROUP BY ALL
"""

PRICE_ALERTS_SQL = f"""
WITH prices AS (SELECT {RATE_KEY_LIST}, load_id, min({DOLLAR}) AS new_price FROM stage_charges
                WHERE {price(DOLLAR)} GROUP BY ALL)
SELECT {RATE_KEY_LIST}, load_id, lag(load_id) OVER by_load AS previous_load_id, lag(new_price) OVER by_load AS old_price,
       new_price, new_price / old_price AS price_ratio
FROM prices WINDOW by_load AS (PARTITION BY {RATE_KEY_LIST} ORDER BY load_id) QUALIFY price_ratio > 1.25 OR price_ratio < 0.8
"""
