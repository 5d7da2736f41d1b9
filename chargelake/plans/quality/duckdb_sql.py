"""DuckDB reference queries for the data quality jobs. Tests compare each job's output against them."""

from chargelake.functions.duckdb_sql import (
    parse_amount_sql,
    parse_date_sql,
    match_payer_keyword_sql,
    price,
    standardize_payer_sql,
    title_case_sql,
)
from chargelake.plans.stage.duckdb_sql import CURRENT_ROWS_CTE
from chargelake.plans.warehouse.duckdb_sql import FLAT_FACTS_SQL, MEASURE_LIST
from chargelake.schemas import (
    AMOUNTS,
    CASH,
    CHARGE_COLUMNS,
    DOLLAR,
    ESTIMATE,
    METHODOLOGY,
    PERCENTAGE,
)
from chargelake.sources.duckdb_sql import IS_ENABLED_SQL

NULL_PROFILE_SQL = "UNION ALL".join(f"""
SELECT hospital_key, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(*) FILTER (trim({name}, ' ') = '') AS n_blank
FROM silver_charges GROUP BY hospital_key
""" for name in CHARGE_COLUMNS)

NUMERIC_PROFILE_SQL = "UNION ALL".join(f"""
SELECT hospital_key, '{name}' AS column_name, count(v) AS n_values, count(*) FILTER (v < 0) AS n_negative,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS stddev_value
FROM (SELECT hospital_key, if(isfinite({name}), {name}, NULL) AS v FROM stage_charges) GROUP BY hospital_key
""" for name in AMOUNTS)

DUPLICATE_COUNTS_SQL = f"""
SELECT hospital_key, sum(n)::BIGINT AS n_rows, count(*) AS n_distinct,
       count(DISTINCT [{", ".join(f"lower(trim({name}, ' '))" for name in CHARGE_COLUMNS)}]) AS n_distinct_folded,
       max(n) AS max_copies
FROM (SELECT *, count(*) AS n FROM silver_charges GROUP BY ALL) GROUP BY hospital_key
"""

VALUE_FREQUENCIES_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, lower(trim({name}, ' ')) AS folded_value, count(*) AS n_rows,
       count(DISTINCT hospital_key) AS n_hospitals, count(DISTINCT [{name}]) AS n_spellings
FROM silver_charges GROUP BY folded_value
""" for name in ("setting", "payer_name", "plan_name", METHODOLOGY))

UNREADABLE_VALUES_SQL = f"""
WITH counts AS (
    SELECT hospital_key, column_name, trim(raw, ' ') AS v, count(*) AS n,
           if(column_name = 'last_updated_on', ({parse_date_sql("v")}) IS NULL, ({parse_amount_sql("v")}) IS NULL) AS bad
    FROM silver_charges UNPIVOT (raw FOR column_name IN (last_updated_on, {", ".join(AMOUNTS)}))
    WHERE v <> '' GROUP BY hospital_key, column_name, v
)
SELECT hospital_key, column_name, sum(n)::BIGINT AS n_checked, (sum(n) FILTER (bad))::BIGINT AS n_unreadable,
       first(v ORDER BY n DESC, v) FILTER (bad) AS example
FROM counts GROUP BY ALL HAVING bool_or(bad)
"""

PAYER_NAMES_SQL = f"""
SELECT payer_name AS raw_name, {title_case_sql(standardize_payer_sql("payer_name"))} AS standard_name,
       ({match_payer_keyword_sql("payer_name")}) IS NOT NULL AS matched, n_rows, n_hospitals
FROM (SELECT payer_name, count(*) AS n_rows, count(DISTINCT hospital_key) AS n_hospitals
      FROM silver_charges GROUP BY ALL)
"""

BROKEN_RULES_SQL = f"""
WITH lines AS (
    SELECT DISTINCT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in AMOUNTS)}),
           coalesce({DOLLAR}, {PERCENTAGE}) IS NULL AND standard_charge_negotiated_algorithm IS NULL AS no_rate
    FROM stage_charges
), verdicts AS (
    SELECT load_id, line_no, hospital_key, {" OR ".join(f"{name} < 0" for name in AMOUNTS)} AS negative_amount,
           standard_charge_min > standard_charge_max AS min_above_max,
           standard_charge_min <= standard_charge_max
               AND {DOLLAR} NOT BETWEEN standard_charge_min AND standard_charge_max AS outside_range,
           {CASH} > standard_charge_gross AS cash_above_gross, {PERCENTAGE} > 100 AS percentage_above_100, no_rate,
           coalesce(cpt_code, '') = '' AS no_code
    FROM lines
)
SELECT load_id, line_no, rule_name, hospital_key
FROM verdicts UNPIVOT (broken FOR rule_name IN (
    negative_amount, min_above_max, outside_range, cash_above_gross, percentage_above_100, no_rate, no_code))
WHERE broken
"""

PRICE_OUTLIERS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT load_id, line_no, hospital_key, cpt_code, payer_name, {DOLLAR} FROM stage_charges
    WHERE {price(DOLLAR)}
), codes AS (
    SELECT cpt_code, list({DOLLAR} ORDER BY {DOLLAR})[(count(*) + 1) // 2] AS typical_price, count(*) AS n_lines
    FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN {DOLLAR} > 10 * typical_price THEN 'high'
               WHEN {DOLLAR} * 10 < typical_price THEN 'low' END AS direction
FROM lines JOIN codes USING (cpt_code) WHERE n_lines >= 10 AND direction IS NOT NULL
"""

_EDITION_RATE_KEY = "hospital_key, last_updated_on, cpt_code, description, setting, payer_name, plan_name"

CONFLICTING_RATES_SQL = f"""
SELECT {_EDITION_RATE_KEY}, count(DISTINCT {DOLLAR}) AS n_prices, count(DISTINCT load_id) AS n_loads,
       min({DOLLAR}) AS min_dollar, max({DOLLAR}) AS max_dollar, max(in_load) > 1 AS within_load
FROM (
    SELECT *, count(DISTINCT {DOLLAR}) OVER (PARTITION BY {_EDITION_RATE_KEY}, load_id) AS in_load
    FROM stage_charges WHERE isfinite({DOLLAR})
) GROUP BY ALL HAVING n_prices > 1
"""

_HAS_PRICE = " OR ".join(
    f"{name} > 0 AND {name} < 999999999" for name in (DOLLAR, PERCENTAGE, ESTIMATE)
)

COMPLETENESS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT hospital_key, last_updated_on, count(*) AS n_lines, count(DISTINCT cpt_code) AS n_codes,
       count(DISTINCT payer_name) AS n_payers, count(cpt_code) / count(*) AS coded_share,
       count(*) FILTER ({price(CASH)}) / count(*) AS cash_share,
       count(*) FILTER ({price(DOLLAR)}) / count(*) AS dollar_share,
       1 - count(*) FILTER ({_HAS_PRICE})
           / count(*) AS unpriced_share
FROM (SELECT DISTINCT * FROM current_rows) GROUP BY ALL
"""

AUDIT_SAMPLE_SQL = f"""
SELECT hospital_key, (row_number() OVER (hospital ORDER BY sha256(load_id || ':' || line_no)))::INT AS sample_rank,
       load_id, line_no, cpt_code, description, payer_name, plan_name, {DOLLAR},
       count(*) OVER hospital / least(count(*) OVER hospital, 25) AS sample_weight
FROM (SELECT DISTINCT * FROM stage_charges) WINDOW hospital AS (PARTITION BY hospital_key) QUALIFY sample_rank <= 25
"""

DELIVERY_STATUS_SQL = f"""
WITH hospitals AS (
    SELECT hospital_key FROM control_list UNION SELECT hospital_key FROM csv_lines
    UNION SELECT hospital_key FROM silver_charges UNION SELECT hospital_key FROM stage_charges
), counts AS (
    SELECT h.hospital_key, c.hospital_key IS NOT NULL AS listed, {IS_ENABLED_SQL} AS to_run,
           coalesce(trim(file_link, ' ') <> '', false) AS has_link,
           (SELECT count(DISTINCT file_id) FROM csv_lines WHERE hospital_key = h.hospital_key) AS n_files,
           (SELECT count(*) FROM silver_charges WHERE hospital_key = h.hospital_key) AS silver_rows,
           (SELECT count(*) FROM stage_charges WHERE hospital_key = h.hospital_key) AS stage_rows,
           (SELECT count(DISTINCT load_id) FROM stage_charges WHERE hospital_key = h.hospital_key) AS n_loads
    FROM hospitals h LEFT JOIN control_list c ON c.hospital_key = h.hospital_key
)
SELECT * EXCLUDE (listed),
       CASE WHEN NOT listed THEN 'unlisted' WHEN NOT to_run THEN 'paused'
            WHEN n_files + silver_rows + stage_rows = 0 THEN 'missing' WHEN stage_rows = 0 THEN 'pending'
            ELSE 'loaded' END AS status
FROM counts
"""

_CHARGE_COLUMN_LIST = f"hospital_name, cpt_code, description, lower(setting), payer_name, plan_name, {MEASURE_LIST}"

RECONCILIATION_SQL = f"""
WITH staged AS (SELECT {_CHARGE_COLUMN_LIST} FROM stage_charges), stored AS (SELECT {_CHARGE_COLUMN_LIST} FROM ({FLAT_FACTS_SQL})),
sides AS (
    SELECT hospital_name, 'both' AS side FROM (FROM staged INTERSECT FROM stored)
    UNION ALL SELECT hospital_name, 'stage' FROM (FROM staged EXCEPT FROM stored)
    UNION ALL SELECT hospital_name, 'star' FROM (FROM stored EXCEPT FROM staged)
)
SELECT hospital_name, count(*) FILTER (side = 'both') AS in_both, count(*) FILTER (side = 'stage') AS only_stage,
       count(*) FILTER (side = 'star') AS only_star
FROM sides GROUP BY ALL
"""

CODE_TRACE_SQL = f"""
WITH found AS (
    SELECT 'bronze' AS layer, hospital_key, description,
           unnest(list_distinct([{", ".join(f"if(code_{n}_type = 'CPT', trim(code_{n}, ' '), NULL)" for n in "1234")}]))
               AS cpt_code
    FROM bronze_tall
    UNION ALL SELECT 'silver', hospital_key, description, trim(cpt_code, ' ') FROM silver_charges
    UNION ALL SELECT 'stage', hospital_key, description, trim(cpt_code, ' ') FROM stage_charges
    UNION ALL SELECT 'star', f.hospital_id::VARCHAR, description, trim(cpt_code, ' ')
    FROM wh_charge f JOIN wh_procedure USING (code_id)
), asked AS (
    SELECT layer, unnest(['10060', '11422', '11983', '19000']) AS cpt_code
    FROM (SELECT unnest(['bronze', 'silver', 'stage', 'star']) AS layer)
)
SELECT layer, cpt_code, count(hospital_key) AS n_rows, count(DISTINCT hospital_key) AS n_hospitals,
       count(DISTINCT description) AS n_descriptions
FROM asked LEFT JOIN found USING (layer, cpt_code) GROUP BY ALL
"""

FOREIGN_KEY_COUNTS_SQL = "UNION ALL".join(
    f"""
SELECT '{table}.{key}' AS foreign_key, count(*) AS n_rows, count(*) - count(t.{key}) AS null_rows,
       count(t.{key}) FILTER (d.{key} IS NULL) AS orphan_rows,
       count(DISTINCT t.{key}) FILTER (d.{key} IS NULL) AS orphan_ids,
       (SELECT count(*) FROM {dimension} ANTI JOIN {table} USING ({key})) AS unused_ids
FROM {table} t LEFT JOIN {dimension} d ON d.{key} = t.{key}
"""
    for table, key, dimension in (
        ("wh_charge", "hospital_id", "wh_hospital"),
        ("wh_charge", "code_id", "wh_procedure"),
        ("wh_charge", "setting_id", "wh_setting"),
        ("wh_charge", "plan_id", "wh_plan"),
        ("wh_procedure", "hospital_id", "wh_hospital"),
    )
)
