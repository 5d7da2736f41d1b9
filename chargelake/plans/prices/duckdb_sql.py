"""DuckDB reference queries for the price comparisons. Tests compare job output against them."""

from chargelake.functions.duckdb_sql import price
from chargelake.plans.stage.duckdb_sql import CURRENT_ROWS_CTE
from chargelake.schemas import CASH, DOLLAR, GROSS, PERCENTAGE, RATE_KEY

RATE_KEY_LIST = ", ".join(RATE_KEY)

# Defines ``priced``, the current rows with a code and a negotiated ``dollar``.
PRICED_ROWS_CTE = f"""{CURRENT_ROWS_CTE},
priced AS (SELECT *, {DOLLAR} AS dollar FROM current_rows WHERE cpt_code IS NOT NULL AND {price(DOLLAR)})"""

_HOSPITAL_PRICES_CTE = f"""{PRICED_ROWS_CTE},
prices AS (SELECT hospital_key, cpt_code, median(dollar) AS price FROM priced GROUP BY ALL),
markets AS (SELECT cpt_code, count(*) AS n_hospitals, median(price) AS market FROM prices GROUP BY ALL)"""

PRICE_SPREAD_SQL = f"""
WITH {_HOSPITAL_PRICES_CTE}
SELECT cpt_code, count(*) AS n_hospitals, min(price) AS min_price, quantile_cont(price, 0.25) AS p25,
       median(price) AS median_price, quantile_cont(price, 0.75) AS p75, max(price) AS max_price,
       max(price) / min(price) AS spread
FROM prices GROUP BY ALL
"""

PRICE_INDEX_SQL = f"""
WITH {_HOSPITAL_PRICES_CTE}
SELECT hospital_key, count(*) AS n_codes, geomean(price / market) AS price_index
FROM prices JOIN markets USING (cpt_code) WHERE n_hospitals >= 3 GROUP BY ALL
"""

BASKET_COSTS_SQL = f"""
WITH {_HOSPITAL_PRICES_CTE}, basket AS (FROM markets ORDER BY n_hospitals DESC, cpt_code LIMIT 20)
SELECT hospital_key, count(*) AS n_priced, sum(price - market) + (SELECT sum(market) FROM basket) AS basket_cost,
       1 + sum(price - market) / (SELECT sum(market) FROM basket) AS vs_market
FROM prices JOIN basket USING (cpt_code) GROUP BY hospital_key
"""

CHEAPEST_HOSPITALS_SQL = f"""
WITH {PRICED_ROWS_CTE}, offers AS (SELECT cpt_code, payer_name, hospital_key, min(dollar) AS price FROM priced GROUP BY ALL)
SELECT cpt_code, payer_name, (row_number() OVER (market ORDER BY price, hospital_key))::INT AS price_rank, hospital_key,
       price, count(*) OVER market AS n_hospitals
FROM offers WHERE payer_name IS NOT NULL WINDOW market AS (PARTITION BY cpt_code, payer_name) QUALIFY price_rank <= 3
"""

REGIONAL_PRICES_SQL = rf"""
WITH {CURRENT_ROWS_CTE}, prices AS (
    SELECT nullif(regexp_extract(hospital_location, '(\d{{3}})\d\d(-\d{{4}})?$', 1), '') AS zip3,
           cpt_code, hospital_key,
           avg(DISTINCT {GROSS}) AS price
    FROM current_rows WHERE cpt_code IS NOT NULL AND {price(GROSS)} GROUP BY ALL
)
SELECT zip3, cpt_code, count(*) AS n_hospitals, avg(price) AS mean_gross, avg(price) / min(overall) AS vs_overall
FROM (SELECT *, avg(price) OVER (PARTITION BY cpt_code) AS overall FROM prices) GROUP BY ALL
"""

PAYER_DISCOUNTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}, rates AS (
    SELECT DISTINCT {RATE_KEY_LIST}, {GROSS} AS gross, {DOLLAR} AS dollar FROM current_rows
    WHERE {price(GROSS)} AND {price(DOLLAR)}
)
SELECT payer_name, count(*) AS n_rates, count(DISTINCT hospital_key) AS n_hospitals,
       median(dollar / gross) AS median_ratio,
       sum(dollar) / sum(gross) AS weighted_ratio, count(*) FILTER (dollar > gross) AS n_above_gross
FROM rates GROUP BY ALL
"""

CASH_ADVANTAGE_SQL = f"""
WITH {CURRENT_ROWS_CTE}, services AS (
    SELECT hospital_key, cpt_code, description, setting,
           min({CASH}) AS cash, min({DOLLAR}) AS low, max({DOLLAR}) AS high
    FROM current_rows WHERE {price(CASH)} AND {price(DOLLAR)} GROUP BY ALL
)
SELECT hospital_key, count(*) AS n_services, count(*) FILTER (cash < low) AS cash_beats_all,
       count(*) FILTER (cash < high) AS cash_beats_some, median(cash / low) AS median_ratio
FROM services GROUP BY ALL
"""

SETTING_GAPS_SQL = f"""
WITH {PRICED_ROWS_CTE}, pairs AS (
    SELECT hospital_key, cpt_code, payer_name, plan_name,
           min(dollar) FILTER (lower(setting) = 'inpatient') AS inpatient,
           min(dollar) FILTER (lower(setting) = 'outpatient') AS outpatient
    FROM priced GROUP BY ALL
)
SELECT cpt_code, count(*) AS n_pairs, count(DISTINCT hospital_key) AS n_hospitals,
       count(*) FILTER (inpatient > outpatient) AS n_inpatient_higher, median(inpatient / outpatient) AS median_ratio
FROM pairs WHERE inpatient IS NOT NULL AND outpatient IS NOT NULL GROUP BY ALL
"""

RATE_MATRIX_SQL = f"""
WITH {PRICED_ROWS_CTE}
SELECT hospital_key, cpt_code, min(dollar) FILTER (payer_name = 'Aetna') AS aetna,
       min(dollar) FILTER (payer_name = 'Blue Cross') AS blue_cross, min(dollar) FILTER (payer_name = 'Cigna') AS cigna,
       min(dollar) FILTER (payer_name = 'Kaiser') AS kaiser,
       min(dollar) FILTER (payer_name = 'Unitedhealth') AS unitedhealth,
       min(dollar) FILTER (coalesce(payer_name, '') NOT IN ('Aetna', 'Blue Cross', 'Cigna', 'Kaiser', 'Unitedhealth'))
           AS other_payers,
       count(DISTINCT payer_name) AS n_payers
FROM priced GROUP BY ALL
"""

PRICE_CUBE_SQL = f"""
WITH {PRICED_ROWS_CTE}, lines AS (
    SELECT DISTINCT * REPLACE (lower(setting) AS setting), lower(standard_charge_methodology) AS methodology FROM priced
)
SELECT grouping(payer_name, setting, methodology)::INT AS rollup_level, payer_name, setting, methodology,
       count(*) AS n_lines, count(DISTINCT hospital_key) AS n_hospitals, count(DISTINCT cpt_code) AS n_codes,
       avg(dollar) AS avg_dollar, min(dollar) AS min_dollar, max(dollar) AS max_dollar
FROM lines GROUP BY CUBE (payer_name, setting, methodology) HAVING count(*) > 0
"""

EFFECTIVE_RATES_SQL = f"""
WITH sourced AS (
    SELECT DISTINCT *,
           CASE WHEN {DOLLAR} > 0 AND {DOLLAR} < 999999999 THEN 'dollar'
                WHEN {GROSS} > 0 AND {GROSS} < 999999999 AND {PERCENTAGE} > 0 AND {PERCENTAGE} <= 100 THEN 'percentage'
                WHEN estimated_amount > 0 AND estimated_amount < 999999999 THEN 'estimate'
                ELSE 'none' END AS rate_source
    FROM stage_charges
)
SELECT load_id, line_no, hospital_key, cpt_code, payer_name, plan_name,
       CASE rate_source WHEN 'dollar' THEN {DOLLAR} WHEN 'percentage' THEN {GROSS} * {PERCENTAGE} / 100
                        WHEN 'estimate' THEN estimated_amount END AS effective_rate,
       rate_source
FROM sourced
"""

_EDITION_PRICES_CTE = f"""
editions AS (
    SELECT *, row_number() OVER by_date AS edition_no, lead(last_updated_on) OVER by_date AS next_edition,
           count(*) OVER (PARTITION BY hospital_key) AS n_editions
    FROM (SELECT DISTINCT hospital_key, last_updated_on FROM stage_charges WHERE last_updated_on IS NOT NULL)
    WINDOW by_date AS (PARTITION BY hospital_key ORDER BY last_updated_on)
), prices AS (
    SELECT {RATE_KEY_LIST}, last_updated_on, edition_no, next_edition, n_editions, {DOLLAR} AS price
    FROM stage_charges JOIN editions USING (hospital_key, last_updated_on)
    QUALIFY row_number() OVER (PARTITION BY {RATE_KEY_LIST}, last_updated_on ORDER BY load_id DESC, line_no) = 1
)"""

LATEST_CHANGES_SQL = f"""
WITH {_EDITION_PRICES_CTE}, compared AS (
    SELECT {RATE_KEY_LIST}, bool_or(edition_no < n_editions) AS in_old, bool_or(edition_no = n_editions) AS in_new,
           max(price) FILTER (edition_no < n_editions) AS old_price,
           max(price) FILTER (edition_no = n_editions) AS new_price
    FROM prices WHERE edition_no >= n_editions - 1 GROUP BY ALL
)
SELECT {RATE_KEY_LIST}, last_updated_on AS old_edition, next_edition AS new_edition,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
            WHEN old_price IS DISTINCT FROM new_price THEN 'changed' END AS change_type,
       old_price, new_price,
       if({price("old_price")} AND {price("new_price")}, new_price / old_price, NULL) AS price_ratio
FROM compared JOIN editions USING (hospital_key) WHERE edition_no = n_editions - 1 AND change_type IS NOT NULL
"""

PRICE_VERSIONS_SQL = f"""
WITH {_EDITION_PRICES_CTE},
runs AS (SELECT *, edition_no - row_number() OVER (PARTITION BY {RATE_KEY_LIST}, price ORDER BY edition_no) AS run FROM prices)
SELECT {RATE_KEY_LIST}, min(last_updated_on) AS valid_from, last(next_edition ORDER BY edition_no) AS valid_to, price,
       bool_or(next_edition IS NULL) AS is_current
FROM runs GROUP BY {RATE_KEY_LIST}, price, run
"""

QUARTERLY_LIST_PRICES_SQL = f"""
WITH quarter_ends AS (SELECT last_day(make_date(2024 + n // 4, n % 4 * 3 + 3, 1)) AS as_of_date FROM range(8) t(n)),
in_force AS (
    SELECT as_of_date, hospital_key, max(last_updated_on) AS last_updated_on
    FROM quarter_ends JOIN stage_charges ON last_updated_on <= as_of_date::VARCHAR GROUP BY ALL
), prices AS (
    SELECT as_of_date, cpt_code, hospital_key, avg(DISTINCT {GROSS}) AS price
    FROM stage_charges JOIN in_force USING (hospital_key, last_updated_on)
    WHERE cpt_code IS NOT NULL AND {price(GROSS)} GROUP BY ALL
)
SELECT as_of_date, cpt_code, count(*) AS n_hospitals, median(price) AS median_gross FROM prices GROUP BY ALL
"""
