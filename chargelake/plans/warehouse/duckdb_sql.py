"""DuckDB reference queries that the tests use to compute the expected output of each warehouse job.

Surrogate keys are omitted where their values depend on the job's implementation.
"""

from chargelake.functions.duckdb_sql import parse_date_sql, hash_key, long_hash_key
from chargelake.schemas import MEASURES
from chargelake.sources.duckdb_sql import IS_ENABLED_SQL

MEASURE_LIST = ", ".join(MEASURES)

_LIST_PRICES = """standard_charge_gross, standard_charge_discounted_cash, standard_charge_methodology,
    standard_charge_min, standard_charge_max"""
_TERMS = """standard_charge_negotiated_dollar, standard_charge_negotiated_percentage,
    standard_charge_negotiated_algorithm, estimated_amount"""
_FACT_ORDER = f"hospital_id, code_id, setting_id, plan_id, {_LIST_PRICES}, {_TERMS}"


def _dense_rank(columns: str) -> str:
    """Build a ``dense_rank()`` expression ordered by the given columns, ascending with nulls first."""
    return f"dense_rank() OVER (ORDER BY {', '.join(f'{name} NULLS FIRST' for name in columns.split(','))})"


def _null_safe_equals(left: str, right: str, columns: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def _with_surrogate_key(
    source: str, dimension: str, id_column: str, natural_key: str
) -> str:
    """Build a query that adds the lowest existing ID for each natural key, or the next available ID for a new key."""
    return f"""
    SELECT r.*, d.{id_column} FROM {source} r JOIN (
        SELECT {natural_key}, min({id_column}) AS {id_column} FROM {dimension} GROUP BY ALL
        UNION ALL
        SELECT {natural_key}, (SELECT coalesce(max({id_column}), 0) FROM {dimension}) + {_dense_rank(natural_key)}
        FROM (SELECT {natural_key} FROM {source} EXCEPT SELECT {natural_key} FROM {dimension})
    ) d ON {_null_safe_equals("r", "d", natural_key)}"""


FIRST_FACTS_SQL = f"""
WITH facts AS (
    SELECT DISTINCT {_dense_rank("hospital_name")} AS hospital_id, {_dense_rank("hospital_name, cpt_code, description")} AS code_id,
           {_dense_rank("lower(setting)")} AS setting_id, {_dense_rank("payer_name, plan_name")} AS plan_id, {MEASURE_LIST}
    FROM stage_charges
)
SELECT {_dense_rank(_FACT_ORDER)} AS charge_id, * FROM facts
"""

NEW_FACTS_SQL = f"""
WITH lines AS (SELECT * REPLACE (lower(setting) AS setting) FROM stage_charges),
with_hospital AS ({_with_surrogate_key("lines", "wh_hospital", "hospital_id", "hospital_name")}),
with_code AS ({_with_surrogate_key("with_hospital", "wh_procedure", "code_id", "hospital_id, cpt_code, description")}),
with_setting AS ({_with_surrogate_key("with_code", "wh_setting", "setting_id", "setting")}),
with_plan AS ({_with_surrogate_key("with_setting", "wh_plan", "plan_id", "payer_name, plan_name")}),
facts AS (
    SELECT hospital_id, code_id, setting_id, plan_id, {MEASURE_LIST} FROM with_plan
    EXCEPT SELECT hospital_id, code_id, setting_id, plan_id, {MEASURE_LIST} FROM wh_charge
)
SELECT (SELECT coalesce(max(charge_id), 0) FROM wh_charge) + {_dense_rank(_FACT_ORDER)} AS charge_id, * FROM facts
"""

FLAGGED_FACTS_SQL = f"""
SELECT DISTINCT hospital_name, cpt_code, description, lower(setting) AS setting, payer_name, plan_name, {MEASURE_LIST}
FROM stage_charges WHERE hospital_key IN (SELECT hospital_key FROM control_list WHERE {IS_ENABLED_SQL})
"""

_DIMENSION_ATTRIBUTES = """hospital_name, hospital_location, last_updated_on, description, cpt_code, setting,
    payer_name, plan_name"""

REBUILT_CHARGES_SQL = f"""
SELECT charge_id, {_DIMENSION_ATTRIBUTES}, {MEASURE_LIST}
FROM wh_charge JOIN wh_hospital USING (hospital_id) JOIN wh_procedure USING (code_id, hospital_id)
JOIN wh_setting USING (setting_id) JOIN wh_plan USING (plan_id)
"""

FLAT_FACTS_SQL = f"""
SELECT charge_id, hospital_id, code_id, setting_id, plan_id, {_DIMENSION_ATTRIBUTES}, {MEASURE_LIST}
FROM wh_charge LEFT JOIN wh_hospital USING (hospital_id)
LEFT JOIN (SELECT * EXCLUDE (hospital_id) FROM wh_procedure) USING (code_id)
LEFT JOIN wh_setting USING (setting_id) LEFT JOIN wh_plan USING (plan_id)
"""

SPOT_CHECK_PRICES_SQL = """
SELECT charge_id, hospital_name, cpt_code, description, payer_name, plan_name, standard_charge_gross,
       standard_charge_negotiated_dollar, estimated_amount
FROM wh_charge JOIN wh_hospital USING (hospital_id) JOIN wh_procedure USING (code_id) LEFT JOIN wh_plan USING (plan_id)
WHERE cpt_code IN ('10060', '11422', '11983', '19000') AND standard_charge_negotiated_dollar IS NOT NULL
"""

REPAIRED_FACTS_SQL = f"""
WITH h AS (SELECT hospital_id, min(hospital_id) OVER (PARTITION BY hospital_name) AS merged FROM wh_hospital),
s AS (SELECT setting_id, min(setting_id) OVER (PARTITION BY setting) AS merged FROM wh_setting),
p AS (SELECT plan_id, min(plan_id) OVER (PARTITION BY payer_name, plan_name) AS merged FROM wh_plan),
c AS (
    SELECT code_id, min(code_id) OVER (PARTITION BY coalesce(h.merged, hospital_id), cpt_code, description) AS merged
    FROM wh_procedure LEFT JOIN h USING (hospital_id)
)
SELECT min(charge_id) AS charge_id, coalesce(h.merged, f.hospital_id) AS hospital_id,
       coalesce(c.merged, f.code_id) AS code_id, coalesce(s.merged, f.setting_id) AS setting_id,
       coalesce(p.merged, f.plan_id) AS plan_id, {MEASURE_LIST}, count(*) AS n_copies
FROM wh_charge f LEFT JOIN h USING (hospital_id) LEFT JOIN c USING (code_id) LEFT JOIN s USING (setting_id)
LEFT JOIN p USING (plan_id)
GROUP BY ALL
"""

REFRESHED_HOSPITALS_SQL = f"""
WITH newest AS (
    SELECT hospital_name, hospital_location, last_updated_on FROM stage_charges
    QUALIFY row_number() OVER (
        PARTITION BY hospital_name ORDER BY last_updated_on DESC NULLS LAST, load_id DESC, line_no DESC) = 1
)
SELECT hospital_id, n.*, 'updated' AS action FROM wh_hospital h JOIN newest n ON {_null_safe_equals("h", "n", "hospital_name")}
UNION ALL
SELECT h.*, 'kept' FROM wh_hospital h ANTI JOIN newest n ON {_null_safe_equals("h", "n", "hospital_name")}
UNION ALL
SELECT (SELECT coalesce(max(hospital_id), 0) FROM wh_hospital) + {_dense_rank("hospital_name")}, n.*, 'inserted'
FROM newest n ANTI JOIN wh_hospital h ON {_null_safe_equals("h", "n", "hospital_name")}
"""

HOSPITALS_WITH_ISO_DATES_SQL = f"""
SELECT * REPLACE (({parse_date_sql("last_updated_on")})::VARCHAR AS last_updated_on) FROM wh_hospital
"""

CHARGES_WITH_TERMS_SQL = f"""
SELECT DISTINCT {_dense_rank(f"hospital_name, setting, cpt_code, description, {_LIST_PRICES}")} AS charge_id,
       {_dense_rank("hospital_name")} AS hospital_id, {_dense_rank("setting")} AS setting_id,
       {_dense_rank("cpt_code, description")} AS procedure_id, {_dense_rank("plan_name, payer_name")} AS plan_id,
       {_dense_rank("payer_name")} AS payer_id, hospital_name,
       first_value(hospital_location) OVER (PARTITION BY hospital_name ORDER BY load_id, line_no) AS hospital_location,
       setting, cpt_code, description, plan_name, payer_name, {MEASURE_LIST}
FROM stage_charges
"""

NEGOTIATED_TERMS_SQL = f"""
SELECT charge_id, plan_id, hospital_id, setting_id, procedure_id, payer_id, {_TERMS} FROM ({CHARGES_WITH_TERMS_SQL})
"""


def _edition_facts(order_by: str) -> str:
    natural_key = "hospital_name, hospital_location, last_updated_on, cpt_code, description, payer_name, plan_name, setting"
    return f"""
SELECT {natural_key}, standard_charge_methodology AS methodology, standard_charge_gross AS gross_charge,
       standard_charge_discounted_cash AS discounted_cash, standard_charge_min AS min_charge,
       standard_charge_max AS max_charge, standard_charge_negotiated_dollar AS negotiated_dollar,
       standard_charge_negotiated_percentage AS negotiated_pct,
       standard_charge_negotiated_algorithm AS negotiated_algorithm, estimated_amount
FROM stage_charges QUALIFY row_number() OVER (PARTITION BY {natural_key} ORDER BY {order_by}) = 1
"""


FIRST_SEEN_FACTS_SQL = _edition_facts("load_id, line_no")

CORRECTED_FACTS_SQL = _edition_facts("load_id DESC, line_no")


def _hashed_lines(hash_fn) -> str:
    return f"""
    SELECT *, {hash_fn("hospital_name", "hospital_location")} AS hospital_id, {hash_fn("payer_name")} AS payer_id,
           {hash_fn("plan_name", "payer_id")} AS plan_id, {hash_fn("hospital_id", "cpt_code", "setting")} AS charge_id
    FROM stage_charges"""


HASHED_NEGOTIATED_CHARGES_SQL = f"""
SELECT charge_id, plan_id, hospital_id, payer_id, standard_charge_negotiated_dollar AS negotiated_dollar,
       standard_charge_negotiated_percentage AS negotiated_percentage,
       standard_charge_negotiated_algorithm AS negotiated_algorithm, estimated_amount
FROM ({_hashed_lines(hash_key)})
QUALIFY row_number() OVER (PARTITION BY charge_id, plan_id ORDER BY load_id, line_no) = 1
"""

HASHED_CHARGES_SQL = f"""
SELECT charge_id, hospital_id, cpt_code, setting, {_LIST_PRICES},
       count(DISTINCT plan_id) OVER (PARTITION BY charge_id) AS n_plans,
       min(plan_id) OVER (PARTITION BY charge_id) AS first_plan_id
FROM ({_hashed_lines(long_hash_key)})
QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY load_id, line_no) = 1
"""

LAST_DELIVERED_CHARGES_SQL = """
SELECT * FROM (
    SELECT hospital_name, cpt_code, payer_name, plan_name,
           first_value(hospital_location) OVER (PARTITION BY hospital_name ORDER BY load_id DESC, line_no)
               AS hospital_location,
           description, setting, standard_charge_gross, standard_charge_negotiated_dollar
    FROM stage_charges
    QUALIFY row_number() OVER (
        PARTITION BY hospital_name, cpt_code, payer_name, plan_name ORDER BY load_id DESC, line_no) = 1
) WHERE cpt_code IS NOT NULL
"""

_PRICE_VALUES = f"hospital_name, cpt_code, description, setting, payer_name, plan_name, {MEASURE_LIST}"

FACT_STATUS_SQL = f"""
WITH listed AS (
    SELECT * REPLACE (lower(setting) AS setting) FROM stage_charges
    QUALIFY last_updated_on IS NOT DISTINCT FROM max(last_updated_on) OVER (PARTITION BY hospital_key)
), resolved AS (
    SELECT charge_id, {_PRICE_VALUES}
    FROM wh_charge JOIN wh_hospital USING (hospital_id) JOIN wh_procedure USING (code_id)
    JOIN wh_setting USING (setting_id) JOIN wh_plan USING (plan_id)
), still_listed AS (
    SELECT charge_id FROM (FROM resolved UNION ALL SELECT NULL, {_PRICE_VALUES} FROM listed)
    QUALIFY bool_or(charge_id IS NULL) OVER (PARTITION BY {_PRICE_VALUES})
)
SELECT charge_id, hospital_id, fact.standard_charge_negotiated_dollar,
       CASE WHEN resolved.charge_id IS NULL THEN 'unresolved'
            WHEN (hospital_name IN (SELECT hospital_name FROM listed)) IS NOT TRUE THEN 'not_delivered'
            WHEN charge_id IN (FROM still_listed) THEN 'current'
            ELSE 'retired' END AS status
FROM wh_charge fact LEFT JOIN resolved USING (charge_id)
"""

_STAR_TABLES = ("wh_charge", "wh_hospital", "wh_procedure", "wh_setting", "wh_plan")

FAITHFUL_ORC_COPIES_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, unnest(['path', 'name']) AS read_by, 'orc' AS table_format, count(*) AS n_rows,
       coalesce(sum(list_count(cells)), 0) AS n_values, max(cells[1]::BIGINT) AS max_id, 0 AS n_differing
FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}))
""" for table in _STAR_TABLES)

STAR_DICTIONARY_SQL = "UNION ALL".join(f"""
SELECT 'warehouse' AS database_name, table_name, column_name, ordinal_position AS column_position,
       replace(lower(data_type), 'varchar', 'string') AS data_type, 'EXTERNAL' AS table_type,
       (SELECT count(*) FROM {table}) AS n_rows, (SELECT count(*) FROM {table}) - n_values AS n_nulls
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON * INTO NAME column_name VALUE n_values) USING (column_name)
WHERE table_name = '{table}'
""" for table in _STAR_TABLES)
