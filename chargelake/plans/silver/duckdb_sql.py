"""DuckDB reference queries for the silver jobs. Tests compare each job's output against them."""

from chargelake.plans.ingest.duckdb_sql import (
    DOCUMENT_IDENTITY,
    json_amount,
    json_texts,
)
from chargelake.schemas import PLAN_GROUP_FIELDS, MEASURES, PLAN_GROUPS
from chargelake.sources.duckdb_sql import (
    JSON_DOCUMENTS,
    json_entries,
    json_entries_or_null,
)

TALL_SILVER_SQL = f"""
SELECT hospital_key, b.hospital_name, b.hospital_location, b.last_updated_on, description,
       [code_1, code_2, code_3, code_4][if(cpt_slot BETWEEN 1 AND 4, cpt_slot, 2)] AS cpt_code,
       setting, payer_name, plan_name, {", ".join(MEASURES)}
FROM bronze_tall b LEFT JOIN control_list USING (hospital_key)
WHERE [code_1_type, code_2_type, code_3_type, code_4_type][if(cpt_slot BETWEEN 1 AND 4, cpt_slot, 2)] = 'CPT'
"""

JSON_SILVER_SQL = f"""
WITH {JSON_DOCUMENTS},
items AS (SELECT file_id, unnest({json_entries("doc", "standard_charge_information")}) AS item FROM documents),
coded AS (
    SELECT *, list_filter({json_entries("item", "code_information")}, lambda c: (c->>'type') = 'CPT')[1] AS cpt
    FROM items
), charges AS (SELECT *, unnest({json_entries("item", "standard_charges")}) AS charge FROM coded WHERE cpt IS NOT NULL),
rates AS (SELECT *, unnest({json_entries_or_null("charge", "payers_information")}) AS payer FROM charges)
SELECT file_id, doc->>'hospital_name' AS hospital_name, doc->>'address' AS hospital_location,
       doc->>'last_updated_on' AS last_updated_on, item->>'description' AS description, cpt->>'code' AS cpt_code,
       charge->>'setting' AS setting, {json_texts("payer", "payer_name", "plan_name")},
       {json_amount("charge", "gross_charge", "standard_charge_gross")},
       {json_amount("charge", "discounted_cash", "standard_charge_discounted_cash")},
       NULL::DOUBLE AS standard_charge_negotiated_dollar,
       {json_amount("payer", "standard_charge_percentage", "standard_charge_negotiated_percentage")},
       payer->>'standard_charge_algorithm' AS standard_charge_negotiated_algorithm,
       {json_amount("payer", "estimated_amount")}, payer->>'methodology' AS standard_charge_methodology,
       {json_amount("charge", "minimum", "standard_charge_min")},
       {json_amount("charge", "maximum", "standard_charge_max")}
FROM rates JOIN (SELECT file_id, {DOCUMENT_IDENTITY} FROM documents) USING (file_id)
"""

CPT_IN_ANY_SLOT_SQL = """
WITH slots AS (
    SELECT *, [code_1, code_2, code_3, code_4] AS codes, [code_1_type, code_2_type, code_3_type, code_4_type] AS systems
    FROM bronze_tall
), found AS (
    SELECT *, list_filter(
        [1, 2, 3, 4], lambda n: upper(trim(systems[n], ' ')) = 'CPT' AND trim(codes[n], ' ') <> '') AS hits
    FROM slots
)
SELECT hospital_key, hits[1] AS cpt_slot, trim(codes[hits[1]], ' ') AS cpt_code, len(hits)::INT AS n_cpt_slots,
       description, setting, payer_name, plan_name, standard_charge_gross, standard_charge_negotiated_dollar
FROM found WHERE len(hits) > 0
"""

PLAN_GROUP_ROWS_SQL = "UNION ALL".join(f"""
SELECT hospital_key, description, code_1, code_1_type, setting, gross_charge, discounted_cash_charge,
       '{group}' AS plan_name, {", ".join(f"{group}_{field} AS {field}" for field in PLAN_GROUP_FIELDS)}
FROM bronze_wide WHERE coalesce({", ".join(f"{group}_{field}" for field in PLAN_GROUP_FIELDS)}) IS NOT NULL
""" for group in PLAN_GROUPS)

CODE_SLOT_COUNTS_SQL = """
WITH slots AS (
    SELECT hospital_key, unnest([1, 2, 3, 4]) AS slot,
           upper(trim(unnest([code_1_type, code_2_type, code_3_type, code_4_type]), ' ')) AS code_system
    FROM bronze_tall
)
SELECT hospital_key, slot, code_system, count(*) AS n_rows,
       slot = if(cpt_slot BETWEEN 1 AND 4, cpt_slot, 2) AS is_cpt_slot
FROM slots LEFT JOIN control_list USING (hospital_key) WHERE code_system <> '' GROUP BY ALL
"""


def _coalesce_terms(*groups: str) -> str:
    return f"coalesce({', '.join(f'{group}_{field}' for group in groups for field in PLAN_GROUP_FIELDS)})"


def _group_as_plan(
    group: str, plan_name: str, condition: str, slot: str = "if(cpt_slot = 2, 2, 1)"
) -> str:
    return f"""
SELECT hospital_key, b.hospital_name, b.hospital_location, last_updated AS last_updated_on, description,
       [code_1, code_2][{slot}] AS cpt_code,
       setting, 'All Payers' AS payer_name, {plan_name} AS plan_name, gross_charge AS standard_charge_gross,
       discounted_cash_charge AS standard_charge_discounted_cash,
       {group}_negotiated_dollar AS standard_charge_negotiated_dollar,
       {group}_negotiated_percentage AS standard_charge_negotiated_percentage,
       {group}_negotiated_algorithm AS standard_charge_negotiated_algorithm,
       {group}_estimated_amount AS estimated_amount, {group}_methodology AS standard_charge_methodology,
       standard_charge_min, standard_charge_max
FROM bronze_wide b LEFT JOIN control_list USING (hospital_key)
WHERE [code_1_type, code_2_type][{slot}] = 'CPT' AND {condition}
"""


COMMERCIAL_SILVER_SQL = _group_as_plan("commercial", "'All Plans'", "true", slot="1")

PLAN_GROUP_SILVER_SQL = "UNION ALL".join(
    [
        *(
            _group_as_plan(group, f"'{group}'", f"{_coalesce_terms(group)} IS NOT NULL")
            for group in PLAN_GROUPS
        ),
        _group_as_plan(
            "commercial", "NULL", f"{_coalesce_terms(*PLAN_GROUPS)} IS NULL"
        ),
    ]
)
