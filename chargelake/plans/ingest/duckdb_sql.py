"""DuckDB reference queries for the ingest jobs. The tests compare each job's output with its query."""

from collections.abc import Iterable

from chargelake.functions.duckdb_sql import parse_amount_sql
from chargelake.plans.ingest.layouts import FIXED_COLUMNS, WIDE_SERVICE_COLUMNS
from chargelake.schemas import AMOUNTS, BRONZE_TALL, PLAN_GROUPS
from chargelake.sources.duckdb_sql import (
    CSV_RECORDS,
    JSON_DOCUMENTS,
    json_entries,
    json_entries_or_null,
)

# Defines the CTEs ``files`` (each file's header and status) and ``accepted`` (valid records from valid files).
CSV_FILES = f"""{CSV_RECORDS},
files AS (
    SELECT f.hospital_key, f.file_id, n_lines, c.* EXCLUDE (hospital_key), r.cells AS header, r.record_no AS header_no,
           CASE WHEN r.cells IS NULL THEN 'no_header'
                WHEN NOT list_contains(r.cells, if(file_layout = 'labelled', 'Description', 'description'))
                    THEN 'not_a_charge_file'
                WHEN list_unique(r.cells) < len(r.cells) THEN 'repeated_name'
                ELSE 'ok' END AS status
    FROM (SELECT hospital_key, file_id, count(*) AS n_lines FROM csv_lines GROUP BY ALL) f
    LEFT JOIN control_list c ON c.hospital_key = f.hospital_key
    LEFT JOIN records r ON r.hospital_key = f.hospital_key AND r.file_id = f.file_id AND NOT r.unclosed
        AND r.record_no = if(file_layout = 'labelled', 1, 3)
), accepted AS (
    SELECT *, list_transform(header, lambda name: replace(name, '|', '_')) AS plain_header
    FROM files JOIN records USING (hospital_key, file_id)
    WHERE status = 'ok' AND record_no > header_no AND NOT unclosed AND len(cells) = len(header)
)"""


def cell(header_name: str) -> str:
    """Build SQL that looks up a field of an accepted record by ``header_name``, which is a SQL expression."""
    return f"nullif(cells[list_position(header, {header_name})], '')"


def _named_cell(name: str, alias: str) -> str:
    return f"{cell(repr(name))} AS {alias}"


def _text_cells(columns: Iterable[str]) -> str:
    return ", ".join(
        f"nullif(cells[list_position(plain_header, '{name}')], '') AS {name}"
        for name in columns
    )


def _group_cells(group: str) -> str:
    def field_sql(prefix: str, suffix: str, alias: str) -> str:
        pattern = rf"{prefix}\|[^|]*\|\[{group.upper()}\]{suffix}"
        first_match = (
            f"list_filter(header, lambda name: regexp_full_match(name, '{pattern}'))[1]"
        )
        return f"{cell(first_match)} AS {group}_{alias}"

    def charge_sql(name: str) -> str:
        return field_sql("standard_charge", rf"\|{name}", name)

    return f"""{charge_sql("negotiated_dollar")}, {charge_sql("negotiated_percentage")}, {charge_sql("negotiated_algorithm")},
        {field_sql("estimated_amount", "", "estimated_amount")}, {charge_sql("methodology")},
        {field_sql("additional_payer_notes", "", "payer_notes")}"""


def _plan_cell(prefix: str, suffix: str = "") -> str:
    return (
        cell(f"'{prefix}|' || plan || '{suffix and '|' + suffix}'")
        + f" AS {suffix or prefix}"
    )


def _fixed_cell(position: int, name: str) -> str:
    return (
        parse_amount_sql(f"cells[{position}]")
        if name in AMOUNTS
        else f"nullif(cells[{position}], '')"
    ) + f" AS {name}"


TALL_BRONZE_SQL = f"""
WITH {CSV_FILES}
SELECT hospital_key, hospital_name, last_updated_on, hospital_location, {_text_cells(BRONZE_TALL.names[4:])}
FROM accepted WHERE file_layout = 'tall'
"""

FIXED_BRONZE_SQL = f"""
WITH {CSV_RECORDS}
SELECT hospital_key, hospital_name, last_updated_on, hospital_location,
       {", ".join(_fixed_cell(position, name) for position, name in enumerate(FIXED_COLUMNS, 1))}
FROM records JOIN control_list USING (hospital_key)
WHERE file_layout = 'fixed' AND record_no > 3 AND NOT unclosed AND len(cells) = 22
"""

GROUPED_BRONZE_SQL = f"""
WITH {CSV_FILES}
SELECT hospital_key, hospital_name, hospital_location, last_updated_on AS last_updated,
       {_text_cells(["description", "code_1", "code_1_type", "code_2", "code_2_type", "setting"])},
       {_named_cell("drug_unit_of_measurement", "drug_unit")}, {_named_cell("drug_type_of_measurement", "drug_type")},
       {_named_cell("standard_charge|gross", "gross_charge")},
       {_named_cell("standard_charge|discounted_cash", "discounted_cash_charge")}, {_text_cells(["modifiers"])},
       {", ".join(map(_group_cells, PLAN_GROUPS))},
       {_text_cells(["standard_charge_min", "standard_charge_max"])}, {_named_cell("additional_generic_notes", "generic_notes")}
FROM accepted WHERE file_layout = 'grouped'
"""

WIDE_BRONZE_SQL = f"""
WITH {CSV_FILES}, plans AS (
    SELECT DISTINCT hospital_key, file_id, part[2] AS payer_name, part[3] AS plan_name,
           part[2] || '|' || part[3] AS plan
    FROM (SELECT hospital_key, file_id, string_split(unnest(header), '|') AS part FROM files)
    WHERE len(part) = 3 AND part[1] IN ('estimated_amount', 'additional_payer_notes')
       OR len(part) = 4 AND part[1] = 'standard_charge'
          AND part[4] IN ('negotiated_dollar', 'negotiated_percentage', 'negotiated_algorithm', 'methodology')
)
SELECT hospital_key, {_text_cells(WIDE_SERVICE_COLUMNS)}, payer_name, plan_name,
       {_plan_cell("standard_charge", "negotiated_dollar")}, {_plan_cell("standard_charge", "negotiated_percentage")},
       {_plan_cell("standard_charge", "negotiated_algorithm")}, {_plan_cell("estimated_amount")},
       {_plan_cell("standard_charge", "methodology")}, {_plan_cell("additional_payer_notes")}
FROM accepted LEFT JOIN plans USING (hospital_key, file_id) WHERE file_layout = 'wide'
"""

LABELLED_SILVER_SQL = f"""
WITH {CSV_FILES}
SELECT hospital_key, hospital_name, hospital_location, last_updated_on, {_named_cell("Description", "description")},
       {_named_cell("Code", "cpt_code")}, {_named_cell("Setting", "setting")}, {_named_cell("Payer Name", "payer_name")},
       {_named_cell("Plan Name", "plan_name")}, {_named_cell("Gross Charge", "standard_charge_gross")},
       '0' AS standard_charge_discounted_cash, {_named_cell("Standard Charge", "standard_charge_negotiated_dollar")},
       {_named_cell("Charge %", "standard_charge_negotiated_percentage")},
       {_named_cell("Methodology", "standard_charge_negotiated_algorithm")}, '0' AS estimated_amount,
       'NA' AS standard_charge_methodology, {_named_cell("Min Charge", "standard_charge_min")},
       {_named_cell("Max Charge", "standard_charge_max")}
FROM accepted WHERE file_layout = 'labelled'
"""

FILE_PREAMBLES_SQL = f"""
WITH {CSV_RECORDS}, preambles AS (
    SELECT hospital_key, file_id, a.cells AS header, b.cells,
           list_filter(a.cells, lambda name: starts_with(name, 'license_number|'))[1] AS license
    FROM records a JOIN records b USING (hospital_key, file_id)
    WHERE a.record_no = 1 AND b.record_no = 2 AND NOT b.unclosed
), unmarked AS (
    SELECT * REPLACE (list_prepend(ltrim(header[1], chr(65279)), header[2:]) AS header) FROM preambles
)
SELECT hospital_key, file_id, {_named_cell("hospital_name", "hospital_name")},
       {_named_cell("last_updated_on", "last_updated_on")},
       {_named_cell("version", "version")}, {_named_cell("hospital_address", "hospital_address")},
       {cell("license")} AS license_number, nullif(license[16:], '') AS license_state
FROM unmarked WHERE list_contains(header, 'hospital_name')
"""

FILE_AUDIT_SQL = f"""
WITH {CSV_FILES}
SELECT f.hospital_key, f.file_id, file_layout, status, n_lines, len(header) AS n_columns,
       if(header IS NULL, NULL, count(*) FILTER (NOT unclosed AND len(cells) = len(header))) AS good_records,
       if(header IS NULL, NULL, count(*) FILTER (unclosed OR len(cells) <> len(header))) AS bad_records
FROM files f LEFT JOIN records r ON r.hospital_key = f.hospital_key AND r.file_id = f.file_id AND record_no > header_no
GROUP BY f.hospital_key, f.file_id, file_layout, status, n_lines, header
"""

DETECTED_LAYOUTS_SQL = f"""
WITH {CSV_RECORDS},
starts AS (
    SELECT hospital_key, file_id, array_to_string(list(line_text ORDER BY line_no)[:5], chr(10)) AS first_lines
    FROM csv_lines GROUP BY ALL
), headers AS (
    SELECT hospital_key, file_id, any_value(cells) FILTER (record_no = 1) AS labels,
           any_value(cells) FILTER (record_no = 3) AS header
    FROM records WHERE NOT unclosed GROUP BY ALL
), with_plans AS (
    SELECT *, [part[3] FOR part IN [string_split(cell, '|') FOR cell IN header]
               IF len(part) = 4 AND part[1] = 'standard_charge'] AS plans
    FROM starts LEFT JOIN headers USING (hospital_key, file_id)
)
SELECT hospital_key, file_id, first_lines,
       CASE WHEN list_contains(labels, 'Description') THEN 'labelled'
            WHEN list_contains(header, 'description') IS NOT TRUE THEN 'unknown'
            WHEN len(plans) > 0 AND list_has_all(['[COMMERCIAL]', '[MEDICARE]', '[MEDICAID]'], plans) THEN 'grouped'
            WHEN len(plans) > 0 THEN 'wide'
            WHEN [replace(cell, '|', '_') FOR cell IN header] = {list(FIXED_COLUMNS)} THEN 'fixed'
            ELSE 'tall' END AS detected_layout,
       file_layout AS listed_layout, detected_layout IS NOT DISTINCT FROM file_layout AS agrees
FROM with_plans LEFT JOIN control_list USING (hospital_key)
"""


def json_amount(parent: str, name: str, alias: str | None = None) -> str:
    return parse_amount_sql(f"({parent}->>'{name}')") + f" AS {alias or name}"


def json_texts(parent: str, *names: str) -> str:
    return ", ".join(f"{parent}->>'{name}' AS {name}" for name in names)


_CODED_CHARGE_COLUMNS = f"""
    file_id, {json_texts("doc", "hospital_name", "last_updated_on", "version")}, {json_texts("item", "description")},
    item->>'$.drug_information.unit' AS drug_unit, item->>'$.drug_information.type' AS drug_type,
    entry->>'code' AS code, entry->>'type' AS code_type, {json_texts("charge", "billing_class", "setting")},
    {json_amount("charge", "gross_charge")}, {json_amount("charge", "discounted_cash")},
    {json_amount("charge", "minimum")}, {json_amount("charge", "maximum")}"""

# Document metadata without the arrays, to avoid copying the full document to every unnested row.
DOCUMENT_IDENTITY = """json_object(
    'hospital_name', doc->'hospital_name', 'last_updated_on', doc->'last_updated_on', 'version', doc->'version',
    'address', doc->'$.hospital_address[0]') AS doc"""

JSON_RATES_SQL = f"""
WITH {JSON_DOCUMENTS},
items AS (
    SELECT file_id, unnest({json_entries_or_null("doc", "standard_charge_information")}) AS item FROM documents
), codes AS (SELECT *, unnest({json_entries_or_null("item", "code_information")}) AS entry FROM items),
charges AS (SELECT *, unnest({json_entries_or_null("item", "standard_charges")}) AS charge FROM codes),
rates AS (SELECT *, unnest({json_entries_or_null("charge", "payers_information")}) AS payer FROM charges)
SELECT {_CODED_CHARGE_COLUMNS}, {json_texts("charge", "modifiers", "additional_generic_notes")},
       {json_texts("payer", "payer_name", "plan_name")}, {json_amount("payer", "estimated_amount")},
       {json_amount("payer", "standard_charge_percentage")},
       {json_texts("payer", "standard_charge_algorithm", "methodology", "additional_payer_notes")}
FROM rates JOIN (SELECT file_id, {DOCUMENT_IDENTITY} FROM documents) USING (file_id)
"""

JSON_CHARGES_SQL = f"""
WITH {JSON_DOCUMENTS},
items AS (SELECT file_id, unnest({json_entries("doc", "standard_charge_information")}) AS item FROM documents),
codes AS (SELECT *, unnest({json_entries("item", "code_information")}) AS entry FROM items),
charges AS (SELECT *, unnest({json_entries("item", "standard_charges")}) AS charge FROM codes)
SELECT {_CODED_CHARGE_COLUMNS}, {json_texts("charge", "additional_generic_notes")}
FROM charges JOIN (SELECT file_id, {DOCUMENT_IDENTITY} FROM documents) USING (file_id)
"""

JSON_MODIFIERS_SQL = f"""
WITH {JSON_DOCUMENTS},
modifiers AS (SELECT *, unnest({json_entries("doc", "modifier_information")}) AS modifier FROM documents),
terms AS (SELECT *, unnest({json_entries("modifier", "modifier_payer_information")}) AS payer FROM modifiers)
SELECT file_id, {json_texts("doc", "hospital_name", "last_updated_on")}, modifier->>'code' AS modifier_code,
       modifier->>'description' AS modifier_description, {json_texts("payer", "payer_name", "plan_name")},
       payer->>'description' AS payer_modifier_description
FROM terms
"""

JSON_HEADERS_SQL = f"""
WITH {JSON_DOCUMENTS},
places AS (SELECT *, unnest({json_entries_or_null("doc", "hospital_location")}) AS place FROM documents),
addresses AS (SELECT *, unnest({json_entries_or_null("doc", "hospital_address")}) AS address FROM places)
SELECT file_id, {json_texts("doc", "hospital_name", "last_updated_on", "version")}, place->>'$' AS hospital_location,
       address->>'$' AS hospital_address, doc->>'$.affirmation.affirmation' AS affirmation_text,
       (doc->>'$.affirmation.confirm_affirmation')::BOOLEAN AS affirmation_confirmed,
       doc->>'$.license_information.license_number' AS license_number,
       doc->>'$.license_information.state' AS license_state,
       list_aggregate(doc->>'$.financial_aid_policy[*]', 'string_agg', chr(10)) AS financial_aid_policy
FROM addresses
"""
