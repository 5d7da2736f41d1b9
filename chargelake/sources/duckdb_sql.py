"""DuckDB SQL equivalents of this package's readers, used to cross-check job results."""

IS_ENABLED_SQL = "coalesce(upper(trim(run_flag, ' ')) = 'TRUE', false)"

# Defines the ``records`` CTE. It tracks quote state by counting quotes, which suffices for RFC 4180-compliant files.
CSV_RECORDS = """
counted AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes FROM csv_lines
), marked AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY hospital_key, file_id ORDER BY line_no) - quotes) % 2 = 0 AS starts
    FROM counted
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY hospital_key, file_id ORDER BY line_no) AS record_no
    FROM marked WHERE NOT (starts AND line_text = '')
), records AS (
    SELECT hospital_key, file_id, record_no, min(line_no) AS line_no, sum(quotes) % 2 = 1 AS unclosed,
           list_transform(
               regexp_extract_all(',' || string_agg(line_text, chr(10) ORDER BY line_no), ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM numbered GROUP BY hospital_key, file_id, record_no
)"""

# Defines the ``documents`` CTE.
JSON_DOCUMENTS = """
documents AS MATERIALIZED (
    SELECT file_id, json_text::JSON AS doc FROM json_files
    WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
)"""


def json_entries(parent: str, field: str) -> str:
    """Build SQL that extracts the elements of a JSON array, or an empty list if the array is missing."""
    return f"coalesce(json_extract({parent}, '$.{field}[*]'), [])"


def json_entries_or_null(parent: str, field: str) -> str:
    """Build SQL that extracts the elements of a JSON array, or a single null if the array is empty or missing."""
    entries = json_entries(parent, field)
    return f"CASE WHEN len({entries}) = 0 THEN [NULL::JSON] ELSE {entries} END"
