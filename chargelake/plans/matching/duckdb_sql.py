"""Brute-force DuckDB reference queries for the matching jobs. Tests compare each job's output against them."""

from chargelake.plans.stage.duckdb_sql import CURRENT_ROWS_CTE

CODE_FAMILIES_SQL = """
WITH RECURSIVE slots AS (
    SELECT row_id, upper(trim(unnest([code_1_type, code_2_type, code_3_type, code_4_type]), ' ')) AS code_type,
           upper(trim(unnest([code_1, code_2, code_3, code_4]), ' ')) AS code
    FROM (SELECT *, row_number() OVER () AS row_id FROM bronze_tall)
), codes AS MATERIALIZED (
    SELECT *, code_type || ':' || code AS label FROM slots WHERE code_type IN ('CPT', 'HCPCS', 'NDC') AND code <> ''
), links AS MATERIALIZED (SELECT DISTINCT a.label, b.label AS other FROM codes a JOIN codes b USING (row_id)),
reach AS (FROM links UNION SELECT reach.label, links.other FROM reach JOIN links ON links.label = reach.other)
SELECT code_type, code, min(other) AS family_id, count(*) AS family_size
FROM (SELECT DISTINCT code_type, code, label FROM codes) JOIN reach USING (label) GROUP BY ALL
"""

PAYER_FAMILIES_SQL = """
WITH RECURSIVE spellings AS MATERIALIZED (
    SELECT payer_name, count(*) AS n_rows,
           regexp_replace(regexp_replace(lower(payer_name), '[^a-z0-9]', '', 'g'), 'inc$', '') AS core
    FROM silver_charges WHERE core <> '' GROUP BY payer_name
), cores AS (SELECT DISTINCT core FROM spellings),
links AS MATERIALIZED (
    SELECT a.core, b.core AS other FROM cores a JOIN cores b
    ON a.core = b.core OR least(length(a.core), length(b.core)) >= 8 AND levenshtein(a.core, b.core) <= 2
), reach AS (FROM links UNION SELECT reach.core, links.other FROM reach JOIN links ON links.core = reach.other)
SELECT a.payer_name, a.n_rows, first(b.payer_name ORDER BY b.n_rows DESC, b.payer_name) AS group_name,
       count(*) AS group_size
FROM spellings a JOIN reach ON reach.core = a.core JOIN spellings b ON b.core = reach.other GROUP BY ALL
"""

COMMON_DESCRIPTIONS_SQL = r"""
WITH uses AS (
    SELECT DISTINCT cpt_code, hospital_key,
           trim(regexp_replace(lower(description), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded
    FROM stage_charges WHERE cpt_code IS NOT NULL AND folded <> ''
), votes AS (SELECT *, count(*) OVER (PARTITION BY cpt_code, folded) AS n FROM uses)
SELECT cpt_code, first(folded ORDER BY n DESC, length(folded), folded) AS description, max(n) AS n_votes,
       count(DISTINCT folded) AS n_variants, count(DISTINCT hospital_key) AS n_hospitals
FROM votes GROUP BY ALL
"""

NEAREST_PEERS_SQL = f"""
WITH {CURRENT_ROWS_CTE}, offered AS (
    SELECT *, count(*) OVER (PARTITION BY hospital_key) AS n
    FROM (SELECT DISTINCT hospital_key, cpt_code FROM current_rows WHERE cpt_code IS NOT NULL)
), compared AS (
    SELECT a.hospital_key, b.hospital_key AS peer_key, count(*) AS n_shared,
           count(*) / (min(a.n) + min(b.n) - count(*)) AS similarity
    FROM offered a JOIN offered b ON a.cpt_code = b.cpt_code AND a.hospital_key <> b.hospital_key GROUP BY ALL
)
SELECT hospital_key,
       (row_number() OVER (PARTITION BY hospital_key ORDER BY similarity DESC, peer_key))::INT AS peer_rank,
       peer_key, n_shared, similarity
FROM compared QUALIFY peer_rank <= 5
"""
