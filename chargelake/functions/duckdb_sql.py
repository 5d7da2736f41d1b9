"""DuckDB SQL equivalents of this package's column expressions, used to cross-check job results."""

from chargelake.functions.payers import PAYER_KEYWORDS


def parse_amount_sql(expr: str) -> str:
    amount = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') AND isfinite({amount}) THEN {amount} END"


def price(column: str) -> str:
    return f"({column} > 0 AND isfinite({column}))"


def parse_iso_date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({expr}, '%Y-%m-%d')::DATE END"


def parse_date_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({expr}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({expr}, '\d\d-\d\d-\d{{4}}') THEN try_strptime({expr}, '%m-%d-%Y')::DATE
        ELSE {parse_iso_date_sql(expr)} END"""


def title_case_sql(expr: str) -> str:
    words = f"list_transform(string_split(lower({expr}), ' '), lambda word: upper(word[1]) || word[2:])"
    return f"array_to_string({words}, ' ')"


def match_payer_keyword_sql(expr: str) -> str:
    cases = (
        f"WHEN contains(lower({expr}), '{keyword}') THEN '{payer}'"
        for keyword, payer in PAYER_KEYWORDS.items()
    )
    return f"CASE {' '.join(cases)} END"


def standardize_payer_sql(expr: str) -> str:
    return f"coalesce({match_payer_keyword_sql(expr)}, lower(trim({expr}, ' ')), 'unknown')"


def normalize_address_sql(expr: str) -> str:
    return f"regexp_replace(trim({expr}, ' '), ' *[;,] *', ', ', 'g')"


def hash_key(*values: str) -> str:
    return (
        "sha256("
        + " || '||' || ".join(
            f"coalesce({value}::VARCHAR, '<null>')" for value in values
        )
        + ")"
    )


def long_hash_key(*values: str) -> str:
    return f"('0x' || left({hash_key(*values)}, 15))::BIGINT"
