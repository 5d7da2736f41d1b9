import hashlib
from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from chargelake.functions.addresses import parse_address, normalize_address
from chargelake.functions.amounts import parse_amount
from chargelake.functions.dates import to_iso_date_string, parse_date
from chargelake.functions.hashing import hash_key, long_hash_key, row_digest
from chargelake.functions.payers import standard_payer
from chargelake.functions.text import char_ngrams, fold_wording
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def assert_mapping(expression, expected: dict) -> None:
        input_df = make_df(spark, "text STRING", zip(expected))
        assert (
            dict(input_df.select("text", expression(col("text"))).collect()) == expected
        )

    return assert_mapping


def test_parse_amount_accepts_only_finite_decimals(check):
    valid = {"12": 12.0, " -3.50 ": -3.5, "+.5": 0.5, "7.": 7.0, "1.2E+03": 1200.0}
    invalid = [
        None,
        "",
        "$5",
        "1,200",
        "(5.00)",
        "N/A",
        "NaN",
        "Infinity",
        "1e400",
        "5d",
        "0x1p3",
        "\t5",
        "5\n",
    ]
    check(parse_amount, valid | dict.fromkeys(invalid))


def test_parse_date_requires_valid_date_and_full_match(check):
    valid = {
        "7/1/2024": date(2024, 7, 1),
        "02/07/2025": date(2025, 2, 7),
        "01-31-2025": date(2025, 1, 31),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "2/30/2025",
        "2025-02-29",
        "1-31-2025",
        "7/1/24",
        " 2025-02-01",
        "2025-02-01T10:00",
    ]
    check(parse_date, valid | dict.fromkeys(invalid))
    check(
        lambda text: to_iso_date_string(to_iso_date_string(text)),
        {"7/1/2024": "2024-07-01"},
    )


def test_standardizes_payer_by_first_matching_keyword(check):
    expected = {
        None: "unknown",
        "": "",
        " BCBS of Somewhere ": "blue cross",
        "UHC and Aetna Health": "aetna",
        "Bauhcraft Mutual": "unitedhealth",
        "Other Plan": "other plan",
    }
    check(standard_payer, expected)


def test_parses_address_into_components(check):
    # These addresses are synthetic.
    expected = {
        "12 ELM AVE ; PORT OAK,CA, 90001": ("12 Elm Ave", "Port Oak", "CA", "90001"),
        "9 Ash St,Birch,OR 97000-1234": ("9 Ash St", "Birch", "OR", "97000-1234"),
        "1 Fir Rd, Yew, CALIFORNIA 90002": ("1 Fir Rd", "Yew", None, "90002"),
        "Nowhere": ("Nowhere", None, None, None),
        None: (None, None, None, None),
    }
    check(
        lambda text: struct(*parse_address(normalize_address(text)).values()), expected
    )


def test_normalizes_text_and_extracts_char_ngrams(check):
    check(fold_wording, {" X-Ray \t of\r\nKNEE ": "x-ray of knee"})
    check(
        lambda text: char_ngrams(text, 3),
        {"abab\na": ["aba", "bab", "ab\n", "b\na"], "aaaa": ["aaa"], "ab": []},
    )


def test_hash_keys_encode_nulls_with_sentinel(spark):
    keys = make_df(spark, "a STRING, b BIGINT", [("é", None)]).select(
        hash_key("a", "b"), long_hash_key("a", "b")
    )
    expected = hashlib.sha256("é||<null>".encode()).hexdigest()
    assert tuple(keys.first()) == (expected, int(expected[:15], 16))


def test_row_digest_matches_grouping_equality(spark):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    rows = [
        (*pair, amount)
        for pair in string_pairs
        for amount in (0.0, -0.0, float("nan"), None)
    ]
    df = make_df(spark, "a STRING, b STRING, amount DOUBLE", rows * 2)
    assert (
        df.select(row_digest(*df.columns)).distinct().count()
        == df.distinct().count()
        == len(string_pairs) * 3
    )
