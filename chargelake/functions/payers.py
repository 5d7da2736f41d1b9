"""Standardisation of payer names, whose spelling varies across hospitals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from chargelake.functions.text import fold

UNKNOWN_PAYER = "unknown"

# Maps keywords to standard payer names. Order matters: the first matching entry takes precedence.
PAYER_KEYWORDS = {
    "blue cross blue shield": "blue cross",
    "bcbs": "blue cross",
    "aetna health": "aetna",
    "united healthcare": "unitedhealth",
    "uhc": "unitedhealth",
    "cigna health": "cigna",
    "kaiser permanente": "kaiser",
}


def match_payer_keyword(
    name: Column, keywords: Mapping[str, str] = PAYER_KEYWORDS
) -> Column:
    """Return the standard payer name for the first keyword that is a substring of ``name``, or null if none is."""
    normalized = fold(name)
    return coalesce(
        *(
            when(normalized.contains(keyword), payer)
            for keyword, payer in keywords.items()
        )
    )


def standard_payer(
    name: Column, keywords: Mapping[str, str] = PAYER_KEYWORDS
) -> Column:
    """Standardise a payer name. Unmatched names are trimmed and lowercased; nulls become ``UNKNOWN_PAYER``."""
    return coalesce(match_payer_keyword(name, keywords), fold(name), lit(UNKNOWN_PAYER))
