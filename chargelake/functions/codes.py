"""Billing code expressions. Charge files store codes in numbered slots, each a (code, code system) column pair."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when

from chargelake.functions.text import empty_to_null

CPT = "CPT"

# Code slots in a tall-format file, and the default slot for CPT codes, which the control list can override.
CODE_SLOTS = (1, 2, 3, 4)
DEFAULT_CPT_SLOT = 2

# Default procedure codes for spot checks.
SPOT_CHECK_CODES = ("10060", "11422", "11983", "19000")


def get_slot_code_system(slot: int) -> Column:
    """Return a slot's code system, trimmed and uppercased."""
    return upper(trim(f"code_{slot}_type"))


def get_slot_code(slot: int, *code_systems: str) -> Column:
    """Return a slot's trimmed code if it is not blank and belongs to one of ``code_systems``, otherwise null."""
    return when(
        get_slot_code_system(slot).isin(*code_systems),
        empty_to_null(trim(f"code_{slot}")),
    )
