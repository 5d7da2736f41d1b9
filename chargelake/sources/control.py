"""The control list: which hospitals to load, their file layouts, and the metadata to add to their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, upper, when

from chargelake.functions.codes import CODE_SLOTS, DEFAULT_CPT_SLOT
from chargelake.storage.hospital_folders import list_hospital_keys


def is_enabled() -> Column:
    """Check whether a hospital's ``run_flag`` is TRUE, ignoring case and surrounding spaces."""
    return upper(trim("run_flag")).eqNullSafe("TRUE")


def resolve_cpt_slot(
    valid_slots: Sequence[int] = CODE_SLOTS, usual_slot: int = DEFAULT_CPT_SLOT
) -> Column:
    """Return a hospital's ``cpt_slot`` if it is in ``valid_slots``, falling back to ``usual_slot``."""
    return when(col("cpt_slot").isin(*valid_slots), col("cpt_slot")).otherwise(
        usual_slot
    )


def list_enabled_hospitals(control: DataFrame) -> list[str]:
    """Return the keys of all enabled hospitals."""
    return list_hospital_keys(control.filter(is_enabled()))
