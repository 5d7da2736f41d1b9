"""Schema, validation and parsing for nested JSON charge files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from chargelake.operators.placement import repartition_across_cores
from chargelake.runtime import materialize

ITEMS_PER_CHUNK = 2_000

# Amounts are declared as strings because hospitals write them both as numbers and as quoted values.
IDENTITY_FIELDS = "hospital_name STRING, last_updated_on STRING, version STRING, hospital_address ARRAY<STRING>"
HEADER_FIELDS = """
    hospital_location ARRAY<STRING>,
    financial_aid_policy ARRAY<STRING>,
    affirmation STRUCT<affirmation STRING, confirm_affirmation BOOLEAN>,
    license_information STRUCT<license_number STRING, state STRING>"""
MODIFIER_FIELDS = """
    modifier_information ARRAY<STRUCT<
        code STRING,
        description STRING,
        modifier_payer_information ARRAY<STRUCT<payer_name STRING, plan_name STRING, description STRING>>>>"""
CHARGE_FIELDS = """
    standard_charge_information ARRAY<STRUCT<
        description STRING,
        drug_information STRUCT<unit STRING, type STRING>,
        code_information ARRAY<STRUCT<code STRING, type STRING>>,
        standard_charges ARRAY<STRUCT<
            billing_class STRING,
            setting STRING,
            gross_charge STRING,
            discounted_cash STRING,
            minimum STRING,
            maximum STRING,
            modifiers STRING,
            additional_generic_notes STRING,
            payers_information ARRAY<STRUCT<
                payer_name STRING,
                plan_name STRING,
                estimated_amount STRING,
                standard_charge_percentage STRING,
                standard_charge_algorithm STRING,
                methodology STRING,
                additional_payer_notes STRING>>>>>>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object.

    ``from_json`` ignores trailing content after the first value, so the text is wrapped in an array with a trailing
    sentinel. The sentinel parses as the second element only if exactly one complete value precedes it. It is a hash
    of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text)
    envelope = concat(lit("["), text, lit(',{"end_of_envelope":'), sentinel, lit("}]"))
    entries = from_json(
        envelope, "ARRAY<STRUCT<end_of_envelope BIGINT>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"\A\s*\{") & get(entries, 1).end_of_envelope.eqNullSafe(sentinel)


def _parse_document(sections: Sequence[str]) -> Column:
    return from_json(
        "json_text", ", ".join((IDENTITY_FIELDS, *sections)), _STRICT_JSON_OPTIONS
    )


def parse_documents(files: DataFrame, *sections: str) -> DataFrame:
    """Return ``file_id``, the identity fields and the ``sections`` fields for each file that is a valid JSON object."""
    # Unlike a projection, a generator is not inlined into downstream filters, so each document is parsed only once.
    return files.filter(is_json_object(col("json_text"))).select(
        "file_id", inline(array(_parse_document(sections)))
    )


def split_valid_and_invalid_files(
    files: DataFrame, *sections: str
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`parse_documents` rows and the invalid files with a ``reason``, from one checkpointed pass."""
    validated = files.withColumn(
        "is_whole", explode(array(is_json_object(col("json_text"))))
    )
    is_valid = col("is_whole")
    text = col("json_text")
    parsed = materialize(
        validated.withColumns(
            {
                "document": when(is_valid, _parse_document(sections)),
                "json_text": when(~is_valid, text),
            }
        )
    )
    reason = (
        when(text.rlike(r"\S"), "not_one_json_object")
        .otherwise("empty_file")
        .alias("reason")
    )
    return parsed.filter(is_valid).select("file_id", "document.*"), parsed.filter(
        ~is_valid
    ).select(*files.columns, reason)


def repartition_item_chunks(documents: DataFrame) -> DataFrame:
    """Split the item arrays of large documents into chunks and repartition the chunks across all tasks.

    Exploding the nested arrays multiplies the row count, which would otherwise skew the task that parsed the file.
    Small documents are not shuffled. ``documents`` is scanned twice, so it should be checkpointed.
    """
    items_column = "standard_charge_information"
    is_large = (array_size(items_column) > ITEMS_PER_CHUNK).eqNullSafe(True)
    chunk_starts = sequence(lit(1), array_size(items_column), lit(ITEMS_PER_CHUNK))
    chunks = posexplode(
        transform(
            chunk_starts, lambda start: F.slice(items_column, start, ITEMS_PER_CHUNK)
        )
    )
    chunked = documents.filter(is_large).select(
        *documents.drop(items_column).columns, chunks.alias("piece", items_column)
    )
    repartitioned = repartition_across_cores(
        chunked.withColumn("piece", xxhash64("file_id", "piece")), "piece"
    )
    return documents.filter(~is_large).unionByName(repartitioned.drop("piece"))
