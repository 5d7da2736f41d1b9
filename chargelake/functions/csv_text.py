"""Column expressions for parsing raw CSV records.

Spark's ``from_csv`` requires a schema and hides a record's actual field count, but each input file has its own
header. A quote opens a quoted field only at the start of the field, so the inch mark in an unquoted ``2" kit`` is
treated as a literal. The patterns never backtrack, so their cost is linear in the record length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Matches an opening quote and everything up to, but excluding, the closing quote.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:[^"]++|"")*+"'

_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}")?+[^,]*+'
_WELL_FORMED_PATTERN = rf'\A[^"]*+(?:{_QUOTED_FIELD_PATTERN}(?![^,])[^"]*+)*+\z'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def has_malformed_quotes(line: Column) -> Column:
    """Check whether a line's quoting makes it invalid as a standalone RFC 4180 record."""
    return line.contains('"') & ~line.rlike(_WELL_FORMED_PATTERN)


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    return (concat(lit('"'), line) if starts_inside else line).rlike(
        _ENDS_INSIDE_QUOTES_PATTERN
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
            field
        )

    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count a record's fields from its unquoted commas, which is much cheaper than splitting it."""
    stripped = when(
        record.contains('"'), regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(record)
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1
