"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    A named column is not sufficient: the optimiser may inline its expression at every reference, even inside a
    lambda that runs once per array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def matches_of(text: Column, pattern: str | Column) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def distinct_sorted(values: Column) -> Column:
    """Remove nulls and duplicates from an array and sort it."""
    return sort_array(array_distinct(F.filter(values, lambda value: value.isNotNull())))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
