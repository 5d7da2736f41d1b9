"""Rename, conform and cast columns, each in a single projection."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StringType, StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's column names or types do not match the table schema."""


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, pipes, brackets, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_columns_by_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of a given type or base type, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def diff_schemas(actual: StructType, expected: StructType) -> list[str]:
    """Describe each missing column, unexpected column and type mismatch, ignoring order and nullability."""
    found, required = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (actual, expected)
    )
    return [
        *(f"{col} is missing" for col in required if col not in found),
        *(f"{col} is unexpected" for col in found if col not in required),
        *(
            f"{col} is {found[col]}, not {dtype}"
            for col, dtype in required.items()
            if found.get(col, dtype) != dtype
        ),
    ]


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` in the schema's column order, or raise if its column names or types do not match."""
    if differences := diff_schemas(df.schema, schema):
        raise SchemaMismatchError("; ".join(differences))
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_columns: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema`` exactly.

    ``source_columns`` maps target names to source names; unmapped columns are matched by name. If the source
    column is missing, the target is filled with its value in ``defaults``, or null.
    """
    source_columns, defaults, input_columns = (
        source_columns or {},
        defaults or {},
        set(df.columns),
    )

    def resolve(name: str) -> Column:
        source = source_columns.get(name, name)
        return (
            F.col(quoted(source))
            if source in input_columns
            else lit(defaults.get(name))
        )

    return df.select(
        *(
            resolve(field.name).cast(field.dataType.simpleString()).alias(field.name)
            for field in schema
        )
    )


def map_text_columns(
    df: DataFrame, transform: Callable[[Column], Column], skip: Collection[str] = ()
) -> DataFrame:
    """Apply ``transform`` to every string column not in ``skip``."""
    string_columns = (
        name for name in get_columns_by_type(df, StringType) if name not in skip
    )
    return df.withColumns(
        {name: transform(F.col(quoted(name))) for name in string_columns}
    )


def cast_to_text(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Cast every column not in ``skip`` to string. Nulls are preserved, and doubles round-trip exactly."""
    return df.withColumns(
        {
            name: F.col(quoted(name)).cast("string")
            for name in df.columns
            if name not in skip
        }
    )
