"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargelake.runtime import create_literal_df
from chargelake.sources.tables import INPUT_SCHEMAS
from chargelake.storage.folders import Folder


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = (
        [row.get(name) for name in schema.names] if isinstance(row, Mapping) else row
        for row in rows
    )
    return create_literal_df(spark, row_values, schema)


def make_stage_row(
    load_id: int, line_no: int, dollar: float | None = None, **overrides
) -> dict:
    """Build a staging row for a fictional hospital, applying ``overrides`` to the default values."""
    hospital = overrides.get("hospital_key", "North")
    defaults = {
        "loaded_at": datetime(2024, 3, 6, 12),
        "hospital_key": hospital,
        "hospital_name": hospital,
        "last_updated_on": "2024-03-01",
        "description": "Drain abscess",
        "cpt_code": "10060",
        "setting": "outpatient",
        "payer_name": "Acme",
        "plan_name": "PPO",
        "standard_charge_negotiated_dollar": dollar,
    }
    return {"load_id": load_id, "line_no": line_no, **defaults, **overrides}


def line(hospital_key: str, dollar: float | None = None, **overrides) -> dict:
    """Build a partial staging row for :func:`add_stage_rows`."""
    return {"hospital_key": hospital_key, "dollar": dollar, **overrides}


def add_stage_rows(data_dir: Path, partial_rows: Iterable[Mapping]) -> str:
    """Append staging rows, defaulting to load 1 and sequential line numbers."""
    rows = (
        make_stage_row(**{"load_id": 1, "line_no": line_no, **row})
        for line_no, row in enumerate(partial_rows, 1)
    )
    return add_input(data_dir, "stage_charges", rows)


def add_star(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append tuples to the star schema input tables. Omitted trailing values are null."""
    for name, rows in tables.items():
        columns = INPUT_SCHEMAS[f"wh_{name}"].names
        add_input(
            data_dir,
            f"wh_{name}",
            (dict(zip(columns, row, strict=False)) for row in rows),
        )
    return str(data_dir)


def make_csv_lines(hospital_key: str, file_id: int, text: str) -> list[dict]:
    """Split a file's text into rows for the ``csv_lines`` table."""
    lines = enumerate(text.split("\n"), 1)
    return [
        {
            "file_id": file_id,
            "hospital_key": hospital_key,
            "line_no": n,
            "line_text": line_text,
        }
        for n, line_text in lines
    ]


def add_input(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append rows to an input table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))
    # Write then rename so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_writing")
    (table_dir / "_writing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_SCHEMAS:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, open_columns: Sequence[str] = ()
) -> None:
    """Assert that a DataFrame matches a reference SQL query, ignoring the implementation-defined ``open_columns``."""
    columns, expected = run_sql(data_dir, sql)
    comparable_df = actual_df.drop(*open_columns)
    assert comparable_df.columns == columns
    assert_rows(comparable_df, expected)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def for_each_statement(statements: Mapping[Callable, str]) -> pytest.MarkDecorator:
    """Parametrize a test with one ``(job, statement)`` pair per job."""
    return pytest.mark.parametrize(
        ("job", "statement"),
        statements.items(),
        ids=[job.__name__ for job in statements],
    )


def data_files(directory: Path | str) -> set[Path]:
    """Return the Parquet data files under a directory. Every write generates new file names."""
    return set(Path(directory).rglob("part-*.parquet"))


def corrupt_data_files(directory: Path | str) -> None:
    """Overwrite a directory's data files with bytes that are not valid Parquet."""
    for path in data_files(directory):
        path.write_bytes(b"not a parquet file")


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises inside a Spark task when evaluated."""
    return df.repartition(2).where(
        F.when(spark_partition_id() >= 0, raise_error("task failed")).isNull()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def stopped_at(
    owner: object, method: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Inject a failure into calls to ``method`` whose arguments satisfy ``when``, and expect the block to raise it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def crash_before_rename(rename_index: int, action: Callable[[], object]) -> bool:
    """Run ``action`` with a simulated crash before the given zero-based rename. Return False if it is never reached."""
    original, rename_counter = Folder.move_to, count()

    def inject_failure(source: Folder, target: Folder) -> None:
        if next(rename_counter) == rename_index:
            raise InterruptedError
        original(source, target)

    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        patch.setattr(Folder, "move_to", inject_failure)
        action()
        return False
    return True


def find_connected_components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def trigram_similarity(left: str, right: str) -> float:
    """Return the Jaccard similarity of two strings' character trigram sets."""
    left_trigrams = _trigrams(left)
    right_trigrams = _trigrams(right)
    return len(left_trigrams & right_trigrams) / len(left_trigrams | right_trigrams)


@cache
def _trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}
