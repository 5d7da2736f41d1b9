"""Insert and upsert helpers for path-based and managed dimension and fact tables, shared by all warehouse models.

A ``scope`` is a pruning filter that must include every existing row that the incoming rows could match.
Files outside it are skipped, so a load's cost scales with the data for its hospitals rather than the whole table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull

from chargelake.operators.dedup import Order, last_per_key
from chargelake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    build_pruning_filter,
)
from chargelake.operators.merge import find_new_rows, get_upsert_changes
from chargelake.operators.numbering import greatest_id, assign_sequential_ids
from chargelake.runtime import materialize
from chargelake.schemas import HOSPITAL_COLUMNS, PLAN_COLUMNS
from chargelake.storage.catalog import ManagedTable
from chargelake.storage.tables import AppendTable, PartitionedTable

Appendable = AppendTable | PartitionedTable | ManagedTable
Scope = Column | None

# Number of consecutive hospital IDs per partition in upserted tables. Updates rewrite whole partitions.
HOSPITALS_PER_SHARD = 16


def with_shard(df: DataFrame) -> DataFrame:
    """Add the ``shard_id`` partition column, derived from ``hospital_id``."""
    return df.withColumn("shard_id", expr(f"hospital_id div {HOSPITALS_PER_SHARD}"))


def build_scope_filter(table: Appendable, incoming_df: DataFrame, column: str) -> Scope:
    """Build a pruning filter from the incoming values of ``column``, or return None if the table does not exist yet."""
    return build_pruning_filter(incoming_df, column) if table.exists() else None


def _stored(table: Appendable, scope: Scope) -> DataFrame:
    return table.read() if scope is None else table.read().filter(scope)


def insert_new_rows(
    table: Appendable, incoming_df: DataFrame, keys: Sequence[str], scope: Scope = None
) -> None:
    """Append the rows whose key is not already in the table."""
    table.append(find_new_rows(_stored(table, scope), incoming_df, keys))


class _IdHighWaterMark:
    """A partitioned table's maximum ID, stored as the name of an empty marker directory to avoid a full ID scan."""

    def __init__(self, table: Appendable):
        self._folder = table.folder / "_last_id"

    def read(self) -> int | None:
        return next(
            (int(name) for name in self._folder.names() if name.isdecimal()), None
        )

    def unsettle(self) -> None:
        """Invalidate the marker before an append, so that the next run scans the IDs if this one is interrupted."""
        if self.read() is not None:
            self.write("unknown")

    def write(self, value: int | str) -> None:
        if existing_markers := self._folder.names():
            (self._folder / existing_markers[0]).move_to(self._folder / str(value))
        else:
            (self._folder / str(value)).create()


@dataclass(frozen=True)
class SurrogateKeyTable:
    """A table whose first column is a surrogate key for the natural key ``keys``. Assigned IDs never change.

    Set ``may_repeat`` for imported tables in which a natural key can have multiple IDs. The IDs of rows moved to
    ``archive`` are not reused.
    """

    table: Appendable
    keys: Sequence[str]
    may_repeat: bool = False
    archive: AppendTable | None = None

    @property
    def id_column(self) -> str:
        return self.table.schema.names[0]

    def read(self) -> DataFrame:
        return self.table.read()

    def greatest_id(self) -> int:
        """Return the highest assigned ID. IDs only increase, so earlier batches of an ``AppendTable`` are skipped."""
        if not self.table.exists():
            return 0
        if not isinstance(self.table, AppendTable):
            return _IdHighWaterMark(self.table).read() or greatest_id(
                self.read(), self.id_column
            )
        last_batch_df = self.table.last_batch()
        has_archive = self.archive is not None and self.archive.exists()
        return greatest_id(
            last_batch_df.union(self.archive.read()) if has_archive else last_batch_df,
            self.id_column,
        )

    def insert(self, incoming_df: DataFrame, scope: Scope = None) -> DataFrame:
        """Insert rows with new keys, assigning sequential IDs in key order, and return the inserted rows."""
        return self._add(
            find_new_rows(_stored(self.table, scope), incoming_df, self.keys)
        )

    def upsert(
        self, incoming_df: DataFrame, precedence: Order, scope: Scope = None
    ) -> None:
        """Insert rows with new keys and update existing rows when the incoming row has higher ``precedence``.

        The table must be partitioned by ``shard_id``. Only new keys are sorted and assigned IDs, and only partitions
        with an updated row are rewritten.
        """
        if not self.table.exists():
            self._add(last_per_key(incoming_df, self.keys, precedence))
            return
        changes_df = get_upsert_changes(
            _stored(self.table, scope),
            incoming_df,
            self.keys,
            precedence,
            self.id_column,
        )
        changes_df = materialize(with_shard(changes_df))
        updates_df = changes_df.filter(isnotnull(self.id_column))
        if shard_ids := [
            shard_id
            for (shard_id,) in updates_df.select("shard_id").distinct().collect()
        ]:
            updated_ids_df = broadcast_if_small(updates_df.select(self.id_column))
            unchanged_df = (
                self.read()
                .filter(col("shard_id").isin(shard_ids))
                .join(updated_ids_df, self.id_column, "anti")
            )
            self.table.replace_partitions(
                unchanged_df.unionByName(updates_df.hint("rebalance", "shard_id"))
            )
        self._add(changes_df.filter(isnull(self.id_column)).drop(self.id_column))

    def _add(self, df: DataFrame) -> DataFrame:
        columns = self.table.schema.names
        max_id = self.greatest_id()
        with_ids_df, row_count = assign_sequential_ids(
            df, self.id_column, self.keys, after=max_id
        )
        inserts_df = (
            with_shard(with_ids_df) if "shard_id" in columns else with_ids_df
        ).selectExpr(*columns)
        if not row_count and self.table.exists():
            return inserts_df
        if isinstance(self.table, AppendTable):
            self.table.append(inserts_df)
        else:
            high_water_mark = _IdHighWaterMark(self.table)
            high_water_mark.unsettle()
            self.table.append(inserts_df)
            high_water_mark.write(max_id + row_count)
        return inserts_df

    def with_id(self, df: DataFrame, scope: Scope = None) -> DataFrame:
        """Add the surrogate key by joining on the natural key. With ``may_repeat``, duplicate keys use the lowest ID."""
        lookup_df = _stored(self.table, scope).select(*self.keys, self.id_column)
        if self.may_repeat:
            lookup_df = lookup_df.groupBy(*self.keys).agg(
                F.min(self.id_column).alias(self.id_column)
            )
        return join_null_safe(df, lookup_df, self.keys)


def deduplicate_contract_lines(stage_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate staged rows in one pass, keeping the first line per load, hospital, plan and ``extra_columns``.

    The result is sufficient to build the small dimensions and the load's pruning filter.
    """
    deduped_df = stage_df.groupBy(
        *HOSPITAL_COLUMNS, *PLAN_COLUMNS, *extra_columns, "load_id"
    ).agg(F.min("line_no").alias("line_no"))
    return materialize(deduped_df)


def insert_payers_and_plans(
    payer: SurrogateKeyTable, plan: SurrogateKeyTable, contracts: DataFrame
) -> None:
    """Load the payer dimension, then the plan dimension that references it."""
    payer.insert(contracts.select("payer_name"))
    plan.insert(payer.with_id(contracts).select(*plan.keys))
