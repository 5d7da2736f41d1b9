"""File-based tables that a failed job cannot leave partially written.

Spark's default overwrite deletes a table before computing the new rows. Here, new rows are staged next to the table
and committed by a :class:`~chargelake.storage.swaps.TableSwap`. Only one job may write to a table at a time.

Data that predates a job is always retained under ``_replaced``. A job that repeatedly overwrites its own output,
such as a stream, retains only the latest ``spark.chargelake.ownVersionsKept`` of those versions (default 1).
"""

from collections import deque
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from chargelake.operators.columns import require_schema
from chargelake.runtime import create_literal_df, run_concurrently
from chargelake.storage.folders import Folder
from chargelake.storage.formats import PARQUET, get_format_options
from chargelake.storage.swaps import TableSwap, recover_swaps, new_staging_folder

RETAINED_VERSIONS_SETTING = "spark.chargelake.ownVersionsKept"


class Table:
    """A table stored in a directory and overwritten in full.

    With a schema, writes are validated against it and a missing table reads as empty. Without one, the
    schema is merged from the table's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        table_format: str = PARQUET,
    ):
        self.spark = spark
        self.schema = schema
        self.format = table_format
        self.folder = Folder.at(spark, path)
        self._own_versions: dict[str, deque[TableSwap]] = {}

    @property
    def path(self) -> str:
        return self.folder.path

    def exists(self) -> bool:
        """Return whether the table exists, after recovering any interrupted swap."""
        recover_swaps(self.folder)
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read the table's current files. Later appends are not visible in the returned DataFrame."""
        if not self.exists() and self.schema is not None:
            return create_literal_df(self.spark, [], self.schema)
        return self._scan(self.folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        commit_tables({self: df})

    def _prepare(self, df: DataFrame, swap: TableSwap) -> None:
        recover_swaps(self.folder)
        self._write(df, swap.whole(self.folder))

    def _limit_own_versions(
        self, swap: TableSwap, relative_paths: Collection[str]
    ) -> None:
        """Track the paths a swap wrote and delete this instance's older versions beyond the retention limit."""
        retention_limit = int(self.spark.conf.get(RETAINED_VERSIONS_SETTING, "1"))
        for relative_path in relative_paths:
            if relative_path in self._own_versions:
                self._own_versions[relative_path].append(swap)
            retained_swaps = self._own_versions.setdefault(relative_path, deque())
            while len(retained_swaps) > retention_limit:
                retained_swaps.popleft().forget(relative_path)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            **get_format_options(self.format)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        validated_df = df if self.schema is None else require_schema(df, self.schema)
        return validated_df.write.format(self.format).options(
            **get_format_options(self.format)
        )

    def _scan(self, folder: Folder) -> DataFrame:
        reader = self._reader().option("recursiveFileLookup", True)
        reader = (
            reader.option("mergeSchema", True)
            if self.schema is None
            else reader.schema(self.schema)
        )
        return reader.load(folder.path)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        self._writer(df).save(folder.path)


class AppendTable(Table):
    """A table appended to in atomic batches, each stored in a ``batch=<number>`` directory."""

    _PREFIX = "batch="

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append ``df`` as the next batch and return the stored rows."""
        return self._add_batch(df, self._next_batch())

    def append_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` as ``batch_id`` unless that batch already exists, and return the batch's stored rows."""
        if self.exists() and self._batch_folder(batch_id).exists():
            return self._scan(self._batch_folder(batch_id))
        return self._add_batch(df, batch_id)

    def last_batch(self) -> DataFrame:
        """Read only the latest batch."""
        next_batch_id = self._next_batch()
        return (
            self._scan(self._batch_folder(next_batch_id - 1))
            if next_batch_id
            else self.read()
        )

    def _add_batch(self, df: DataFrame, batch_id: int) -> DataFrame:
        staging_dir = new_staging_folder(self.folder.parent)
        self._writer(df).save(staging_dir.path)
        staging_dir.move_to(self._batch_folder(batch_id))
        return self._scan(self._batch_folder(batch_id))

    def _prepare_batch(self, df: DataFrame, swap: TableSwap) -> None:
        self._writer(df).save(
            (swap.parts(self.folder) / self._batch_folder(self._next_batch()).name).path
        )

    def _next_batch(self) -> int:
        names = (
            [name for name in self.folder.names() if name.startswith(self._PREFIX)]
            if self.exists()
            else []
        )
        return max(
            (int(name.removeprefix(self._PREFIX)) + 1 for name in names), default=0
        )

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{self._PREFIX}{batch_id}"

    def _write(self, df: DataFrame, folder: Folder) -> None:
        super()._write(df, folder / f"{self._PREFIX}0")


class PartitionedTable(Table):
    """A table partitioned by one column, so that a run rewrites only the affected partitions.

    Each task writes one file per partition value it holds, so input rows should be sorted or clustered by the column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None, column: str
    ):
        super().__init__(spark, path, schema)
        self.column = column

    def append(self, df: DataFrame) -> None:
        """Append files to the partitions. Not atomic, so a rerun must be able to detect rows already written."""
        recover_swaps(self.folder)
        self._writer(df).mode("append").save(self.path)

    def replace_partitions(
        self, df: DataFrame, partitions_to_drop: Collection[str] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``df``.

        The directories named in ``partitions_to_drop`` are dropped in the same commit, unless ``df`` has rows for them.
        """
        swap = TableSwap(self.folder.parent)
        is_new = not self.exists()
        staging_dir = (
            new_staging_folder(self.folder.parent)
            if is_new
            else swap.parts(self.folder)
        )
        self._write(df, staging_dir)
        if is_new:
            staging_dir.move_to(self.folder)
            return
        staged_names = staging_dir.names()
        for name in set(partitions_to_drop).difference(staged_names):
            swap.drop(self.folder, name)
        swap.commit()
        self._limit_own_versions(
            swap, [f"{self.folder.name}/{name}" for name in staged_names]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).partitionBy(self.column)

    def _scan(self, folder: Folder) -> DataFrame:
        # Without an explicit schema, partition column type inference would turn "007" into 7.
        schema = self.schema or super()._scan(folder).schema.add(self.column, "string")
        return self._reader().schema(schema).load(folder.path).select(*schema.names)


def commit_tables(
    overwrites: Mapping[Table, DataFrame],
    appending: Mapping[AppendTable, DataFrame] | None = None,
) -> None:
    """Stage overwrites and appends for multiple tables, and commit only after all writes succeed.

    Tables with the same parent directory are committed atomically, even if the run is interrupted during the swap.
    """
    appending = appending or {}
    tables = [*overwrites, *appending]
    swaps = {
        table.folder.parent.path: TableSwap(table.folder.parent) for table in tables
    }
    swap_by_table = {table: swaps[table.folder.parent.path] for table in tables}
    run_concurrently(
        tables[0].spark,
        *(
            partial(table._prepare, df, swap_by_table[table])
            for table, df in overwrites.items()
        ),
        *(
            partial(table._prepare_batch, df, swap_by_table[table])
            for table, df in appending.items()
        ),
    )
    for swap in swaps.values():
        swap.commit()
    for table in overwrites:
        table._limit_own_versions(swap_by_table[table], [table.folder.name])


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
