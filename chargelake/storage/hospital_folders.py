"""Lake layers partitioned by hospital, and helpers for listing the hospitals a job will process.

These lists have one entry per partition, regardless of row count.
"""

from collections.abc import Callable, Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from chargelake.operators.placement import count_rows_by_key, repartition_by_key
from chargelake.storage.folders import Folder
from chargelake.storage.tables import PartitionedTable


def count_rows_per_hospital(
    df: DataFrame, expected_keys: Iterable[str] = ()
) -> dict[str, int]:
    """Count rows per hospital, reporting 0 for expected hospitals with no rows."""
    return dict.fromkeys(expected_keys, 0) | dict(
        df.groupBy("hospital_key").count().collect()
    )


def list_hospital_keys(df: DataFrame) -> list[str]:
    """Return the sorted, distinct hospital keys in ``df``."""
    return sorted(count_rows_per_hospital(df))


def filter_by_hospitals(df: DataFrame, hospital_keys: Collection[str]) -> DataFrame:
    """Filter to the given hospitals with a predicate that allows partition pruning."""
    return df.filter(col("hospital_key").isin(*hospital_keys))


class HospitalPartitions(PartitionedTable):
    """A lake layer with one ``hospital_key=<key>`` partition per hospital."""

    # Spark's partition name for null or empty values. Hospital keys are never null, so it always means an empty key.
    _EMPTY_KEY = "__HIVE_DEFAULT_PARTITION__"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        super().__init__(spark, path, schema, "hospital_key")

    def folders(self) -> dict[str, Folder]:
        """Map hospital keys to their partition directories without reading any data files."""
        prefix = f"{self.column}="
        names = self.folder.names() if self.exists() else []
        return {
            unquote(
                name.removeprefix(prefix).removeprefix(self._EMPTY_KEY)
            ): self.folder
            / name
            for name in names
            if name.startswith(prefix)
        }

    def read(self, hospital_keys: Collection[str] | None = None) -> DataFrame:
        """Read the given hospitals' partitions, or all partitions by default."""
        df = super().read().withColumn(self.column, coalesce(self.column, lit("")))
        return df if hospital_keys is None else filter_by_hospitals(df, hospital_keys)

    def replace_hospitals(self, df: DataFrame, row_counts: Mapping[str, int]) -> None:
        """Overwrite the partitions of the hospitals in ``row_counts`` with ``df``. The counts may be approximate."""
        self.replace_gathered(
            repartition_by_key(df, self.column, row_counts), row_counts
        )

    def replace_from(
        self,
        source_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply a row-wise ``transform`` to ``source_df`` and overwrite the partitions of its hospitals.

        The shuffle is skipped if the source is already clustered by hospital.
        """
        row_counts, is_clustered = count_rows_by_key(source_df, self.column)
        write = self.replace_gathered if is_clustered else self.replace_hospitals
        write(transform(source_df), row_counts)

    def replace_gathered(self, df: DataFrame, hospital_keys: Collection[str]) -> None:
        """Overwrite the given hospitals' partitions with ``df``, without repartitioning.

        A hospital's partition is dropped if it has no rows in ``df``.
        """
        self.replace_partitions(
            df,
            [
                folder.name
                for key, folder in self.folders().items()
                if key in hospital_keys
            ],
        )
