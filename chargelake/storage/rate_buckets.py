"""A hash-bucketed rate table for frequent updates, which rewrite only the changed buckets."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from chargelake.functions.hashing import set_digest
from chargelake.operators.placement import repartition_by_key
from chargelake.runtime import materialize
from chargelake.schemas import RATE_KEY
from chargelake.storage.tables import PartitionedTable

ROWS_PER_BUCKET = 1_000_000


class _Bucket(NamedTuple):
    hospital: str
    n_buckets: int
    folder_name: str


class RateBuckets:
    """Rates stored in partitions named ``bucket=<number>-<buckets>-<hospital_key>``.

    A small hospital has one bucket. A large one is bucketed by a hash of the rate key and rebucketed as it grows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = PartitionedTable(
            spark, path, StructType(list(schema)).add("bucket", "string"), "bucket"
        )

    def read(self, hospital_keys: Collection[str] | None = None) -> DataFrame:
        """Read the given hospitals' rates, or all rates by default."""
        df = (
            self.table.read()
            if hospital_keys is None
            else self._rows_in(self._buckets(hospital_keys))
        )
        return df.drop("bucket")

    def update(
        self,
        incoming: DataFrame,
        sizes: Mapping[str, int],
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge(existing, incoming)`` to the affected buckets and overwrite those that changed.

        ``sizes`` maps each hospital to its incoming row count.
        """
        if not self.table.exists():
            counts = {
                hospital: _get_bucket_count(size) for hospital, size in sizes.items()
            }
            bucket_sizes = {
                f"{n}-{count}-{key}": sizes[key] // count
                for key, count in counts.items()
                for n in range(count)
            }
            merged = merge(self.read(), incoming).withColumn(
                "bucket", _bucket_column(counts)
            )
            self.table.replace_partitions(
                repartition_by_key(merged, "bucket", bucket_sizes)
            )
            return

        buckets = self._buckets(sizes)
        counts = self._bucket_counts(buckets, sizes)
        to_split = {
            name: old.folder_name
            for name, old in buckets.items()
            if old.n_buckets != counts[old.hospital]
        }
        affected = [
            name
            for (name,) in incoming.select(_bucket_column(counts)).distinct().collect()
        ]
        existing = self._rows_in([*affected, *to_split])
        merged = materialize(
            merge(existing.drop("bucket"), incoming).withColumn(
                "bucket", _bucket_column(counts)
            )
        )
        if changed := dict(
            self._contents(merged)
            .subtract(self._contents(existing))
            .drop("digest")
            .collect()
        ):
            changed_df = repartition_by_key(
                merged.filter(col("bucket").isin(*changed)), "bucket", changed
            )
            self.table.replace_partitions(changed_df, to_split.values())

    def _buckets(self, hospital_keys: Collection[str]) -> dict[str, _Bucket]:
        buckets = {}
        for folder_name in self.table.folder.names() if self.table.exists() else []:
            if folder_name.startswith("bucket="):
                name = unquote(folder_name.removeprefix("bucket="))
                _, n_buckets, hospital = name.split("-", 2)
                buckets[name] = _Bucket(hospital, int(n_buckets), folder_name)
        return {
            name: bucket
            for name, bucket in buckets.items()
            if bucket.hospital in hospital_keys
        }

    def _bucket_counts(
        self, buckets: Mapping[str, _Bucket], sizes: Mapping[str, int]
    ) -> dict[str, int]:
        """Compute each hospital's bucket count, which never decreases."""
        stored_sizes = Counter()
        old_counts = {bucket.hospital: bucket.n_buckets for bucket in buckets.values()}
        for name, n_rows in self._rows_in(buckets).groupBy("bucket").count().collect():
            stored_sizes[buckets[name].hospital] += n_rows
        return {
            key: max(
                old_counts.get(key, 1), _get_bucket_count(max(size, stored_sizes[key]))
            )
            for key, size in sizes.items()
        }

    def _rows_in(self, buckets: Collection[str]) -> DataFrame:
        return self.table.read().filter(col("bucket").isin(*buckets))

    def _contents(self, df: DataFrame) -> DataFrame:
        return df.groupBy("bucket").agg(
            F.count("*"), set_digest(*self.table.schema.names).alias("digest")
        )


def _get_bucket_count(n_rows: int) -> int:
    return 1 << (max(n_rows - 1, 0) // ROWS_PER_BUCKET).bit_length()


def _bucket_column(counts: Mapping[str, int]) -> Column:
    keys_by_count = {
        n: [key for key in counts if counts[key] == n]
        for n in set(counts.values()) - {1}
    }
    count = coalesce(
        *(when(col("hospital_key").isin(keys), n) for n, keys in keys_by_count.items()),
        lit(1),
    )
    return concat_ws("-", pmod(xxhash64(*RATE_KEY), count), count, "hospital_key")
