"""Find each owner's nearest neighbors by the exact Jaccard similarity of their item sets.

A self-join would emit a row for every pair of owners of every item. Instead, each owner's items are packed into
bitmaps and the owners are hash-partitioned into blocks. A task compares two blocks by matrix multiplication, so an
item shared by all owners costs no more than a rare one, and only each owner's top matches are emitted as rows. This
scales to tens of thousands of owners and millions of shared items.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chargelake.operators.dedup import top_n_per_key
from chargelake.operators.numbering import assign_sequential_ids
from chargelake.runtime import materialize

OWNERS_PER_BLOCK = 256
MIN_BLOCKS = 8


def find_nearest_by_overlap(df: DataFrame, k: int) -> DataFrame:
    """Return each owner's ``k`` nearest neighbors, given a two-column DataFrame of (string owner, item).

    The result has ``owner``, ``rank``, ``other``, ``n_shared`` and ``similarity`` columns. Neighbors must share at
    least one item, and ties are broken by ``other`` in ascending order.
    """
    df = materialize(df.toDF("owner", "item").distinct())
    item_counts = df.groupBy("owner").agg(count("*").alias("n_items"))
    n_blocks = max(math.ceil(item_counts.count() / OWNERS_PER_BLOCK), MIN_BLOCKS)

    def compare_blocks(bitmaps: pd.DataFrame) -> pd.DataFrame:
        owners = bitmaps.drop_duplicates("owner").set_index("owner").sort_index()
        n_shared = np.zeros((len(owners), len(owners)), dtype=np.int64)
        for _, bucket in bitmaps.groupby("bucket"):
            packed = np.frombuffer(b"".join(bucket["bits"]), dtype=np.uint8).reshape(
                len(bucket), -1
            )
            membership = np.unpackbits(packed[:, packed.any(axis=0)], axis=1).astype(
                np.float32
            )
            indices = owners.index.get_indexer(bucket["owner"])
            n_shared[np.ix_(indices, indices)] += (membership @ membership.T).astype(
                np.int64
            )

        n_items, block, partner_block = (
            owners[name].to_numpy() for name in ("n_items", "block", "partner")
        )
        n_shared[partner_block[:, None] != block] = 0
        np.fill_diagonal(n_shared, 0)
        similarity = n_shared / (n_items[:, None] + n_items - n_shared)
        neighbors = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        owner_idx = np.arange(len(owners)).repeat(neighbors.shape[1])
        other_idx = neighbors.ravel()
        scores = {
            "n_shared": n_shared[owner_idx, other_idx],
            "similarity": similarity[owner_idx, other_idx],
        }
        return pd.DataFrame(
            {
                "owner": owners.index[owner_idx],
                "other": owners.index[other_idx],
                **scores,
            }
        )

    candidates = (
        _build_shared_item_bitmaps(df)
        .join(item_counts, "owner")
        .withColumn("block", pmod(xxhash64("owner"), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .groupBy(least("block", "partner"), greatest("block", "partner"))
        .applyInPandas(
            compare_blocks,
            "owner STRING, other STRING, n_shared BIGINT, similarity DOUBLE",
        )
    )
    ranked = top_n_per_key(
        candidates.where("n_shared > 0"),
        ["owner"],
        [desc("similarity"), "other"],
        k,
        "rank",
    )
    return ranked.select("owner", "rank", "other", "n_shared", "similarity")


def _build_shared_item_bitmaps(df: DataFrame) -> DataFrame:
    """Assign ids to items with multiple owners, and build one bitmap (``bits``) per owner and ``bucket``."""
    shared_items = assign_sequential_ids(
        df.groupBy("item").count().where("count > 1").select("item"), "number"
    ).rows
    return (
        df.join(shared_items, "item")
        .groupBy("owner", bitmap_bucket_number("number").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bits"))
    )
