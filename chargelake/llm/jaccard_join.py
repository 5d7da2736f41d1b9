"""Jaccard similarity join on word shingles, with Bayesian pruning of MinHash candidates.

1. Identical texts are deduplicated and identified by their minimum id, so exact duplicates never generate pairs.
2. Texts whose signatures match on a band share an LSH bucket. Each bucket is split into blocks of bounded size, and
   each pair of blocks is a tile that can be processed independently, so no task has to hold a whole bucket.
3. Within a tile, MinHash values are compared incrementally to prune pairs unlikely to reach the threshold.
4. Texts are fetched only for the remaining candidate pairs, which are verified by exact Jaccard similarity.

Pairs are expanded only within a tile. Between steps, a text has one row per tile with a bitmap of its candidates.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased; a text shorter than the shingle
size is a single shingle. Texts are never truncated. A text without words matches only identical texts, and a null
text matches nothing. Rows that share an id are treated as one document, using the text with the minimum digest.
Rows with a null id are excluded from matching, and only the ``doc_id`` and ``text`` columns are used.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
)

from chargelake.functions.hashing import row_digest
from chargelake.llm.batches import map_texts, sizes_to_offsets
from chargelake.llm.minhash import (
    SimilarityConfig,
    exact_jaccard,
    deduplicate_candidate_pairs,
    prune_candidate_pairs,
    signatures,
)
from chargelake.operators.components import connected_components
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize_to_scratch

# Upper bounds on the average block size, in number of texts and in bytes of text.
TEXTS_PER_BLOCK = 512
BYTES_PER_BLOCK = 2 * 1024 * 1024

DEFAULT_SIMILARITY = SimilarityConfig()


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a document-to-text mapping.

    Pairs have ``left_id`` < ``right_id`` and a ``jaccard`` score; their count can be quadratic in the size of a
    near-duplicate cluster. The second DataFrame maps each ``doc_id`` to the ``text_id`` used in the pairs.
    """
    doc_digests, texts = _deduplicate_texts(docs, similarity)

    def get_verified_pairs(tile: pa.Table) -> pa.Table:
        tile, pairs, jaccard = _verify_tile(tile, similarity)
        ids = tile["text_id"].to_numpy()[pairs]
        return pa.table(
            {
                "left_id": ids.min(axis=0),
                "right_id": ids.max(axis=0),
                "jaccard": jaccard,
            }
        )

    tiles = _group_tiles_for_verification(docs, texts, similarity)
    similar_pairs = tiles.applyInArrow(
        get_verified_pairs, "left_id long, right_id long, jaccard double"
    )
    doc_to_text = doc_digests.join(texts.select("digest", "text_id"), "digest", "left")
    return similar_pairs, doc_to_text.select(
        "doc_id", coalesce("text_id", "doc_id").alias("text_id")
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``class_id`` and ``n_links`` for each ``doc_id`` without materializing all pairs.

    ``class_id`` is the minimum id in the document's connected component. ``n_links`` counts the other documents
    that are directly similar to it, including exact duplicates.
    """
    return _assign_clusters(docs, similarity).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unmodified row per cluster, choosing the minimum id. Rows with a null id are all kept."""
    duplicates = _assign_clusters(docs, similarity).filter(
        "doc_id != class_id OR n_rows > 1"
    )
    duplicate_ids = materialize_to_scratch(
        duplicates.selectExpr("doc_id", "doc_id = class_id AS keeps_one")
    )

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.filter("keeps_one")
    if repeated_ids.isEmpty():
        return unique_docs
    deduped = (
        filter_docs(repeated_ids, "semi")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), _text_digest()).alias("row"))
    )
    return unique_docs.union(deduped.select("row.*"))


def _text_digest() -> Column:
    return row_digest(col("text"))


def _deduplicate_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: documents with their text digests, and distinct texts with their signatures."""
    bands = map_texts(
        partial(signatures, similarity=similarity), "array<long>", col("text")
    )
    sketch = struct(
        _text_digest().alias("digest"),
        octet_length("text").alias("n_bytes"),
        bands.alias("bands"),
    )
    sketches = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sketch.alias("sketch")
    )
    sketch_by_id = sketches.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.min("sketch").alias("sketch")
    )
    doc_sketches = materialize_to_scratch(
        sketch_by_id.select("doc_id", "n_rows", "sketch.*")
    )
    texts = (
        doc_sketches.filter("n_bytes IS NOT NULL")
        .groupBy("digest", "n_bytes", "bands")
        .agg(F.min("doc_id").alias("text_id"), count("*").alias("n_copies"))
    )
    return doc_sketches.select("doc_id", "n_rows", "digest"), materialize_to_scratch(
        texts
    )


def _build_candidate_tiles(texts: DataFrame) -> DataFrame:
    """Collect the texts of each block pair, ordered by block, for every bucket with at least two texts."""
    block_fraction = least(
        greatest(col("n_bytes") / BYTES_PER_BLOCK, lit(1 / TEXTS_PER_BLOCK)), lit(1)
    )
    banded = texts.select(
        "text_id",
        block_fraction.alias("share"),
        posexplode("bands").alias("band", "key"),
    )
    buckets = banded.groupBy("band", "key").agg(
        count("*").alias("n_texts"), ceil(F.sum("share")).alias("n_blocks")
    )
    return (
        banded.join(buckets.filter("n_texts > 1"), ["band", "key"])
        .join(texts, "text_id")
        .withColumn("block", expr("pmod(xxhash64(text_id), n_blocks)"))
        .withColumn("other", expr("explode(sequence(0, n_blocks - 1))"))
        .groupBy(
            expr(
                "struct(band, key, least(block, other) AS low, greatest(block, other) AS high) AS tile"
            )
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(block > other AS second, text_id, n_copies, bands))) AS texts"
            )
        )
    )


def _prune_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's pairs and emit one row per remaining text, with a bitmap of the later texts it pairs with."""
    for batch in batches:
        texts = batch["texts"].flatten()
        all_bands = texts.field("bands").flatten().to_numpy().reshape(len(texts), -1)
        in_second_block = texts.field("second").to_numpy(zero_copy_only=False)
        offsets = sizes_to_offsets(batch["texts"].value_lengths().to_numpy()).tolist()
        rows = []
        for tile_index, tile in enumerate(batch["tile"].to_pylist()):
            start, stop = offsets[tile_index : tile_index + 2]
            bands = all_bands[start:stop]
            side = (
                np.arange(stop - start)
                if tile["low"] == tile["high"]
                else in_second_block[start:stop]
            )
            pairs = deduplicate_candidate_pairs(
                bands, np.array(np.nonzero(side[:, None] < side)), tile["band"]
            )
            if (
                pairs.size
                and (pairs := prune_candidate_pairs(bands, pairs, similarity)).size
            ):
                candidate_indices, positions = np.unique(pairs, return_inverse=True)
                adjacency = np.zeros(
                    (len(candidate_indices), len(candidate_indices)), bool
                )
                adjacency[tuple(positions.reshape(2, -1))] = True
                for position, bitmap in enumerate(np.packbits(adjacency, axis=1)):
                    rows.append(
                        (
                            tile_index,
                            start + candidate_indices[position],
                            position,
                            bitmap.tobytes(),
                        )
                    )
        if rows:
            tile_indices, text_indices, positions, adjacency = map(
                pa.array, zip(*rows, strict=True)
            )
            columns = {
                name: texts.field(name).take(text_indices)
                for name in ("text_id", "n_copies")
            }
            yield pa.record_batch(
                {
                    "tile": batch["tile"].take(tile_indices),
                    **columns,
                    "place": positions,
                    "partners": adjacency,
                }
            )


def _group_tiles_for_verification(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> GroupedData:
    tiles = _build_candidate_tiles(texts)
    tile_type = tiles.schema["tile"].dataType.simpleString()
    schema = (
        f"tile {tile_type}, text_id long, n_copies long, place long, partners binary"
    )
    candidates = materialize_to_scratch(
        tiles.mapInArrow(lambda batches: _prune_tiles(batches, similarity), schema)
    )
    candidate_texts = (
        docs.select(col("doc_id").cast("long").alias("text_id"), "text")
        .join(
            broadcast_if_small(candidates.select("text_id").distinct()),
            "text_id",
            "semi",
        )
        .groupBy("text_id")
        .agg(min_by("text", _text_digest()).alias("text"))
    )
    # Tile sizes are skewed. Range partitioning balances texts per task; hash partitioning only balances tile counts.
    return (
        candidates.join(candidate_texts, "text_id")
        .repartitionByRange("tile")
        .groupBy("tile")
    )


def _verify_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted tile, the row index pairs that meet the threshold, and their exact Jaccard similarities."""
    tile = tile.take(np.argsort(tile["place"].to_numpy()))
    bitmaps = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    pairs = np.array(np.nonzero(np.unpackbits(bitmaps, axis=1)))
    jaccard = exact_jaccard(
        tile["text"].combine_chunks(), pairs, similarity.shingle_words
    )
    is_similar = jaccard >= similarity.threshold
    return tile, pairs[:, is_similar], jaccard[is_similar]


def _aggregate_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each text's linked document count and the minimum id in its connected component within the tile."""
    tile, pairs, _ = _verify_tile(tile, similarity)
    n_linked = np.bincount(
        pairs.ravel(), tile["n_copies"].to_numpy()[pairs[::-1].ravel()], len(tile)
    ).astype(np.int64)
    min_ids = tile["text_id"].to_numpy().copy()
    while (min_ids[pairs[0]] != min_ids[pairs[1]]).any():
        np.minimum.at(min_ids, pairs.ravel(), min_ids[pairs[::-1].ravel()])
    return pa.table(
        {"text_id": tile["text_id"], "least_id": min_ids, "n_linked": n_linked}
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_digests, texts = _deduplicate_texts(docs, similarity)
    link_stats = _group_tiles_for_verification(docs, texts, similarity).applyInArrow(
        lambda tile: _aggregate_tile_links(tile, similarity),
        "text_id long, least_id long, n_linked long",
    )
    link_stats = materialize_to_scratch(link_stats.filter("n_linked > 0"))
    components = connected_components(
        link_stats.select("text_id", "least_id")
    ).withColumnRenamed("node", "text_id")
    link_counts = link_stats.groupBy("text_id").agg(F.sum("n_linked").alias("n_linked"))
    clustered_texts = texts.join(link_counts, "text_id", "left").join(
        components, "text_id", "left"
    )
    return doc_digests.join(clustered_texts, "digest", "left").selectExpr(
        "doc_id",
        "coalesce(component, text_id, doc_id) AS class_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_linked, 0) AS n_links",
        "n_rows",
    )
