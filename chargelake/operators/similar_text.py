"""Find the most similar corpus text for each probe, by Jaccard similarity of character trigrams.

A MinHash LSH forest (Bawa et al., "LSH Forest", 2005) generates a few candidates per probe, which are scored exactly.
Its cost is linear regardless of the number of near-duplicates, but it can miss the best match when many texts share
a substring.

To guarantee the result, a prefix-filter join (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008) then finds every text that would score higher; it is quadratic in the worst case. A bitmap
filter (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017)
prunes pairs that cannot reach the threshold before the join emits them.

Texts can be long, so each is represented by its digest (``id``) until a pair is scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    max_by,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from chargelake.functions.text import char_ngrams
from chargelake.operators.dedup import first_per_key
from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.placement import repartition_across_cores
from chargelake.runtime import materialize

GRAM_SIZE = 3
BITMAP_WORDS = 4

# Each tree starts at a different MinHash signature offset. A bucket at depth d holds texts that share d values from there.
TREES = 48
DEPTHS = (2, 3, 5, 9)

# Prevents floating-point error from pushing a whole-number bound past its exact value.
_EPSILON = 1e-9


def find_best_matches(
    probes: DataFrame,
    corpus: DataFrame,
    min_similarity: float,
    tolerance: float | None = 0,
) -> DataFrame:
    """Match the distinct texts of two single-column DataFrames, returning ``probe``, ``match`` and ``similarity``.

    Every probe with a corpus text scoring at least ``min_similarity`` gets a match within ``tolerance`` of its best
    score. If ``tolerance`` is None, only the approximate LSH search is used.
    """
    probes, corpus = (
        texts.toDF("text").filter(length("text") >= GRAM_SIZE)
        for texts in (probes, corpus)
    )
    exact_matches = probes.join(corpus, "text", "semi").selectExpr(
        "text AS probe", "text AS match", "1D AS similarity"
    )

    unmatched_probes = probes.join(corpus, "text", "anti").selectExpr(
        "text", "true AS is_probe"
    )
    texts = _with_minhash_features(
        unmatched_probes.union(corpus.selectExpr("text", "false"))
    )
    probes, corpus = texts.filter("is_probe"), texts.filter("NOT is_probe")

    best_pairs = _select_best_pairs(_lsh_candidates(probes, corpus), texts)
    if tolerance is not None:
        lsh_pairs = materialize(best_pairs)
        sorted_grams = _sort_grams_by_frequency(texts)
        # A candidate below the minimum similarity is not a match, so the tolerance does not apply to it.
        similarity = col("similarity")
        threshold = when(
            similarity >= min_similarity, similarity + tolerance
        ).otherwise(min_similarity)
        scored_probes = sorted_grams.filter("is_probe").join(
            lsh_pairs.selectExpr("probe_id AS id", "similarity"), "id", "left"
        )
        candidates = _prefix_candidates(
            scored_probes.withColumn("threshold", threshold).filter("threshold <= 1"),
            sorted_grams.filter("NOT is_probe").withColumn(
                "threshold", lit(min_similarity)
            ),
        )
        best_pairs = _select_best_pairs(
            candidates.union(lsh_pairs.select("probe_id", "match_id")), texts
        )
    return exact_matches.union(
        best_pairs.filter(col("similarity") >= min_similarity).select(
            *exact_matches.columns
        )
    )


def _with_minhash_features(texts: DataFrame) -> DataFrame:
    """Add each text's ``id``, hashed trigrams (``grams``) and MinHash signature (``minima``)."""
    gram_hashes = transform(char_ngrams("text", GRAM_SIZE), lambda gram: xxhash64(gram))
    signature_sql = f"transform(sequence(1, {TREES}), tree -> array_min(transform(grams, gram -> xxhash64(tree, gram))))"
    # Unlike a projection, a generator is not inlined into the lambda, so the trigrams are computed only once.
    with_grams = repartition_across_cores(texts, "text").withColumn(
        "grams", explode(array(gram_hashes))
    )
    return materialize(
        with_grams.withColumns(
            {"id": unhex(md5("text")), "minima": expr(signature_sql)}
        )
    )


def _sort_grams_by_frequency(texts: DataFrame) -> DataFrame:
    """Sort each text's ``grams`` by ascending frequency and add its ``bitmap``.

    Every trigram flips one bit, so the Hamming distance of two bitmaps is a lower bound on the number of
    trigrams in which their texts differ.
    """

    def bitmap_word_sql(word: int) -> str:
        return f"bit_xor(if(pmod(shiftright(gram, 6), {BITMAP_WORDS}) = {word}, shiftleft(1L, int(gram & 63)), 0L))"

    grams = texts.select("id", "is_probe", explode("grams").alias("gram"))
    grams_with_counts = grams.join(
        broadcast_if_small(grams.groupBy("gram").count()), "gram"
    )
    return materialize(
        grams_with_counts.groupBy("id", "is_probe").agg(
            sort_array(collect_list(struct("count", "gram"))).gram.alias("grams"),
            expr(
                f"array({', '.join(map(bitmap_word_sql, range(BITMAP_WORDS)))}) AS bitmap"
            ),
        )
    )


def _select_best_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Score (``probe_id``, ``match_id``) pairs and keep the highest-scoring pair for each probe."""
    pairs = pairs.distinct()
    for side in ("probe", "match"):
        features = texts.selectExpr(
            f"id AS {side}_id", f"text AS {side}", f"grams AS {side}_grams"
        )
        pairs = pairs.join(features, f"{side}_id")
    overlap = size(array_intersect("probe_grams", "match_grams"))
    similarity = overlap / (size("probe_grams") + size("match_grams") - overlap)
    scored_pairs = pairs.withColumn("similarity", similarity).drop(
        "probe_grams", "match_grams"
    )
    return first_per_key(scored_pairs, ["probe_id"], [-col("similarity"), "match"])


def _lsh_candidates(probes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return one candidate per probe and tree, from the deepest bucket that the probe shares with a corpus text."""

    def assign_buckets(texts: DataFrame, side: str) -> DataFrame:
        return (
            texts.selectExpr(
                f"id AS {side}_id",
                "minima || minima AS ring",
                f"explode(sequence(1, {TREES})) AS tree",
            )
            .withColumn("depth", explode(lit(list(DEPTHS))))
            .withColumn("bucket", expr("xxhash64(slice(ring, tree, depth))"))
        )

    corpus_buckets = assign_buckets(corpus, "match").select("bucket", "match_id")
    representatives = first_per_key(
        corpus_buckets, ["bucket"], [xxhash64("bucket", "match_id"), "match_id"]
    )
    collisions = assign_buckets(probes, "probe").join(representatives, "bucket")
    return (
        collisions.groupBy("probe_id", "tree")
        .agg(max_by("match_id", "depth").alias("match_id"))
        .drop("tree")
    )


def _prefix_candidates(probes: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return all candidate pairs that can reach the probe's ``threshold``.

    Such a pair shares a trigram in both prefixes (each text's rarest trigrams), with enough trigrams remaining after
    it on both sides. That check depends only on lengths, so it runs once for all texts with the same lengths. A group
    of near-duplicates that fails it therefore costs a probe one comparison rather than one per text.
    """

    def explode_prefix(texts: DataFrame, side: str) -> DataFrame:
        prefix_sql = f"slice(grams, 1, int(size(grams) - ceil(threshold * size(grams) - {_EPSILON})) + 1)"
        prefix_grams = texts.selectExpr(
            "*", "size(grams) AS size", f"posexplode({prefix_sql}) AS (place, gram)"
        )
        side_columns = (f"{name} AS {side}_{name}" for name in ("id", "size", "bitmap"))
        return prefix_grams.selectExpr(
            *side_columns, f"size - place AS {side}_left", "gram", "threshold"
        )

    postings = explode_prefix(corpus, "match").drop("threshold")
    join_keys = ["gram", "match_size", "match_left"]
    min_overlap = (
        f"threshold / (1 + threshold) * (probe_size + match_size) - {_EPSILON}"
    )
    hamming_distance = " + ".join(
        f"bit_count(probe_bitmap[{word}] ^ match_bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    return (
        explode_prefix(probes, "probe")
        .join(postings.select(*join_keys).distinct(), "gram")
        .filter(f"least(probe_left, match_left) >= {min_overlap}")
        .join(postings, join_keys)
        .filter(
            f"(probe_size + match_size - ({hamming_distance})) / 2 >= {min_overlap}"
        )
        .select("probe_id", "match_id")
    )
