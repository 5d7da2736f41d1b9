"""Segment hospitals by list price level and by the ratio of negotiated price to list price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    col,
    expr,
    lit,
    stddev_pop,
    when,
    xxhash64,
)

from chargelake.functions.amounts import is_valid_price
from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.medians import compute_group_medians
from chargelake.operators.numbering import assign_sequential_ids
from chargelake.plans.prices.market import get_current_prices
from chargelake.runtime import materialize
from chargelake.schemas import DOLLAR, GROSS
from chargelake.sources.tables import read_input

NUM_SEGMENTS = 4
FEATURES = ("gross_level", "paid_share")

Centroids = dict[int, tuple[float, ...]]


def build_pricing_features(stage: DataFrame) -> DataFrame:
    """Compute each hospital's median ratios of list price to the code's median and of negotiated to list price."""
    prices = get_current_prices(stage).filter(is_valid_price(GROSS))
    market_medians = compute_group_medians(prices, ["cpt_code"], col(GROSS)).selectExpr(
        "cpt_code", "median AS market"
    )
    ratios = prices.join(broadcast_if_small(market_medians), "cpt_code").selectExpr(
        "hospital_key",
        f"{GROSS} / market AS gross_level",
        f"{DOLLAR} / {GROSS} AS paid_share",
    )
    unpivoted = ratios.unpivot("hospital_key", list(FEATURES), "feature", "ratio")
    medians = compute_group_medians(
        unpivoted, ["hospital_key", "feature"], col("ratio")
    )
    return (
        medians.groupBy("hospital_key")
        .pivot("feature", list(FEATURES))
        .agg(F.max("median"))
    )


def segment_hospitals(
    features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster hospitals by k-means on standardised features.

    Clusters start as equal-sized buckets ordered by ``gross_level``, which makes the result deterministic.
    No iteration can increase the sum of squared distances, so the result is never worse than that initial split.
    Iterates until the cluster assignments stop changing.
    """
    points, num_points = assign_sequential_ids(
        materialize(features), "place", ["gross_level", "hospital_key"]
    )
    bucket_size, remainder = divmod(num_points, num_segments)
    bucket_ends = (
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_segments)
    )
    segment = sum(((col("place") > end).cast("int") for end in bucket_ends), lit(0))

    points = materialize(points)
    stddevs = points.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    membership_hash = bit_xor(xxhash64("place"))
    seen_assignments = set()
    while True:
        clusters = (
            points.groupBy(segment)
            .agg(membership_hash, *(avg(name) for name in FEATURES))
            .collect()
        )
        if (
            assignment := frozenset(cluster[:2] for cluster in clusters)
        ) in seen_assignments:
            return points.select("hospital_key", *FEATURES, segment.alias("segment"))
        seen_assignments.add(assignment)
        if centroids := {
            segment_id: tuple(centroid) for segment_id, _, *centroid in clusters
        }:
            segment = _nearest_centroid(centroids, stddevs)


def _nearest_centroid(
    centroids: Centroids, stddevs: tuple[float | None, ...]
) -> Column:
    """Return the segment ID of the nearest centroid by standardised distance, ignoring zero-variance features."""

    def build_distance_sql(centroid: tuple[float, ...]) -> str:
        feature_stats = zip(FEATURES, centroid, stddevs, strict=True)
        squared_terms = (
            f"pow(({name} - {mean!r}D) / {stddev!r}D, 2)"
            for name, mean, stddev in feature_stats
            if stddev
        )
        return " + ".join(squared_terms) or "0D"

    candidates = (
        f"struct({build_distance_sql(centroid)} AS distance, {segment_id} AS segment)"
        for segment_id, centroid in centroids.items()
    )
    return expr(f"array_min(array({', '.join(candidates)})).segment")


def hospital_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into four pricing segments."""
    return segment_hospitals(
        build_pricing_features(read_input(spark, data_dir, "stage_charges"))
    )
