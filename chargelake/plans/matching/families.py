"""Group related billing codes and payer name variants into families using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    upper,
)

from chargelake.functions.codes import CODE_SLOTS, get_slot_code, get_slot_code_system
from chargelake.operators.components import connected_components
from chargelake.operators.edit_distance import build_edit_distance_edges
from chargelake.operators.joins import join_null_safe
from chargelake.runtime import materialize
from chargelake.sources.tables import read_input

# Code systems that are standardized across hospitals.
SHARED_CODE_SYSTEMS = ("CPT", "HCPCS", "NDC")

# Shorter names are excluded from fuzzy matching because an edit distance of two can match unrelated names.
MIN_FUZZY_MATCH_LENGTH = 8


def _with_family_id(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``family_id``, the minimum ``node_col`` value in each node's connected component."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(components, node_col, "left").withColumn(
        "family_id", coalesce("component", node_col)
    )


def build_code_families(bronze: DataFrame) -> DataFrame:
    """Group codes that co-occur on a row, including transitive matches."""
    labels = (
        concat(
            get_slot_code_system(slot),
            lit(":"),
            upper(get_slot_code(slot, *SHARED_CODE_SYSTEMS)),
        )
        for slot in CODE_SLOTS
    )
    row_labels = bronze.select(array(*labels).alias("labels"))
    raw_edges = row_labels.select(
        explode("labels").alias("label"), array_min("labels").alias("least_of_row")
    )
    edges = materialize(raw_edges.filter("label IS NOT NULL").distinct())
    codes = _with_family_id(edges.select("label").distinct(), "label", edges)
    family_sizes = codes.groupBy("family_id").agg(count("*").alias("family_size"))
    label_parts = split("label", ":", 2)
    return join_null_safe(codes, family_sizes, ["family_id"]).select(
        label_parts[0].alias("code_type"),
        label_parts[1].alias("code"),
        "family_id",
        "family_size",
    )


def build_payer_families(silver: DataFrame) -> DataFrame:
    """Group payer names by transitive fuzzy matching and label each group with its most frequent name.

    Matching ignores case, punctuation and a trailing "Inc".
    """
    normalized_name = regexp_replace(
        regexp_replace(lower("payer_name"), "[^a-z0-9]", ""), r"inc\z", ""
    )
    name_counts = (
        silver.groupBy("payer_name")
        .agg(count("*").alias("n_rows"))
        .withColumn("core", normalized_name)
    )
    name_counts = materialize(name_counts).filter("core != ''")
    fuzzy_candidates = (
        name_counts.filter(length("core") >= MIN_FUZZY_MATCH_LENGTH)
        .select("core")
        .distinct()
    )
    names = _with_family_id(
        name_counts, "core", build_edit_distance_edges(fuzzy_candidates)
    )
    groups = names.groupBy("family_id").agg(
        expr("min_by(payer_name, struct(-n_rows, payer_name)) AS group_name"),
        count("*").alias("group_size"),
    )
    return join_null_safe(names, groups, ["family_id"]).select(
        "payer_name", "n_rows", "group_name", "group_size"
    )


def code_crosswalk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the procedure, supply and drug codes that hospitals list together into families."""
    return build_code_families(read_input(spark, data_dir, "bronze_tall"))


def payer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payer name variants that keyword matching misses and suggest a canonical name for each group."""
    return build_payer_families(read_input(spark, data_dir, "silver_charges"))
