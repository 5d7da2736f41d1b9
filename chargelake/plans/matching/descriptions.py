"""Match service descriptions to procedure codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lower,
)

from chargelake.functions.text import fold_wording
from chargelake.operators.similar_text import find_best_matches
from chargelake.runtime import materialize
from chargelake.sources.tables import read_input

MIN_SIMILARITY = 0.5


def get_most_common_descriptions(stage_df: DataFrame) -> DataFrame:
    """Return the normalized description used by the most hospitals for each code, preferring the shortest on ties."""
    usages = (
        stage_df.filter("cpt_code IS NOT NULL")
        .filter(col("description").rlike(r"[^ \t\r\n]"))
        .select("cpt_code", "description", "hospital_key")
        .distinct()
        .withColumn("description", fold_wording("description"))
    )
    hospital_counts = usages.groupBy("cpt_code", "description").agg(
        count_distinct("hospital_key").alias("votes")
    )
    most_common = hospital_counts.groupBy("cpt_code").agg(
        expr(
            "min_by(description, struct(-votes, length(description), description)) AS description"
        ),
        F.max("votes").alias("n_votes"),
        count("*").alias("n_variants"),
    )
    return most_common.join(
        usages.groupBy("cpt_code").agg(
            count_distinct("hospital_key").alias("n_hospitals")
        ),
        "cpt_code",
    )


def match_uncoded_descriptions(stage_df: DataFrame, exact: bool = True) -> DataFrame:
    """Match each uncoded description to the most similar coded one with a score of at least ``MIN_SIMILARITY``."""
    descriptions = materialize(
        stage_df.select("description", "cpt_code")
        .distinct()
        .groupBy(lower("description").alias("text"))
        .agg(
            F.min("cpt_code").alias("cpt_code"),
            bool_or(isnull("cpt_code")).alias("uncoded"),
        )
    )
    coded_df = descriptions.filter("cpt_code IS NOT NULL").selectExpr(
        "text AS match", "cpt_code"
    )
    uncoded_df = descriptions.filter("uncoded").select("text")
    tolerance = 0 if exact else None
    matches = find_best_matches(
        uncoded_df, coded_df.select("match"), MIN_SIMILARITY, tolerance
    ).join(coded_df, "match")
    return matches.selectExpr(
        "probe AS description", "match AS matched_description", "cpt_code", "similarity"
    )


def code_common_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a canonical description for each procedure code from the variants that hospitals use."""
    return get_most_common_descriptions(read_input(spark, data_dir, "stage_charges"))


def uncoded_description_match(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> DataFrame:
    """Find for each service without a code the most similar coded description, as a lead for filling the gap.

    The search is exact. Without ``certain`` it is linear, but misses matches where many descriptions share a passage.
    """
    return match_uncoded_descriptions(
        read_input(spark, data_dir, "stage_charges"), exact
    )
