"""Suggest procedure codes from service descriptions.

Each word and each pair of nearby words is a feature (the ``cue`` column) that votes for the code it co-occurs with
most often. Votes are weighted by how specific the feature is to that code. Storing one row per feature keeps
scoring a simple lookup, even for words that occur with thousands of codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sha2,
    size,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType

from chargelake.operators.dedup import first_per_key
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import build_schema
from chargelake.sources.tables import read_input
from chargelake.storage.tables import Table

CODE_MODEL_SCHEMA = build_schema(
    ("cue", "suggested_code", "weight"), weight=DoubleType()
)

# Maximum distance between paired words. Pairs are unordered because word order varies between hospitals.
WORD_PAIR_WINDOW = 2

# Sentinel key for the most frequent code, the fallback for descriptions with no known features.
# Real features are never empty, so it cannot collide with one.
_DEFAULT_CUE = ""


def _word_pair(word: Column, later: Column) -> Column:
    return when(
        later.isNotNull(), concat_ws(" ", least(word, later), greatest(word, later))
    )


def _explode_cues(services: DataFrame) -> DataFrame:
    """Explode each ``description`` into one row per distinct word or word-pair feature."""
    words = regexp_extract_all(lower("description"), lit(r"[\p{L}\p{N}]+"), 0)
    shifted_words = (
        F.slice("words", offset + 1, size("words"))
        for offset in range(1, WORD_PAIR_WINDOW + 1)
    )
    pairs = (zip_with("words", shifted, _word_pair) for shifted in shifted_words)
    features = array_distinct(array_compact(concat("words", *pairs)))
    return (
        services.withColumn("words", words)
        .withColumn("cue", explode(features))
        .drop("words")
    )


def fit_code_model(services: DataFrame) -> DataFrame:
    """Fit each feature's code and weight from ``description`` and ``cpt_code``.

    Choosing the most frequent code per feature makes the model robust to label noise.
    """
    feature_counts = _explode_cues(services).groupBy("cue", "cpt_code").count()
    code_counts = services.groupBy(lit(_DEFAULT_CUE), "cpt_code").count()
    by_feature = feature_counts.union(code_counts).groupBy("cue")
    return by_feature.agg(
        expr("min_by(cpt_code, struct(-count, cpt_code)) AS suggested_code"),
        expr("pow(max(count) / (sum(count) + 1), 2) AS weight"),
    )


def suggest_codes(services: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``suggested_code`` for each row's ``description``; it is null only if the model is empty."""
    services = services.withColumn("wording", md5(lower("description")))
    features = _explode_cues(
        services.select("wording", lower("description").alias("description")).distinct()
    )
    # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
    total_weight = F.sum(col("weight").cast("decimal(8, 7)"))
    votes = (
        features.join(model, "cue")
        .groupBy("wording", "suggested_code")
        .agg(total_weight.alias("votes"))
    )
    top_codes = first_per_key(votes, ["wording"], [-col("votes"), "suggested_code"])
    fallback_code = (
        model.filter(col("cue") == _DEFAULT_CUE).agg(F.max("suggested_code")).first()[0]
    )
    suggestions = services.join(top_codes, "wording", "left").drop("wording", "votes")
    return suggestions.withColumn(
        "suggested_code", coalesce("suggested_code", lit(fallback_code))
    )


def cpt_code_suggest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the code model on about 75% of hospitals, save it, and suggest codes for the held-out hospitals."""
    with_description = read_input(spark, data_dir, "stage_charges").filter(
        trim("description") != ""
    )
    services = materialize(
        with_description.select("hospital_key", "description", "cpt_code").distinct()
    )
    is_held_out = sha2("hospital_key", 256) < "4"

    model_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/models/code_suggestions",
        CODE_MODEL_SCHEMA,
    )
    model_table.replace(
        fit_code_model(services.filter(~is_held_out & col("cpt_code").isNotNull()))
    )
    return suggest_codes(
        services.filter(is_held_out).select("hospital_key", "description").distinct(),
        model_table.read(),
    )
