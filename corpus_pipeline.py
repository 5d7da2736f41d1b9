"""Corpus preprocessing: quality filtering, deduplication, decontamination, PII pseudonymization and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last preserve the ``documents`` schema. The first stage drops documents with null or empty text, and the second
drops duplicate rows. Empty input produces empty output. Documents with a null id are never treated as duplicates.
Extra columns pass through unchanged unless their names conflict with the two that :func:`pseudonymize` adds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from chargelake.llm.decontamination import drop_contaminated
from chargelake.llm.jaccard_join import drop_near_duplicates
from chargelake.llm.pii import pseudonymize
from chargelake.llm.quality_rules import drop_low_quality
from chargelake.llm.queries import read_table, get_surrogate_secret, build_token_table
from chargelake.operators.columns import quoted
from chargelake.runtime import materialize_to_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` for the affected documents."""
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return (
        pseudonymize(docs, get_surrogate_secret(spark))
        .withColumn("n_chars", n_chars)
        .select(*map(quoted, docs.columns))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with merge dropout."""
    return build_token_table(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", hide_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch space for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
