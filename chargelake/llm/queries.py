"""Queries that run the corpus operators with default settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, toxic), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, crc32, length, lit

from chargelake.llm.decontamination import find_contamination
from chargelake.llm.html_extraction import extract_main_text
from chargelake.llm.jaccard_join import cluster_near_duplicates
from chargelake.llm.license_scan import scan_licenses
from chargelake.llm.pii import pseudonymize
from chargelake.llm.quality_rules import assess_quality
from chargelake.llm.tokenization import encode, load_codec
from chargelake.llm.toxicity import score_toxicity, train_toxicity
from chargelake.llm.warc import build_page_index, read_archives, write_archives
from chargelake.runtime import resolve_output_folder

SURROGATE_SECRET_SETTING = "spark.chargelake.surrogate.secret"

_INSECURE_DEFAULT_SECRET = "trial key, known to everyone"
_N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. If unset, fall back to a public default that offers no protection."""
    return spark.conf.get(SURROGATE_SECRET_SETTING, _INSECURE_DEFAULT_SECRET)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE dropout and check that its token ids decode to the original text."""
    return build_token_table(read_table(spark, data_dir, "documents"))


def build_token_table(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless`` using the default model and dropout."""
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encode(docs, load_codec()).select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "lossless"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched items, first match position and matched word counts."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.n_words), 0) AS longest_match",
        "get(matches, 0).doc_word AS first_hit",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("detections")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_surrogate_secret(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on four of five folds. ``held_out`` marks the remaining fold."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % _N_FOLDS == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and build a page index."""
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    return build_page_index(read_archives(spark, warc_dir, with_payload=False))
