"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.block_search import quantize, top_k_search
from pedalflow.llm.html_extraction import extract_main_text
from pedalflow.llm.language_id import identify_language, train_language_model
from pedalflow.llm.licenses import scan_licenses
from pedalflow.llm.line_dedup import remove_duplicate_lines
from pedalflow.llm.lm_scoring import score_documents, train_scoring_model
from pedalflow.llm.mixing import compute_mixing_rates
from pedalflow.llm.recipe import (
    MIXTURE,
    train_content_classifier,
    build_packing_manifest,
    read_table,
)
from pedalflow.llm.simhash import find_near_duplicate_groups


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability, holding one seventh of the documents out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_scoring_model(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies in the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    classifier = train_content_classifier(docs, read_table(spark, sf_dir, "labels"))
    posterior_cols = (
        F.col("posteriors")[k].alias(f"p_{name}")
        for k, name in enumerate(classifier.domains)
    )
    rates = compute_mixing_rates(docs, classifier, MIXTURE)
    return rates.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "copies"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    cleaned = remove_duplicate_lines(read_table(spark, sf_dir, "documents"))
    n_removed = F.size("removed_lines").alias("n_removed")
    return cleaned.select(
        "doc_id", "text", "n_chars", "n_lines", n_removed, "removed_lines"
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    predictions = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def exact_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product, quantizing to steps of 1/256."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected licenses and the matching passages."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses", "matches"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
