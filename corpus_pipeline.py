"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the
last preserve their input columns, regardless of column names, and all accept an empty DataFrame.

Text is never truncated, and every column is nullable. The first stage filters out null or empty text. If such
text is passed directly to a later stage, line deduplication keeps it, SimHash deduplication keeps one such row,
mixing drops it, and packing stores its end-of-document token. Deduplication keeps the smallest id, with nulls
last. Rows with the same id and text are deduplicated along with the near-duplicates; mixing may then upsample
rows, and every copy is packed.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm.language_id import filter_by_language, train_language_model
from pedalflow.llm.line_dedup import drop_duplicate_lines
from pedalflow.llm.mixing import mix_corpus
from pedalflow.llm.recipe import (
    MIXTURE,
    train_content_classifier,
    pack_tokens,
    read_table,
)
from pedalflow.llm.simhash import drop_near_duplicates
from pedalflow.sources.tables import Table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not predominantly in one of the labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates of earlier lines, and drop documents that contain only such lines."""
    return drop_duplicate_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target token shares by source and content type."""
    return mix_corpus(
        docs,
        train_content_classifier(docs, read_table(spark, sf_dir, "labels")),
        MIXTURE,
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with token ids, into training sequences."""
    return pack_tokens(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = Table.scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch_dir.child(name).store(stage(spark, docs, sf_dir))
    return docs
