"""Settings and steps shared by the corpus queries and the corpus pipeline."""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.domains import DomainClassifier, train_domain_classifier
from pedalflow.llm.mixing import MixtureConfig
from pedalflow.llm.packing import pack_pieces
from pedalflow.llm.pieces import EncodingConfig, tokenize_into_pieces

# Mostly clean text, with sources weighted by the square root of their size so that none dominates. A domain's
# share cannot fall below its predicted probability on clean text, which is a few percent when labels are scarce.
# Sampling rates are uncapped because smaller sources need more upsampling to reach their target share.
MIXTURE = MixtureConfig(
    domain_weights={"clean": 0.9, "low_quality": 0.05, "toxic": 0.05},
    source_exponent=0.5,
    max_rate=math.inf,
)
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_content_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the mixture's domains from the ``quality`` and ``toxic`` label flags."""
    toxicity_label = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, "clean"
    )
    domain = F.when(F.col("quality") == 0, "low_quality").when(
        F.col("quality") == 1, toxicity_label
    )
    return train_domain_classifier(
        docs, labels.withColumn("domain", domain), tuple(MIXTURE.domain_weights)
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in its packed sequence and a checksum of its token ids.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(
        _tokenize_with_checksums(docs, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents like ``build_packing_manifest``, but keep each piece's token ``ids``.

    The pieces of a sequence are contiguous and sorted, so concatenating their ids yields the sequence.
    """
    packed = pack_pieces(_tokenize_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS)
    return packed.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


def _tokenize_with_checksums(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, EncodingConfig(path, END_OF_DOCUMENT, by_word=True), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
