"""Ready-to-run jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings`` as Parquet.

Each takes the session and the folder and returns a DataFrame over all rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm import inner_products, line_dedup, nearest_codes, ngram_filter, packing, repeated_text
from trailcount.llm import sentence_pieces, simhash_dedup, token_alignment, toxicity

CATEGORIES = ["quality", "toxic"]
#: A chain without labelled rows gives every text exactly this score, and so finds none toxic.
TOXIC_ABOVE = 0.5


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a bigram model of four fifths of them, to find text unlike the corpus."""
    return ngram_filter.score_held_out(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are nearly equal."""
    return simhash_dedup.simhash_groups(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, then that it is toxic, and the verdict on the latter."""
    docs = _table(spark, folder, "documents")
    chain = toxicity.train(docs, _table(spark, folder, "labels"), CATEGORIES)
    return chain.score(docs.select("doc_id", "text")).select(
        "row.doc_id", *(F.col("scores")[k].alias(f"p_{c}") for k, c in enumerate(CATEGORIES)),
        (F.col("scores")[len(CATEGORIES) - 1] > TOXIC_ABOVE).alias("is_toxic"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Take passages of three or more lines that an earlier document has out of each text."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "text", "n_removed")


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text to pieces and decode it again, to prepare input for models with such a vocabulary."""
    pieces = sentence_pieces.read_pieces(os.path.join(tokenizer_folder(), "piece_bpe_32k.model"))
    return sentence_pieces.encode_documents(_table(spark, folder, "documents"), pieces)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    return repeated_text.removal_digest(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_codes.nearest(_table(spark, folder, "embeddings"), "id % 100 = 0")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector."""
    return inner_products.top_products(_table(spark, folder, "embeddings"), "id % 50 = 0")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024."""
    return packing.packing_digest(_table(spark, folder, "documents"), tokenizer_folder())


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, to carry token-level labels or embeddings over."""
    return token_alignment.alignment_digest(_table(spark, folder, "documents"), tokenizer_folder())
