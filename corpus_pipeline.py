"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm import jobs, line_dedup, packing, repeated_text, simhash_dedup, toxicity
from trailcount.llm.tables import saved

#: Repeated passages go if they have more than 50 words. 99 of 100 stretches of 51 words are longer than 200 bytes, and
#: each halving of the bytes to compare doubles the working tables.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200


def _with_text(row: DataFrame, columns: list[str], text) -> DataFrame:
    """The columns of ``row`` with a new text and its length in characters."""
    length = F.length(text).cast(row.schema["row"].dataType["n_chars"].dataType)
    new = {"text": text, "n_chars": length}
    return row.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain finds toxic; without usable labels, none."""
    chain = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), jobs.CATEGORIES)
    return chain.score(docs).where(F.col("scores")[len(jobs.CATEGORIES) - 1] <= jobs.TOXIC_ABOVE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of lines that occurred before out of the texts."""
    return _with_text(line_dedup.without_repeated_lines(docs), docs.columns, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once out of the texts."""
    cut = repeated_text.without_repeats(docs, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    return _with_text(cut.select(F.struct("*").alias("row")), docs.columns, F.col("row.text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, jobs.tokenizer_folder())


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the saved result of the one before it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
