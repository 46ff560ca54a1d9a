"""From raw documents to training tokens in four stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, decontamination, near_duplicates, quality
from logweave.llm.queries import table
from logweave.session import small_batches, stored

BATCH_BYTES = 1 << 20  # text sent to the encoder at once


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. A null text is judged as
    an empty one, and repeated rows are judged alike."""
    model = quality.fit(docs, table(spark, folder, "labels"))
    scored = docs.withColumn("__score", quality.quality_score(docs, model))
    return scored.where(F.col("__score") >= quality.GOOD).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest
    id. Null texts count as empty ones, which are copies of each other. Rows that repeat
    an id stay together; documents without an id can't be told apart and all stay."""
    classes = near_duplicates.near_duplicates(docs, count_links=False)
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("__copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, exactly or edited. Null texts hold
    none; all rows of a document that does go."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("__leaked"), "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document and whether they decode to its text. Null texts have
    no tokens; repeated rows are encoded each. Texts go to the encoder in small batches,
    which bounds the memory that they take there and on the way."""
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary())
    encoded = encoded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "intact")
    with small_batches(spark, BATCH_BYTES):
        return stored(encoded, "tokens")


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents, each stage's result written and reread."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
