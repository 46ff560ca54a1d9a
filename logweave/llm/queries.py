"""The operators applied to a folder of tables: functions of (spark, folder).

The folder holds ``documents``, ``pages``, ``conversations``, ``embeddings``,
``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (
    bpe,
    chat,
    decontamination,
    hard_negatives,
    lexical_search,
    license_scan,
    main_text,
    near_duplicates,
    packing,
    quality,
    sharding,
    url_rules,
    vector_search,
)
from logweave.session import ship_package
from logweave.sources.tables import table_path

# Host, path and verdict of the site rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest site rule that fits its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or edited, with the passage."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot in it for each document, and its shard after growth by one."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=16)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector, over all vectors."""
    return vector_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, from a model that never saw the held-out ones."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels"))
    score = quality.quality_score(docs, model)
    return docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.GOOD).cast("int")
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Fold chat events into conversations, format these for training, read the output
    back and digest what it holds, so that two runs or two formats can be compared by
    their turns.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn),
    loss_chars and loss_sha256 (the text under the loss mask, unescaped) and
    formatted_chars.
    """
    formatted = chat.format_conversations(events)
    ship_package(events.sparkSession)

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            rows = []
            for text, masked in zip(texts, spans):
                turns = chat.parse(text)
                loss = "".join(chat.unescape(text[s["start"] : s["end"]]) for s in masked)
                digests = [sha256(x.encode("utf-8", "replace")).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            yield pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", digest("formatted", "loss_spans").alias("d")).select("conv_id", "d.*")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document: the places of three plain phrases, and the
    labels of all notices, also of those with small mistakes."""
    docs = table(spark, folder, "documents")
    found = license_scan.find_notices(docs, F.col("text"))
    plain = F.filter("matches", lambda m: (m["errors"] == 0) & m["phrase"].isin(*LICENSE_PHRASES))
    names = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    closeness = F.transform("matches", lambda m: 1 - m["errors"] / F.length(m["phrase"]))
    return found.withColumn("plain", plain).select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(F.transform("plain", lambda m: m["word"])).alias("first_word"),
        F.array_max(F.transform("plain", lambda m: m["word"])).alias("last_word"),
        names(F.col("plain")).alias("base_labels"),
        names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of their text."""
    encoded = bpe.encode_documents(table(spark, folder, "documents"), bpe.read_vocabulary())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five best positives.
    Every seventh vector counts as the next class, as a wrong label would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, label)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in training sequences of 2048 tokens, with a
    checksum of their token ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), packing.read_vocabulary(), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
