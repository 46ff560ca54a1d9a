"""Similarity join of texts on their word n-grams, by MinHash banding.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold. A MinHash signature is cut into bands; texts that agree in
one whole band meet in a bucket. Bands and rows are chosen so that a pair at the
threshold meets with the wanted recall. Every pair is verified on its full
n-gram sets before it counts.

Groups of copies can be very large, so pairs are never written out within a
group. Equal texts are first reduced to one, and then:

1. In each bucket every text is compared with the bucket's first text only. The
   verified links join texts into classes.
2. Where a bucket still holds several classes, the texts outside its largest
   class are compared with all texts of other classes. N-grams that only one of
   these texts has can't be shared. The others are counted in parts by their hash:
   two texts share at most the smaller count of each part. That bound is exact and
   refutes most pairs by counting alone. After that, every pair that ever met is
   either verified, refuted or inside one class.
3. The links of a text are counted within its class, over all pairs. A class is dealt
   into blocks, and every two blocks meet in one task, which returns a number per text.
   Texts of a large class are sent as the n-grams in which they differ from one common
   text: near copies differ in few, and what two texts share follows from them exactly.

The result names the class of every document, the number of texts that its text is
linked with and, for one document of each text, the verified pairs that hold the class
together. The other pairs are counted but not written out: a group of thousands of near
copies has millions.

The first two steps are joins on narrow rows (hashes and ids). Only texts that may
have a partner to be compared with are read again.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from hashlib import md5
from functools import reduce
from itertools import groupby
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import ngram_hashes, word_hashes
from logweave.session import ship_package, small_batches, stored

PARTS = 32  # parts in which the n-grams of a text are counted
BATCH_BYTES = 8 << 20  # text sent to a Python worker at once
BLOCK = 4096  # most texts in a block of a class
COLUMNS = 1024  # n-grams by which texts are compared at once, which bounds the memory
MAP_BITS = 32768  # bits of one bitmap, as bitmap_construct_agg makes them
MAPS = 512  # most bitmaps that mark a set of ids, 2 MB in all


def band_plan(threshold: float = 0.8, recall: float = 0.999, hashes: int = 160) -> tuple[int, int]:
    """(bands, rows): the most selective bands that still bring a pair at the
    threshold together with probability ``recall`` on at most ``hashes`` hashes."""
    plan = None
    for rows in range(1, hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows > hashes:
            break
        plan = bands, rows
    if plan is None:
        raise ValueError("too few hashes for this recall")
    return plan


def _min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of ``count`` hash functions over a set of n-grams."""
    rng = np.random.default_rng(7)
    masks = rng.integers(0, 2**32, (count, 1), dtype=np.uint32)
    factors = rng.integers(0, 2**31, (count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    best = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(best, ((low[at : at + 1024] ^ masks) * factors).min(1), out=best)
    return best


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, words_key, size, parts, bands) per document with an id: a digest of its
    words in order, the number of its distinct n-grams in all and per part, and a hash
    per band."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("words_key binary, size int, parts array<int>, bands array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                words = word_hashes(text)[0]
                grams = ngram_hashes(words, n)
                least = _min_hashes(grams, bands * rows).reshape(bands, rows).astype(np.uint64)
                # A band's number goes into its hash: only equal bands can meet.
                keys = ngram_hashes(np.hstack([np.arange(bands, dtype=np.uint64)[:, None], least]).T, rows + 1)[0]
                grams = np.unique(grams)
                parts = np.bincount((grams % np.uint64(PARTS)).astype(np.int64), minlength=PARTS).astype(np.int32)
                out.append((md5(words.tobytes()).digest(), len(grams), parts, keys.view(np.int64)))
            yield pd.DataFrame(out, columns=["words_key", "size", "parts", "bands"])

    signed = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), sign(F.col(text_col)).alias("s"))
    return signed.select("doc_id", "s.words_key", "s.size", "s.parts", "s.bands")


def may_reach(most: Column, size_a: Column, size_b: Column, threshold: float) -> Column:
    """Whether two sets that share ``most`` n-grams at most can be similar enough. It
    divides as :func:`verified` does, so that both round alike at the threshold."""
    return most / F.greatest(F.lit(1), size_a + size_b - most) >= threshold


def marked(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids`` (one column), and by chance a few others.

    Each id sets one bit of a bitmap of fixed size, which every task gets. A join with
    ``ids`` that follows then shuffles the texts that it needs instead of all."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(MAPS * MAP_BITS))
    maps = ids.select(slot(F.col(ids.columns[0])).alias("slot")).groupBy(F.floor(F.col("slot") / MAP_BITS).alias("__map"))
    maps = maps.agg(F.bitmap_construct_agg(F.col("slot") % MAP_BITS).alias("__bits"))
    at = slot(F.col(id_col))
    byte = F.conv(F.hex(F.substring("__bits", (at % MAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(maps), F.floor(at / MAP_BITS) == F.col("__map"))
    return found.where(F.get(F.array(*[byte.bitwiseAND(1 << bit) != 0 for bit in range(8)]), (at % 8).cast("int"))).select(*docs.columns)


def verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose texts are similar enough, with their
    similarity, from the full n-gram sets."""

    @F.pandas_udf("double")
    def jaccard(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            out, known, last = [], None, None
            for a, b in zip(left, right):
                if known is None or b != last:
                    known, last = np.unique(ngram_hashes(word_hashes(b)[0], n)), b
                mine = np.unique(ngram_hashes(word_hashes(a)[0], n))
                both = len(np.intersect1d(mine, known, assume_unique=True))
                out.append(both / max(1, len(mine) + len(known) - both))
            yield pd.Series(out, dtype=float)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    first = pairs.join(marked(texts, "id", pairs.select("a")), F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("text_a"))
    # Only texts that some pair needs are shuffled to meet the first ones.
    seconds = marked(texts, "id", pairs.select("b")).join(pairs.select("b"), F.col("id") == F.col("b"), "left_semi")
    both = first.join(seconds, first.b == seconds.id).select("a", "b", jaccard("text_a", "text").alias("similarity"))
    return both.where(F.col("similarity") >= threshold)


def shared_ngrams(texts: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """``texts`` (id, size, parts) with only those n-grams left in ``parts`` that another
    of these texts may hold as well. An id with several texts keeps all of them."""

    @F.pandas_udf("array<bigint>")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([np.unique(ngram_hashes(word_hashes(text)[0], n)).view(np.int64) for text in rows], dtype=object)

    # Stored, so that its size is known and decides whether it is broadcast.
    ids = stored(texts.groupBy("id").agg((F.count("*") == 1).alias("single")), "apart")
    held = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = marked(held, "id", ids.select("id")).join(ids, "id")
    held = held.select("id", "single", F.explode(grams("text")).alias("gram"))
    holders = held.groupBy("gram").agg(F.min("id").alias("id"), F.max("id").alias("last"), F.min("single").alias("single"))
    part = F.pmod("gram", F.lit(PARTS))
    own = (
        holders.where(F.col("single") & (F.col("id") == F.col("last")))
        .groupBy("id")
        .agg(F.array(*[F.count_if(part == p).cast("int") for p in range(PARTS)]).alias("own"))
    )
    left = F.when(F.col("own").isNull(), F.col("parts")).otherwise(F.zip_with("parts", "own", lambda all_, own_: all_ - own_))
    return texts.join(own, "id", "left").select("id", "size", left.alias("parts"))


def connected_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in ``links`` (a, b): ids joined by any chain of
    links share the smallest id among them.

    In each round every node follows its neighbour (or itself) with the smallest
    random number, and links are redrawn between the nodes that were followed.
    That shrinks long chains and wide stars alike, so the rounds grow with the
    logarithm of a class. Each round is a grouped minimum and joins; nothing is
    gathered on the driver but the number of links left.
    """
    members = None
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    for turn in range(64):
        both = edges.union(edges.select("b", "a"))
        number = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("draw"), F.col(c).alias("id"))
        heads = stored(
            both.groupBy("a").agg(F.least(F.min(number("b")), number("a"))["id"].alias("head")).withColumnRenamed("a", "node"),
            "heads",
        )
        if members is None:
            members = heads.select(F.col("node").alias("id"), F.col("head").alias("at"))
        else:
            members = members.join(heads, members["at"] == heads.node, "left").select("id", F.coalesce("head", "at").alias("at"))
        members = stored(members, "members")
        one = edges.join(heads, edges.a == heads.node).select(F.col("head").alias("x"), "b")
        edges = stored(
            one.join(heads, one.b == heads.node).select(F.least("x", "head").alias("a"), F.greatest("x", "head").alias("b")).where("a <> b").distinct(),
            "links",
        )
        if edges.isEmpty():
            break
    least = stored(members.groupBy("at").agg(F.min("id").alias("class_id")), "classes")
    return members.join(least, "at").select("id", "class_id")


def similar_texts(apart: list[np.ndarray], sizes: np.ndarray, block: np.ndarray, threshold: float) -> np.ndarray:
    """How many of the other texts each text is similar to. ``apart`` has the n-grams in
    which a text differs from one text common to all, ``sizes`` the number of its own.
    With two blocks, only texts of different blocks are compared."""
    left = block == block.min()
    right = ~left if not left.all() else left
    lengths = np.array([len(grams) for grams in apart])
    row = np.repeat(np.arange(len(apart)), lengths)
    _, column, held = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    # N-grams of one text only can't be in two.
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((left.sum(), right.sum()), np.float32)
    for at in range(0, int((held > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(apart), column[high - 1] - at + 1), np.float32)
        has[row[low:high], column[low:high] - at] = 1
        both += has[left] @ has[right].T
    counts = np.zeros(len(apart), np.int64)
    places = np.flatnonzero(right)
    for k, text in enumerate(np.flatnonzero(left)):
        total = sizes[text] + sizes[right]
        shared = (total - lengths[text] - lengths[right]) // 2 + both[k].astype(np.int64)
        similar = shared / np.maximum(1, total - shared) >= threshold
        if left is right:
            similar[k] = False
        else:
            counts[places[similar]] += 1
        counts[text] = similar.sum()
    return counts


def link_counts(texts: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int, threshold: float) -> DataFrame:
    """(words_key, n_links) for those of ``texts`` (words_key, id, size, class_id) whose
    class has other texts: the number of texts in it that are similar enough."""
    count = F.count("*")
    # Up to 8 blocks to spread a class over tasks, more only where blocks get too large for one.
    blocks = F.greatest(F.least(F.ceil(count / 128), F.lit(8)), F.ceil(count / BLOCK), F.ceil(F.sum("size") / 4_000_000))
    # Stored, so that their sizes are known and decide whether they are broadcast.
    classes = stored(texts.groupBy("class_id").agg(count.alias("n"), blocks.cast("int").alias("blocks")).where("n > 1").drop("n"), "class-blocks")
    members = texts.join(classes, "class_id").withColumn("block", F.pmod(F.xxhash64("words_key"), "blocks").cast("int"))
    members = stored(members.select("id", "words_key", "size", "class_id", "blocks", "block"), "class-members")
    rows = marked(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", members.select("id"))
    large = classes.where("blocks > 1").select(F.col("class_id").alias("id"))
    common = stored(rows.join(large, "id").groupBy(F.col("id").alias("class_id")).agg(F.min("text").alias("common")), "common-texts")

    @F.pandas_udf("array<bigint>")
    def differing(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known, last = np.empty(0, np.uint64), None
        for batch in batches:
            out = []
            for text, other, key in zip(*batch):
                if other != last:
                    known, last = np.unique(ngram_hashes(word_hashes(other)[0], n)), other
                words = word_hashes(text)[0]
                grams = np.setxor1d(np.unique(ngram_hashes(words, n)), known, assume_unique=True)
                # An id may stand for several texts.
                out.append(grams.view(np.int64) if md5(words.tobytes()).digest() == key else None)
            yield pd.Series(out, dtype=object)

    held = rows.join(members, "id").join(common, "class_id", "left")
    held = held.withColumn("apart", differing("text", F.coalesce("common", F.lit("")), "words_key")).where("apart IS NOT NULL")
    held = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = held.select("class_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "words_key", "size", "apart")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        keys, counts = [], []
        for (_, i, j), group in groupby(rows, lambda row: row[:3]):
            found = {key: (block, size, apart) for *_, block, key, size, apart in group}
            block, sizes, apart = zip(*found.values())
            if len(found) < 2 or i != j and len(set(block)) < 2:
                continue
            keys += found
            counts += similar_texts(apart, np.array(sizes, np.int64), np.array(block), threshold).tolist()
            if len(keys) >= 10_000:
                yield pd.DataFrame({"words_key": keys, "n_links": counts})
                keys, counts = [], []
        yield pd.DataFrame({"words_key": keys, "n_links": counts})

    pair = "class_id", "i", "j"
    counted = held.repartition(*pair).sortWithinPartitions(*pair).mapInPandas(compare, "words_key binary, n_links long")
    return counted.groupBy("words_key").agg(F.sum("n_links").alias("n_links"))


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    count_links: bool = True,
) -> DataFrame:
    """(doc_id, class_id, text_id, n_links, links) per document.

    ``text_id`` is the smallest id among documents with the same words in the
    same order, ``class_id`` the smallest id of all documents that links connect.
    ``n_links`` is the number of other texts in the class that this text is similar to;
    documents with the same words count as one text. Without ``count_links``, which takes
    a comparison of all pairs in a class, it is null.
    ``links`` (text_id, similarity) are the verified pairs of this text with texts of a
    smaller id, and stand at the document that gives the text its id; they are empty
    elsewhere. The links of a class connect all its texts.

    Words are runs of letters and digits with ASCII letters in lower case. A text
    shorter than ``n`` words is one n-gram. Null and empty texts, and texts without
    any word, count as equal to each other. Rows with a null id are left out,
    repeated rows are kept, other columns ignored. ``recall`` holds for a pair
    exactly at the threshold; more similar pairs are found more surely.
    """
    bands, rows = band_plan(threshold, recall)
    spark = docs.sparkSession
    with small_batches(spark, BATCH_BYTES):
        signed = stored(signatures(docs, id_col, text_col, n, bands, rows), "signatures")
    texts = stored(
        signed.groupBy("words_key").agg(F.min(F.struct("doc_id", "size", "parts", "bands")).alias("t")).select("words_key", "t.*"), "texts"
    )
    met = texts.select(F.col("doc_id").alias("id"), "size", F.explode("bands").alias("band"))
    buckets = stored(
        met.groupBy("band").agg(F.min(F.struct("id", "size")).alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first"),
        "buckets",
    )
    sizes = F.col("size"), F.col("first.size")
    fits = may_reach(F.least(*sizes), *sizes, threshold)
    pairs = met.join(buckets, "band").where((F.col("id") != F.col("first.id")) & fits)
    pairs = stored(pairs.select(F.col("id").alias("a"), F.col("first.id").alias("b")).distinct(), "pairs")
    with small_batches(spark, BATCH_BYTES):
        links = stored(verified(pairs, docs, id_col, text_col, n, threshold), "verified")
    classes = stored(connected_classes(links), "first-classes")

    # Buckets that still hold more than one class.
    placed = met.join(buckets.select("band"), "band").join(classes, "id", "left").select("band", "id", "size", F.coalesce("class_id", "id").alias("class_id"))
    placed = stored(placed, "placed")
    shares = placed.groupBy("band", "class_id").count()
    mixed = stored(
        shares.groupBy("band").agg(F.max(F.struct("count", "class_id"))["class_id"].alias("main"), F.count("*").alias("n")).where("n > 1").select("band", "main"),
        "mixed",
    )
    rest = placed.join(mixed, "band")
    apart = texts.select(F.col("doc_id").alias("id"), "size", "parts").join(rest.select("id").distinct(), "id")
    bounds = shared_ngrams(apart, docs, id_col, text_col, n)
    # A text whose shared n-grams are below the threshold has no partner.
    most = reduce(operator.add, [F.col("parts")[p] for p in range(PARTS)])
    bounds = stored(bounds.withColumn("shared", most).where(F.col("shared") / F.greatest(F.lit(1), "size") >= threshold), "bounds")
    rest = stored(rest.drop("size").join(bounds, "id"), "rest")
    outside = rest.where("class_id <> main").select(
        "band", F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("shared_b"), F.col("parts").alias("parts_b"), F.col("class_id").alias("class_b")
    )
    most = reduce(operator.add, [F.least(F.col("parts")[p], F.col("parts_b")[p]) for p in range(PARTS)])
    sizes = F.col("size"), F.col("size_b")
    fits = may_reach(F.least("shared", "shared_b"), *sizes, threshold) & may_reach(most, *sizes, threshold)
    ordered = (F.col("class_id") == F.col("main")) | (F.col("id") < F.col("b"))
    crossing = rest.join(outside, "band").where((F.col("class_id") != F.col("class_b")) & fits & ordered)
    crossing = crossing.select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct()
    crossing = stored(crossing.join(pairs, ["a", "b"], "left_anti"), "crossing")
    with small_batches(spark, BATCH_BYTES):
        more = stored(verified(crossing, docs, id_col, text_col, n, threshold), "verified")

    # Classes that these links join; most are complete already.
    placed = placed.select("id", "class_id").distinct()
    joined = more.join(placed, more.a == placed.id).select(F.col("class_id").alias("x"), "b")
    joined = joined.join(placed, joined.b == placed.id).select(F.col("x").alias("a"), F.col("class_id").alias("b"))
    joined = stored(connected_classes(joined), "joined-classes").select(F.col("id").alias("part"), F.col("class_id").alias("whole"))

    # An id with several texts may have verified a pair more than once.
    pairs = links.union(more).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    pairs = pairs.groupBy(F.col("a").alias("linked")).agg(F.sort_array(F.collect_list(F.struct(F.col("b").alias("text_id"), "similarity"))).alias("links"))
    named = (
        texts.select("words_key", F.col("doc_id").alias("id"), "size")
        .join(classes, "id", "left")
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .join(joined, F.col("class_id") == F.col("part"), "left")
        .join(pairs, F.col("id") == F.col("linked"), "left")
        .select("words_key", "id", "size", F.coalesce("whole", "class_id").alias("class_id"), "links")
    )
    named = stored(named, "named")
    n_links = F.lit(None).cast("bigint")
    if count_links:
        with small_batches(spark, BATCH_BYTES):
            counts = stored(link_counts(named.drop("links"), docs, id_col, text_col, n, threshold), "link-counts")
        named, n_links = named.join(counts, "words_key", "left"), F.coalesce("n_links", F.lit(0))
    named = named.select("words_key", F.col("id").alias("text_id"), "class_id", n_links.alias("n_links"), "links")
    links = F.when(F.col("doc_id") == F.col("text_id"), F.col("links"))
    return (
        signed.select("doc_id", "words_key")
        .join(named, "words_key")
        .select("doc_id", "class_id", "text_id", "n_links", F.coalesce(links, F.array().cast("array<struct<text_id:bigint,similarity:double>>")).alias("links"))
    )
