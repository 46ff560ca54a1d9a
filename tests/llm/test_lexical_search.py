"""Ranked search against scoring every document. The texts are made up here."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
from pyspark.sql import functions as F

from logweave.llm.lexical_search import BallTree, rank_documents


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(docs, items, k=10):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * len(counts) // total
            score = sum(
                floor(1000 * log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(words(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_same_ranks_as_scoring_all(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeÉéΣ9", k=rng.randint(1, 3))) for _ in range(300)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(300)] + [(3000, None), (3001, ""), (3002, "?!"), (3003, text(60_000))]
    items = [(i, text(12).upper()) for i in range(30)] + [(30, docs[7][1]), (31, None), (32, ""), (33, "unheard")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, item_id string").repartition(5)
    rows = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, rows.collect())) == brute_force(docs, items)
    small = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block_chars=500)
    assert sorted(map(tuple, small.collect())) == brute_force(docs, items)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (2, "owl")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (5, "owl"), (None, "OWL")], "item_id long, text string")
    rows = sorted(map(tuple, rank_documents(docs, items).select(F.coalesce("item_id", F.lit(-1)), "rank", "doc_id").collect()))
    assert rows == [(-1, 1, 2), (5, 1, 2), (5, 2, 1), (5, 3, 1)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_bounds_hold_for_all_documents_below_a_node():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 1_000_000, (500, 40)).astype(np.int32)
    rows[rng.random(rows.shape) < 0.8] = 0
    tree = BallTree(rows)
    assert sorted(tree.order) == list(range(500))
    for node, (low, high) in enumerate(tree.spans):
        away = rows[tree.order[low:high]] - tree.centroids[node].astype(float)
        assert (np.sqrt((away**2).sum(1)) <= tree.radii[node]).all()
