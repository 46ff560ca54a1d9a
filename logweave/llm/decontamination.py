"""Passages of test items inside training documents.

A leaked item is rarely an exact copy: words are changed, left out or added. A
copy still shares short word sequences with the item, so the search runs in
three steps over whole texts:

1. Seeds. Every n-gram of an item is a seed, however frequent it is: any of them
   may be the only one that the edits of a copy left intact.
2. Bound. An alignment can't match more words than item and passage have in
   common. Most seeds that occur by chance are refuted by that count.
3. Alignment. Around the other seeds, item and passage are aligned word by word
   with the Smith-Waterman recurrence. The score is the share of the item that the
   alignment covers, less its edits.

Something like a short item occurs by chance, so only exact copies of it count.

Test items are few beside the corpus. They are taken in blocks of bounded size
that are sent to the tasks; a larger benchmark means more passes, not more
memory. Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import ngram_hashes, word_hashes
from logweave.session import ship_package

LEAK = "doc_id long, item_id long, score double, first_word int, n_words int, passage string"


def align(item: np.ndarray, windows: np.ndarray, edit: float = 0.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smith-Waterman of one item with many equally long windows of words at once:
    best score and the first and last matched word of each window. An equal word
    scores 1, a changed, missing or added one costs ``edit``."""
    count, width = windows.shape
    columns = np.arange(width)
    score, begin = np.zeros((count, width + 1)), np.tile(np.arange(width + 1), (count, 1))
    best, first, last = np.zeros(count), np.zeros(count, int), np.zeros(count, int)
    each = np.arange(count)
    for word in item:
        change = score[:, :-1] + np.where(windows == word, 1.0, -edit)
        skip = score[:, 1:] - edit
        now, start = np.where(change >= skip, change, skip), np.where(change >= skip, begin[:, :-1], begin[:, 1:])
        now, start = np.maximum(now, 0), np.where(now > 0, start, columns + 1)
        # Added words: the best cell to the left, less one edit per word between.
        lifted = now + edit * columns
        top = np.maximum.accumulate(lifted, 1)
        source = np.maximum.accumulate(np.where(lifted == top, columns, 0), 1)
        now, start = top - edit * columns, np.take_along_axis(start, source, 1)
        score[:, 1:], begin[:, 1:] = now, start
        at = now.argmax(1)
        better = now[each, at] > best
        best = np.where(better, now[each, at], best)
        first, last = np.where(better, start[each, at], first), np.where(better, at, last)
    return best, first, last


class Items:
    """A block of test items with their words and n-grams."""

    def __init__(self, ids: list[int], texts: list[str], n: int, min_words: int):
        words = [word_hashes(t)[0] for t in texts]
        kept = [i for i, w in enumerate(words) if len(w) >= min_words]
        self.short: dict[int, dict[int, list[int]]] = {}  # number of words, their hash, ids
        for id_, w in zip(ids, words):
            if 0 < len(w) < min_words:
                self.short.setdefault(len(w), {}).setdefault(int(ngram_hashes(w, len(w))[0]), []).append(id_)
        self.n, self.ids, self.words = n, [ids[i] for i in kept], [words[i] for i in kept]
        self.counts = [np.unique(w, return_counts=True) for w in self.words]
        grams = [ngram_hashes(w, n) for w in self.words]
        seeds = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.grams = seeds[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, int)])[order]

    def common_words(self, item: int, windows: np.ndarray) -> np.ndarray:
        """How many words each window has in common with the item, repeats included."""
        known, counts = self.counts[item]
        at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
        cells = (at + np.arange(len(windows))[:, None] * len(known))[known[at] == windows]
        held = np.bincount(cells, minlength=len(windows) * len(known)).reshape(len(windows), -1)
        return np.minimum(held, counts).sum(1)

    def leaks(self, text: str | None, edit: float, min_score: float) -> Iterator[tuple]:
        """The best passage of the text for each item that it holds."""
        words, starts, ends, data = word_hashes(text)
        for size, sought in self.short.items():
            if size <= len(words):
                runs = ngram_hashes(words, size)
                held = np.flatnonzero(np.isin(runs, np.array(list(sought), np.uint64)))
                for run, first in zip(*np.unique(runs[held], return_index=True)):
                    at = int(held[first])
                    passage = data[starts[at] : ends[at + size - 1]].decode("utf-8", "replace")
                    yield from ((id_, 1.0, at, size, passage) for id_ in sought[int(run)])
        if not self.ids:
            return
        grams = ngram_hashes(words, self.n)
        low = np.searchsorted(self.grams, grams, "left")
        hit = np.flatnonzero((low < len(self.grams)) & (self.grams[np.minimum(low, len(self.grams) - 1)] == grams))
        windows = defaultdict(set)
        for at in hit.tolist():
            k = int(low[at])
            while k < len(self.grams) and self.grams[k] == grams[at]:
                size = len(self.words[self.item[k]])
                # Neighbouring seeds of one copy begin at nearly the same word.
                windows[int(self.item[k])].add((at - int(self.place[k])) // (size // 4 + 1))
                k += 1
        for item, begins in windows.items():
            size = len(self.words[item])
            step = size // 4 + 1
            width = 2 * size + step
            best = (0.0, 0, 0)
            places = sorted(b * step - size // 2 for b in begins)
            for k in range(0, len(places), 256):
                cells = np.array(places[k : k + 256])[:, None] + np.arange(width)
                inside = (cells >= 0) & (cells < len(words))
                cut = np.where(inside, words[np.clip(cells, 0, len(words) - 1)], np.uint64(0))
                near = self.common_words(item, cut) / size >= min_score
                if not near.any():
                    continue
                cells, cut = cells[near], cut[near]
                score, first, last = align(self.words[item], cut, edit)
                i = int(score.argmax())
                best = max(best, (float(score[i]) / size, int(cells[i, first[i]]), int(cells[i, last[i]])))
            if best[0] >= min_score:
                passage = data[starts[best[1]] : ends[best[2]]].decode("utf-8", "replace")
                yield self.ids[item], best[0], best[1], best[2] - best[1] + 1, passage


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 3,
    edit: float = 0.5,
    min_score: float = 0.5,
    min_words: int = 8,
    block_chars: int = 20_000_000,
) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, score (1
    for an exact copy), first_word and n_words of the passage, and the passage.

    Equal items count as one, under their smallest id. Items of fewer than
    ``min_words`` words are found as exact copies only. Null and empty texts hold
    nothing; rows without an id keep a null id. A repeated document
    gives its rows again. ``block_chars`` bounds the item text sent to the tasks
    at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = (
        benchmark.where(F.col(item_text_col).isNotNull() & F.col(item_id_col).isNotNull())
        .groupBy(F.col(item_text_col).alias("text"))
        .agg(F.min(item_id_col).cast("long").alias("item_id"))
    )
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").toPandas()
        sought = Items(rows.item_id.tolist(), rows.text.tolist(), n, min_words)
        if not sought.ids and not sought.short:
            continue
        seeds = spark.sparkContext.broadcast(sought)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (None if pd.isna(doc) else int(doc), *leak)
                    for doc, text in zip(batch.doc_id, batch.text)
                    for leak in seeds.value.leaks(text, edit, min_score)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "n_words", "passage"])

        found.append(texts.mapInPandas(search, LEAK))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], LEAK)
