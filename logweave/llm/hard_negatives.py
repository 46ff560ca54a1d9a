"""Hard negatives: texts of other classes that look almost like an anchor's own.

Vectors are laid along a Hilbert curve, which keeps near ones together, and stored as
Parquet blocks. Each block has a zone map, the smallest and largest value of every
component. With interval arithmetic it bounds the inner product of an anchor with any
vector of the block. Those bounds choose the blocks to read, twice:

1. Positives. The lower bounds and the classes counted in each block say how good an
   anchor's worst positive is at least. Blocks that can't reach that aren't read.
2. Negatives. Each positive gives a window of scores. Only blocks whose bounds meet one
   of the windows are read.

Within a task, the best rows found so far rule out further blocks in the same way.

Anchors are a stated part of the table. They are taken a bounded number at a time and
sent to the tasks that read the blocks, so vectors are shuffled once, to lay them out.
Components are whole numbers, so all scores and bounds are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import ship_package, stored

NONE = -(2**62)  # below any score
ZONE_BYTES = 32 << 20  # zone maps held by the driver at most
CURVE = 12  # components that the curve runs through
BITS = 5  # bits of each on the curve
BLOCK = "block long, size int, n long, low array<long>, high array<long>, anchors int, ids binary, labels binary, asks binary, vectors binary"


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of whole numbers below 2**bits on the Hilbert curve through them.

    The axes are turned from the highest bit down so that each half of the curve starts
    where the one before ended; the Gray code of the turned bits is the place.
    """
    x = cells.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            if axis is not x[0]:
                axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest inner product of each anchor with any vector between ``low``
    and ``high``, for one such box or a row of them for each block."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return above @ low.T + below @ high.T, above @ high.T + below @ low.T


@dataclass
class Search:
    """Windows of scores for some anchors, and the best rows found in each. A window takes
    rows of its anchor's label, or else rows of other labels."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    anchor: np.ndarray  # of each window
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int
    found: np.ndarray = field(default_factory=lambda: np.empty((0, 3), np.int64))  # window, score, id

    def read(self, block: dict) -> None:
        """Take what fits from a block, unless its zone map rules it out."""
        kind = self.vectors.dtype
        low, high = (np.array(block[c], kind) for c in ("low", "high"))
        least, most = score_bounds(self.vectors, low, high)
        live = np.flatnonzero((most[self.anchor] >= self.low) & (least[self.anchor] <= self.high))
        if not len(live):
            return
        asked, anchor = np.unique(self.anchor[live], return_inverse=True)
        ids, labels = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64)
        vectors = np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1).astype(kind)
        for at in range(0, len(asked), 512):
            own = asked[at : at + 512]
            scores = (self.vectors[own] @ vectors.T).astype(np.int64)
            fits = (labels == self.labels[own][:, None]) == self.same
            scores[~fits | (ids == self.ids[own][:, None])] = NONE
            order = np.argsort(-scores, axis=1, kind="stable")  # rows of a block stand in the order of their ids
            scores = np.take_along_axis(scores, order, 1)
            for window, row in zip(live[(anchor >= at) & (anchor < at + 512)], anchor[(anchor >= at) & (anchor < at + 512)] - at):
                begin = np.searchsorted(-scores[row], -self.high[window])
                part = scores[row, begin : begin + self.k]
                part = part[part >= max(self.low[window], NONE + 1)]
                if len(part):
                    rows = np.column_stack([np.full(len(part), window), part, ids[order[row, begin : begin + len(part)]]])
                    self.waiting.append(rows)
        if sum(map(len, self.waiting)) > 8 * self.k * len(self.low):
            self.settle()

    def settle(self) -> None:
        """Keep the best rows of each window, and raise its lower end to the worst of them."""
        rows = np.concatenate([self.found, *self.waiting])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found, self.waiting = rows[rank < self.k], []
        full = rows[rank == self.k - 1]
        self.low[full[:, 0]] = full[:, 1]

    def __post_init__(self):
        self.waiting: list[np.ndarray] = []


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, label: Column, is_anchor: Column, scale: float) -> DataFrame:
    """(id, label, v, asks, size) of the rows that take part, v in whole numbers."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & label.isNotNull() & (F.size(vector_col) > 0) & finite)
    return rows.select(
        F.col(id_col).cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.size(vector_col).alias("size"),
    )


def stored_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """The rows along a Hilbert curve as a stored table of blocks, each with its zone map.
    The curve runs through the components that vary most."""
    spread = rows.select("size", F.posexplode("v")).groupBy("size", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"), F.var_pop("col").alias("var"))
    grids: dict[int, list] = {}
    for r in spread.collect():  # a row for each component
        grids.setdefault(r["size"], []).append((-r["var"], r["pos"], r["low"], r["high"]))
    grids = {size: np.array([g[1:] for g in sorted(own)[:CURVE]], np.int64) for size, own in grids.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.zeros(len(batch), np.int64)
            sizes = batch.column(4).to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                v = batch.column(2).take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                axes, low, high = grids[int(size)].T
                cells = ((v[:, axes] - low) / (high - low + 1.0) * (1 << BITS)).astype(np.int64)
                places[own] = hilbert_position(cells, BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    placed = rows.mapInArrow(place, "id long, label long, v array<long>, asks boolean, size int, place long")
    # The id spreads equal vectors over several ranges.
    laid = placed.repartitionByRange("size", "place", "id").sortWithinPartitions("size", "place", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in BLOCK.split(", ")]
        made = TaskContext.get().partitionId() << 32
        held, count = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal made
            ids, labels, asks, vectors = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(ids, kind="stable")
            data = [x[order].tobytes() for x in (ids, labels, asks, vectors)]
            row = [made, vectors.shape[1], len(ids), vectors.min(0).tolist(), vectors.max(0).tolist(), int(asks.sum()), *data]
            made += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

        for batch in batches:
            sizes, at = batch.column(4).to_numpy(), 0
            while at < len(batch):
                if held and (count == block_rows or held[0][3].shape[1] != sizes[at]):
                    yield packed()
                    held, count = [], 0
                end = min(len(batch), at + block_rows - count, int(np.searchsorted(sizes, sizes[at], "right")))
                part = batch.slice(at, end - at)
                vectors = part.column(2).flatten().to_numpy().reshape(len(part), -1)
                held.append((part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(3).to_numpy(zero_copy_only=False), vectors))
                count, at = count + len(part), end
        if held:
            yield packed()

    return stored(laid.mapInArrow(pack, BLOCK), "vector-blocks")


def best_rows(blocks: DataFrame, search: Search) -> DataFrame:
    """(window, rank, id, score): the best rows of each window in these blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(search)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        own = Search(s.vectors, s.labels, s.ids, s.anchor, s.low.copy(), s.high, s.same, s.k)
        for batch in batches:
            for at in range(len(batch)):
                own.read(batch.slice(at, 1).to_pylist()[0])
        own.settle()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in own.found.T], ["window", "score", "id"])

    hits = blocks.select("low", "high", "ids", "labels", "vectors").mapInArrow(scan, "window long, score long, id long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.k).select("window", "rank", "id", "score")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 1024,
    anchor_rows: int = 16384,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is its inner product with the anchor, a component x counting as
    floor(scale * x). An anchor's positives are the best rows of its label. For each of
    them, the best rows of other labels follow whose score is between ``least`` and
    ``most`` percent of the positive's. Ties go to the smaller id.

    Rows without an id or a label take no part, nor do vectors that are null, empty or
    hold null or non-finite components; vectors only meet vectors of their own length.
    An anchor is no answer to itself. Repeated rows are candidates each, and a repeated
    anchor or positive is answered each time. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(usable_vectors(vectors, id_col, vector_col, label, is_anchor, scale), "whole-vectors")
    count, widest = rows.agg(F.count("*"), F.max("size")).first()
    # Blocks grow with the table, so that their zone maps stay small enough to be compared at once.
    blocks = stored_blocks(rows, max(block_rows, count * 16 * (widest or 0) // ZONE_BYTES))
    zones = blocks.select("block", "size", "low", "high", "anchors").orderBy("size", "block").toPandas()
    found = []
    for size, own in zones.groupby("size"):
        low, high = np.stack(own.low), np.stack(own.high)
        largest = int(max(np.abs(low).max(), np.abs(high).max()))
        # Doubles hold these sums exactly up to 2**53; larger ones stay integers.
        kind = np.float64 if largest**2 * size < 2**53 else np.int64
        low, high = low.astype(kind), high.astype(kind)
        here = blocks.where(F.col("size") == int(size))
        counts = own.assign(part=own.anchors.cumsum() // anchor_rows).query("anchors > 0")
        for _, part in counts.groupby("part"):
            asked = here.where(F.col("block").isin(part.block.tolist())).where("anchors > 0").select("ids", "labels", "asks", "vectors").collect()
            asks = np.concatenate([np.frombuffer(r.asks, bool) for r in asked])
            ids, labels = (np.concatenate([np.frombuffer(r[c], np.int64) for r in asked])[asks] for c in ("ids", "labels"))
            anchors = np.concatenate([np.frombuffer(r.vectors, np.int64) for r in asked]).reshape(len(asks), -1)[asks].astype(kind)

            def read(search: Search) -> DataFrame:
                """The search over the blocks that any of its windows must read."""
                needed = np.zeros(len(own), bool)
                for at in range(0, len(anchors), 512):
                    smallest, greatest = score_bounds(anchors[at : at + 512], low, high)
                    windows = np.flatnonzero((search.anchor >= at) & (search.anchor < at + 512))
                    row = search.anchor[windows] - at
                    needed |= ((greatest[row] >= search.low[windows, None]) & (smallest[row] <= search.high[windows, None])).any(0)
                return best_rows(here.where(F.col("block").isin(own.block[needed].tolist())), search)

            each = np.arange(len(ids))
            floor = np.full(len(ids), NONE + 1)
            first = Search(anchors, labels, ids, each, floor, np.full(len(ids), -NONE), True, positives)
            best = read(first).toPandas()  # a few rows for each of these anchors
            score = best.score.to_numpy()
            best = best[score >= 0]  # a negative score has no such window
            anchor, score = best.window.to_numpy(np.int64), best.score.to_numpy(np.int64)
            if not len(best):
                continue
            near = Search(anchors, labels, ids, anchor, -(-least * score // 100), most * score // 100, False, negatives)
            named = spark.createDataFrame(
                list(zip(range(len(best)), ids[anchor].tolist(), best.id.tolist(), score.tolist())),
                "window long, anchor_id long, positive_id long, positive_score long",
            )
            found.append(
                read(near).join(F.broadcast(named), "window").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            )
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)
