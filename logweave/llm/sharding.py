"""Rows dealt to shards by a weighted hash tree.

Shards hang in a tree of regions and racks. A row starts at the root and at
each level draws a number for every child from the row's key and the child's
name; a child of weight ``w`` draws an exponential variable of rate ``w`` and
the smallest draw wins, so each child gets rows in proportion to its weight.
A draw never depends on the other children: when the weight of one subtree
grows, rows move only into that subtree, and the rest of the tree keeps its
rows. A shard added under a region of its own therefore takes rows only into
itself.

Placement is a column expression over the key alone: no state, no shuffle.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Tree = dict  # name of a child -> its subtree, or (shard number, weight)


def shard_tree(shards: int, fanout: tuple[int, int, int] = (2, 2, 4)) -> Tree:
    """Equal shards under regions and racks. The first ``product(fanout)`` shards
    fill the regions; every further one gets a region of its own, so that adding
    it moves rows to it alone."""
    regions, racks, leaves = fanout
    tree: Tree = {}
    for s in range(shards):
        if s < prod(fanout):
            region, rack = s // (racks * leaves), s // leaves % racks
        else:
            region, rack = regions + s - prod(fanout), 0
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[f"shard-{s}"] = (s, 1.0)
    return tree


def weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(weight, node.values()))


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard of ``key``: the winner's subtree is descended, others aren't
    looked at. A null key is placed like any other value."""
    children = sorted((name, node) for name, node in tree.items() if weight(node) > 0)
    if not children:
        raise ValueError("a tree needs a shard of positive weight")

    def draw(name: str, node: Tree | tuple[int, float]) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight(node))

    def below(name: str, node: Tree | tuple[int, float]) -> Column:
        return F.lit(node[0]) if isinstance(node, tuple) else place(key, node, f"{path}/{name}")

    if len(children) == 1:
        return below(*children[0])
    won = F.array_min(F.array(*(F.struct(draw(*c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(children))))["child"]
    # The one-element transform names the winner, so it is drawn once per level.
    choice = lambda w: F.coalesce(*(F.when(w == i, below(*c)) for i, c in enumerate(children)))
    return F.transform(F.array(won), choice)[0]


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", strips: int = 1024) -> DataFrame:
    """One row per document: its id, size (UTF-8 bytes of the text plus 1),
    text_crc32, law, shard, slot and grown_shard (its shard if there were one more).

    The law is ``key``: id and number of shards alone decide. ``slot`` numbers the
    rows of a shard from 0 without gaps. For this each shard is cut into ``strips``
    by a hash, the strips are counted, and rows are numbered within their strip
    from the number of rows in the strips before it; no task sees a whole shard.
    A null text counts as empty. Documents with a null or repeated id go to one
    shard per id and get slots of their own. Other columns are left out.
    """
    key = F.col(id_col)
    now, grown = place(key, shard_tree(shards)), place(key, shard_tree(shards + 1))
    strip = F.pmod(F.xxhash64(key, F.lit("strip")), F.lit(strips)).cast("int")
    counted = docs.select(now.alias("shard"), strip.alias("strip")).groupBy("shard", "strip").count()
    before = Window.partitionBy("shard").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "strip", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        key,
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        now.alias("shard"),
        strip.alias("strip"),
        grown.alias("grown_shard"),
    )
    within = Window.partitionBy("shard", "strip").orderBy(id_col, "text_crc32")
    # At most shards * strips rows: small enough to send everywhere at any corpus size.
    return (
        rows.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "strip"])
        .select(id_col, "size", "text_crc32", "law", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")
    )
