"""Time buckets and sliding windows over a timestamp column.

Buckets and windows are half-open ``[start, end)`` intervals aligned to the
Unix epoch, with an optional start offset. They follow Spark's ``window``
expression, so the same columns work in batch plans and in streaming
aggregations with a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dur(seconds: float) -> str:
    if float(seconds).is_integer():
        return f"{int(seconds)} seconds"
    return f"{int(round(seconds * 1_000_000))} microseconds"


def tumbling(ts: Column, width_s: float = 10, offset_s: float = 0) -> Column:
    """The tumbling bucket holding ``ts`` as a struct(start, end)."""
    if offset_s:
        return F.window(ts, _dur(width_s), startTime=_dur(offset_s))
    return F.window(ts, _dur(width_s))


def sliding(ts: Column, length_s: float = 40, slide_s: float = 20, offset_s: float = 0) -> Column:
    """Every window of ``length_s`` starting each ``slide_s`` that holds ``ts``.
    Used in a select or groupBy, a row appears once per window (length/slide
    times)."""
    if offset_s:
        return F.window(ts, _dur(length_s), _dur(slide_s), _dur(offset_s))
    return F.window(ts, _dur(length_s), _dur(slide_s))


def with_batch(df: DataFrame, ts: str = "arrival_ts", width_s: float = 10, offset_s: float = 0) -> DataFrame:
    """Add batch_start and batch_end for the tumbling bucket of ``ts``."""
    return df.withColumn("_w", tumbling(F.col(ts), width_s, offset_s)).select(
        "*", F.col("_w.start").alias("batch_start"), F.col("_w.end").alias("batch_end")
    ).drop("_w")


def fill_grid(counts: DataFrame, key: str, width_s: float, fill: dict[str, int]) -> DataFrame:
    """Complete a per-bucket table so every bucket between the first and the last
    present one has a row; missing measures get the ``fill`` values.

    The bucket list is generated from the one-row min/max of ``counts`` in two
    steps (blocks of 4,096 buckets, then the buckets of each block), so no large
    array is ever built; its size depends on the time span, not on the data.
    ``counts`` (one row per bucket) is checkpointed first, so the bounds and
    the join read it from storage and the input under it is computed once.
    """
    from logweave.session import materialize

    counts = materialize(counts)
    block = 4096
    step = F.expr(f"INTERVAL {_dur(width_s)}")
    block_step = F.expr(f"INTERVAL {_dur(width_s * block)}")
    bounds = counts.agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    blocks = bounds.select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), block_step)).alias("_b"), "_hi"
    )
    last_in_block = F.least(
        F.col("_hi"), F.col("_b") + F.expr(f"INTERVAL {_dur(width_s * (block - 1))}")
    )
    grid = blocks.select(F.explode(F.sequence(F.col("_b"), last_in_block, step)).alias(key))
    out = grid.join(counts, on=key, how="left")
    return out.fillna(fill)
