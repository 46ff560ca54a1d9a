"""Line counts, tokenizing and word counts over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import space_tokens
from logweave.functions.timebuckets import tumbling
from logweave.session import stored


def line_count(lines: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row, n_lines: lines satisfying ``predicate`` (all lines by default,
    blank and repeated ones included)."""
    if predicate is None:
        return lines.agg(F.count(F.lit(1)).alias("n_lines"))
    return lines.agg(F.count_if(predicate).alias("n_lines"))


def tokenize(lines: DataFrame, id_col: str = "line_id", line: str = "line") -> DataFrame:
    """id, pos (1-based among the line's kept tokens) and token for every token."""
    return lines.select(
        id_col, F.posexplode(space_tokens(F.col(line))).alias("_pos", "token")
    ).select(id_col, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def word_count(lines: DataFrame, width_s: float = 2, ts: str = "arrival_ts", line: str = "line") -> DataFrame:
    """Occurrences of each exact token per arrival batch (not cumulative).

    Tokens are counted map-side before the shuffle, so a very common word costs
    one partial row per task and batch."""
    b = tumbling(F.col(ts), width_s)
    words = lines.select(b.start.alias("batch_start"), F.explode(space_tokens(F.col(line))).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def trending_words(counts: DataFrame, k: int = 10, width_s: float = 3600) -> DataFrame:
    """The ``k`` words of each hour whose count grew most over the hour before, from
    (hour_start, word, n): hour_start, rank, word, n, n_before. Ties go to the word that
    comes first in code-point order; a word new in the hour had 0 before.

    Every count also stands in the next hour as the one before, so a single grouped sum
    puts both side by side. Each task ranks its own words before the shuffle."""
    later = F.timestamp_micros(F.unix_micros("hour_start") + int(width_s * 1_000_000))
    now = counts.select("hour_start", "word", "n", F.lit(0).cast("bigint").alias("n_before"))
    before = counts.select(later.alias("hour_start"), "word", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before"))
    both = now.union(before).groupBy("hour_start", "word").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    order = Window.partitionBy("hour_start").orderBy(F.desc(F.col("n") - F.col("n_before")), "word")
    ranked = both.where("n > n_before").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "word", "n", "n_before")


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best set each file apart: file_name, rank, word, n, n_files and
    score = n * ln(files / n_files), to 6 decimals. Ties go to the word that comes first
    in code-point order. Words that every file holds are left out.

    Lines are read once; all else works on a row per file and word. Each task ranks its
    own words before the shuffle."""
    words = lines.select("file_name", F.explode(space_tokens(F.col("line"))).alias("word")).where("word <> ''")
    counts = stored(words.groupBy("file_name", "word").agg(F.count("*").alias("n")), "file-words")
    files = lines.agg(F.count_distinct("file_name")).first()[0]
    rare = counts.groupBy("word").agg(F.count("*").alias("n_files")).where(F.col("n_files") < files)
    score = F.round(F.col("n") * F.log(F.lit(files) / F.col("n_files")), 6)
    order = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    ranked = counts.join(rare, "word").withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("file_name", "rank", "word", "n", "n_files", "score")
