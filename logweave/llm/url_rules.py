"""Allow and block rules for urls, joined by a sorted sweep.

A rule names a host and the beginning of a path. It fits the host itself and
all its subdomains when the url's path starts with the rule's path; of several
fitting rules the longest decides.

Written with its labels reversed (``com.example.www.``), a host sorts directly
after every domain it belongs to, so each rule covers one interval of the
sorted hosts and the intervals are nested. One sweep over rules and hosts in
that order keeps the open rules on a stack: a rule of ``d`` labels is put at
level ``d``, and a host reads the levels whose key begins its own. The stack is
a running ``last`` per level, so a partition of any size streams through a
window sort. Only distinct hosts are swept, and a domain's hosts are dealt over
several partitions, so one host or domain with a third of all pages costs no
more than any other; the pages then look their host up in an ordinary join.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z in lower case; empty if the url is null or has no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _sort_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    slices: int = 256,
    domain_spread: int = 16,
) -> DataFrame:
    """One row (id, host, path, rule, verdict) per row of ``pages``.

    ``rules`` has string columns host, path and verdict. ``rule`` is the deciding
    rule's host and path written together, null where none fits; ``verdict`` is
    then ``default``. Between fitting rules of equal length the one with the
    longer host decides, and between equal rules the verdict that sorts last
    (``block`` after ``allow``). A null path in a rule is empty; rules without a
    host or verdict are ignored. Urls that are null or have no ``://`` have an
    empty host, which no rule fits. Repeated rows are all kept, other columns of
    ``pages`` are left out. ``slices`` partitions share the sweep, and the hosts
    of one domain go to ``domain_spread`` of them.
    """
    urls = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    by_host = (
        rules.select(
            F.translate("host", UPPER, LOWER).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .where("host <> '' and verdict is not null")
        .groupBy("host")
        .agg(F.collect_set(F.struct("path", "verdict")).alias("rules"))
        .withColumn("level", F.size(F.split("host", r"\.")))
    )
    levels = by_host.agg(F.max("level")).first()[0] or 0

    domain_slice = F.xxhash64(F.substring_index("host", ".", -2))
    everywhere = F.sequence(F.lit(0), F.lit(slices - 1))
    its_own = F.transform(
        F.sequence(F.lit(0), F.lit(domain_spread - 1)), lambda k: F.pmod(domain_slice + k, F.lit(slices)).cast("int")
    )
    opened = by_host.select(
        F.explode(F.when(F.col("level") == 1, everywhere).otherwise(F.array_distinct(its_own))).alias("slice"),
        _sort_key(F.col("host")).alias("key"),
        F.lit(None).cast("string").alias("host"),
        "level",
        F.struct(_sort_key(F.col("host")).alias("key"), "host", "rules").alias("opened"),
    )
    asked = urls.select("host").distinct().select(
        F.pmod(domain_slice + F.pmod(F.xxhash64("host", F.lit(1)), F.lit(domain_spread)), F.lit(slices))
        .cast("int")
        .alias("slice"),
        _sort_key(F.col("host")).alias("key"),
        "host",
    )
    sweep = (
        Window.partitionBy("slice")
        .orderBy("key", F.col("host").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack = [F.last(F.when(F.col("level") == d, F.col("opened")), ignorenulls=True).over(sweep) for d in range(1, levels + 1)]
    fitting = (
        opened.unionByName(asked, allowMissingColumns=True)
        .select("host", "key", F.array(*stack).alias("stack") if stack else F.lit(None).alias("stack"))
        .where("host is not null")
        .select("host", F.filter("stack", lambda r: F.startswith(F.col("key"), r["key"])).alias("stack"))
        if levels
        else asked.select("host", F.expr("cast(array() as array<struct<key:string,host:string,rules:array<struct<path:string,verdict:string>>>>)").alias("stack"))
    )

    def candidates(level: Column) -> Column:
        its = F.filter(level["rules"], lambda r: F.startswith(F.col("path"), r["path"]))
        return F.transform(
            its,
            lambda r: F.struct(
                (F.length(level["host"]) + F.length(r["path"])).alias("size"),
                F.length(level["host"]).alias("host_size"),
                r["verdict"].alias("verdict"),
                F.concat(level["host"], r["path"]).alias("rule"),
            ),
        )

    best = F.array_max(F.flatten(F.transform("stack", candidates)))
    return (
        urls.join(fitting, "host", "left")
        .withColumn("best", best)
        .select(
            F.col(id_col),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
