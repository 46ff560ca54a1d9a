"""Who is behind the requests: linked accounts, automated clients and aliases."""

from __future__ import annotations

import hmac
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.components import connected_groups
from logweave.operators.traffic import endpoint, is_error, time_slot
from logweave.session import stored


def linked_clients(requests: DataFrame, most_users: int = 20) -> DataFrame:
    """Users and addresses that belong together because they were seen together, over any
    number of steps: kind ('user' or 'ip'), name, group_name, n_users and n_ips.

    A group is named after its smallest user. An address with more than ``most_users``
    users is shared, like a proxy's: it links nobody and is left out. Requests without a
    user ('-') don't count."""
    seen = stored(requests.where("user <> '-'").select("ip", "user").distinct(), "users-seen")
    own = seen.groupBy("ip").agg(F.count("*").alias("n"), F.min("user").alias("first")).where(F.col("n") <= most_users)
    groups = connected_groups(seen.join(own, "ip").select(F.col("user").alias("a"), F.col("first").alias("b")))
    users = seen.select(F.col("user").alias("name")).distinct().join(groups.withColumnRenamed("id", "name"), "name", "left")
    users = users.select(F.lit("user").alias("kind"), "name", F.coalesce("root", "name").alias("group_name"))
    ips = own.join(groups, F.col("first") == F.col("id"), "left").select(F.lit("ip").alias("kind"), F.col("ip").alias("name"), F.coalesce("root", "first").alias("group_name"))
    members = stored(users.union(ips), "groups")
    sizes = members.groupBy("group_name").agg(F.count_if(F.col("kind") == "user").alias("n_users"), F.count_if(F.col("kind") == "ip").alias("n_ips"))
    return members.join(sizes, "group_name").select("kind", "name", "group_name", "n_users", "n_ips")


def anonymized(requests: DataFrame, secret: bytes) -> DataFrame:
    """Requests without anything that names a client or user: record_id, arrival_ts,
    client_alias, user_alias, date, method, endpoint, protocol, resp_code and size.

    An alias is a keyed digest (HMAC-SHA-256). The same secret gives the same aliases in
    every run; without it nobody can test which address an alias stands for. The secret
    travels inside the function, so it appears in no plan, log or table. The user '-'
    stays as it is, and query strings are cut off."""

    def alias(kind: str):
        @F.pandas_udf("string")
        def digest(values: pd.Series) -> pd.Series:
            return values.map({v: hmac.digest(secret, f"{kind}:{v}".encode(), "sha256").hex() for v in values.unique()})

        return digest

    user = F.when(F.col("user") == "-", "-").otherwise(alias("user")("user"))
    return requests.select(
        "record_id", "arrival_ts", alias("client")("ip").alias("client_alias"), user.alias("user_alias"), "date", "method",
        endpoint(F.col("request")).alias("endpoint"), "protocol", "resp_code", "size",
    )


HABITS = ("pace", "errors", "variety", "popularity")


def client_habits(requests: DataFrame) -> DataFrame:
    """How each client behaves: ip, n_requests and

    - pace: logarithm of the requests per hour, over the hours with any;
    - errors: share of failed requests;
    - variety: different pages per request;
    - popularity: mean logarithm of the number of clients that ask for the same page.
    """
    counts = requests.groupBy("ip", time_slot(F.col("arrival_ts"), 3600).alias("hour"), endpoint(F.col("request")).alias("page")).agg(
        F.count("*").alias("n"), F.count_if(is_error(F.col("resp_code"))).alias("failed")
    )
    counts = stored(counts, "client-hours")
    visits = counts.groupBy("ip", "page").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    pages = visits.groupBy("page").agg(F.log(F.count("*")).alias("liked"))
    habits = visits.join(pages, "page").groupBy("ip").agg(
        F.sum("n").alias("n_requests"),
        (F.sum("failed") / F.sum("n")).alias("errors"),
        (F.count("*") / F.sum("n")).alias("variety"),
        (F.sum(F.col("n") * F.col("liked")) / F.sum("n")).alias("popularity"),
    )
    hours = counts.groupBy("ip").agg(F.count_distinct("hour").alias("hours"))
    return habits.join(hours, "ip").select("ip", "n_requests", F.log(F.col("n_requests") / F.col("hours")).alias("pace"), *HABITS[1:])


def automated_clients(requests: DataFrame, min_requests: int = 10, times_faster: float = 3, rounds: int = 50) -> DataFrame:
    """One row per client: ip, n_requests, its habits, score (probability of being
    automated) and automated (score of at least 0.5).

    No labels are needed. A mixture of two normal distributions is fitted to the habits of
    all clients with at least ``min_requests`` requests, starting from those whose pace is
    nearer to the highest than to the mean. The faster group is the automated one. If both
    overlap in pace, or it isn't at least ``times_faster`` as fast, as where only people or
    only robots come, there is nothing to tell apart and every score is 0. Clients with
    fewer requests show no habits: their score is null.

    Each round is one sum over a row per client."""
    clients = stored(client_habits(requests), "client-habits")
    known = clients.where(F.col("n_requests") >= min_requests)
    spread = known.agg(*[f(h).alias(f"{h}_{f.__name__}") for h in HABITS for f in (F.mean, F.stddev_pop)], F.max("pace").alias("top")).first()
    scaled = {h: (F.col(h) - F.lit(spread[f"{h}_mean"])) / F.lit(spread[f"{h}_stddev_pop"] or 1.0) for h in HABITS}
    score, fit = (F.col("pace") * 2 > F.lit(spread["top"]) + F.lit(spread["pace_mean"])).cast("double"), None
    for _ in range(rounds):
        weights = {"fast": score, "slow": 1 - score}
        sums = known.agg(
            *[F.sum(w).alias(g) for g, w in weights.items()],
            *[F.sum(w * x**p).alias(f"{g}_{h}_{p}") for g, w in weights.items() for h, x in scaled.items() for p in (1, 2)],
        ).first()
        if not sums["fast"] or not sums["slow"]:
            fit = None
            break
        mean = {(g, h): sums[f"{g}_{h}_1"] / sums[g] for g in weights for h in HABITS}
        # A group of equal clients still gets some width.
        var = {(g, h): max(sums[f"{g}_{h}_2"] / sums[g] - mean[g, h] ** 2, 0.01) for g in weights for h in HABITS}
        odds = F.lit(math.log(sums["fast"] / sums["slow"]))
        for h, x in scaled.items():
            for g, sign in (("fast", -0.5), ("slow", 0.5)):
                odds += sign * ((x - mean[g, h]) ** 2 / var[g, h] + math.log(var[g, h]))
        score = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(500.0)), F.lit(-500.0))))
        last, fit = fit, (mean, var)
        if last and max(abs(mean[k] - last[0][k]) for k in mean) < 1e-4:
            break
    if fit:
        lead = mean["fast", "pace"] - mean["slow", "pace"]
        apart = lead * math.sqrt(2 / (var["fast", "pace"] + var["slow", "pace"]))
    if not fit or apart < 2 or lead * spread["pace_stddev_pop"] < math.log(times_faster):
        score = F.lit(0.0)
    scored = clients.withColumn("score", F.when(F.col("n_requests") >= min_requests, score))
    return scored.withColumn("automated", F.coalesce(F.col("score") >= 0.5, F.lit(False)))
