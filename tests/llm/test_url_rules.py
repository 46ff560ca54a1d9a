"""Url rules against a loop over all rules. All urls are made up for the test."""

import random
import re

from logweave.llm.url_rules import judge_urls

RULES = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/", "allow"), ("b.com", "/x/y", "allow"), ("net", "", "block"), ("N.net", None, "allow"), (None, "/", "block")]


def plain(url):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    rules = [(h.lower(), p or "", v) for h, p, v in RULES if h]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_same_as_a_loop_over_the_rules(spark):
    rng = random.Random(3)
    hosts = ["com", "b.com", "a.b.com", "z.a.b.com", "ab.com", "net", "n.net", "x.N.NET", "org", "b.com.", "", "b.com:80", "é.com"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x/yz', '?q=/x/', '#f', '/X/'])}" for _ in range(300)]
    urls += [None, "", "b.com/x/", "ftp://a://b"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, slices=7, domain_spread=3).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
