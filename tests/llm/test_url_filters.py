"""Verdicts against a plain comparison of every URL with every rule."""

from __future__ import annotations

import random
import re
from collections import Counter

from metermill.llm.url_filters import judged

RULE = "host string, path string, action string"


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + (p or "")), len(h), action, h + (p or ""))
        for h, p, action in ((h and h.lower(), p, a) for h, p, a in rules)
        if h and action and (host == h or host.endswith(f".{h}")) and path.startswith(p or "")
    ]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_equals_comparing_every_pair(spark):
    rng = random.Random(3)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "xa.com", "A.Com", "com", "d.org", "a.com:80", "", "..com"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/", "/é/x", "/en/1/2"]
    tails = ["", "?q=/en/", "#top", "?a#b", "#a?b"]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(tails)}" for _ in range(400)]
    urls += [None, "", "a.com/en/", "http://", "http://a.com/x://b", "http://a.com/\nen/", "http://" + "a." * 20_000 + "com/" + "x/" * 20_000] + ["http://a.com/en/"] * 50
    rules = [(rng.choice(hosts), rng.choice([*paths, None]), rng.choice(["allow", "block"])) for _ in range(25)]
    rules += [(None, "/", "block"), ("org", "/", None), ("com", "/", "block"), ("com", "/", "allow")]
    pages = [(i // 2 or None, url, "extra", "extra") for i, url in enumerate(urls)]
    df = spark.createDataFrame(pages, "page_id long, url string, host string, rule string")
    got = Counter(map(tuple, judged(df, spark.createDataFrame(rules, RULE)).collect()))
    assert got == Counter((i, *plain(url, rules)) for i, url, *_ in pages)


def test_empty_tables(spark):
    rules = spark.createDataFrame([], RULE)
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in judged(pages, rules, "block").collect()] == [(1, "a.com", "/", None, "block")]
    assert judged(pages.limit(0), spark.createDataFrame([("a.com", "/", "allow")], RULE)).collect() == []


def test_runs_without_python_workers(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = judged(pages, spark.createDataFrame([("a.com", "/", "allow")], RULE))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan
