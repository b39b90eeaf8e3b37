"""Measures against a plain count, and host verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from metermill.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("bits", [21, 4])
def test_measures(spark, monkeypatch, bits):
    monkeypatch.setattr(quality, "PLACE_BITS", bits)
    rng = random.Random(6)
    parts = ["a", "b", "é", "#x", "<>", "\n", "\n", "a b", "\t", "\x0b", " ", "漢字 c"]
    texts = [None, "", " ", "\n\n", "a a a a", "a b c", "a b c a b c", *(" ".join(rng.choice(parts) for _ in range(rng.randrange(80))) for _ in range(60))]
    df = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    got = {r.doc_id: tuple(r)[2:] for r in quality.measured(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_similar_hashes(spark):
    """The first and last three words have hashes that agree in their upper 43 bits."""
    df = spark.createDataFrame([(1, "w1211039 b c x w7499980 b c", "s")], "doc_id long, text string, source string")
    assert quality.measured(df).first().n_repeat_words == 0


def test_host_verdicts(spark):
    """A good text goes only if its host has many bad ones; a host with one bad text is judged mildly."""
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else bad, f"good{i % 7}") for i in range(400)]
    rows += [(5000, bad, "new"), (5001, good, None), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judged(df).collect()}
    assert len(got) == len(rows)
    assert got[0] == (False, False) and got[1001] == (False, True) and got[1000] == (True, False) and got[5001] == (False, True)
    assert quality.judged(df.where("false")).count() == 0


def plain_rates(hosts):
    """Shrunk rates of one rule by the beta-binomial moments, for (documents, failures) of each host."""
    n, k = sum(n for n, _ in hosts), len(hosts)
    mean = sum(x for _, x in hosts) / n
    spread = sum(n * (x / n - mean) ** 2 for n, x in hosts)
    alike = (spread / (mean * (1 - mean)) - (k - 1)) / (n - sum(n * n for n, _ in hosts) / n - (k - 1))
    strength = min(1e6, max(1, 1 / alike - 1)) if alike > 0 else 1e6
    return [(x + mean * strength) / (n + strength) for n, x in hosts]


def test_small_hosts_are_not_condemned_by_chance(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 5) for _ in range(20_000)]
    alike = [(n, sum(rng.random() < 0.2 for _ in range(n))) for n in sizes]
    mixed = alike + [(rng.randint(10, 60),) * 2 for _ in range(2000)]
    for hosts in (alike, mixed):
        df = spark.createDataFrame([(str(i), n, x, 0, n) for i, (n, x) in enumerate(hosts)], "host string, n long, few_words long, repeats long, symbols long")
        got = {int(r.host): (r.few_words, r.repeats, r.symbols) for r in quality.shrunk_rates(df).collect()}
        want = plain_rates(hosts)
        assert all(abs(got[i][0] - rate) < 1e-6 and got[i][1:] == (0, 1) for i, rate in enumerate(want))
        condemned = [got[i][0] > quality.MAX_HOST_RATE for i in range(len(hosts))]
        assert sum(condemned[20_000:]) == len(hosts) - 20_000
        if hosts is alike:
            assert not any(condemned)


def test_pages_of_one_host_count_together(spark):
    df = spark.createDataFrame([(1, "a", "https://A.com/x"), (2, "a", "http://a.com?y"), (3, "a", "a.com"), (4, "a", None)], "doc_id long, text string, source string")
    assert {r.doc_id: r.host for r in quality.measured(df).collect()} == {1: "a.com", 2: "a.com", 3: "a.com", 4: None}
