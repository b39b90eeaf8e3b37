"""Host-level quality rules.

Each text is measured and judged by simple rules. How often a host's documents
break each rule is shrunk towards the rate of all hosts with an empirical beta
prior, so that a host with few documents is judged mildly; documents of hosts
that still break a rule too often are dropped with the failing ones.

Everything is DataFrame functions. Word triples are compared inside a row as a
sorted array of numbers that hold a triple's hash and place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import store
from .url_filters import host_and_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 30
#: A host is dropped if the shrunk share of its documents that break one rule is above this.
MAX_HOST_RATE = 0.5
#: Low bits of a number that hold a word's place; texts with more words compare pairs of hash and place instead.
#: With 51 bits left for the hash, the chance that a text of 8,000 words has two different triples that seem equal is 1.5e-8.
PLACE_BITS = 13
#: Rows of a host are joined with its verdict in this many parts, so that a host with much of the corpus is no hot key.
PARTS = 32
#: The most documents that the prior counts as.
MAX_STRENGTH = 1e6
RULES = ("few_words", "repeats", "symbols")


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice."""
    n = F.size(words)
    places = F.sequence(F.lit(0), n - 3)
    hashed = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    low = (1 << PLACE_BITS) - 1
    packed = F.sort_array(F.transform(places, lambda i: hashed(i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    same = lambda x, y: F.coalesce(F.shiftright(x, PLACE_BITS) == F.shiftright(y, PLACE_BITS), F.lit(False))
    found = F.transform(
        F.array(packed),
        lambda a: F.transform(
            F.filter(a, lambda x, i: same(x, F.get(a, i - 1)) | same(x, F.get(a, i + 1))), lambda x: x.bitwiseAND(F.lit(low)).cast("int")
        ),
    )[0]
    pairs = F.sort_array(F.transform(places, lambda i: F.struct(hashed(i).alias("h"), i.alias("i"))))
    found_long = F.transform(
        F.array(pairs),
        lambda a: F.transform(
            F.filter(a, lambda x, i: F.coalesce(x["h"] == F.get(a, i - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(a, i + 1)["h"], F.lit(False))),
            lambda x: x["i"],
        ),
    )[0]
    # Each window adds the words that the one before it doesn't cover.
    covered = F.transform(
        F.array(F.sort_array(F.when(n <= low, found).otherwise(found_long))),
        lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get(at, i - 1), F.lit(-3)))), F.lit(0), lambda s, x: s + x),
    )[0]
    return F.when(n < 4, F.lit(0)).otherwise(covered).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, host and the measures of every text; null texts have no words.

    host is that of the URL in the column source, or the source as it is if it has no ``://``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with
    a word that equal an earlier one) and n_repeat_words (words in three-word
    windows that occur at least twice).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("source"), text.alias("text"))
    host = F.when(F.instr("source", "://") > 0, host_and_path("source")[0]).otherwise(F.col("source"))
    rows = rows.select("doc_id", host.alias("host"), "text")
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    words = F.filter(F.split("text", SPACE, -1), lambda x: x != "")
    return rows.select(
        "doc_id",
        "host",
        F.transform(F.array(words), measures)[0].alias("m"),
        (F.size(F.split("text", SYMBOLS, -1)) - 1).cast("long").alias("n_symbols"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
    ).select("doc_id", "host", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """host, and for each rule the share of its documents that break it, shrunk by a beta prior.

    ``hosts`` has host, n (documents) and for each rule how many break it. The
    prior's mean is the share among all documents. Its strength, in documents, follows from how much
    the hosts' rates differ beyond what chance explains for hosts of their sizes
    (moments of the beta-binomial distribution, hosts weighted by documents). If they
    don't, every host gets nearly the common rate.
    """
    squares = (F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"squares_{r}") for r in RULES)
    found = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("nn"), *(F.sum(r).alias(r) for r in RULES), *squares).first()
    n, free = found.n or 1, max(found.hosts - 1, 0)
    rates = []
    for rule in RULES:
        mean = (found[rule] or 0) / n
        chance = mean * (1 - mean)
        spread = (found[f"squares_{rule}"] or 0.0) - n * mean * mean
        weight = chance * (n - (found.nn or 0.0) / n - free)
        alike = (spread - free * chance) / weight if weight > 0 else 0.0
        strength = min(MAX_STRENGTH, max(1.0, 1 / alike - 1)) if alike > 0 else MAX_STRENGTH
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(rule))
    return hosts.select("host", *rates)


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdicts of every row of ``docs`` (doc_id, text, source).

    base_failed: fewer than 50 words, or over half of them repeated. kept: neither
    that nor from a host that breaks a rule too often. Rows without source count
    as one host; rows that repeat are judged each.
    """
    rows = store(measured(docs), "measures")
    broken = {
        "few_words": F.col("n_words") < MIN_WORDS,
        "repeats": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"),
    }
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), *(F.count_if(x).alias(k) for k, x in broken.items()))
    bad = F.greatest(*RULES) > MAX_HOST_RATE
    verdicts = shrunk_rates(store(hosts, "hosts")).select(F.col("host").alias("_host"), bad.alias("host_failed"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    part = F.pmod(F.xxhash64("doc_id", "word_chars"), F.lit(PARTS))
    return rows.join(verdicts, F.col("host").eqNullSafe(F.col("_host")) & (part == F.col("_part")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (broken["few_words"] | broken["repeats"]).alias("base_failed"),
        (~(broken["few_words"] | broken["repeats"] | F.col("host_failed"))).alias("kept"),
        "host_failed",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, their sources taken as hosts."""
    return judged(spark.read.parquet(f"{tables_dir}/documents.parquet"))
