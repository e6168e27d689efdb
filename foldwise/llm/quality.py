"""Quality rules for documents and for the hosts they come from.

Each document is measured and held against fixed rules.  Failures are then added up by host.
A host's failure rate is drawn towards that of all hosts, the more so the fewer documents it
has: the prior is a beta distribution fitted to the hosts' own rates.  Documents of a host
that fails too often go, even where they pass themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.rows import WORD, staged, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
#: A host goes if more than this share of its documents would fail.
MAX_HOST_RATE = 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of ``words`` inside windows of ``window`` words that occur twice or more in the array.

    Windows are compared by a 64-bit hash and sorted, so long texts cost n log n.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(places, k + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(found: Column) -> Column:
        same = F.filter(found, lambda x, k: (F.get(found, k - 1)["key"] == x["key"]) | (F.get(found, k + 1)["key"] == x["key"]))
        return F.sort_array(F.transform(same, lambda x: x["place"]))

    def count(keys: Column) -> Column:
        marked = F.sort_array(F.transform(keys, lambda key, k: F.struct(key.alias("key"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(let(marked, lambda m: let(places(m), covered)))

    def keys(hashes: Column) -> Column:
        joined = F.transform(hashes, lambda h, k: F.xxhash64(h, *(F.get(hashes, k + j) for j in range(1, window))))
        return F.slice(joined, 1, F.size(hashes) - (window - 1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < window, 0).otherwise(let(hashes, lambda h: let(keys(h), count))).cast("long")


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """Measure every whole text of ``docs``; a NULL text has no words and zeros all over.

    Returns the columns ``keep`` and: n_words, word_chars (characters in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    measured = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"),
    ))
    return docs.select(
        *keep, measured.alias("m"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(*keep, "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host of ``judged`` (host, failed), shrunk by an empirical beta prior.

    The prior has the mean and spread of the hosts' own rates.  Without spread all hosts get the
    common rate.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    if not spread:
        return hosts.withColumn("rate", F.lit(mean))
    weight = max(mean * (1 - mean) / spread - 1, 0.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("docs") + weight))


def judge_documents(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, text, source); the source is the host.

    ``base_failed`` says that the document breaks a rule, ``kept`` that it breaks none and its host
    fails for at most ``max_host_rate`` of its documents.  NULL is a host like any other.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = staged(measure_texts(docs, "doc_id", "source").withColumn("base_failed", failed))
    rates = host_rates(judged.select(F.col("source").alias("host"), F.col("base_failed").alias("failed")))
    return judged.join(rates, F.col("source").eqNullSafe(F.col("host")), "left").select(
        *judged.columns, (~F.col("base_failed") & (F.col("rate") <= max_host_rate)).alias("kept"), F.col("rate").alias("host_rate")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, the rules it breaks, and whether it stays."""
    return judge_documents(table(spark, sf_dir, "documents"))
