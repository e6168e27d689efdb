"""URL filters: block and allow rules, and trust spread over the links between hosts.

A rule names a host, all its subdomains and a start of the path; the longest fitting rule
decides.  Pages that no rule fits get their host's verdict.  Trust starts at hosts by the number
of their pages that rules allow and follows links (personalised PageRank).  Distrust starts by
the number of pages that rules block and follows links backwards, to hosts that link there.  A
host that more distrust than trust has reached over links is blocked; a rule for some of its
pages alone says nothing about the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.rows import packed, staged, table

#: (rule, verdict): host, then the start of the path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
DAMPING = 0.85
STEPS = 10
#: Least distrust, as a multiple of an even share over all hosts, that can block a host.
LEAST_DISTRUST = 0.1
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of an absolute URL; both empty for NULL and where there is no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that may fit each of ``hosts`` (host, one row each), as an array ``rules``.

    Joins every host's own name and parent domains with ``rules`` (rule, verdict), so the work
    doesn't grow with hosts times rules.
    """
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    split = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(F.length("rule").alias("length"), "rule", F.expr("substr(rule, instr(rule, '/'))").alias("start"), "verdict").alias("r"),
    )
    return (
        hosts.select("host", F.explode(domains).alias("domain")).join(split, "domain")
        .groupBy("host").agg(F.sort_array(F.collect_list("r"), asc=False).alias("rules"))
    )


def fitting_rule() -> Column:
    """The longest of ``rules`` that fits ``url_path``."""
    return F.get(F.filter("rules", lambda r: F.startswith(F.col("url_path"), r["start"])), 0)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts in ``pages`` (host, html): columns source, target, n."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    found = found.withColumn("target", lower_ascii(F.col("target"))).filter("source <> '' and target <> source")
    return found.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread_trust(hosts: DataFrame, seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """``trust`` and ``distrust`` that reach ``hosts`` (host) over links from ``seeds`` (kind, host, n).

    ``kind`` is allow or block, and ``n`` the weight of the seed.  Each kind sums to at most 1 over
    all hosts; what a host without links would pass on is lost.  Links are summed by host pair
    beforehand, and every step is stored.
    """
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = staged(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("start")))
    ways = links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
        links.select(F.lit("block").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    )
    all_ways = ways.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    ways = staged(ways.join(all_ways, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")))
    ranks, reached = seeds.select("kind", "host", F.col("start").alias("rank")), seeds.select("kind", "host", F.lit(0.0).alias("rank"))
    for _ in range(0 if seeds.isEmpty() or ways.isEmpty() else steps):
        passed = ranks.join(ways, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
        reached = staged(passed.groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        begun = seeds.select("kind", "host", ((1 - damping) * F.col("start")).alias("rank"))
        ranks = reached.union(begun).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
    by_host = reached.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("rank"))).alias("trust"), F.sum(F.when(F.col("kind") == "block", F.col("rank"))).alias("distrust")
    )
    return hosts.select("host").distinct().join(by_host, "host", "left").na.fill(0.0, ["trust", "distrust"])


def judge_hosts(pages: DataFrame, rules: DataFrame, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """Verdict on each host of ``pages`` (url, html), and the ``rules`` that may fit its paths.

    ``rules`` has columns rule (``host/path``) and verdict (allow or block).
    """
    host, path = host_and_path(F.col("url"))
    hosts = staged(pages.select(host.alias("host")).distinct())
    fitting = staged(rules_by_host(hosts, rules))
    paths = pages.select(host.alias("host"), path.alias("url_path")).join(fitting, "host")
    decided = staged(paths.select("host", fitting_rule()["verdict"].alias("kind")).filter("kind is not null"))  # so that the join of a large host can be split
    seeds = decided.groupBy("kind", "host").agg(F.count("*").alias("n"))
    trust = spread_trust(hosts, seeds, host_links(pages.select(host.alias("host"), "html")))
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") * hosts.count() >= least_distrust)
    return staged(trust.join(fitting, "host", "left").select("host", "rules", F.when(blocked, "block").otherwise("allow").alias("host_verdict")))


def judge_pages(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (url) by ``hosts``, the result of :func:`judge_hosts`.

    Returns ``row`` (the page), url_host, url_path, rule and verdict.  ``rule`` is NULL where none
    fits; the host's verdict holds there.  Pages need no html here, so leave it out if unused.
    """
    host, path = host_and_path(F.col("url"))
    rows = packed(pages, host.alias("url_host"), path.alias("url_path")).join(hosts, F.col("url_host") == F.col("host"), "left")
    return rows.withColumn("best", fitting_rule()).select(
        "row", "url_host", "url_path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "host_verdict").alias("verdict")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may stay by its URL, and the rule that says so."""
    pages = table(spark, sf_dir, "pages")
    hosts = judge_hosts(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    found = judge_pages(pages.select("page_id", "url"), hosts)
    return found.select("row.page_id", F.col("url_host").alias("host"), F.col("url_path").alias("path"), "rule", "verdict")
