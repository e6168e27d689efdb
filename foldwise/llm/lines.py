"""Dropping lines that recur across documents, found by a tree of line templates.

Lines are parsed as log templates are.  A tree of fixed depth branches on the number of words and
on the first words, numbers masked.  In a leaf, a word that many different lines have at its place is
constant there, and words with a digit and rare words are variable fields.  Lines with the same constant
words make up a template, if only few of their words are fields.

A line found in two or more documents word for word is boilerplate or a copy.  Lines that differ are
only taken for one if their template holds many different lines from many documents, so a
sentence isn't lost because another document has one like it.  The first line stays and all later
ones go.  Lines without a word are layout and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.quality import let
from foldwise.llm.rows import WORD, packed, staged, table, text_key

#: Words at the start of a line that a leaf of the tree shares.
LEAD_WORDS = 3
#: Different lines, each first found in another document, that make up a template; also how many lines share a constant word.
TEMPLATE_LINES = 10
#: A template has this many constant words, and at least as many as fields.
MIN_CONSTANT = 3
#: At most one in this many words may be a field without a digit.
WORDS_PER_FIELD = 5
#: Keys that more than one in this many rows have are looked up in a broadcast table; there are fewer of them than this.
FREQUENT = 1000
#: Leaves up to this many (16 bytes each) are broadcast.
BROADCAST_LEAVES = 1_000_000
OTHER_SPACE = r"[\x09-\x0D]"


def parse(line: Column) -> Column:
    """``line`` as kind (a hash of all words), leaf and marks (a small hash of each word, -1 for one with a digit).

    Lines too short for a template have no leaf and no marks.
    """

    def parsed(words: Column) -> Column:
        marks = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(-1)).otherwise(F.hash(w).bitwiseAND(32767)).cast("short"))
        marks = F.when(F.size(words) > MIN_CONSTANT, marks)
        return let(marks, lambda m: F.struct(F.xxhash64(words).alias("kind"), F.when(m.isNotNull(), F.xxhash64(F.size(m), F.slice(m, 1, LEAD_WORDS))).alias("leaf"), m.alias("marks")))

    spaced = F.when(line.rlike(OTHER_SPACE), F.regexp_replace(line, OTHER_SPACE, " ")).otherwise(line)
    return let(F.array_remove(F.split(spaced, " ", -1), ""), parsed)


def _looked_up(rows: DataFrame, found: DataFrame, keys: list[str], often: Column) -> DataFrame:
    """Inner join on ``keys``, without a shuffle by those that ``rows`` has ``often``."""
    hot = F.broadcast(found.filter(often))
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(found.filter(~often), keys))


def template_heads(parsed: DataFrame, kinds: DataFrame, template_lines: int = TEMPLATE_LINES, frequent: int = FREQUENT) -> DataFrame:
    """The kinds of line that belong to a template, with the template's first line: kind and head.

    ``parsed`` has a row per line and ``kinds`` one per different line.  Only leaves with enough
    different lines are looked into, and their words are counted place by place.
    """
    leaves = staged(kinds.filter("leaf is not null").groupBy("leaf").agg(F.count(F.lit(1)).alias("held")).filter(F.col("held") >= template_lines).select("leaf"))
    leaves = F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves
    held = staged(parsed.join(leaves, "leaf").groupBy("kind", "leaf").agg(F.first("marks").alias("marks"), F.min(F.struct("doc", "place")).alias("first")))
    words = held.select("kind", "leaf", F.posexplode("marks").alias("at", "mark")).filter("mark >= 0")
    constant = staged(words.groupBy("leaf", "at", "mark").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= template_lines))
    often = F.col("n") * frequent > held.count()
    same = _looked_up(words, constant, ["leaf", "at", "mark"], often).groupBy("kind").agg(
        F.count(F.lit(1)).alias("constant"), F.sum(F.xxhash64("at", "mark").cast("decimal(38,0)")).alias("template")
    )
    n, fields = F.size("marks"), F.size(F.filter("marks", lambda m: m >= 0)) - F.col("constant")
    enough = (F.col("constant") >= MIN_CONSTANT) & (2 * F.col("constant") >= n) & (fields * WORDS_PER_FIELD <= n)
    kept = staged(held.join(same, "kind").filter(enough).select("kind", "leaf", "template", "first"))
    templates = kept.groupBy("leaf", "template").agg(F.min("first").alias("head"), F.countDistinct("first.doc").alias("n"))
    return _looked_up(kept, templates.filter(F.col("n") >= template_lines), ["leaf", "template"], often).select("kind", "head")


def recurring_lines(docs: DataFrame, template_lines: int = TEMPLATE_LINES, frequent: int = FREQUENT) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) to drop: doc_id, text_key and ``places``, counted from 0.

    The first line is that of the smallest doc_id.  Rows repeated exactly count as one document.
    Lines that more than one in ``frequent`` lines equal are never shuffled by their words.
    """
    line = F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    lines = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), line).filter(F.col("line").rlike(WORD))
    parsed = lines.select(F.struct("doc_id", "text_key").alias("doc"), "place", parse(F.col("line")).alias("p"))
    parsed = staged(parsed.select("doc", "place", "p.kind", "p.leaf", "p.marks"))
    often = F.col("n") * frequent > parsed.count()
    kinds = staged(parsed.groupBy("kind").agg(
        F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("last_doc"), F.count(F.lit(1)).alias("n"), F.first("leaf").alias("leaf")
    ))
    heads = template_heads(parsed, kinds, template_lines, frequent)
    recurring = kinds.join(heads, "kind", "left").filter(F.col("head").isNotNull() | (F.col("first.doc") != F.col("last_doc")))
    recurring = staged(recurring.select("kind", "n", F.coalesce("head", "first").alias("kept")))
    found = _looked_up(parsed.select("doc", "place", "kind"), recurring, ["kind"], often)
    later = found.filter(~F.struct("doc", "place").eqNullSafe(F.col("kept")))
    return later.groupBy("doc").agg(F.sort_array(F.collect_set("place")).alias("places")).select("doc.*", "places")


def without_places(text: Column, places: Column) -> Column:
    """``text`` without the lines at the sorted ``places``; what lies between them is copied in slices."""

    def cut(lines: Column) -> Column:
        def part(end: Column, k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(places, k - 1) + 1)
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.concat(places, F.array(F.size(lines))), part)), "\n")

    return let(F.split(text, "\n", -1), cut)


def drop_recurring_lines(docs: DataFrame, **options) -> DataFrame:
    """Clean every text of ``docs``: columns ``row`` (as it was), ``clean_text`` and ``dropped`` (places).

    NULL and empty texts stay as they are.  Options are those of :func:`recurring_lines`.
    """
    found = recurring_lines(docs, **options)
    rows = packed(docs, F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    clean = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(without_places(F.col("row.text"), F.col("places")))
    return rows.select("row", clean.alias("clean_text"), F.coalesce("places", F.array().cast("array<int>")).alias("dropped"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have, and the places of those lines."""
    found = drop_recurring_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("clean_text").alias("text"), "dropped", F.size("dropped").alias("n_dropped"))
