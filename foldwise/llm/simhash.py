"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its word
shingles.  Two fingerprints within ``max_bits`` bits differ in at most that many of their
eight bytes, so they share the others at the same positions.  Lists of a single byte would
hold 1/256 of the corpus each.  The index therefore has a list for every choice of as many
positions as a pair must share: a pair has enough bytes in common exactly if it meets in a
list.  What meets there is verified by counting bits.

Copies never meet as pairs.  Equal fingerprints are one entry, and a list hands on a chain of
links that connects what belongs together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise.llm.components import connected_components
from foldwise.llm.rows import packed, staged, table, text_key

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text`` over its shingles of ``words`` words, A-Z as a-z; 0 without a word.

    A text of fewer words is one shingle.  A repeated shingle counts each time.
    """
    own = text.lower().split()
    if not own:
        return 0
    shingles = zip(*(own[k:] for k in range(words)), strict=False) if len(own) >= words else [own]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[k : k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a column as a signed 64-bit number; NULL counts as empty."""

    def hashed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [fingerprint(x.as_py() or b"", words) for x in column.cast(pa.large_binary())]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    hashed.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(hashed, "long")(text)


def _linked(prints: list[int], open_bits: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Pairs of places in ``prints`` that connect all fingerprints within ``max_bits`` bits.

    Compares all pairs of a short list.  In a long one each fingerprint looks up those that
    differ from it in a few of the ``open_bits``, so the work grows with the list's length.
    """
    masks = [sum(1 << b for b in bits) for k in range(1, max_bits + 1) for bits in combinations(open_bits, k)]
    group = list(range(len(prints)))

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    place = {x: k for k, x in enumerate(prints)}
    for k, x in enumerate(prints):
        if len(prints) <= len(masks):
            near = (j for j in range(k) if (x ^ prints[j]).bit_count() <= max_bits)
        else:
            near = (j for m in masks if (j := place.get(x ^ m, k)) < k)
        for j in near:
            if (a := root(j)) != (b := root(k)):
                group[b] = a
                yield j, k


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints link at ``max_bits`` or fewer bits.

    Returns one row per input row: doc_id, ``text_key`` (a hash of the text), ``fingerprint`` and
    ``component_id``, the smallest doc_id reachable over links.  NULL and empty texts have
    fingerprint 0 and link like any other.  A NULL doc_id never names a component that has
    another id.
    """
    prints = staged(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    entries = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    choices = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << (8 * k) for k in choice) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    lists = (
        entries.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "shared"))
        .groupBy("choice", "shared")
        .agg(F.collect_list("fingerprint").alias("prints"))
        .filter(F.size("prints") > 1)
        .select("choice", "prints")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for choice, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = own.values.to_numpy()
                open_bits = [k for k in range(64) if not masks[choice] >> k & 1]
                pairs = np.array(list(_linked(own.view(np.uint64).tolist(), open_bits, max_bits)), np.int64).reshape(-1, 2)
                a.append(own[pairs[:, 0]])
                b.append(own[pairs[:, 1]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    groups = connected_components(lists.mapInArrow(link, "a long, b long").distinct())
    named = entries.join(groups, entries["fingerprint"] == groups["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("component"), "first_id"
    )
    least = named.groupBy(F.col("component").alias("of")).agg(F.min("first_id").alias("component_id"))
    named = named.join(least, F.col("component") == F.col("of")).select("print", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("print")).drop("print")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id.

    Keeps the columns of ``docs``.  Options are those of :func:`near_duplicates`.
    """
    found = near_duplicates(docs, **options).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    # an id may stand in several rows of a group: the smallest text hash decides, then equal rows fold
    kept = found.groupBy("doc_id").agg(F.min("text_key").alias("kept_key"), F.count("*").alias("copies"))
    rows = packed(docs, F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("kept_key"))).select("row", "id", "copies")
    once = rows.filter("copies = 1").select("row")
    return once.union(rows.filter("copies > 1").dropDuplicates(["id"]).select("row")).select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
