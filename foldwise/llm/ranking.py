"""Exact ranked search for a set of query items by blocked matrix products.

Items are taken in blocks.  Every document is reduced once to the terms that a block asks for.
Tasks then lay a tile of documents out as a dense matrix of term impacts, and one matrix product
with the items' weights scores all items against all documents of the tile.  Weights
and impacts are whole numbers.  Columns are grouped so that no sum can pass 2^53, below which
doubles hold every whole number, so scores are exact and equal scores tie.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import staged, table

TOP_K = 20
#: Characters of item texts that the driver and every task hold at once, as counted terms.
BLOCK_CHARS = 1 << 23
#: Items, terms and documents of a product: each of its matrices stays below 17 MB.
ITEM_TILE, TERM_TILE, DOC_TILE = 256, 4096, 512
#: No impact reaches this.
IMPACT_LIMIT = 1_000_000
#: Larger weights are split into digits of this base, so that one product stays far below 2^53.
WEIGHT_BASE = 1 << 24
EXACT = 1 << 53
#: Letters and digits, and every character beyond ASCII, make terms; only A-Z have a lower case here.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def term_weight(n_docs: int, frequency: int) -> int:
    """Weight of a term that ``frequency`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))


def impacts(tf: np.ndarray, doc: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What ``tf`` occurrences in ``doc`` add to its score before the term's weight; ``n_terms`` has the length of each document."""
    length = np.array([75 + 25 * n * n_docs // all_terms for n in n_terms.tolist()], np.int64)[doc]
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class ItemTile:
    """Weights of some items as dense matrices over the terms that they use."""

    def __init__(self, asked: list[dict[int, int]], weight: np.ndarray):
        self.size = len(asked)
        row = np.repeat(np.arange(len(asked)), [len(own) for own in asked])
        term = np.array([t for own in asked for t in own], np.int64)
        value = np.array([n for own in asked for n in own.values()], np.int64) * weight[term]
        self.columns, column = np.unique(term, return_inverse=True)
        #: Factor, first and last column and weights of each product.
        self.products: list[tuple[int, int, int, np.ndarray]] = []
        factor = 1
        while value.any():
            digit, value = value % WEIGHT_BASE, value // WEIGHT_BASE
            highest = np.zeros(len(self.columns), np.int64)
            np.maximum.at(highest, column, digit)
            full = np.cumsum(highest) // ((EXACT - 1) // IMPACT_LIMIT - WEIGHT_BASE)
            cuts = np.flatnonzero(np.diff(full * len(full) + np.arange(len(full)) // TERM_TILE, prepend=-1, append=-1))
            for low, high in pairwise(cuts.tolist()):
                own = (column >= low) & (column < high)
                weights = np.zeros((len(asked), high - low))
                weights[row[own], column[own] - low] = digit[own]
                self.products.append((factor, low, high, weights))
            factor *= WEIGHT_BASE

    def scores(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores of all items (rows) for ``n_docs`` documents, of which ``doc`` holds ``term`` with ``impact``."""
        total = np.zeros((self.size, n_docs), np.int64)
        if not len(self.columns):
            return total
        column = np.minimum(np.searchsorted(self.columns, term), len(self.columns) - 1)
        asked = self.columns[column] == term
        for factor, low, high, weights in self.products:
            own = asked & (column >= low) & (column < high)
            tile = np.zeros((high - low, n_docs))
            tile[column[own] - low, doc[own]] = impact[own]
            total += factor * (weights @ tile).astype(np.int64)
        return total


class Best:
    """The ``k`` best documents of each item so far; equal scores go by ascending id, NULL last."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.ones(n_items, np.int64)
        self.rows = [np.zeros(0, np.int64) for _ in range(3)] + [np.zeros(0, bool)]

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Take in ``scores`` of the items from number ``first`` on (rows) for the documents ``ids``."""
        item, doc = np.nonzero(scores >= self.floor[first : first + len(scores), None])
        if not len(item):
            return
        new = (item + first, scores[item, doc], ids[doc], missing[doc])
        item, score, doc_id, gone = (np.concatenate(c) for c in zip(self.rows, new, strict=True))
        order = np.lexsort((doc_id, gone, -score, item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        last = order[rank == self.k - 1]
        self.floor[item[last]] = score[last]
        self.rows = [c[order[rank < self.k]] for c in (item, score, doc_id, gone)]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id long, text) for each of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 rank; equal scores rank by ascending doc_id, NULL last.
    Texts that are NULL or without a term neither find nor are found.  A document given twice ranks
    twice, an item given twice is answered twice.  Items may be many: each block of them goes over
    all documents once.
    """
    n_items, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    n_blocks = max(1, min(n_items, math.ceil(size / block_chars)))
    found = None
    for block in range(n_blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        best = staged(_rank_block(docs, own, k))
        found = best if found is None else found.union(best)
    return found


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.select("item_id", "text").toArrow()
    words = [Counter(terms(text)) for text in asked["text"].to_pylist()]
    vocabulary = {w: t for t, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    known = spark.sparkContext.broadcast(vocabulary)

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, counts = [], [], []
            for text in batch["text"]:
                own = terms(text.as_py())
                held = {t: n for w, n in Counter(own).items() if (t := known.value.get(w)) is not None}
                sizes.append(len(own))
                ids.append(list(held))
                counts.append(list(held.values()))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "ids", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    reduced = staged(texts.mapInArrow(reduce_texts, "doc_id long, n_terms long, ids array<int>, counts array<long>"))
    n_docs, all_terms = reduced.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = reduced.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")).toPandas()  # one row per term of the items
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[holders["id"].to_numpy(np.int64)] = holders["n"]
    weight = np.array([term_weight(n_docs, df) for df in frequency.tolist()], np.int64)
    asked_terms = spark.sparkContext.broadcast([{vocabulary[w]: n for w, n in own.items()} for own in words])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items_terms = asked_terms.value
        best = Best(len(items_terms), k)
        for batch in batches:
            term, doc = (batch["ids"].flatten().to_numpy(), pc.list_parent_indices(batch["ids"]).to_numpy())
            sizes = batch["n_terms"].to_numpy()
            impact = impacts(batch["counts"].flatten().to_numpy(), doc, sizes, n_docs, all_terms)
            ids, missing = pc.fill_null(batch["doc_id"], 0).to_numpy(), pc.is_null(batch["doc_id"]).to_numpy(zero_copy_only=False)
            starts = np.arange(0, batch.num_rows + DOC_TILE, DOC_TILE)
            for first in range(0, len(items_terms), ITEM_TILE):
                tile = ItemTile(items_terms[first : first + ITEM_TILE], weight)
                for (low, high), (a, b) in zip(pairwise(starts.tolist()), pairwise(np.searchsorted(doc, starts).tolist()), strict=True):
                    scores = tile.scores(term[a:b], doc[a:b] - low, impact[a:b], min(high, batch.num_rows) - low)
                    best.add(first, scores, ids[low:high], missing[low:high])
        item, scores, ids, missing = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=missing), pa.array(scores)], ["item", "doc_id", "score"])

    found = reduced.filter("size(ids) > 0").mapInArrow(score, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(words)), pa.int64()), "item_id": asked["item_id"]}))
    ranked = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return rank_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
