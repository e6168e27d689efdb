"""Exact top-k search by BM25 over a stored, sharded index with block-max pruning.

Documents are indexed once, as the hashes of their words with their counts.  Queries are handled in
blocks of bounded size, each against all documents.  A task inverts the index for the words that a
block asks for.  Few documents hold a rare word, so their lists are added up first.  Frequent words
have a bound for each block of documents: only documents whose rare words and bound can still reach
a query's k-th best score get their frequent words added, by one matrix product for many queries.
What is left is scored again in full precision.  Word statistics are those of the whole
collection, so shards' scores compare and the merged lists are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import ranges, staged, table

K1, B = 1.2, 0.75
TOP_K = 10
#: Queries that every task holds at once.
QUERY_BLOCK = 4096
#: Queries scored by one matrix product.
QUERY_TILE = 64
#: Documents that share one bound per word.
DOC_BLOCK = 32
#: Words in at least this share of a shard's documents are frequent; no more than the limit are.
FREQUENT_SHARE, FREQUENT_LIMIT = 1 / 20, 1024
#: Sums of that many single-precision numbers are off by a smaller share than this.
SLACK = 1e-4
#: Texts whose words are counted at once.
INDEXED_ROWS = 2048


def count_words(texts: pa.Array) -> pa.RecordBatch:
    """Per text its number of words, the hashes of its different ``terms``, ascending, and how often each occurs."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    text, words = pc.list_parent_indices(words), words.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    text, words = text.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    hashes = hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
    known, term = np.unique(hashes, return_inverse=True)
    cells = np.sort(text * max(1, len(known)) + term[words.indices.to_numpy()])
    first = np.flatnonzero(np.diff(cells, prepend=-1))
    owner, term = np.divmod(cells[first], max(1, len(known)))
    ends = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
    times = np.diff(first, append=len(cells)).astype(np.int32)
    columns = [pa.array(np.bincount(text, minlength=len(texts))), pa.ListArray.from_arrays(ends, known[term]), pa.ListArray.from_arrays(ends, times)]
    return pa.RecordBatch.from_arrays(columns, ["n_words", "terms", "counts"])


def index_documents(docs: DataFrame) -> DataFrame:
    """Store ``docs`` (doc_id, text) as doc_id and the columns of :func:`count_words`."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, INDEXED_ROWS):
                rows = np.arange(first, min(first + INDEXED_ROWS, batch.num_rows))
                part = batch.take(pa.array(rows))  # a copy, as Arrow misreads some slices when it lowers text
                yield pa.RecordBatch.from_arrays([part["doc_id"], *count_words(part["text"]).columns], ["doc_id", "n_words", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return staged(texts.mapInArrow(index, "doc_id long, n_words long, terms array<long>, counts array<int>"))


class Shard:
    """Some indexed documents, inverted for the words ``known`` (hashes, ascending) that queries ask for."""

    def __init__(self, batch: pa.RecordBatch, known: np.ndarray, idf: np.ndarray, mean_words: float):
        self.size = batch.num_rows
        terms = batch["terms"].flatten().to_numpy()
        term = np.minimum(np.searchsorted(known, terms), len(known) - 1).astype(np.int32)
        asked = np.flatnonzero(known[term] == terms)
        self.term, doc = term[asked], pc.list_parent_indices(batch["terms"]).to_numpy()[asked].astype(np.int32)
        tf = batch["counts"].flatten().to_numpy()[asked]
        del terms, term, asked
        norm = K1 * (1 - B + B * batch["n_words"].to_numpy() / max(mean_words, 1e-9))
        self.gain = idf[self.term] * tf * (K1 + 1) / (tf + norm[doc])
        self.start = np.searchsorted(doc, np.arange(self.size + 1))
        holders = np.bincount(self.term, minlength=len(known))
        frequent = np.argsort(-holders)[:FREQUENT_LIMIT]
        frequent = frequent[holders[frequent] >= max(1, self.size * FREQUENT_SHARE)]
        #: Row of each frequent word in the matrix of gains; -1 for the others.
        self.row = np.full(len(known), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        row = self.row[self.term]
        n_blocks = -(-self.size // DOC_BLOCK)
        self.gains = np.zeros((len(frequent), n_blocks * DOC_BLOCK), np.float32)
        own = np.flatnonzero(row >= 0)
        self.gains[row[own], doc[own]] = self.gain[own]
        self.bounds = self.gains.reshape(len(frequent), n_blocks, DOC_BLOCK).max(2)
        rare = np.flatnonzero(row < 0)
        del own, row
        rare = rare[np.argsort(self.term[rare])]
        self.rare_doc, self.rare_gain = doc[rare], self.gain[rare]
        self.first = np.searchsorted(self.term[rare], np.arange(len(known) + 1))
        self.weight = np.zeros(len(known))

    def estimates(self, queries: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray) -> np.ndarray:
        """Scores of all documents (columns) for ``queries``, off by ``SLACK`` at most; those that can't reach their floor may be lower."""
        scores = np.zeros((len(queries), self.gains.shape[1]), np.float32)
        weights = np.zeros((len(queries), len(self.gains)), np.float32)
        for q, (terms, times) in enumerate(queries):
            row = self.row[terms]
            weights[q, row[row >= 0]] = times[row >= 0]
            terms, times = terms[row < 0], times[row < 0]
            at, of = ranges(self.first[terms], self.first[terms + 1])
            scores[q] = np.bincount(self.rare_doc[at], self.rare_gain[at] * times[of], scores.shape[1])
        reach = scores.reshape(len(queries), -1, DOC_BLOCK).max(2) + weights @ self.bounds
        blocks = (reach >= (floors * (1 - 2 * SLACK))[:, None]).any(0)
        if blocks.all():
            scores += weights @ self.gains
        else:
            docs = np.flatnonzero(np.repeat(blocks, DOC_BLOCK))
            scores[:, docs] += weights @ self.gains[:, docs]
        return scores[:, : self.size]

    def top(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query documents and scores, surely all that are among the best k and reach its floor."""
        for (terms, times), floor, scores in zip(queries, floors, self.estimates(queries, floors), strict=True):
            docs = np.flatnonzero(scores >= floor * (1 - SLACK)) if floor else np.flatnonzero(scores)
            if len(docs) > k:
                docs = docs[scores[docs] >= np.partition(scores[docs], -k)[-k] * (1 - 2 * SLACK)]
            self.weight[terms] = times
            at, of = ranges(self.start[docs], self.start[docs + 1])
            exact = np.bincount(of, self.gain[at] * self.weight[self.term[at]], len(docs))
            self.weight[terms] = 0
            yield docs, exact


def search(docs: DataFrame, queries: DataFrame, k: int = TOP_K, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``queries`` (query_id, text) by BM25.

    Returns query_id, rank, doc_id and score.  A word repeated in a query counts each time; A-Z count
    as a-z.  Equal scores rank by doc_id.  Documents that share no word with a query are no
    result, so NULL and empty texts neither find nor are found.  Documents without a doc_id count in
    the statistics of words, but as they can't be named, they are no results.
    """
    index = index_documents(docs)
    n_docs, mean_words = index.agg(F.count("*"), F.coalesce(F.avg("n_words"), F.lit(0.0))).first()
    holders = staged(index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")))
    n_blocks = max(1, math.ceil(queries.count() / query_block))
    found = None
    for b in range(n_blocks):
        own = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == b)
        best = staged(_search_block(index, holders, own, k, n_docs, mean_words))
        found = best if found is None else found.union(best)
    return found


def _search_block(index: DataFrame, holders: DataFrame, queries: DataFrame, k: int, n_docs: int, mean_words: float) -> DataFrame:
    spark = index.sparkSession
    asked = queries.select("query_id", "text").toArrow()
    counted = count_words(asked["text"].combine_chunks())
    found, starts = counted["terms"].flatten().to_numpy(), counted["terms"].offsets.to_numpy()
    known, term = np.unique(found, return_inverse=True)
    times = counted["counts"].flatten().to_numpy().astype(float)
    terms = [(term[a:b], times[a:b]) for a, b in pairwise(starts.tolist())]
    names = spark.createDataFrame(pa.table({"term": known}))
    frequency = holders.join(F.broadcast(names), "term").toPandas()  # one row per word of the queries
    df = np.zeros(len(known))
    df[np.searchsorted(known, frequency["term"].to_numpy(np.int64))] = frequency["n"]
    block = spark.sparkContext.broadcast((terms, known, np.log(1 + (n_docs - df + 0.5) / (df + 0.5)), asked["query_id"].to_pylist()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_terms, known, idf, names = block.value
        held: list[list[tuple[float, int]]] = [[] for _ in names]
        floors = np.zeros(len(names))
        for batch in batches:
            if not len(known):
                continue
            shard = Shard(batch, known, idf, mean_words)
            ids = batch["doc_id"].to_numpy()
            for first in range(0, len(names), QUERY_TILE):
                tile = slice(first, first + QUERY_TILE)
                for q, (at, scores) in enumerate(shard.top(asked_terms[tile], k, floors[tile]), first):
                    if len(at):
                        held[q] = sorted([*held[q], *zip((-scores).tolist(), ids[at].tolist(), strict=True)])[:k]
                        floors[q] = -held[q][k - 1][0] if len(held[q]) >= k else 0.0
        rows = [(name, doc, -score) for name, best in zip(names, held, strict=True) for score, doc in best]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "doc_id", "score"])

    best = index.filter("doc_id is not null").mapInArrow(find, "query_id long, doc_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches for every hundredth document's whole text, among all documents."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return search(docs, docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
