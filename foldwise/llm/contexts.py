"""Byte context trees: counting what follows every context, and scoring texts by table.

The byte-level models of this package predict a byte from the bytes before it.  Training
counts every run of ``depth + 1`` bytes with Spark.  Contexts that are frequent enough form a
tree, of a size set by a parameter and not by the corpus.  A model turns the tree's counts
into frozen statistics: the cost in bits of every byte at every end of the tree.  Scoring
walks the tree for all bytes of an Arrow batch at once, so it costs a few table lookups per
byte and no per-row Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.rows import staged

#: Bytes handled at once by one task, which bounds its memory whatever a text's length.
BLOCK = 1 << 20
#: Different runs that a counting task holds before it passes their counts on.
HELD_RUNS = 1 << 21

Prepare = Callable[[pa.Array], pa.Array]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow string column, end to end, and where each row starts (n + 1 offsets).

    A NULL has no bytes.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(data: np.ndarray, starts: np.ndarray, depth: int) -> Iterator[tuple[int, int, Callable[[int], np.ndarray]]]:
    """Cut ``data`` into blocks: (from, to, back).

    ``back(k)`` has, for every byte of the block, the byte k places before it, up to ``depth``.
    Places before a text's start hold 0, so no context reaches into the text before.
    """
    begins = starts[:-1][np.diff(starts) > 0]
    for lo in range(0, len(data), BLOCK):
        hi = min(lo + BLOCK, len(data))
        part = np.zeros(hi - lo + depth, np.uint8)
        part[max(0, depth - lo) :] = data[max(0, lo - depth) : hi]
        near = begins[(begins > lo - depth) & (begins < hi)] - lo

        def back(k: int, part: np.ndarray = part, near: np.ndarray = near) -> np.ndarray:
            before = part[depth - k : len(part) - k].copy()
            for j in range(k):  # the j-th byte of a text has only j bytes before it
                at = near + j
                before[at[(at >= 0) & (at < len(before))]] = 0
            return before

        yield lo, hi, back


def count_runs(texts: DataFrame, depth: int, prepare: Prepare) -> DataFrame:
    """Count every run of ``depth + 1`` bytes in ``texts`` (label, text): columns label, run, n.

    ``run`` packs the bytes with the latest lowest.  Tasks add up their own texts before anything
    is shuffled.
    """

    def merged(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for label, parts in held.items():
            runs, n = _add_up(parts)
            labels = pa.array([label], pa.string()).take(pa.array(np.zeros(len(runs), np.int32)))
            yield pa.RecordBatch.from_arrays([labels, pa.array(runs), pa.array(n)], ["label", "run", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            labels = batch.column(0).dictionary_encode()
            for k, label in enumerate(labels.dictionary.to_pylist()):
                own = batch.column(1).filter(pa.compute.equal(labels.indices, k))
                for _, _, back in blocks(*text_bytes(prepare(own)), depth):
                    runs = back(0).astype(np.int64)
                    for d in range(1, depth + 1):
                        runs |= back(d).astype(np.int64) << (8 * d)
                    parts = held.setdefault(label, [])
                    parts.append(np.unique(runs, return_counts=True))
                    if len(parts) >= 16:
                        held[label] = [_add_up(parts)]
            if sum(len(p[0]) for parts in held.values() for p in parts) > HELD_RUNS:
                yield from merged(held)
                held = {}
        yield from merged(held)

    counts = texts.select("label", "text").mapInArrow(count, "label string, run long, n long")
    return counts.groupBy("label", "run").agg(F.sum("n").alias("n"))


def _add_up(parts: list) -> tuple[np.ndarray, np.ndarray]:
    runs, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return runs, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


class ContextTree:
    """The frequent contexts, each below the context that lacks its oldest byte.

    Inner nodes are numbered from 0, the root, by depth.  Walking ends in one of ``n_ends``
    ends: a context of full depth, or the rest of an inner node, where all its rarer longer
    contexts meet.  ``parent`` has the node above each inner node, ``end_parent`` that above each
    end; the first ``n_full`` ends are those of full depth.  ``levels`` has the inner nodes of each
    depth as (from, to).
    """

    def __init__(self, depth: int, contexts: dict[int, np.ndarray]):
        self.depth = depth
        keys = [np.zeros(1, np.int64), *(np.sort(contexts.get(d, np.zeros(0, np.int64))) for d in range(1, depth + 1))]
        used = np.unique(np.concatenate([k >> (8 * (d - 1)) for d, k in enumerate(keys) if d]))
        self.kind = np.full(256, len(used), np.int32)  # one class for all bytes in no context
        self.kind[used] = np.arange(len(used))
        edges = np.cumsum([0, *map(len, keys)])
        self.levels = list(zip(edges[:-2], edges[1:-1], strict=True))
        self.n_inner, self.n_full = int(edges[-2]), len(keys[-1])
        self.n_ends = self.n_full + self.n_inner
        rest = self.n_inner + self.n_full + np.arange(self.n_inner, dtype=np.int32)
        self.child = np.repeat(rest[:, None], len(used) + 1, axis=1)
        above = [np.zeros(1, np.int64)]
        for d in range(1, depth + 1):
            shorter = keys[d] & ((1 << (8 * (d - 1))) - 1)
            above.append(edges[d - 1] + np.searchsorted(keys[d - 1], shorter))
            self.child[above[d], self.kind[keys[d] >> (8 * (d - 1))]] = edges[d] + np.arange(len(keys[d]))
        self.parent = np.concatenate(above[:-1])
        self.end_parent = np.concatenate([above[-1], np.arange(self.n_inner)])

    def walk(self, back: Callable[[int], np.ndarray]) -> np.ndarray:
        """The end that each byte's context leads to."""
        kinds = self.child.shape[1]
        table = self.child.reshape(-1)
        node = table[self.kind[back(1)]]
        for k in range(2, self.depth + 1):
            inner = np.flatnonzero(node < self.n_inner)
            node[inner] = table[node[inner] * kinds + self.kind[back(k)][inner]]
        return node - self.n_inner

    def add_up(self, ends: np.ndarray) -> np.ndarray:
        """Counts of every inner node, from those of the ends (rows)."""
        inner = np.zeros((self.n_inner, ends.shape[1]))
        np.add.at(inner, self.end_parent, ends)
        for lo, hi in self.levels[:0:-1]:
            np.add.at(inner, self.parent[lo:hi], inner[lo:hi])
        return inner


@dataclass
class Counts:
    """What follows each end of ``tree``: ``n[label][end, column]``.

    ``symbol`` maps a byte to its column; bytes never seen share the last column.
    """

    tree: ContextTree
    labels: list[str]
    symbol: np.ndarray
    n: list[np.ndarray]


def learn_contexts(texts: DataFrame, depth: int, least_share: float, prepare: Prepare = lambda column: column) -> Counts:
    """Count what follows the frequent contexts of ``texts`` (label, text).

    A context is kept if it is at least ``least_share`` of all bytes.  At most 1 / least_share
    contexts of each depth can be that frequent, which bounds what reaches the driver.
    """
    runs = staged(count_runs(texts, depth, prepare))
    total = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    d = F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("d")
    context = F.expr("(run >> 8) & ((1L << (8 * d)) - 1)")
    frequent = runs.select("run", "n", d).groupBy("d", context.alias("context")).agg(F.sum("n").alias("n"))
    kept = frequent.filter(F.col("n") >= max(2.0, total * least_share)).select("d", "context").toPandas()
    tree = ContextTree(depth, {k: own["context"].to_numpy() for k, own in kept.groupby("d")})
    shared = texts.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.column(1).to_numpy()
            ends = shared.value.walk(lambda k: (run >> (8 * k)) & 255)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends), pa.array(run & 255), batch.column(2)], ["label", "end", "byte", "n"])

    placed = runs.mapInArrow(place, "label string, end int, byte long, n long")
    found = placed.groupBy("label", "end", "byte").agg(F.sum("n").alias("n")).toPandas()
    seen = np.unique(found["byte"].to_numpy(np.int64))
    symbol = np.full(256, len(seen), np.int32)
    symbol[seen] = np.arange(len(seen))
    labels, width = sorted(found["label"].unique()), int(symbol.max()) + 1
    cell = found["end"].to_numpy(np.int64) * width + symbol[found["byte"].to_numpy(np.int64)]
    n = [np.bincount(cell[own], found["n"].to_numpy()[own], tree.n_ends * width).reshape(-1, width) for own in (found["label"].to_numpy() == x for x in labels)]
    return Counts(tree, labels, symbol, n)


@dataclass
class CostTables:
    """Bits of each byte at each end of a context tree: ``bits[end, column]``, one for each model."""

    tree: ContextTree
    symbol: np.ndarray
    bits: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """Total bits of each text under each model, as (texts, models)."""
        data, starts = text_bytes(column)
        total = np.zeros((len(starts) - 1, self.bits.shape[2]))
        width = self.bits.shape[1]
        flat = self.bits.reshape(-1, self.bits.shape[2])
        for lo, hi, back in blocks(data, starts, self.tree.depth):
            costs = flat[self.tree.walk(back) * width + self.symbol[back(0)]]
            first = np.searchsorted(starts, lo, "right") - 1
            last = np.searchsorted(starts, hi, "left")
            edges = np.clip(starts[first:last], lo, hi) - lo
            full = np.flatnonzero(np.diff(np.append(edges, hi - lo)))
            total[first + full] += np.add.reduceat(costs, edges[full], axis=0, dtype=np.float64)
        return total
