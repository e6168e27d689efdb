"""Prefix tries of conversations: which openings are shared, by how many, and what storing them once saves.

A turn is known by a 128-bit hash of its role and text, a conversation by the path of its
turns' hashes.  Equal conversations merge first.  The paths are then cut into ranges, and every
task sorts the paths of its range as a padded matrix of turn ids.  Where a path first differs from
the one before it, new nodes start; runs of rows between such starts are the nodes of a depth,
and their figures are sums over the run.  Only nodes on the path that two neighbouring ranges
share lie in several ranges; their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.llm.rows import staged

#: Bytes of a turn's id.
ID_BYTES = 16
#: Turns that one task sorts, about 100 MB.
SHARD_TURNS = 1 << 20
#: Columns of the padded matrix held at a time; longer paths continue in further blocks.
BLOCK = 16
#: Shared nodes up to this many (about 100 bytes each) are broadcast to their children.
BROADCAST_NODES = 200_000
#: Rows of an output batch.
BATCH_ROWS = 1 << 16
#: Columns of a node, or of a range's part of it; keys are set for nodes that may lie in several ranges.
NODE = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("path_key", pa.string()), ("node_key", pa.binary()), ("parent_key", pa.binary())]
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): conv_id and ``turns``.

    ``turns`` is an array of (place, id, n_chars) in order of turn, NULL first; equal turn numbers go
    by role and text.  A NULL role or text counts as empty.  Rows without a conv_id belong to no
    conversation and are left out.  Texts are sorted on disk where needed; only ids are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "said_by", "said"))
    placed = rows.filter("conv_id is not null").select("conv_id", "turn", role.alias("said_by"), text.alias("said")).withColumn("place", place)
    turn = F.struct(
        "place",
        F.md5(F.concat_ws(":", F.length("said_by"), "said_by", "said")).alias("id"),
        F.length("said").cast("long").alias("n_chars"),
    )
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def path_keys(conversations: DataFrame) -> DataFrame:
    """``conversations`` (conv_id, turns) as conv_id, path (the ids of all turns), chars and path_key, a hash of the path."""
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    paths = conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["n_chars"]).alias("chars"))
    return paths.withColumn("path_key", F.md5("path"))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at the start."""
    n = min(len(a), len(b)) // ID_BYTES
    x, y = (np.frombuffer(p, "S16", n) for p in (a, b))
    return int(np.append(x != y, True).argmax())


class Shard:
    """The distinct paths of one range, sorted.  ``before`` and ``after`` are the paths next to the range, if any."""

    def __init__(self, rows: pa.Table, before: bytes | None, after: bytes | None):
        path = pa.concat_arrays([c.cast(pa.large_binary()) for c in rows["path"].chunks])
        chars = pa.concat_arrays([c.cast(pa.large_list(pa.int64())) for c in rows["chars"].chunks])
        offsets = np.frombuffer(path.buffers()[1], np.int64, len(path) + 1, path.offset * 8)
        self.ids = np.frombuffer(path.buffers()[2] or b"", ">u8", offsets[-1] // 8).astype(np.uint64).reshape(-1, 2)
        self.start, self.length = offsets[:-1] // ID_BYTES, np.diff(offsets) // ID_BYTES
        order = self._order()
        self.start, self.length = self.start[order], self.length[order]
        taken = chars.take(pa.array(order))
        self.total = np.concatenate([[0], np.cumsum(taken.flatten().to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.at = np.cumsum(self.length) - self.length
        self.weight, self.first = (rows[c].to_numpy()[order] for c in ("n", "first"))
        self.keys = pa.concat_arrays(rows["path_key"].chunks).take(pa.array(order))
        ends = [path[int(order[k])].as_py() for k in (0, -1)]
        self.common = self._common()
        self.common[0] = -1 if before is None else _shared(before, ends[0])
        self.open_after = -1 if after is None else _shared(ends[1], after)
        self.border = [self._prefix_keys(ends[0], self.common[0]), self._prefix_keys(ends[1], self.open_after)]

    def _cells(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """Turn ids ``depth`` to ``depth + BLOCK`` of ``rows``, padded with zeros: rows x BLOCK x 2."""
        place = depth + np.arange(BLOCK)
        held = place < self.length[rows, None]
        cells = np.zeros((len(rows), BLOCK, 2), np.uint64)
        cells[held] = self.ids[(self.start[rows, None] + place)[held]]
        return cells

    def _order(self) -> np.ndarray:
        """Rows in order of their paths: from the last block of columns to the first, each sort keeps the order of the one before."""
        by_length = np.argsort(self.length, kind="stable")
        bounds = np.searchsorted(self.length[by_length], np.arange(0, self.length.max() + BLOCK + 1, BLOCK), "right")
        order = np.zeros(0, np.int64)
        for k in range(len(bounds) - 2, -1, -1):
            rows = np.concatenate([by_length[bounds[k] : bounds[k + 1]], order])
            order = rows[np.lexsort(self._cells(rows, k * BLOCK).reshape(len(rows), -1).T[::-1])] if len(rows) else rows
        return np.concatenate([by_length[: bounds[0]], order])

    def _common(self) -> np.ndarray:
        """Number of turns that each row shares with the row before it."""
        common = np.zeros(len(self.length), np.int64)
        rows, depth = np.arange(1, len(common)), 0
        while len(rows):
            differs = (self._cells(rows, depth) != self._cells(rows - 1, depth)).any(2)
            changed = np.logical_or.accumulate(differs, axis=1)
            common[rows] += (~changed).sum(1)
            rows, depth = rows[~changed[:, -1]], depth + BLOCK
        return common

    @staticmethod
    def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
        """Keys of the nodes on ``path`` down to ``depth``; none for -1."""
        state, keys = hashlib.md5(usedforsecurity=False), []
        for d in range(depth + 1):
            state.update(path[ID_BYTES * (d - 1) : ID_BYTES * d] if d else b"")
            keys.append(state.digest())
        return keys

    def nodes(self) -> Iterator[list]:
        """Columns of :data:`NODE` for the nodes of each depth, from the root down."""
        common, length, weight, total = self.common, self.length, self.weight, self.total
        leaf = np.append(common[1:], self.open_after) < length
        end = self.at + length
        rows, run = np.arange(len(length)), np.zeros(len(length), np.int64)
        parent, parent_key = np.full(1, None, object), np.full(1, None, object)
        for depth in range(int(length.max()) + 1):
            held = length[rows] >= depth
            rows, run = rows[held], run[held]
            fresh = common[rows] < depth
            fresh[0] = True
            starts = np.flatnonzero(fresh)
            own = self.at[rows] + max(depth - 1, 0)
            once = np.maximum(own, self.at[rows] + np.maximum(common[rows], 0))
            saved = weight[rows] * (total[end[rows]] - total[own]) - (total[end[rows]] - total[once])
            child = (length[rows] > depth) & (common[rows] <= depth)
            figures = [np.add.reduceat(x.astype(np.int64), starts) for x in (weight[rows], child, leaf[rows], saved)]
            conv, key = np.minimum.reduceat(self.first[rows], starts), np.full(len(starts), None, object)
            for side, keys in zip((0, -1), self.border, strict=True):
                if depth < len(keys):
                    key[side] = keys[depth]
            ends = pc.if_else(pa.array(length[rows[starts]] == depth), self.keys.take(pa.array(rows[starts])), pa.scalar(None, pa.string()))
            above = run[starts]
            yield [conv, np.full(len(starts), depth), parent[above], *figures, ends, key, parent_key[above]]
            parent, parent_key, run = conv, key, np.cumsum(fresh) - 1


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the prefix trie of ``conversations`` (conv_id, turns as from :func:`gather_turns`).

    A node stands for the conversations that begin with the same turns.  Its name is ``conv_id``, the
    smallest of them, with ``depth``, the number of those turns.  Further columns: parent_conv_id (NULL
    for the root), n_convs, n_children, n_leaves (childless nodes below it, itself included), saved_tokens
    (characters saved below it by storing each node's last turn once) and path_key, the
    key of :func:`path_keys` of the conversations that end there, NULL where none does.

    Conversations without turns end at the root.  Conversations given twice count twice; no
    conversations have no nodes.
    """
    spark = conversations.sparkSession
    grouped = path_keys(conversations).groupBy("path", "path_key")
    paths = staged(grouped.agg(F.first("chars").alias("chars"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")))
    n_shards = 1 + (paths.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // shard_turns
    n_shards = max(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    paths = staged(paths.repartitionByRange(n_shards, "path"))
    ends = paths.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    borders = sorted((bytes(r["low"]), bytes(r["high"])) for r in ends.collect())
    known = spark.sparkContext.broadcast(borders)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(rows)
        place = bisect_left(known.value, (pc.min(table["path"]).as_py(),))
        before = known.value[place - 1][1] if place else None
        after = known.value[place + 1][0] if place + 1 < len(known.value) else None
        held, size = [], 0
        for columns in Shard(table, before, after).nodes():
            held.append(pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NODE.types, strict=True)], schema=NODE))
            size += len(columns[0])
            if size >= BATCH_ROWS:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches(BATCH_ROWS)
                held, size = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches(BATCH_ROWS)

    parts = staged(paths.mapInArrow(build, from_arrow_schema(NODE)))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = parts.filter("node_key is not null").groupBy("node_key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("path_key").alias("path_key"), F.max("parent_key").alias("parent_key")
    )
    shared = staged(shared)
    small = sum(_shared(a[1], b[0]) + 1 for a, b in pairwise(borders)) <= BROADCAST_NODES
    above = shared.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    nodes = parts.filter("node_key is null").unionByName(shared, allowMissingColumns=True)
    nodes = nodes.join(F.broadcast(above) if small else above, "parent_key", "left")
    parent = F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", "path_key")
