"""SentencePiece encoding and decoding of whole corpora.

Encodes with a SentencePiece model of type BPE exactly as its own library does: neighbouring
symbols merge in order of score until no merge is left.  No piece has a space marker after
another character, so no merge crosses the start of a word.  Giant documents are therefore
cut there into parts, which Spark encodes independently, and the ids of a document's parts
are its ids.  The model file is read once, by the program that starts the job.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from foldwise.llm.rows import ranges, table

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Characters after which a document's next word starts a new part.
PART_CHARS = 1 << 18
#: Characters up to which words merge together; longer ones merge one by one.
SHORT = 64
#: Bytes of known words and their ids, roughly, beyond which a worker forgets them.
HELD_BYTES = 1 << 26
#: What a word takes beside its characters and ids.
WORD_BYTES = 200
#: Characters of the texts that are split into words at once.
CHUNK_CHARS = 1 << 20


class Merges:
    """All merges of a model as sorted arrays.  A piece's code is its place in ``pieces``."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        code = {piece: k for k, piece in enumerate(pieces)}
        self.n = len(code)
        self.ids = np.array([k for k, _ in pieces.values()], np.int32)
        self.of_character = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, k in code.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = k
        self.of_character[ord(" ")] = self.of_character[ord(SPACE)]
        halves = ((piece, piece[:k], piece[k:]) for piece in pieces for k in range(1, len(piece)))
        found = sorted((code[a] * self.n + code[b], -pieces[both][1], code[both]) for both, a, b in halves if a in code and b in code)
        none = (self.n**2, inf, -1)  # stands for neighbours that don't merge
        self.pair, self.cost, self.whole = map(np.array, zip(*found, none, strict=True))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of the merges that join ``left`` and ``right``."""
        pair = left.astype(np.int64) * self.n + right
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, at, len(self.pair) - 1)

    def apply(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each row of ``codes``, a word's characters.  Yields row numbers and their codes, by length."""
        rows = np.arange(len(codes))
        at = self.find(codes[:, :-1], codes[:, 1:])
        while len(rows) and codes.shape[1] > 1:
            cost = self.cost[at]
            k = cost.argmin(1)  # the leftmost of equal merges
            more = cost[np.arange(len(rows)), k] < inf
            yield rows[~more], codes[~more]
            rows, codes, at, k = rows[more], codes[more], at[more], k[more]
            n = np.arange(len(rows))
            codes[n, k] = self.whole[at[n, k]]
            codes, at = _without(codes, k + 1), _without(at, k)
            for shift in (-1, 0):  # the joined symbol has new neighbours on both sides
                j = k + shift
                m = n[(j >= 0) & (j < at.shape[1])]
                at[m, j[m]] = self.find(codes[m, j[m]], codes[m, j[m] + 1])
        yield rows, codes


def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``matrix`` without one ``column`` in each row."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), column] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


@dataclass
class PieceModel:
    """Pieces that merges can make, with id and score; the id of each byte; every id's bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    spelled: list[bytes]

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file.  It must be of type BPE, with byte fallback and no normalisation but a first space."""
        own = SentencePieceProcessor(model_file=path)
        sample = "Aﬁ ①  éé\t x "
        names = [own.id_to_piece(k) for k in range(own.vocab_size())]
        bytes_at = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        crossing = any(SPACE in name.lstrip(SPACE) for name in names)
        if own.normalize(sample) != SPACE + sample.replace(" ", SPACE) or not all(map(own.is_byte, bytes_at)) or crossing:
            raise ValueError(f"{path} needs normalisation or has no pieces for single bytes")
        plain = [k for k in range(len(names)) if not (own.is_control(k) or own.is_unknown(k) or own.is_byte(k) or own.is_unused(k))]
        spelled = [b""] * len(names)
        for k in plain:
            spelled[k] = names[k].replace(SPACE, " ").encode()
        for b, k in enumerate(bytes_at):
            spelled[k] = bytes([b])
        return PieceModel({names[k]: (k, own.get_score(k)) for k in plain}, bytes_at, spelled)

    def merge(self, word: str) -> list[int]:
        """Ids of one word of any length.  Holds the possible merges in a heap, so the work is n log n."""
        symbols: list[str | None] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        pieces, found = self.pieces, []
        for k in range(len(word) - 1):
            if hit := pieces.get(word[k : k + 2]):
                found.append((-hit[1], k, k + 1, word[k : k + 2]))
        heapify(found)
        while found:
            _, left, right, joined = heappop(found)
            if symbols[left] is None or symbols[right] is None or after[left] != right or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, None
            after[left] = right = after[right]
            if right < len(symbols):
                before[right] = left
            for a, b in ((before[left], left), (left, right)):
                if a >= 0 and b < len(symbols) and (hit := pieces.get(both := symbols[a] + symbols[b])):
                    heappush(found, (-hit[1], a, b, both))
        ids = []
        for symbol in filter(None, symbols):
            hit = pieces.get(symbol)
            ids += [hit[0]] if hit else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    @cached_property
    def encoder(self) -> Encoder:
        """Remembers words as long as a worker holds the model."""
        return Encoder(self)

    @cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, end to end, and where each id's begin."""
        return np.frombuffer(b"".join(self.spelled), np.uint8), np.cumsum([0, *map(len, self.spelled)])

    def decode(self, ids: np.ndarray, first: bool = True) -> bytes:
        """The text's UTF-8 bytes.  Equal to what was encoded, but a space marker comes back as a space."""
        letters, start = self._letters
        text = letters[ranges(start[ids], start[ids + 1])[0]].tobytes()
        return text[1:] if first else text


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Turns texts into ids with a ``model`` and remembers the ids of their words."""

    def __init__(self, model: PieceModel):
        self.model, self.merges = model, Merges(model.pieces)
        alone = "" if any("\n" in piece for piece in model.pieces) else "\n"
        self.words = re.compile(f" *[^ {alone}]+| +|\n+")
        self.forget()

    def forget(self) -> None:
        self.number, self.characters = Numbers(), 0
        self.start, self.end, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Merge the words that have a number but no ids yet."""
        new = list(islice(self.number, len(self.start), None))
        self.characters += sum(map(len, new))
        size, order, ids = np.zeros(len(new), np.int64), [np.zeros(0, np.int64)], [self.ids]
        for length, group in groupby(sorted(range(len(new)), key=lambda k: len(new[k])), lambda k: len(new[k])):
            single = own = np.fromiter(group, np.int64)
            if length <= SHORT:
                codes = self.merges.of_character[np.array([new[k] for k in own], f"U{length}").view(np.uint32).reshape(-1, length)]
                known = (codes >= 0).all(1)
                single, own = own[~known], own[known]
                for rows, merged in self.merges.apply(codes[known]):
                    order.append(own[rows])
                    size[own[rows]] = merged.shape[1]
                    ids.append(self.merges.ids[merged].ravel())
            for k in single:
                ids.append(np.array(self.model.merge(new[k].replace(" ", SPACE)), np.int32))
                size[k] = len(ids[-1])
            order.append(single)
        order = np.concatenate(order)
        end = np.empty(len(new), np.int64)
        end[order] = len(self.ids) + np.cumsum(size[order])
        self.start, self.end = np.append(self.start, end - size), np.append(self.end, end)
        self.ids = np.concatenate(ids)

    def encode(self, texts: Iterable[str], first: Iterable[bool]) -> list[np.ndarray]:
        """Ids of each text.  ``first`` tells which begin a document; the model puts a space before those."""
        if WORD_BYTES * len(self.number) + 2 * self.characters + 4 * len(self.ids) > HELD_BYTES:
            self.forget()
        found = []
        for text, begins in zip(texts, first, strict=True):
            words = self.words.findall((" " if begins and text else "") + text.replace(SPACE, " "))
            found.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self._learn()
        return [self.ids[ranges(self.start[k], self.end[k])[0]] for k in found]


def _chunks(texts: pa.Array, parts: pa.Array) -> Iterator[tuple[list[str], list[bool]]]:
    """Texts of about ``CHUNK_CHARS`` characters together, and whether each begins a document."""
    own, first, size = [], [], 0
    for text, part in zip(texts, parts.to_pylist(), strict=True):
        own.append(text.as_py() or "")
        first.append(part == 0)
        size += len(own[-1])
        if size >= CHUNK_CHARS:
            yield own, first
            own, first, size = [], [], 0
    yield own, first


def encode_column(spark: SparkSession, model: PieceModel, text: Column, part: Column) -> Column:
    """``ids`` of a column of texts, and whether they decode to it (``restored``); NULL has no ids."""
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = shared.value
        for texts, parts in batches:
            ids, restored = [np.zeros(0, np.int32)], []
            for chunk, first in _chunks(texts, parts):
                found = own.encoder.encode(chunk, first)
                restored += [own.decode(x, f) == text.replace(SPACE, " ").encode() for x, f, text in zip(found, first, chunk, strict=True)]
                ids += found
            ends = np.cumsum([len(x) for x in ids])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.StructArray.from_arrays([lists, pa.array(restored)], ["ids", "restored"])
        own.encoder.forget()  # the worker may go on to other work

    encode.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "struct<ids: array<int>, restored: boolean>")(text, part)


def encode_documents(docs: DataFrame, model: PieceModel, part_chars: int = PART_CHARS) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text): doc_id, part, ids, restored.

    A text has one row, part 0, unless it is longer than ``part_chars``; then its next parts follow.
    NULL and empty texts have one row without ids.
    """
    size = min(part_chars, 65535)
    body = f"(?s)(?:.{{{size}}}){{{max(1, part_chars // size)}}}[ {SPACE}]*+[^ {SPACE}]*+|.+"
    text = F.coalesce("text", F.lit(""))
    cut = F.when(F.length(text) <= part_chars, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(body), F.lit(0)))
    parts = docs.select("doc_id", F.posexplode(cut).alias("part", "text"))
    found = encode_column(docs.sparkSession, model, F.col("text"), F.col("part"))
    return parts.select("doc_id", "part", found.alias("found")).select("doc_id", "part", "found.*")


def default_model() -> PieceModel:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, each checked to decode to its text."""
    return encode_documents(table(spark, sf_dir, "documents"), default_model())
