"""Helpers shared by the corpus operators: words, row keys and staged tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.workspace import checkpoint_root

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def packed(df: DataFrame, *keys: Column) -> DataFrame:
    """``df`` as one struct column ``row`` beside ``keys``.

    Whatever columns the caller's table has, none can clash with an operator's own;
    ``select("row.*")`` restores them.
    """
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), *keys)


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart different texts stored under one id."""
    return F.xxhash64(text)


def ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the ranges, end to end, and the range that each comes from."""
    n = end - start
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + start[of], of
