"""From raw documents to token ids: the stages of a training corpus, run one after another.

Every stage is a function of ``(spark, docs, sf_dir)``.  Its result is written as Parquet and
read again as the next stage's documents, so a lost executor never costs more than a stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.language import UNDETERMINED, identify_languages
from foldwise.llm.lines import drop_recurring_lines
from foldwise.llm.mixing import mix_documents
from foldwise.llm.pieces import default_model, encode_documents
from foldwise.llm.rows import WORD, packed
from foldwise.llm.simhash import drop_near_duplicates
from foldwise.workspace import run_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; drop documents in none: without a text or without a letter."""
    found = identify_languages(packed(docs, "doc_id", "text", "lang")).filter(F.col("language.lang") != UNDETERMINED)
    return found.select(*(F.col("language.lang" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents have, then documents of which nothing is left."""
    cleaned = drop_recurring_lines(docs).filter(F.col("clean_text").rlike(WORD))
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of all sources up to their targets, some of them twice."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("identify language", identify_language),
    ("drop recurring lines", drop_lines),
    ("drop near duplicates", drop_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
