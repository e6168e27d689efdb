"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, zero to three bytes deep, with frozen counts.  A
byte seen after a context costs what its count says.  A new one costs an escape to the next
shorter context, from which the bytes already ruled out are excluded, so the probabilities
after every context sum to one and code lengths are exact.  A text's language is the one
whose tree codes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.contexts import CostTables, Counts, learn_contexts
from foldwise.llm.rows import table

UNDETERMINED = "und"
#: About how many labelled texts of each language the trees are fitted on.
SAMPLE_PER_LANGUAGE = 4000
#: Bytes of the longest context.
DEPTH = 3
#: A context is kept if it makes up this share of the sample.
LEAST_SHARE = 2.0**-18


def _predicted(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (rows), escaping to those of the ``shorter`` context."""
    seen = counts > 0
    total = counts.sum(1, keepdims=True)
    kinds = seen.sum(1, keepdims=True)
    open_mass = np.maximum(1 - np.where(seen, shorter, 0).sum(1, keepdims=True), 1e-12)
    weight = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
    return np.where(seen, counts / np.maximum(total + kinds, 1), weight * shorter / open_mass)


def fit_tables(counts: Counts) -> CostTables:
    """Cost tables of all languages in ``counts``."""
    tree, width = counts.tree, counts.n[0].shape[1]
    bits = np.empty((tree.n_ends, width, len(counts.labels)), np.float32)
    for k, ends in enumerate(counts.n):
        inner = tree.add_up(ends)
        for lo, hi in tree.levels:
            shorter = inner[tree.parent[lo:hi]] if lo else np.full((1, width), 1 / 256)
            inner[lo:hi] = _predicted(inner[lo:hi], shorter)
        full = _predicted(ends[: tree.n_full], inner[tree.end_parent[: tree.n_full]])
        bits[:, :, k] = -np.log2(np.concatenate([full, inner]))
    return CostTables(tree, counts.symbol, bits)


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, least_share: float = LEAST_SHARE) -> tuple[list[str], CostTables | None]:
    """Fit the trees on ``labelled`` (text, label), about ``sample`` texts for each label.

    Rows without a text or a label are left out.  The sample is drawn by a hash of the text, so
    repeated fits agree.
    """
    labelled = labelled.filter("label is not null and text is not null")
    sizes = labelled.groupBy("label").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.join(F.broadcast(sizes), "label").filter(draw < F.col("share"))  # a row for each language
    counts = learn_contexts(drawn, DEPTH, least_share)
    return counts.labels, fit_tables(counts) if counts.labels else None


def language_of(spark: SparkSession, languages: list[str], tables: CostTables | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for the whole of ``text``.

    ``score`` is the probability of the language given the text, all languages being as likely
    beforehand.  NULL, empty texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(tables)
    names = pa.array([*languages, UNDETERMINED], pa.string())
    kind = "struct<lang: string, score: double>"

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            bits = shared.value.score(column)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            known = pa.compute.is_valid(column).to_numpy(zero_copy_only=False)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.where(known, best, len(names) - 1))), pa.array(np.where(known, score, 0.0))], ["lang", "score"]
            )

    if not languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    predict.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # not deterministic for the planner: it would score every text again for each filter on the result
    return F.arrow_udf(predict, kind).asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def identify_languages(docs: DataFrame, **options) -> DataFrame:
    """Add the struct ``language`` (lang, score) to ``docs``, learning from its own labels.

    Texts whose id falls into a fixed fifth are kept out of training.
    """
    training = docs.filter(~held_out(F.col("doc_id"), 5, 0)).select("text", F.col("lang").alias("label"))
    languages, tables = fit_language_model(training, **options)
    return docs.select("*", language_of(docs.sparkSession, languages, tables, F.col("text")).alias("language"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with the fifth that no model has seen marked."""
    found = identify_languages(table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
