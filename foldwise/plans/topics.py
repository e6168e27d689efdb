"""Topic features: each value of a payment column described by the values seen with it.

For two columns, every value of the first is a document whose words are the second column's
values on the same payments.  A topic model with few topics turns each document into a short
vector, which a model can read where the values themselves are too many.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, permutations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.scalars import render_key_part
from foldwise.operators.encode import label_vocabulary
from foldwise.plans import payments as PAY
from foldwise.sources.tables import save_stage
from foldwise.workspace import join_path, run_dir

COLUMNS = ["ProductCD", "M4", "card4", "card5", "uid", "uid2", "uid3"]
TOPICS = 3
#: Places of a word vector at most, which bounds a model's size whatever the number of card holders.
WORD_PLACES = 1 << 16
#: Models fitted at the same time.
PARALLEL_FITS = 8

PAIR = ["value_column", "word_column"]


def seen_together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows have each value of one column with each value of another, both ways round:
    value_column, word_column, value, word, n.

    Every pair of columns is counted once, within tasks first, and then turned around.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("value_column"), F.lit(b).alias("word_column"), F.col(a).alias("value"), F.col(b).alias("word"))
        for a, b in combinations(columns, 2)]))
    counts = rows.select(pairs.alias("p")).select("p.*").groupBy(*PAIR, "value", "word").agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(
        F.struct(*PAIR, "value", "word"),
        F.struct(F.col("word_column").alias("value_column"), F.col("value_column").alias("word_column"), F.col("word").alias("value"), F.col("value").alias("word"))))
    return counts.select(sides.alias("p"), "n").select("p.*", "n")


def word_vectors(counts: DataFrame, vocabulary: DataFrame, path: str, places: int = WORD_PLACES) -> DataFrame:
    """Store one sparse vector of word counts for each value below ``path``: value_column, word_column,
    value, payments, features.

    ``vocabulary`` (column, value, code) numbers the words of each column.  A vector has a place for
    each word, ``places`` at most; only beyond that do words share places.  Vectors are written as
    their parts and read back as vectors, so no row passes through Python.
    """
    sizes = vocabulary.groupBy("column").agg(F.least(F.count(F.lit(1)), F.lit(places)).cast("int").alias("size"))
    words = vocabulary.join(F.broadcast(sizes), "column").select(  # one row for each column
        F.col("column").alias("word_column"), F.col("value").alias("word"), F.pmod("code", F.lit(places)).alias("place"), "size")
    merged = counts.join(words, ["word_column", "word"]).groupBy(*PAIR, "value", "size", "place").agg(F.sum("n").alias("n"))
    entries = F.array_sort(F.collect_list(F.struct("place", F.col("n").cast("double").alias("n"))))  # at most ``places`` long
    docs = merged.groupBy(*PAIR, "value", "size").agg(F.sum("n").alias("payments"), entries.alias("e"))
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), "size", F.col("e.place").alias("indices"), F.col("e.n").alias("values"))
    save_stage(docs.select(*PAIR, "value", "payments", sparse.alias("features")), path, partition_by=PAIR)
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("payments", T.LongType()), T.StructField("features", VectorUDT()),
                           *[T.StructField(c, T.StringType()) for c in PAIR]])
    return counts.sparkSession.read.schema(schema).parquet(path)


def topic_weights(docs: DataFrame, columns: list[str], topics: int = TOPICS, rounds: int = 10, seed: int = 31) -> DataFrame:
    """Fit one topic model for each ordered pair of ``columns``, several at a time, and weigh its values."""

    def one(pair: tuple[str, str]) -> DataFrame:
        own = docs.where((F.col("value_column") == pair[0]) & (F.col("word_column") == pair[1]))
        kept = own.select("features").persist()  # read once a round
        try:
            model = LDA(k=topics, maxIter=rounds, seed=seed, subsamplingRate=1.0, learningOffset=1.0, topicConcentration=0.01).fit(kept)
        finally:
            kept.unpersist()
        weights = vector_to_array("topicDistribution")
        return model.transform(own).select(*PAIR, "value", "payments", *[weights[i].alias(f"topic_{i + 1}") for i in range(topics)])

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        found = list(pool.map(one, permutations(columns, 2)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def join_weights(rows: DataFrame, weights: DataFrame, columns: list[str], topics: int = TOPICS) -> DataFrame:
    """``rows`` with the topic weights of their values: columns like ``card4_by_uid_topic_1``."""
    for c in columns:
        words = [w for w in columns if w != c]
        wide = weights.where(F.col("value_column") == c).groupBy(F.col("value").alias(c)).agg(*[
            F.max(F.when(F.col("word_column") == w, F.col(f"topic_{i}"))).alias(f"{c}_by_{w}_topic_{i}") for w in words for i in range(1, topics + 1)])
        rows = rows.join(wide, c, "left")
    return rows


def payment_topic_features(spark: SparkSession, root: str) -> DataFrame:
    """Three topic weights for every value of seven card and product columns, by each other column.

    The weights are also joined to all payments and stored in the run's folder ``payments``.
    """
    out_dir = run_dir(spark, "payment_topic_features")
    keyed = PAY.holder_keys(PAY.pooled_payments(spark, root))
    keyed = keyed.select("split", PAY.ID, *[render_key_part(c).alias(c) for c in COLUMNS])
    docs = word_vectors(seen_together(keyed, COLUMNS), label_vocabulary(keyed, COLUMNS), join_path(out_dir, "words"))
    save_stage(topic_weights(docs, COLUMNS), join_path(out_dir, "weights"))
    weights = spark.read.parquet(join_path(out_dir, "weights"))
    save_stage(join_weights(keyed, weights, COLUMNS), join_path(out_dir, "payments"))
    return weights
