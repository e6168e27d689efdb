"""Idempotent sink for streaming aggregates.

Streaming aggregations run in ``update`` mode: each micro-batch emits the keys whose
totals changed.  :func:`write_updates` stores a batch under its batch id (overwriting the
same folder if a batch is replayed after a failure), and :func:`latest_per_key` reads the
newest row of every key.  Together they give exactly-once results in plain Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.workspace import join_path


def write_updates(path: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))
    return sink


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row with the highest batch id for each key."""
    updates = spark.read.parquet(path)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(stream: DataFrame, out_path: str, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, checkpointing offsets and state, then stop."""
    q = (stream.writeStream.outputMode(mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(write_updates(out_path))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
