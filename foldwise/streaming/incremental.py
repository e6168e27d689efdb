"""An incremental totals table with a batch log.

Each applied batch produces a new version of the table (previous totals merged with the
batch's totals by key) and then appends ``(batch_id, version)`` to the log.  The log is the
commit point: a batch already in the log is skipped, so replaying a batch after a stop
changes nothing, and a version written without its log entry is simply never read.
Versions are immutable folders, so readers never see a half-written table.  The store
assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.workspace import join_path


class TotalsStore:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sums: Sequence[str],
                 schema: str):
        self.spark, self.path, self.keys, self.sums, self.schema = spark, path, list(keys), list(sums), schema
        self.log_path = join_path(path, "_batches")

    def _log(self) -> list:
        try:
            return self.spark.read.parquet(self.log_path).orderBy("seq").collect()
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise

    def applied(self) -> set[str]:
        return {r["batch_id"] for r in self._log()}

    def current(self) -> DataFrame:
        log = self._log()
        if not log:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(log[-1]["version"])

    def apply(self, batch_id: str, totals: DataFrame) -> bool:
        """Merge one batch's per-key totals; returns False when the batch was applied."""
        log = self._log()
        if batch_id in {r["batch_id"] for r in log}:
            return False
        prev = self.current() if log else self.spark.createDataFrame([], self.schema)
        merged = (prev.unionByName(totals.select(*self.keys, *self.sums))
                  .groupBy(*self.keys).agg(*[F.sum(s).alias(s) for s in self.sums]))
        merged = merged.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in self.schema.split(",")])
        version = join_path(self.path, f"v{len(log) + 1:06d}-{uuid.uuid4().hex[:8]}")
        merged.write.parquet(version)
        entry = self.spark.createDataFrame([(batch_id, version, len(log) + 1)], "batch_id string, version string, seq int")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return True
