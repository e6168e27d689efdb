"""Streaming versions of running aggregates.

Sources are read as file streams with declared schemas, so new files dropped into a
table folder are picked up by the next trigger.  No watermark is set: the results keep
every month, hour and session open for the whole stream, so state is bounded by the
number of keys, not by time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.scalars import offset_to_time
from foldwise.sources.schemas import SCHEMAS
from foldwise.sources.tables import table_path
from foldwise.streaming.sinks import latest_per_key, run_to_completion
from foldwise.workspace import is_local_path, join_path, run_dir


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a table folder.  A path naming a single Parquet file streams its
    folder filtered to that file name (file streams watch folders)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_local_path(path) and os.path.isfile(path.replace("file://", "")):
        folder, name = os.path.split(path.replace("file://", ""))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def monthly_item_units(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("item_cnt_day").isNotNull())
            .groupBy("date_block_num", "item_id")
            .agg(F.sum("item_cnt_day").alias("units"), F.count(F.lit(1)).alias("lines")))


def stream_monthly_item_units(spark: SparkSession, root: str, source: str | None = None,
                              out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running units and line counts per month and item over daily rows read as a stream
    (rows with NULL units skipped); returns the final totals table."""
    out_dir = out_dir or run_dir(spark, "stream_monthly_item_units")
    src = source or table_path(root, "daily_sales")
    agg = monthly_item_units(read_stream(spark, src, "daily_sales", max_files))
    run_to_completion(agg, join_path(out_dir, "updates"), join_path(out_dir, "checkpoint"))
    return latest_per_key(spark, join_path(out_dir, "updates"), ["date_block_num", "item_id"], ["units", "lines"])


STREAM_MONTHLY_ITEM_UNITS_SQL = """
SELECT date_block_num, item_id, sum(item_cnt_day) AS units, count(*) AS lines
FROM daily_sales WHERE item_cnt_day IS NOT NULL GROUP BY date_block_num, item_id
"""


def session_totals(stream: DataFrame) -> DataFrame:
    deduped = stream.dropDuplicates(["game_session", "event_count"])
    return deduped.groupBy("game_session").agg(
        F.max("installation_id").alias("installation_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.max("game_time").alias("_gt"),
    )


def stream_session_summary(spark: SparkSession, root: str, source: str | None = None,
                           out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-session distinct events, first and last timestamp and last game seconds over
    events read as a stream (copies of an event count once)."""
    out_dir = out_dir or run_dir(spark, "stream_session_summary")
    src = source or table_path(root, "learner_events")
    agg = session_totals(read_stream(spark, src, "learner_events", max_files))
    run_to_completion(agg, join_path(out_dir, "updates"), join_path(out_dir, "checkpoint"))
    out = latest_per_key(spark, join_path(out_dir, "updates"), ["game_session"],
                         ["installation_id", "events", "start", "end", "_gt"])
    return out.select("game_session", "installation_id", "events", "start", "end",
                      F.floor(F.col("_gt") / 1000).cast("long").alias("game_seconds"))


STREAM_SESSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (game_session, event_count) * FROM learner_events)
SELECT game_session, max(installation_id) AS installation_id, count(*) AS events, min(timestamp) AS start,
       max(timestamp) AS "end", CAST(floor(max(game_time) / 1000) AS BIGINT) AS game_seconds
FROM d GROUP BY game_session
"""


def hourly_velocity(stream: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", offset_to_time("TransactionDT")).cast("timestamp_ntz")
    return stream.groupBy("card1", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("TransactionAmt").alias("amount"))


def stream_card_hourly_velocity(spark: SparkSession, root: str, train_source: str | None = None,
                                test_source: str | None = None, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Payments and amount per card1 and hour over both payment tables read as one stream."""
    out_dir = out_dir or run_dir(spark, "stream_card_hourly_velocity")
    cols = ["card1", "TransactionDT", "TransactionAmt"]
    a = read_stream(spark, train_source or table_path(root, "card_txn_train"), "card_txn_train", max_files).select(*cols)
    b = read_stream(spark, test_source or table_path(root, "card_txn_test"), "card_txn_test", max_files).select(*cols)
    agg = hourly_velocity(a.unionByName(b))
    run_to_completion(agg, join_path(out_dir, "updates"), join_path(out_dir, "checkpoint"))
    return latest_per_key(spark, join_path(out_dir, "updates"), ["card1", "hour_start"], ["payments", "amount"])


STREAM_CARD_HOURLY_VELOCITY_SQL = """
WITH p AS (SELECT card1, TransactionDT, TransactionAmt FROM card_txn_train
           UNION ALL SELECT card1, TransactionDT, TransactionAmt FROM card_txn_test)
SELECT card1, date_trunc('hour', TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) AS hour_start,
       count(*) AS payments, sum(TransactionAmt) AS amount
FROM p GROUP BY ALL
"""
