"""Streaming and incremental jobs: results over several arriving files equal the batch
answer, and replaying a batch changes nothing."""

import os
import tempfile

import pytest

import pyarrow.parquet as pq

from foldwise.plans import sales
from foldwise.streaming import jobs
from foldwise.streaming.incremental import TotalsStore
from tests.conftest import assert_same, duck


def _split_into_files(src: str, parts: int) -> str:
    """Write the table as several files, latest rows first, to mimic late arrivals."""
    folder = tempfile.mkdtemp(prefix="foldwise-stream-")
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i, start in enumerate(reversed(range(0, n, step))):
        pq.write_table(table.slice(start, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_stream_units_over_several_files(spark, odd_dir):
    folder = _split_into_files(os.path.join(odd_dir, "daily_sales.parquet"), 4)
    out = jobs.stream_monthly_item_units(spark, odd_dir, source=folder, max_files=1)
    assert_same(out, duck(odd_dir), jobs.STREAM_MONTHLY_ITEM_UNITS_SQL)


def test_stream_sessions_over_several_files(spark, odd_dir):
    folder = _split_into_files(os.path.join(odd_dir, "learner_events.parquet"), 3)
    out = jobs.stream_session_summary(spark, odd_dir, source=folder, max_files=1)
    assert_same(out, duck(odd_dir), jobs.STREAM_SESSION_SUMMARY_SQL)


def test_stream_card_velocity(spark, odd_dir):
    out = jobs.stream_card_hourly_velocity(spark, odd_dir)
    assert_same(out, duck(odd_dir), jobs.STREAM_CARD_HOURLY_VELOCITY_SQL)


def test_upsert_matches_whole_input_and_ignores_replay(spark, odd_dir):
    for batches, order in ((4, None), (7, (3, 0, 6, 2, 5, 1, 4))):
        out = sales.upsert_monthly_totals(spark, odd_dir, batches=batches, order=order, replay=2)
        assert_same(out, duck(odd_dir), sales.UPSERT_MONTHLY_TOTALS_SQL)


def test_upsert_refuses_an_order_that_skips_batches(spark, odd_dir):
    with pytest.raises(ValueError):
        sales.upsert_monthly_totals(spark, odd_dir, batches=8, order=(2, 0, 3, 1))


def test_store_skips_applied_batch(spark):
    path = tempfile.mkdtemp(prefix="foldwise-store-")
    store = TotalsStore(spark, os.path.join(path, "t"), ["k"], ["v"], "k int, v double")
    batch = spark.createDataFrame([(1, 2.0), (2, 3.0)], "k int, v double")
    assert store.apply("b1", batch)
    assert store.apply("b2", batch)
    assert not store.apply("b1", batch)
    got = {r["k"]: r["v"] for r in store.current().collect()}
    assert got == {1: 4.0, 2: 6.0}
