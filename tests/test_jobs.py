"""Batch jobs that store results: re-runs replace, merges are idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import canon_rows
from rechargewatch.plans import strict
from rechargewatch.sinks.tables import compact, read_current, sum_partials, write_batch_partition


def test_strict_mode_stops_on_dirty_log(spark, sf001):
    out = {r["report"]: r for r in strict.strict_mode_run(spark, sf001).collect()}
    assert set(out) == {"daily_kpis", "province_volume", "request_failure_rate"}
    assert all(r["status"] == "failed" for r in out.values())
    assert "rejected record" in out["daily_kpis"]["error"]


def test_compaction_keeps_totals_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "partials")
    batches = [[("h1", 1, "1.50"), ("h2", 2, "0.00")], [("h1", 3, "2.25")], [("h2", 1, "9.00")]]
    for batch, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "hour string, success_count long, amount string").withColumn(
            "amount", F.col("amount").cast("decimal(38,2)")
        )
        write_batch_partition(df, path, "run-a", batch)
    measures = {"success_count": "long", "amount": "decimal(38,2)"}

    def current():
        return read_current(spark, path, "run-a")

    def totals():
        return canon_rows(sum_partials(current(), ["hour"], measures).collect())

    before = totals()
    compact(spark, path, ["hour"], measures, "run-a", 1)
    assert totals() == before
    # Batches 0 and 1 became one row per hour; batch 2 may still be replayed.
    assert sorted((r["hour"], r["batch_id"]) for r in current().collect()) == [("h1", 1), ("h2", 1), ("h2", 2)]
    compact(spark, path, ["hour"], measures, "run-a", 1)
    assert totals() == before
    assert current().count() == 3
    compact(spark, path, ["hour"], measures, "run-a", 2)
    assert totals() == before
    assert sorted((r["hour"], r["batch_id"]) for r in current().collect()) == [("h1", 2), ("h2", 2)]


def test_counter_store_add_and_compact(spark, scratch_dir):
    from rechargewatch.sinks.counters import ParquetCounterStore

    store = ParquetCounterStore(os.path.join(scratch_dir, "counters"), "long")
    deltas = [
        [("20260501:", "202605010000", 1), ("20260502:", "202605020101", 2)],
        [("20260501:", "202605010000", 3)],
        [("20260502:", "202605020101", 4), ("20260502:", "202605020102", 5)],
    ]
    for batch, rows in enumerate(deltas):
        df = spark.createDataFrame(rows, "key string, field string, value long")
        store.add(df, "run-a", batch)
    want = [("20260501:", "202605010000", 4), ("20260502:", "202605020101", 6), ("20260502:", "202605020102", 5)]
    assert sorted(tuple(r) for r in store.read(spark, "run-a").collect()) == want
    store.compact(spark, "run-a", 1)
    store.compact(spark, "run-a", 1)
    assert sorted(tuple(r) for r in store.read(spark, "run-a").collect()) == want
    # Replaying batch 2 after compaction still adds to the values of batch 1.
    df = spark.createDataFrame(deltas[2], "key string, field string, value long")
    store.add(df, "run-a", 2)
    assert sorted(tuple(r) for r in store.read(spark, "run-a").collect()) == want
    store.compact(spark, "run-a", 2)
    assert sorted(tuple(r) for r in store.read(spark, "run-a").collect()) == want
