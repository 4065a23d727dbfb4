"""Streaming jobs over small topic-dump files written by the tests.

The log is the hand-written golden log plus a few unusable messages (made
up for the tests), landed as several files so the file stream sees several
micro-batches in any order.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import canon_rows
from golden import BATCH0, BATCH1, dimension_frame, log_rows
from rechargewatch.operators import counters, dimension, enrich, facts, parse, reports
from rechargewatch.sinks.counters import ParquetCounterStore
from rechargewatch.sinks.tables import run_id_for
from rechargewatch.sources.log import LOG_SCHEMA, log_file_stream
from rechargewatch.streaming import reports as report_stream
from rechargewatch.streaming import running, watermark

EXTRA = [
    "{bad",
    '{"serviceName":"reChargeNotifyReq","requestId":"2017","bussinessRst":"0000"}',
    '{"serviceName":"heartbeatReq"}',
]
BATCHES = [BATCH1, EXTRA + BATCH0[:2], BATCH0[2:], BATCH1[:2]]


def land(spark, landing, batches):
    offset = 0
    for values in batches:
        rows = log_rows(values, first_offset=offset)
        offset += len(values)
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def all_values():
    return [v for b in BATCHES for v in b]


def batch_reports(spark):
    rows = []
    offset = 0
    for values in BATCHES:
        rows += log_rows(values, first_offset=offset)
        offset += len(values)
    records = parse.classify_log(spark.createDataFrame(rows, LOG_SCHEMA))
    f = facts.notification_facts(records)
    dim = dimension.province_dimension(dimension_frame(spark))
    return records, f, enrich.attach_province(f, dim)


def run_reports(spark, root, stream_cls=report_stream.RechargeReportStream):
    stream = stream_cls(os.path.join(root, "out"), lambda s: dimension_frame(s))
    query = stream.start(
        log_file_stream(spark, os.path.join(root, "landing"), 1),
        os.path.join(root, "checkpoint"),
        trigger={"availableNow": True},
    )
    return stream, query


def test_report_stream_equals_batch_reports(spark, scratch_dir):
    land(spark, os.path.join(scratch_dir, "landing"), BATCHES)
    stream, query = run_reports(spark, scratch_dir)
    query.awaitTermination()
    records, f, e = batch_reports(spark)
    assert canon_rows(stream.daily_totals(spark).collect()) == canon_rows(reports.daily_kpis(f).collect())
    assert canon_rows(stream.minute_counter_rows(spark).collect()) == canon_rows(
        counters.minute_counters(reports.minute_trend(f)).collect()
    )
    assert canon_rows(stream.totals(spark, report_stream.HOUR_PROVINCE_FAILURES).collect()) == canon_rows(
        reports.hourly_province_failures(e).collect()
    )
    assert canon_rows(stream.totals(spark, report_stream.PROVINCE_VOLUME).collect()) == canon_rows(
        reports.province_volume(e).collect()
    )
    assert canon_rows(stream.daily_totals(spark).collect()) == canon_rows(reports.daily_kpis(f).collect())
    assert canon_rows(stream.hourly_revenue(spark).collect()) == canon_rows(reports.hourly_revenue(f).collect())
    assert canon_rows(stream.quarantine(spark).collect()) == canon_rows(parse.rejected_records(records).collect())
    assert len(query.recentProgress) == len(BATCHES)


class FailOnce(report_stream.RechargeReportStream):
    """Fails batch 1 after two of its sink writes."""

    failed = False

    def write_partial(self, table, df, batch_id):
        super().write_partial(table, df, batch_id)
        if batch_id == 1 and not FailOnce.failed:
            FailOnce.failed = True
            raise RuntimeError("injected failure after a sink write")


def test_restart_after_failure_counts_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, BATCHES[:2])
    stream, query = run_reports(spark, scratch_dir, FailOnce)
    with pytest.raises(Exception):
        query.awaitTermination()
    land_rest = BATCHES[2:]
    offset = sum(len(b) for b in BATCHES[:2])
    for values in land_rest:
        spark.createDataFrame(log_rows(values, first_offset=offset), LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        offset += len(values)
    stream, query = run_reports(spark, scratch_dir)
    query.awaitTermination()
    _, f, e = batch_reports(spark)
    assert canon_rows(stream.daily_totals(spark).collect()) == canon_rows(reports.daily_kpis(f).collect())
    assert canon_rows(stream.province_top10(spark).collect()) == canon_rows(
        reports.province_top10(reports.province_volume(e)).collect()
    )
    # Rewriting a batch left one copy of its partial rows.
    parts = spark.read.parquet(stream.path(report_stream.HOURLY_REVENUE))
    assert parts.groupBy("batch_id", "hour").count().where(F.col("count") > 1).count() == 0


def test_running_daily_counters(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, BATCHES)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    store = ParquetCounterStore(os.path.join(scratch_dir, "counters"))
    query = running.start_daily_counters(
        log_file_stream(spark, landing, 1), store, checkpoint, trigger={"availableNow": True}
    )
    query.awaitTermination()
    _, f, _ = batch_reports(spark)
    got = counters.kpis_from_daily_counters(store.read(spark, run_id_for(checkpoint)))
    assert canon_rows(got.collect()) == canon_rows(reports.daily_kpis(f).collect())


def test_watermark_drops_late_records_only(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    body = '{"serviceName":"reChargeNotifyReq","requestId":"%s","bussinessRst":"0001","receiveNotifyTime":"20260501100000000"}'
    # Request time and arrival; the second batch holds an id dated far ahead.
    batches = [
        [("20260501100010", 10, 0), ("20260501100030", 10, 1)],
        [("20990101000000", 10, 2), ("20260501100130", 10, 2)],
        [("20260501100050", 10, 3), ("20260501103000", 10, 30)],
        [("20260501102500", 10, 31)],
        [("20260501100055", 10, 32), ("20260501110000", 11, 0)],
        [("20260501110100", 11, 1)],
    ]
    for i, rows in enumerate(batches):
        log = [("t", 0, 10 * i + k, dt.datetime(2026, 5, 1, hour, minute, 59), body % name) for k, (name, hour, minute) in enumerate(rows)]
        spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    out = os.path.join(scratch_dir, "minutes")
    query = watermark.start_watermarked_minute_trend(
        log_file_stream(spark, landing, 1), out, os.path.join(scratch_dir, "checkpoint"),
        delay="10 minutes", trigger={"availableNow": True},
    )
    query.awaitTermination()
    # 10:00:50 came late but in time, 10:00:55 after its minute was final.
    assert sorted((r["minute"], r["order_count"]) for r in spark.read.parquet(out).collect()) == [
        ("202605011000", 3), ("202605011001", 1), ("202605011025", 1), ("202605011030", 1), ("209901010000", 1)
    ]


def test_jdbc_partials_replay_leaves_one_copy(spark, scratch_dir):
    from rechargewatch.sinks.partials import JdbcPartials

    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, BATCHES)
    # Embedded Derby lives inside this Spark process.
    partials = JdbcPartials(f"jdbc:derby:{os.path.join(scratch_dir, 'derby')};create=true")
    FailOnce.failed = False

    def run(cls):
        stream = cls(os.path.join(scratch_dir, "out"), lambda s: dimension_frame(s), partials=partials)
        query = stream.start(
            log_file_stream(spark, landing, 1), os.path.join(scratch_dir, "checkpoint"),
            trigger={"availableNow": True},
        )
        return stream, query

    stream, query = run(FailOnce)
    with pytest.raises(Exception):
        query.awaitTermination()
    stream, query = run(report_stream.RechargeReportStream)
    query.awaitTermination()
    _, f, e = batch_reports(spark)
    assert canon_rows(stream.hourly_revenue(spark).collect()) == canon_rows(reports.hourly_revenue(f).collect())
    assert canon_rows(stream.totals(spark, report_stream.HOUR_PROVINCE_FAILURES).collect()) == canon_rows(
        reports.hourly_province_failures(e).collect()
    )
    rows = partials.read(spark, report_stream.HOURLY_REVENUE)
    assert rows.groupBy("batch_id", "hour").count().where(F.col("count") > 1).count() == 0


def test_batches_without_usable_records_write_no_reports(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    # An empty file, a file of unusable messages, then real records.
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    land(spark, landing, [EXTRA, BATCH0])
    stream, query = run_reports(spark, scratch_dir)
    query.awaitTermination()
    progress = {p["batchId"]: p["numInputRows"] for p in query.recentProgress}
    assert sorted(progress.values()) == sorted([0, len(EXTRA), len(BATCH0)])
    written = {r["batch_id"] for r in spark.read.parquet(stream.path(report_stream.HOURLY_REVENUE)).collect()}
    quarantined = {r["batch_id"] for r in spark.read.parquet(stream.path(report_stream.QUARANTINE)).collect()}
    usable_batch = [b for b, n in progress.items() if n == len(BATCH0)]
    reject_batch = [b for b, n in progress.items() if n == len(EXTRA)]
    assert written == set(usable_batch)
    assert quarantined == set(reject_batch)


def test_compaction_between_runs_keeps_totals(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, BATCHES[:2])
    stream, query = run_reports(spark, scratch_dir)
    query.awaitTermination()
    stream.compact(spark, query.lastProgress["batchId"])
    offset = sum(len(b) for b in BATCHES[:2])
    for values in BATCHES[2:]:
        spark.createDataFrame(log_rows(values, first_offset=offset), LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        offset += len(values)
    stream, query = run_reports(spark, scratch_dir)
    query.awaitTermination()
    _, f, e = batch_reports(spark)
    assert canon_rows(stream.hourly_revenue(spark).collect()) == canon_rows(reports.hourly_revenue(f).collect())
    assert canon_rows(stream.totals(spark, report_stream.PROVINCE_VOLUME).collect()) == canon_rows(
        reports.province_volume(e).collect()
    )
    assert canon_rows(stream.daily_totals(spark).collect()) == canon_rows(reports.daily_kpis(f).collect())


def test_reading_before_any_batch_gives_empty_reports(spark, scratch_dir):
    stream = report_stream.RechargeReportStream(os.path.join(scratch_dir, "out"), lambda s: dimension_frame(s))
    stream.run_id = "run-empty"
    assert stream.quarantine(spark).count() == 0
    assert stream.totals(spark, report_stream.HOURLY_REVENUE).columns == ["hour", "success_count", "amount"]
    assert stream.daily_totals(spark).count() == 0


def test_run_id_follows_the_checkpoint(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    land(spark, landing, BATCHES)
    store = ParquetCounterStore(os.path.join(scratch_dir, "counters"))
    ids = []
    for name in ("first", "first/", "second"):
        checkpoint = os.path.join(scratch_dir, name)
        running.start_daily_counters(log_file_stream(spark, landing, 1), store, checkpoint, trigger={"availableNow": True}).awaitTermination()
        ids.append(run_id_for(checkpoint))
    assert ids[0] == ids[1] != ids[2]


def test_database_tables_are_compacted_in_place(spark, scratch_dir):
    from rechargewatch.sinks.partials import JdbcPartials

    # Embedded Derby lives inside this Spark process.
    partials = JdbcPartials(f"jdbc:derby:{os.path.join(scratch_dir, 'derby')};create=true")
    for batch, count in enumerate([1, 2, 4, 8]):
        partials.write("volume", spark.createDataFrame([("A", count), ("B", 1)], "province string, n long"), "run", batch)
    for through in (1, 1, 2):
        partials.compact(spark, "volume", ["province"], {"n": "long"}, "run", through)
    rows = partials.read(spark, "volume", "run").collect()
    assert sorted((r["province"], r["n"], r["batch_id"]) for r in rows) == [("A", 7, 2), ("A", 8, 3), ("B", 1, 3), ("B", 3, 2)]
