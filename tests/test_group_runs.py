"""Runs of a consumer group, rebuilt stores and the archive, over small logs made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import canon_rows
from golden import BATCH0, BATCH1, dimension_frame
from rechargewatch.operators import facts, history, parse, reports
from rechargewatch.sources.log import LOG_SCHEMA, log_file_stream
from rechargewatch.streaming import archive
from rechargewatch.streaming.reports import HOURLY_REVENUE, PROVINCE_VOLUME, RechargeReportStream

WHEN = dt.datetime(2026, 5, 1, 23, 30)
VALUES = [*BATCH0, *BATCH1, "{bad", None]


def topic(spark, partitions=2):
    """The golden messages dealt over partitions, from offset 10 on, one of them twice."""
    rows = [("a-b", i % partitions, 10 + i // partitions, WHEN, v) for i, v in enumerate(VALUES)]
    return spark.createDataFrame([*rows, rows[0]], LOG_SCHEMA)


def saves(spark, **positions):
    rows = [("g", f"a-b-{p[1:]}", str(at), WHEN) for p, at in positions.items()]
    return spark.createDataFrame([*rows, ("other", "a-b-0", "99", WHEN)], "group_id string, topic_partition string, until_offset string, saved_at timestamp")


def wanted(log):
    return canon_rows(reports.daily_kpis(facts.notification_facts(parse.classify_log(log))).collect())


class Stopping(RechargeReportStream):
    """Fails its second batch after a report table is written."""

    def write_partial(self, table, df, batch_id):
        super().write_partial(table, df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped between two stores")


def stored(run, spark):
    return canon_rows(run.stream.report_rows(spark).collect())


def test_archive_keeps_each_message_once(spark, scratch_dir):
    landing, path, checkpoint = (os.path.join(scratch_dir, x) for x in ("landing", "archive", "checkpoint"))
    rows = [("t", 0, i, WHEN + dt.timedelta(hours=i), v) for i, v in enumerate(["a", "a", None, "", "{bad"])]

    def land(few):
        spark.createDataFrame(few, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        archive.start_archive(log_file_stream(spark, landing, 1), path, checkpoint, trigger={"availableNow": True}).awaitTermination()

    land([rows[0], rows[0], rows[1]])
    land([rows[1], rows[2], ("t", 1, 0, WHEN, "a")])
    land(rows)
    want = [(dt.date(2026, 5, 1 + (r[2] > 0)), *r) for r in rows] + [(dt.date(2026, 5, 1), "t", 1, 0, WHEN, "a")]
    assert canon_rows(archive.read_archive(spark, path).collect()) == canon_rows(want)
    # A new checkpoint delivers everything again.
    archive.start_archive(log_file_stream(spark, landing), path, checkpoint + "2", trigger={"availableNow": True}).awaitTermination()
    assert archive.read_archive(spark, path).count() == len(want)
    # A batch that is repeated replaces its own rows.
    again = spark.createDataFrame([("t", 2, 0, WHEN, "x")], LOG_SCHEMA)
    for _ in range(2):
        archive.archive_batch(again, path, "run-x", 0)
    assert archive.read_archive(spark, path).count() == len(want) + 1


def test_rebuild_and_batches_parse_each_message_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def noted(value):
        read.add(1)
        return value

    log = topic(spark).withColumn("value", F.udf(noted, "string").asNondeterministic()("value"))
    stream = RechargeReportStream(os.path.join(scratch_dir, "out"), lambda s: dimension_frame(s))
    stream.run_id = "run-history"
    stream.store_history(log)
    assert read.value == len(VALUES) + 1
    stream.run_id = "run-batch"
    stream.process_batch(log, 0)
    assert read.value == 2 * (len(VALUES) + 1)
    assert canon_rows(stream.daily_totals(spark).collect()) == wanted(topic(spark))
    assert sorted(r["value"] or "" for r in stream.quarantine(spark).collect()) == sorted(r["value"] or "" for r in parse.rejected_records(parse.classify_log(topic(spark))).collect())


def test_archive_spreads_a_busy_day_over_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "FILE_ROWS", 2)
    path = os.path.join(scratch_dir, "archive")
    log = topic(spark)
    # Streams run without adaptive execution, which would join such small parts.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for batch in (0, 1):
            archive.archive_batch(log, path, "run", batch)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert canon_rows(archive.read_archive(spark, path).drop("arrival_day").collect()) == canon_rows(log.distinct().collect())
