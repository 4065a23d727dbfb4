"""Running totals held in Spark's state store.

The log stream is aggregated by day (or minute) with a streaming
``groupBy().agg()`` in ``update`` mode: every micro-batch emits the new
absolute totals of exactly the keys it touched, which ``foreachBatch``
writes to a counter store.  State and progress live in the checkpoint, so a
restart resumes without loss or double counting, and a record of any age is
added to its own bucket (no watermark).  Without a watermark the state keeps
one row per day or minute seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.operators import counters, facts, parse, reports
from rechargewatch.sinks.tables import run_id_for


def daily_totals_stream(log_stream: DataFrame) -> DataFrame:
    """Streaming daily totals over valid notifications."""
    return reports.daily_kpis(facts.notification_facts(parse.classify_log(log_stream)))


def minute_totals_stream(log_stream: DataFrame) -> DataFrame:
    return reports.minute_trend(facts.notification_facts(parse.classify_log(log_stream)))


def _start(updates: DataFrame, to_rows, store, checkpoint_location: str, trigger: dict | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                store.put(to_rows(batch), run_id_for(checkpoint_location), batch_id)
        finally:
            batch.unpersist()

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_daily_counters(log_stream: DataFrame, store, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily counter hash current from the log stream."""
    return _start(daily_totals_stream(log_stream), counters.daily_counters, store, checkpoint_location, trigger)


def start_minute_counters(log_stream: DataFrame, store, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-day minute hashes current from the log stream."""
    return _start(minute_totals_stream(log_stream), counters.minute_counters, store, checkpoint_location, trigger)
