"""Per-minute trend with an event-time watermark.

Unlike the running counters, this stream finalises minutes: the request
time is the event time, a minute is emitted once the watermark (the latest
event time seen minus ``delay``) passes its end, and a record arriving
after its minute was finalised is dropped.  State therefore stays bounded by
the minutes inside the delay.  No event is later than its arrival on the topic,
so an id dated far ahead can't move the watermark past the records that follow.  Output goes to a Parquet file sink in
``append`` mode, which is exactly-once through its own commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.operators import parse


def watermarked_minute_trend(log_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Finalised minutes: ``minute, success_count, order_count``.

    The group key carries both the event-time window (for the watermark) and
    the 12-character minute text.  They name the same minute, but for requests
    dated after their arrival.
    """
    records = parse.classify_log(log_stream)
    valid = parse.valid_of_kind(records, parse.NOTIFICATION).select(
        F.least("request_ts", "kafka_ts").alias("event_ts"),
        parse.first_chars("request_id", 12).alias("minute"),
        "is_success",
    )
    agg = (
        valid.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 minute").alias("w"), "minute")
        .agg(
            F.count_if(F.col("is_success")).alias("success_count"),
            F.count(F.lit(1)).alias("order_count"),
        )
    )
    return agg.select("minute", "success_count", "order_count")


def start_watermarked_minute_trend(
    log_stream: DataFrame, path: str, checkpoint_location: str, delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    writer = (
        watermarked_minute_trend(log_stream, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
