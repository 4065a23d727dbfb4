"""Command line: run the report stream.

    python -m rechargewatch.streaming --kafka broker:9092 --topic recharge-events \\
        --provinces /dim/provinces.txt --out /reports --checkpoint /checkpoints/reports

    python -m rechargewatch.streaming --landing /landing --provinces /dim/provinces.txt \\
        --out /reports --checkpoint /checkpoints/reports --once

``--landing`` reads topic-dump Parquet files as they land instead of Kafka.
``--once`` processes what is available and stops; otherwise a micro-batch
runs every ``--trigger`` seconds until the query is stopped.  Restarting
with the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rechargewatch.operators.offsets import saved_offset_positions, starting_offsets
from rechargewatch.sinks.counters import RedisCounterStore
from rechargewatch.sinks.partials import JdbcPartials
from rechargewatch.sources.log import kafka_log_stream, log_file_stream
from rechargewatch.sources.offsets import read_offset_saves
from rechargewatch.sources.provinces import read_province_text
from rechargewatch.streaming.reports import RechargeReportStream


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="rechargewatch.streaming", description="Run the report stream.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--landing", help="folder where topic-dump Parquet files land")
    parser.add_argument("--topic", default="recharge-events")
    parser.add_argument("--provinces", required=True, help="province text file, reloaded every batch")
    parser.add_argument("--out", required=True, help="folder of the report tables and counters")
    parser.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    parser.add_argument("--trigger", type=float, default=3.0, help="seconds between micro-batches")
    parser.add_argument("--max-offsets", type=int, help="most messages per micro-batch (Kafka)")
    parser.add_argument("--max-files", type=int, help="most landed files per micro-batch")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--group", help="start at the saved positions of this consumer group (Kafka)")
    parser.add_argument("--positions", help="Parquet table of saved positions")
    parser.add_argument("--partitions", type=int, help="number of partitions of the topic")
    parser.add_argument("--jdbc", help="database URL for the report tables (default: Parquet under --out)")
    parser.add_argument("--jdbc-quote", default='"', help="identifier quote of that database")
    parser.add_argument("--redis", help="host that also gets the daily and minute counters")
    args = parser.parse_args(argv)
    if args.group and not (args.kafka and args.positions and args.partitions):
        parser.error("--group needs --kafka, --positions and --partitions")

    spark = SparkSession.builder.appName("rechargewatch-stream").getOrCreate()
    if args.kafka:
        start = "earliest"
        if args.group:
            positions = saved_offset_positions(read_offset_saves(spark, args.positions))
            start = starting_offsets(positions, args.group, args.topic, args.partitions)
        log = kafka_log_stream(
            spark, bootstrap_servers=args.kafka, topic=args.topic, starting_offsets=start,
            max_offsets_per_trigger=args.max_offsets,
        )
    else:
        log = log_file_stream(spark, args.landing, args.max_files)
    stream = RechargeReportStream(
        args.out,
        lambda s: read_province_text(s, args.provinces),
        partials=JdbcPartials(args.jdbc, quote=args.jdbc_quote) if args.jdbc else None,
    )
    if args.redis:
        stream.daily_store = RedisCounterStore(stream.daily_store, host=args.redis)
        stream.minute_store = RedisCounterStore(stream.minute_store, host=args.redis)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger} seconds"}
    query = stream.start(log, args.checkpoint, trigger=trigger, query_name="recharge_reports")
    query.awaitTermination()


if __name__ == "__main__":
    main()
