"""Service-log sources.

Every source yields the same five columns, the shape of a message on the log
topic: ``topic, kafka_partition, kafka_offset, kafka_ts, value``.  Reports
only depend on ``value`` (the JSON body); the position columns let jobs
quarantine, deduplicate replays and resume.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("kafka_ts", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log_table(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A stored dump of the topic (Parquet), one row per message.

    Parsing JSON bodies is CPU-bound, so a dump that Spark would read in few
    tasks (a single small file, say) can be spread over ``min_partitions`` first.
    """
    df = spark.read.parquet(path).select(*LOG_COLUMNS)
    return spread(df, min_partitions) if min_partitions else df


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """``df`` repartitioned round-robin to ``min_partitions`` if it has fewer.

    Round-robin rather than hashing on a key: replayed copies of one message
    share every column, so no key could split them if they were a large
    share of the rows.  Spark sorts each input partition first, so a retried
    task sends the same rows to the same places.
    """
    return df.repartition(min_partitions) if df.rdd.getNumPartitions() < min_partitions else df


def read_log_lines(spark: SparkSession, path: str, topic: str = "file") -> DataFrame:
    """A JSON-lines log file or directory, one message body per line.

    Files carry no topic positions: all lines count as partition 0, with a
    growing number as offset.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_ts"),
        F.col("value"),
    )


def log_file_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of topic-dump Parquet files landing in ``directory``.

    The offline stand-in for the Kafka source: each new file is a slice of
    the topic.  ``max_files_per_trigger`` bounds the intake of one micro-batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(directory).select(*LOG_COLUMNS)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | dict = "earliest",
    max_offsets_per_trigger: int | None = None,
    assign: dict | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Subscribes to ``topic`` from ``starting_offsets`` (``"earliest"`` or a
    ``{topic: {partition: offset}}`` mapping, ``-2`` meaning earliest).  An
    existing checkpoint always takes precedence over the starting offsets.
    ``assign`` pins an explicit partition list for replays.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": "true"}
    if assign:
        opts["assign"] = json.dumps(assign)
    else:
        opts["subscribe"] = topic
    opts["startingOffsets"] = (
        starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
    )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def kafka_log_stream(spark: SparkSession, **kafka_args) -> DataFrame:
    """The log topic as a stream, mapped onto the common log columns."""
    return kafka_columns(spark.readStream.format("kafka").options(**kafka_options(**kafka_args)).load())


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Messages as Spark's Kafka source gives them, as the common log columns."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )
