"""Publishing a service log to a topic, one unkeyed message per line.

Lines are written in parallel by Spark tasks, each message with a null key
and the line unchanged as its body; message order is not kept.  With Kafka
the ``kafka`` sink fails the job when a send fails.  ``publish_to_directory``
writes the same ``key, value`` messages to a Parquet topic directory, the
offline equivalent used where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def messages(lines: DataFrame) -> DataFrame:
    """``key, value`` messages: null key, the line as body; null lines skipped."""
    return lines.where(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def publish_to_kafka(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    (
        messages(lines)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .save()
    )


def publish_to_directory(lines: DataFrame, path: str) -> None:
    messages(lines).write.mode("errorifexists").parquet(path)
