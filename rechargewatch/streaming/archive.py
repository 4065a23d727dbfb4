"""A permanent archive of the log topic, by arrival day.

Topics forget old messages; the archive keeps every one, once, however often it
was delivered.  Copies within a batch are dropped first.  The rest is compared by
position with what the archive already holds for the days that the batch touches,
so other days are never read.  A batch writes folders of its own
(``arrival_day, run_id, batch_id``), and repeating it replaces just these.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.functions.parsing import utc_date
from rechargewatch.sinks.tables import read_if_present, run_id_for
from rechargewatch.sources.log import LOG_COLUMNS

# Messages that one task writes, about.
FILE_ROWS = 200_000
POSITION = ["topic", "kafka_partition", "kafka_offset"]
STORED = "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, value string, arrival_day date, run_id string, batch_id long"


def archive_batch(batch: DataFrame, path: str, run_id: str, batch_id: int) -> None:
    """Add the messages of a batch that the archive doesn't hold yet."""
    spark = batch.sparkSession
    messages = batch.select(*LOG_COLUMNS).dropDuplicates(POSITION).withColumn("arrival_day", utc_date(F.col("kafka_ts"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A batch touches few days, however many messages it has.
        days = dict(messages.groupBy("arrival_day").count().collect())
        if not days:
            return
        archived = read_if_present(spark, path, STORED)
        if archived is not None:
            own = (F.col("run_id") == run_id) & (F.col("batch_id") == batch_id)
            known = archived.where(F.col("arrival_day").isin(list(days)) & ~own).select(*POSITION)
            fresh = messages.join(known, POSITION, "left_anti")
        else:
            fresh = messages
        tagged = fresh.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
        # A busy day is written by several tasks, each with a file of its own.
        share = F.pmod(F.xxhash64(*POSITION), F.lit(1 + max(days.values()) // FILE_ROWS))
        (
            tagged.repartition("arrival_day", share)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("arrival_day", "run_id", "batch_id")
            .parquet(path)
        )
    finally:
        messages.unpersist()


def start_archive(log_stream: DataFrame, path: str, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive the log under ``path``; progress is kept in ``checkpoint_location``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, path, run_id_for(checkpoint_location), batch_id)

    writer = log_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``arrival_day`` and the log columns of every message."""
    return spark.read.schema(STORED).parquet(path).select("arrival_day", *LOG_COLUMNS)
