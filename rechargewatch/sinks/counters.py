"""Counter stores: ``(key, field) -> value`` with absolute values.

Writers store absolute totals for the fields a batch touched, so repeating a
write never double counts.

``ParquetCounterStore`` keeps every write as partition ``(key, run_id,
batch_id)`` of a Parquet table and resolves a field to its value from the
latest batch that wrote it.  A replayed batch replaces its own partitions.
``add`` turns per-batch increments into absolute values: the value a field
had after the previous batches plus this batch's increment.  The keys a
batch touched (its days) are listed as a filter on the ``key`` partition column,
so the read is pruned to their partitions.

``compact`` folds the committed batches into a companion table holding the
latest value of every field, which reads combine with later batches, so the
files a read lists stop growing with the batch count.

``RedisCounterStore`` writes absolute values as ``HSET`` calls, one pipeline
per task, when a Redis client library is installed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.sinks.tables import OwnFiles, Totals, compacted_path, latest_totals, new_folder, publish_through, read_if_present

STORE_PARTITIONS = ["key", "run_id", "batch_id"]


class ParquetCounterStore:
    """Counters as an append-only Parquet table of absolute values."""

    def __init__(self, path: str, value_type: str = "decimal(38,2)"):
        self.path = path
        self.value_type = value_type
        self.own = OwnFiles()

    def put(self, rows: DataFrame, run_id: str, batch_id: int) -> None:
        """Store ``key, field, value`` rows as the values after ``batch_id``."""
        out = rows.select(
            "field",
            F.col("value").cast(self.value_type).alias("value"),
            "key",
            F.lit(run_id).alias("run_id"),
            F.lit(int(batch_id)).cast("long").alias("batch_id"),
        )
        (
            out.hint("rebalance", "key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*STORE_PARTITIONS)
            .parquet(self.path)
        )
        self.own.wrote(run_id, batch_id, self.path, f"run_id={run_id}/batch_id={int(batch_id)}")

    def add(self, deltas: DataFrame, run_id: str, batch_id: int, keys: list[str] | None = None) -> None:
        """Store previous values plus ``deltas`` (``key, field, value``) for ``batch_id``.

        The previous value of a field is its latest value from an earlier
        batch of the run, so re-running ``batch_id`` gives the same result.
        ``keys`` may name the keys of ``deltas`` when the caller knows them.
        """
        spark = deltas.sparkSession
        if keys is None:
            keys = [r["key"] for r in deltas.select("key").distinct().collect()]
        prev = self.read(spark, run_id, before_batch=batch_id, key_list=keys)
        totals = deltas.alias("d").join(prev.alias("p"), ["key", "field"], "left").select(
            "key",
            "field",
            (F.coalesce(F.col("p.value"), F.lit(0)) + F.col("d.value")).alias("value"),
        )
        self.put(totals, run_id, batch_id)

    def read(
        self,
        spark: SparkSession,
        run_id: str | None = None,
        before_batch: int | None = None,
        key_list: list[str] | None = None,
    ) -> DataFrame:
        """Current value of every counter: the one from its latest batch."""
        schema = f"field string, value {self.value_type}, key string, run_id string, batch_id long"
        # The declared schema keeps partition values such as 20260512 text.
        rows = read_if_present(spark, self.path, schema)
        if rows is None:
            return spark.createDataFrame([], f"key string, field string, value {self.value_type}")
        if run_id is not None:
            rows = rows.where(F.col("run_id") == run_id)
            totals = latest_totals(spark, self.path, run_id, before_batch)
            if totals is not None:
                folded = spark.read.schema(f"field string, value {self.value_type}, key string").parquet(totals.folder)
                folded = folded.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(totals.through).cast("long")})
                rows = folded.unionByName(rows.where(F.col("batch_id") > totals.through))
        if before_batch is not None:
            rows = rows.where(F.col("batch_id") < before_batch)
        if key_list is not None:
            rows = rows.where(F.col("key").isin(key_list))
        return rows.groupBy("key", "field").agg(
            F.max_by("value", "batch_id").cast(self.value_type).alias("value")
        )

    def compact(self, spark: SparkSession, run_id: str, committed_through: int) -> None:
        """Fold batches up to ``committed_through`` into one value per field.

        Only committed batches may be folded.  The new values count once all of
        them are stored, so an interrupted compaction changes nothing.  What this
        process wrote of the batches folded the time before is removed.
        """
        done = latest_totals(spark, self.path, run_id)
        if done and done.through >= committed_through:
            return
        latest = self.read(spark, run_id, before_batch=committed_through + 1)
        totals = Totals(int(committed_through), new_folder(compacted_path(self.path)))
        latest.select("field", "value", "key").hint("rebalance", "key").write.partitionBy("key").parquet(totals.folder)
        pointer = publish_through(spark, self.path, run_id, totals)
        self.own.compacted(spark, run_id, committed_through, [totals.folder, pointer])


class RedisCounterStore:
    """Counters as Redis hashes (``HSET key field value``).

    ``totals`` keeps the value after every batch, so ``add`` can send absolute
    values and a replayed batch changes nothing; reads come from there too.
    ``connect`` makes a client in each task (default: the ``redis`` library).
    """

    def __init__(self, totals: ParquetCounterStore, connect: Callable[[], object] | None = None, **server):
        self.totals = totals
        self.connect = connect or partial(_redis_client, **server)

    def put(self, rows: DataFrame, run_id: str, batch_id: int) -> None:
        """Store ``key, field, value`` rows as the values after ``batch_id``."""
        self.totals.put(rows, run_id, batch_id)
        self._send(rows)

    def add(self, deltas: DataFrame, run_id: str, batch_id: int, keys: list[str] | None = None) -> None:
        """Add ``deltas`` to the totals and send the new value of their fields."""
        self.totals.add(deltas, run_id, batch_id, keys)
        now = self.totals.read(deltas.sparkSession, run_id, before_batch=batch_id + 1, key_list=keys)
        self._send(now.join(deltas.select("key", "field"), ["key", "field"], "left_semi"))

    def read(self, spark: SparkSession, run_id: str | None = None, **which) -> DataFrame:
        return self.totals.read(spark, run_id, **which)

    def compact(self, spark: SparkSession, run_id: str, committed_through: int) -> None:
        self.totals.compact(spark, run_id, committed_through)

    def _send(self, rows: DataFrame) -> None:
        connect = self.connect

        def write_partition(it):
            pipe = connect().pipeline(transaction=False)
            for r in it:
                pipe.hset(r["key"], r["field"], r["value"])
            pipe.execute()

        rows.select("key", "field", F.col("value").cast("string")).foreachPartition(write_partition)


def _redis_client(**server):
    import redis

    return redis.Redis(**server)
