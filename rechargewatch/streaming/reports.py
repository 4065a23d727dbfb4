"""The recharge report stream.

One ``foreachBatch`` query fans every micro-batch of the log out to all
reports and sinks, the way the monitoring job runs:

1. parse and classify the batch once and count it by minute and by hour and
   province; all reports below are sums over these counts (``operators.history``);
2. write rejected records to the quarantine table (Parquet);
3. reload the province dimension (edits to the file take effect);
4. append per-batch partials of hourly failures by province, volume by
   province, hourly revenue and request failures by province;
5. write the absolute daily and minute totals of every key the batch
   touched to the counter stores: the stored value after the previous
   batches plus this batch's increment.

Each table is written as the batch's own ``(run_id, batch_id)`` partition,
so a batch replayed after a failure replaces what it wrote before.  Spark
records the batch as committed in the checkpoint only after the function
returns, i.e. after every sink is written; an error in any sink fails the
batch.  A batch with no rows writes nothing, and a batch without usable
records writes only its rejects.  ``run_id`` comes from the checkpoint, so a
restart keeps it.

Every ``compact_every`` batches, the batches committed by then are folded into
totals before the next one is written, so that a stream can run for months
without its tables growing by every batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.functions.parsing import TOTAL_MONEY
from rechargewatch.operators import counters, dimension, enrich, history, parse, reports
from rechargewatch.plans.workspace import checkpoint_base
from rechargewatch.sinks.counters import ParquetCounterStore
from rechargewatch.sinks.partials import ParquetPartials
from rechargewatch.sinks.tables import run_id_for, run_id_of, sum_partials

# Partial tables, named as the relational tables they mirror.
QUARANTINE = "quarantine"
HOUR_PROVINCE_FAILURES = "countbyhourandprovince"
PROVINCE_VOLUME = "countbyprovinceTop10"
HOURLY_REVENUE = "countAndMoneyByHour"
REQUEST_FAILURES = "requestfailuresbyprovince"
DAILY_COUNTERS = "daily_counters"
MINUTE_COUNTERS = "minute_counters"

# Keys and additive measures of every partial table.
PARTIAL_LAYOUT = {
    HOUR_PROVINCE_FAILURES: (["hour", "province"], {"failure_count": "long"}),
    PROVINCE_VOLUME: (["province"], {"success_count": "long", "order_count": "long"}),
    HOURLY_REVENUE: (["hour"], {"success_count": "long", "amount": "decimal(38,2)"}),
    REQUEST_FAILURES: (["province"], {"failure_count": "long", "request_count": "long"}),
}


class RechargeReportStream:
    """Streaming reports with replay-safe Parquet sinks under ``output_dir``.

    ``province_lines`` is called with the session for every batch and must
    return the dimension lines (``line_no, line``).  The counter stores
    default to Parquet counters under ``output_dir`` and the report tables
    to ``ParquetPartials`` there; ``partials=JdbcPartials(url)`` puts the
    report tables in a relational database instead.  The sink writes of a
    batch are small, independent Spark jobs and run ``sink_threads`` at a
    time.
    """

    def __init__(
        self,
        output_dir: str,
        province_lines: Callable[[SparkSession], DataFrame],
        daily_store=None,
        minute_store=None,
        sink_threads: int = 8,
        partials=None,
        compact_every: int = 500,
    ):
        self.output_dir = output_dir
        self.partials = partials or ParquetPartials(output_dir)
        self.rejects = ParquetPartials(output_dir)
        self.province_lines = province_lines
        self.daily_store = daily_store or ParquetCounterStore(self.path(DAILY_COUNTERS))
        self.minute_store = minute_store or ParquetCounterStore(self.path(MINUTE_COUNTERS), "long")
        self.sink_threads = sink_threads
        self.compact_every = compact_every
        self.compacted: tuple[str | None, int] = (None, -1)
        self.run_id: str | None = None

    def path(self, table: str) -> str:
        return os.path.join(self.output_dir, table)

    # Batch processing

    def write_partial(self, table: str, df: DataFrame, batch_id: int) -> None:
        self.partials.write(table, df, self.run_id, batch_id)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._compact_if_due(batch.sparkSession, batch_id)
        self._process(parse.classify_log(batch), batch_id)

    def _compact_if_due(self, spark: SparkSession, batch_id: int) -> None:
        """Before a batch is processed, all earlier ones are committed."""
        if self.compacted[0] != self.run_id:
            # After a start, counted from the last compaction that may be missing.
            self.compacted = (self.run_id, (batch_id - 1) // self.compact_every * self.compact_every - 1)
        if batch_id - 1 - self.compacted[1] >= self.compact_every:
            self.compact(spark, batch_id - 1)
            self.compacted = (self.run_id, batch_id - 1)

    def store_history(self, log: DataFrame) -> None:
        """Write the reports of a whole log as the first batch of a new run.

        The log is parsed once, for its rejects and for a summary from which all
        reports follow.
        """
        checkpoint_base(log.sparkSession)
        digest = history.digest(parse.classify_log(log)).checkpoint()
        self.rejects.write(QUARANTINE, history.rejects(digest), self.run_id, 0)
        summed = history.summary(digest)
        names = dimension.province_dimension(self.province_lines(log.sparkSession))
        named = enrich.attach_province(summed, names)
        for table, df in self._reports(summed, named).items():
            self.write_partial(table, df, 0)
        self.daily_store.put(counters.daily_counters(history.daily_kpis(summed)), self.run_id, 0)
        self.minute_store.put(counters.minute_counters(history.minute_trend(summed)), self.run_id, 0)

    def _process(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        # Streams run without adaptive execution, so that small results would be
        # spread over as many tasks and files as a shuffle has partitions.
        few = spark.sparkContext.defaultParallelism
        digest = history.digest(records).coalesce(few).persist()
        summed = history.summary(digest)
        state: dict = {}

        def count_batch() -> None:
            # Fills the persisted frame and lists the request days (a handful).
            state["rejects"], state["rows"], state["days"] = digest.agg(
                F.count("reason"), F.count(F.lit(1)), F.collect_set(parse.first_chars("minute", 8))
            ).first()

        def load_dimension() -> None:
            lines = self.province_lines(spark)
            # Kept for the batch, so that all its tables see the same names.
            state["names"] = dimension.province_dimension(lines).persist()
            state["dim"] = enrich.prepare_dimension(state["names"])

        try:
            self._run_all([count_batch, load_dimension])
            tasks = []
            if state["rejects"]:
                rejects = history.rejects(digest)
                tasks.append(lambda: self.rejects.write(QUARANTINE, rejects, self.run_id, batch_id))
            if state["rows"] > state["rejects"]:
                writes = self._reports(summed, enrich.attach_prepared(summed, state["dim"]))
                tasks += [lambda t=t, df=df: self.write_partial(t, df.coalesce(few), batch_id) for t, df in writes.items()]
            if state["days"]:
                days = sorted(state["days"])
                daily = counters.daily_counters(history.daily_kpis(summed))
                minutes = counters.minute_counters(history.minute_trend(summed))
                tasks.append(lambda: self.daily_store.add(daily, self.run_id, batch_id, days))
                tasks.append(
                    lambda: self.minute_store.add(minutes, self.run_id, batch_id, [d + ":" for d in days])
                )
            self._run_all(tasks)
        finally:
            digest.unpersist()
            if "names" in state:
                state["names"].unpersist()

    @staticmethod
    def _reports(summed: DataFrame, named: DataFrame) -> dict[str, DataFrame]:
        """The report tables of a summary, ``named`` being the same with provinces."""
        return {
            HOUR_PROVINCE_FAILURES: history.hourly_province_failures(named),
            PROVINCE_VOLUME: history.province_volume(named),
            HOURLY_REVENUE: history.hourly_revenue(summed),
            REQUEST_FAILURES: history.request_failure_counts(named),
        }

    def _run_all(self, tasks) -> None:
        """Run small sink writes as concurrent Spark jobs; any failure fails the batch."""
        if not tasks:
            return
        # The threads take over the stream's job group, so stopping it stops them.
        with ThreadPoolExecutor(max_workers=min(len(tasks), self.sink_threads)) as pool:
            inherit = inheritable_thread_target(SparkSession.active())
            for future in [pool.submit(inherit(task)) for task in tasks]:
                future.result()

    # Running the stream

    def start(
        self,
        log_stream: DataFrame,
        checkpoint_location: str,
        trigger: dict | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the query; progress is kept in ``checkpoint_location``."""

        def process(batch: DataFrame, batch_id: int) -> None:
            self.run_id = run_id_for(checkpoint_location)
            self.process_batch(batch, batch_id)

        writer = (
            log_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_location)
            .outputMode("append")
        )
        if query_name:
            writer = writer.queryName(query_name)
        if trigger:
            writer = writer.trigger(**trigger)
        query = writer.start()
        self.run_id = run_id_of(query.id)
        return query

    def compact(self, spark: SparkSession, committed_through: int, tables: list[str] | None = None) -> None:
        """Fold batches up to ``committed_through`` of the report tables (and,
        when no tables are named, the counter stores) into totals.

        Only committed batches may be folded: a later batch could still be
        replayed.  Safe to run between batches or while the stream is stopped.
        """
        for table in tables or list(PARTIAL_LAYOUT):
            keys, measures = PARTIAL_LAYOUT[table]
            if self.partials.holds(spark, table):
                self.partials.compact(spark, table, keys, measures, self.run_id, committed_through)
        if tables is None:
            for store in (self.daily_store, self.minute_store):
                store.compact(spark, self.run_id, committed_through)

    # Reading results back

    def totals(self, spark: SparkSession, table: str) -> DataFrame:
        """A partial table of this run summed over its batches."""
        keys, measures = PARTIAL_LAYOUT[table]
        try:
            rows = self.partials.read(spark, table, self.run_id)
            rows.columns
        except AnalysisException:
            # No batch has written the table yet.
            schema = ", ".join([f"{k} string" for k in keys] + [f"{c} {t}" for c, t in measures.items()])
            return spark.createDataFrame([], schema)
        return sum_partials(rows, keys, measures)

    def daily_totals(self, spark: SparkSession) -> DataFrame:
        """Daily totals as stored in the daily counter store."""
        return counters.kpis_from_daily_counters(self.daily_store.read(spark, self.run_id))

    def minute_counter_rows(self, spark: SparkSession) -> DataFrame:
        return self.minute_store.read(spark, self.run_id)

    def report_rows(self, spark: SparkSession) -> DataFrame:
        """The five stored reports in one table: ``report, bucket, province,
        measure, value``, with nulls where a report has no bucket or province."""
        minutes = self.minute_counter_rows(spark).select(F.col("field").alias("minute"), F.col("value").alias("success_count"))
        stored = [
            ("daily", self.daily_totals(spark), "day", ["order_count", "amount", "success_count", "latency_ms"]),
            ("minute", minutes, "minute", ["success_count"]),
            ("hour_province", self.totals(spark, HOUR_PROVINCE_FAILURES), "hour", ["failure_count"]),
            ("province", self.totals(spark, PROVINCE_VOLUME), None, ["success_count", "order_count"]),
            ("hour", self.totals(spark, HOURLY_REVENUE), "hour", ["success_count", "amount"]),
        ]
        parts = []
        for report, rows, bucket, measures in stored:
            keys = {
                "report": F.lit(report),
                "bucket": F.col(bucket) if bucket else F.lit(None).cast("string"),
                "province": F.col("province") if "province" in rows.columns else F.lit(None).cast("string"),
            }
            wide = rows.select(*[c.alias(k) for k, c in keys.items()], *[F.col(m).cast(TOTAL_MONEY).alias(m) for m in measures])
            parts.append(wide.unpivot(list(keys), measures, "measure", "value"))
        return reduce(DataFrame.unionByName, parts)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        try:
            rows = self.rejects.read(spark, QUARANTINE, self.run_id)
            rows.columns
        except AnalysisException:
            schema = "kafka_partition int, kafka_offset bigint, reason string, value string"
            return spark.createDataFrame([], schema)
        return rows.select("kafka_partition", "kafka_offset", "reason", "value")

    def request_failure_rate(self, spark: SparkSession) -> DataFrame:
        return reports.request_failure_rate(self.totals(spark, REQUEST_FAILURES))

    def province_top10(self, spark: SparkSession) -> DataFrame:
        return reports.province_top10(self.totals(spark, PROVINCE_VOLUME))

    def hourly_revenue(self, spark: SparkSession) -> DataFrame:
        return self.totals(spark, HOURLY_REVENUE).withColumn(
            "amount", F.col("amount").cast(TOTAL_MONEY)
        )
