"""Where the per-batch partial rows of the report tables go.

``ParquetPartials`` keeps each table as Parquet partitioned by ``(run_id,
batch_id)`` and replaces a batch's partition when the batch is written
again; committed batches can be compacted into totals (see
``sinks.tables.compact``).  ``JdbcPartials`` appends to relational tables through Spark's JDBC
writer and first deletes the rows the same batch may have written before a
failure, so a replay leaves one copy; any SQL error fails the batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rechargewatch.sinks.tables import OwnFiles, compact, read_current, read_if_present, read_partials, sum_partials, write_batch_partition

# The batch number of totals that are not yet in place.
WAITING = -1


class ParquetPartials:
    def __init__(self, base_dir: str):
        self.base_dir = base_dir
        self.own: dict[str, OwnFiles] = {}

    def path(self, table: str) -> str:
        return os.path.join(self.base_dir, table)

    def write(self, table: str, df: DataFrame, run_id: str, batch_id: int) -> None:
        write_batch_partition(df, self.path(table), run_id, batch_id)
        self.own.setdefault(table, OwnFiles()).wrote(run_id, batch_id, os.path.join(self.path(table), f"run_id={run_id}", f"batch_id={batch_id}"))

    def read(self, spark: SparkSession, table: str, run_id: str | None = None) -> DataFrame:
        """Rows of the table whose sums are its totals (compacted totals included)."""
        if run_id is None:
            return read_partials(spark, self.path(table))
        return read_current(spark, self.path(table), run_id)

    def holds(self, spark: SparkSession, table: str) -> bool:
        """Whether any batch has written the table."""
        return read_if_present(spark, self.path(table), "run_id string, batch_id long") is not None

    def compact(self, spark: SparkSession, table: str, keys, measures, run_id: str, committed_through: int) -> None:
        """Fold committed batches into totals and remove what this process wrote
        of the batches folded the time before."""
        made = compact(spark, self.path(table), keys, measures, run_id, committed_through)
        if made:
            self.own.setdefault(table, OwnFiles()).compacted(spark, run_id, committed_through, made)


class JdbcPartials:
    """Partial rows in a JDBC database, one table per report.

    ``quote`` is the identifier quote of the database (``"`` for ANSI
    databases, a backtick for MySQL); Spark's writer quotes column names
    when it creates a table.  Column types are those that Spark chooses for
    the database, so texts of any length fit; ``column_types`` may name others.
    Only ``run_id``, which is compared when a batch is replaced, has a length,
    and decimals keep their scale within the database's largest precision.
    """

    def __init__(
        self, url: str, properties: dict[str, str] | None = None, quote: str = '"',
        column_types: dict[str, str] | None = None, max_decimal_precision: int = 31,
    ):
        self.url = url
        self.properties = dict(properties or {})
        self.quote = quote
        self.column_types = {"run_id": "VARCHAR(64)", **(column_types or {})}
        self.max_decimal_precision = max_decimal_precision

    def _execute(self, spark: SparkSession, *statements: tuple[str, list]) -> None:
        """Run statements in one transaction on a driver-side connection."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            for sql, params in statements:
                stmt = conn.prepareStatement(sql)
                for i, p in enumerate(params, start=1):
                    if isinstance(p, int):
                        stmt.setLong(i, p)
                    else:
                        stmt.setString(i, p)
                stmt.executeUpdate()
                stmt.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def holds(self, spark: SparkSession, table: str) -> bool:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            meta = conn.getMetaData()
            for name in {table, table.upper(), table.lower()}:
                rs = meta.getTables(None, None, name, None)
                found = rs.next()
                rs.close()
                if found:
                    return True
            return False
        finally:
            conn.close()

    def write(self, table: str, df: DataFrame, run_id: str, batch_id: int) -> None:
        spark = df.sparkSession
        tagged = df.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(int(batch_id)).cast("long")})
        if self.holds(spark, table):
            q = self.quote
            self._execute(
                spark,
                (f"DELETE FROM {table} WHERE {q}run_id{q} = ? AND {q}batch_id{q} = ?", [run_id, int(batch_id)]),
            )
        decimals = {f.name: f.dataType for f in tagged.schema if isinstance(f.dataType, T.DecimalType)}
        declared = {n: f"DECIMAL({min(t.precision, self.max_decimal_precision)}, {t.scale})" for n, t in decimals.items()}
        types = ", ".join(f"{name} {kind}" for name, kind in (declared | self.column_types).items() if name in tagged.columns)
        writer = tagged.write.format("jdbc").mode("append").option("url", self.url).option("dbtable", table)
        writer = writer.option("createTableColumnTypes", types)
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()

    def compact(self, spark: SparkSession, table: str, keys, measures, run_id: str, committed_through: int) -> None:
        """Put one row of totals for each key in place of the rows of all batches up
        to ``committed_through``.

        The totals wait as batch -1, which no report counts, until one
        transaction removes the old rows and puts them in their place.
        """
        old = self.read(spark, table, run_id).where(F.col("batch_id") <= committed_through)
        totals = sum_partials(old, keys, measures).persist()
        try:
            totals.count()  # read before the table is written
            self.write(table, totals, run_id, WAITING)
        finally:
            totals.unpersist()
        run, batch = f"{self.quote}run_id{self.quote}", f"{self.quote}batch_id{self.quote}"
        self._execute(
            spark,
            (f"DELETE FROM {table} WHERE {run} = ? AND {batch} BETWEEN 0 AND ?", [run_id, int(committed_through)]),
            (f"UPDATE {table} SET {batch} = ? WHERE {run} = ? AND {batch} = {WAITING}", [int(committed_through), run_id]),
        )

    def read(self, spark: SparkSession, table: str, run_id: str | None = None) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        df = reader.load().where(F.col("batch_id") != WAITING)
        return df.where(F.col("run_id") == run_id) if run_id is not None else df
