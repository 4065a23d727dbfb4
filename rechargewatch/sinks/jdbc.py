"""Relational tables through Spark's JDBC writer.

``replace_table`` stores a batch result so that running the job again
replaces the previous rows (``overwrite`` with ``truncate``).  Column types are
those that Spark chooses for the database unless ``column_types`` names others,
for example a ``VARCHAR`` for a column to index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 1000,
) -> None:
    """Write ``df`` to ``table``, replacing whatever the table held."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
