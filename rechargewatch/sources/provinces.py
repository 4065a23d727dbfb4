"""Province dimension sources: raw lines, either stored with their line
numbers or read from the text file itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored dimension lines: ``line_no bigint, line string``."""
    return spark.read.parquet(path).select("line_no", "line")


def read_province_text(spark: SparkSession, path: str) -> DataFrame:
    """The dimension text file; ``line_no`` increases with file order."""
    lines = spark.read.text(path)
    return lines.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("line")
    )
