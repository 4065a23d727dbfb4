"""The input tables of a recharge data directory.

A data directory holds one Parquet table per input: ``recharge_log`` (the
topic dump), ``province_lines`` (the dimension file, line by line) and
``offset_saves`` (saved consumer positions).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rechargewatch.sources.log import read_log_table
from rechargewatch.sources.offsets import read_offset_saves
from rechargewatch.sources.provinces import read_province_lines

LOG_TABLE = "recharge_log"
PROVINCE_TABLE = "province_lines"
OFFSET_TABLE = "offset_saves"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log_table(spark, table_path(base_dir, LOG_TABLE), min_partitions=spark.sparkContext.defaultParallelism)


def province_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_province_lines(spark, table_path(base_dir, PROVINCE_TABLE))


def offset_saves(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_offset_saves(spark, table_path(base_dir, OFFSET_TABLE))
