"""Attaching province names to records.

Spark broadcasts the dimension if it is below its size threshold
(``spark.sql.autoBroadcastJoinThreshold``) and shuffles both sides otherwise.  The
join is a left outer equi-join on the code text as sent (no trimming), and a
missing, empty or unnamed code becomes ``UNKNOWN`` so no record is lost or
multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargewatch.operators.dimension import UNKNOWN
from rechargewatch.operators.parse import NOTIFICATION, REQUEST


def prepare_dimension(dimension: DataFrame) -> DataFrame:
    """The dimension renamed for joining."""
    return dimension.select(F.col("province_code").alias("_dim_code"), F.col("province").alias("_dim_name"))


def attach_prepared(df: DataFrame, prepared: DataFrame, code_col: str = "province_code") -> DataFrame:
    """``df`` plus ``province`` from a dimension made by ``prepare_dimension``."""
    joined = df.join(prepared, F.col(code_col) == F.col("_dim_code"), "left")
    return joined.withColumn("province", F.coalesce(F.col("_dim_name"), F.lit(UNKNOWN))).drop(
        "_dim_code", "_dim_name"
    )


def attach_province(df: DataFrame, dimension: DataFrame, code_col: str = "province_code") -> DataFrame:
    """``df`` plus a ``province`` column named by ``dimension``."""
    return attach_prepared(df, prepare_dimension(dimension), code_col)


def unknown_province_codes(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes the dimension cannot name, with notification and request counts.

    A null code stands for a missing one and ``''`` for an empty one.  Valid
    records are counted by code first, so only distinct codes meet the
    dimension.  Its names are read too, so a code with two names is an error
    here as elsewhere.
    """
    usable = records.where(F.col("reason").isNull() & F.col("kind").isin(NOTIFICATION, REQUEST))
    counted = usable.groupBy("province_code").agg(
        F.count_if(F.col("kind") == NOTIFICATION).alias("notification_count"),
        F.count_if(F.col("kind") == REQUEST).alias("request_count"),
    )
    prepared = prepare_dimension(dimension)
    named = counted.join(prepared, F.col("province_code") == F.col("_dim_code"), "left")
    return named.where(F.col("_dim_name").isNull()).select(*counted.columns)

