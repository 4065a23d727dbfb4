"""What arrives on the topic: the fields that producers send, and the stretches of
offsets that the log holds.

Nothing here knows the fields in advance, so a new one appears in the profile
with the first message that carries it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargewatch.operators.parse import classify_log

# Spark's names for the types of variant values; all others are numbers.
JSON_TYPES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant value, by how it was written."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.when(value.isNull(), "null").otherwise(F.coalesce(F.try_element_at(names, kind), F.lit("number")))


def body_fields(value: Column) -> Column:
    """The top-level fields of a JSON object and their types, each field once."""
    body = F.from_json(value, "map<string, variant>")
    # A repeated name counts by one of its values.
    return F.transform(F.array_distinct(F.map_keys(body)), lambda name: F.struct(name.alias("field"), json_type(F.try_element_at(body, name)).alias("json_type")))


def log_field_profile(log: DataFrame) -> DataFrame:
    """Per service, top-level field and JSON type: the messages that carry it and
    their first and last arrival.

    Every JSON object counts, usable or not, copies included.
    """
    bodies = classify_log(log).where("is_object").select(F.lower("service_name").alias("service"), "kafka_ts", "value")
    fields = bodies.select("service", "kafka_ts", F.inline(body_fields(F.col("value"))))
    return fields.groupBy("service", "field", "json_type").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival")
    )


def log_offset_coverage(log: DataFrame, span: int = 1_000_000) -> DataFrame:
    """One row per stretch of offsets without a gap, in each topic partition.

    Stretches are first found within spans of ``span`` offsets, so that a large
    partition is spread over many tasks; then those that meet are joined.
    """
    place = ["topic", "kafka_partition"]
    messages = log.groupBy(*place, "kafka_offset").agg(F.min("kafka_ts").alias("first_arrival"), F.max("kafka_ts").alias("last_arrival"))
    pieces = messages.select(*place, F.floor(F.col("kafka_offset") / span).alias("span"), F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"), F.lit(1).cast("long").alias("message_count"), "first_arrival", "last_arrival")
    return _joined(_joined(pieces, [*place, "span"]), place)


def _joined(stretches: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring stretches of the same ``within`` as one."""
    order = Window.partitionBy(*within).orderBy("first_offset")
    # Null for the first stretch, which begins a new one like any after a gap.
    follows = F.coalesce(F.lag("last_offset").over(order) + 1 == F.col("first_offset"), F.lit(False))
    numbered = stretches.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("number", F.sum("begins").over(order))
    merged = numbered.groupBy(*within, "number").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("message_count").alias("message_count"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return merged.drop("number", "span")
