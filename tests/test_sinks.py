"""Counters sent to Redis and report tables in a database."""

from __future__ import annotations

import os
import uuid
from types import SimpleNamespace
from rechargewatch.sinks.counters import ParquetCounterStore, RedisCounterStore
from rechargewatch.sinks.partials import JdbcPartials


def file_client(folder: str):
    """Makes stand-ins for a Redis client that note their calls in ``folder``."""

    def connect():
        calls = []

        def execute() -> None:
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
                f.write("\n".join(calls))

        pipe = SimpleNamespace(hset=lambda *call: calls.append(" ".join(call)), execute=execute)
        return SimpleNamespace(pipeline=lambda transaction: pipe)

    return connect


def sent(folder: str) -> list[str]:
    return sorted(line for name in os.listdir(folder) for line in open(os.path.join(folder, name)).read().splitlines())


def test_redis_gets_absolute_values_and_replays_change_nothing(spark, scratch_dir):
    schema = "key string, field string, value long"
    first = spark.createDataFrame([("20260501", "total", 5), ("20260501", "success", 4)], schema)
    second = spark.createDataFrame([("20260501", "total", 2)], schema)
    totals = ParquetCounterStore(os.path.join(scratch_dir, "totals"), "long")
    for name, rows, batch, want in (
        ("a", first, 0, ["20260501 success 4", "20260501 total 5"]),
        ("b", second, 1, ["20260501 total 7"]),
        ("again", second, 1, ["20260501 total 7"]),
    ):
        folder = os.path.join(scratch_dir, name)
        os.makedirs(folder)
        store = RedisCounterStore(totals, file_client(folder))
        store.add(rows, "run", batch, ["20260501"])
        assert sent(folder) == want
    assert {(r["field"], r["value"]) for r in store.read(spark, "run").collect()} == {("success", 4), ("total", 7)}


def test_database_takes_names_of_any_length(spark, scratch_dir):
    # Embedded Derby lives inside this Spark process.
    partials = JdbcPartials(f"jdbc:derby:{os.path.join(scratch_dir, 'derby')};create=true")
    name = "province " * 500
    rows = spark.createDataFrame([(name, 3)], "province string, order_count long")
    for _ in range(2):
        partials.write("volume", rows, "run", 0)
    assert [(r["province"], r["order_count"]) for r in partials.read(spark, "volume", "run").collect()] == [(name, 3)]
