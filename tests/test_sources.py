"""Sources: JSON-lines files, the province text file, Kafka options and the
spreading of small dumps."""

from __future__ import annotations

import json
import os

from golden import BATCH0, BATCH1
from rechargewatch.operators import dimension
from rechargewatch.sources.log import kafka_options, read_log_lines, read_log_table, spread
from rechargewatch.sources.provinces import read_province_text


def test_json_lines_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(BATCH0 + BATCH1 + ["", "{bad"]) + "\n")
    log = read_log_lines(spark, path)
    rows = log.collect()
    assert len(rows) == len(BATCH0) + len(BATCH1) + 2
    assert {r["value"] for r in rows} == set(BATCH0 + BATCH1 + ["", "{bad"])
    assert len({r["kafka_offset"] for r in rows}) == len(rows)


def test_province_text_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "provinces.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("100 Beijing\n\n200\tGuangdong extra\r\n  210 上海  \n150\n")
    lines = read_province_text(spark, path)
    dim = {r["province_code"]: r["province"] for r in dimension.province_dimension(lines).collect()}
    assert dim == {"100": "Beijing", "200": "Guangdong", "210": "上海"}
    numbers = [r["line_no"] for r in lines.collect()]
    assert numbers == sorted(numbers) and len(set(numbers)) == len(numbers)


def test_kafka_options():
    opts = kafka_options("b1:9092,b2:9092", "recharge-events", max_offsets_per_trigger=2400)
    assert opts["subscribe"] == "recharge-events"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "2400"
    resumed = kafka_options("b:9092", "recharge-events", starting_offsets={"recharge-events": {"0": 42, "1": -2}})
    assert json.loads(resumed["startingOffsets"]) == {"recharge-events": {"0": 42, "1": -2}}
    pinned = kafka_options("b:9092", "recharge-events", assign={"recharge-events": [0, 3]})
    assert "subscribe" not in pinned and json.loads(pinned["assign"]) == {"recharge-events": [0, 3]}


def test_small_dump_is_spread_over_cores(spark, sf001):
    log = read_log_table(spark, os.path.join(sf001, "recharge_log.parquet"), min_partitions=6)
    assert log.rdd.getNumPartitions() >= 6
    wide = spread(log, 2)
    assert wide.rdd.getNumPartitions() == log.rdd.getNumPartitions()
