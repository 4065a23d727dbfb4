"""The command lines for batch reports and the report stream."""

from __future__ import annotations

import os

from conftest import canon_rows
from rechargewatch.__main__ import available, main
from rechargewatch.plans import queries as q
from rechargewatch.streaming.__main__ import main as stream_main


def test_lists_reports(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "daily_kpis" in listed and "province_top10" in listed
    assert set(listed) == set(available())


def test_writes_a_report(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "top10")
    main(["province_top10", sf001, "--out", out])
    assert canon_rows(spark.read.parquet(out).collect()) == canon_rows(q.province_top10(spark, sf001).collect())


def test_stream_once_over_landed_files(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    spark.read.parquet(os.path.join(sf001, "recharge_log.parquet")).write.parquet(landing)
    provinces = os.path.join(scratch_dir, "provinces")
    lines = spark.read.parquet(os.path.join(sf001, "province_lines.parquet")).orderBy("line_no")
    lines.coalesce(1).select("line").write.text(provinces)
    out = os.path.join(scratch_dir, "out")
    args = ["--landing", landing, "--provinces", provinces, "--out", out,
            "--checkpoint", os.path.join(scratch_dir, "checkpoint"), "--once"]
    stream_main(args)
    volume = spark.read.parquet(os.path.join(out, "countbyprovinceTop10")).groupBy("province").sum(
        "success_count", "order_count"
    )
    assert canon_rows(volume.collect()) == canon_rows(q.province_volume(spark, sf001).collect())
