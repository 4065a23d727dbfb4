"""Command line: run one batch report over a data directory.

    python -m rechargewatch daily_kpis /data/recharge --show 20
    python -m rechargewatch province_top10 /data/recharge --out /reports/top10

``--out`` writes the report as Parquet (replacing what was there); otherwise
the first rows are printed.  ``--list`` names the available reports.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rechargewatch.plans import queries

_HELPERS = {
    "records",
    "notes",
    "fact_rows",
    "requests",
    "province_dim",
    "enriched_facts",
    "enriched_requests",
}


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and name not in _HELPERS and not name.startswith("_")
    }


def main(argv=None) -> None:
    reports = available()
    parser = argparse.ArgumentParser(prog="rechargewatch", description="Run a recharge report.")
    parser.add_argument("report", nargs="?", choices=sorted(reports))
    parser.add_argument("data_dir", nargs="?", help="folder holding recharge_log.parquet and friends")
    parser.add_argument("--out", help="write the report as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    spark = SparkSession.builder.appName(f"rechargewatch-{args.report}").getOrCreate()
    df = reports[args.report](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
