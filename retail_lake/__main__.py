"""Command line: run the daily job or write one query's result.

    spark-submit -m retail_lake daily-run --data-dir /data/retail --warehouse /lake \\
        [--run-date 2024-02-15]
    spark-submit -m retail_lake query kpis.gold_kpis_query --data-dir /data/retail \\
        --output /lake/gold_kpis [--partition-by dt]

``query`` takes ``<module>.<function>`` of ``retail_lake.plans`` (or
``retail_lake.streaming.queries``) whose signature is ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import sys

from pyspark.sql import SparkSession

from retail_lake.settings import apply_cluster_conf


def _query(spec: str):
    module, _, name = spec.rpartition(".")
    if not module or not name:
        raise SystemExit(f"expected <module>.<function>, got {spec!r}")
    package = "retail_lake.streaming" if module == "queries" else "retail_lake.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), name)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retail_lake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="land, curate, build KPIs, gate and load one day")
    daily.add_argument("--data-dir", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--run-date", type=_dt.date.fromisoformat)
    daily.add_argument("--fail-on-error", action="store_true", help="stop at a failing KPI rule")
    query = sub.add_parser("query", help="write the result of one query")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True)
    query.add_argument("--output", required=True)
    query.add_argument("--partition-by", nargs="*", default=[])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"retail_lake {args.command}").getOrCreate()
    apply_cluster_conf(spark)
    if args.command == "daily-run":
        from retail_lake.jobs.daily import daily_store_ops_run_query

        report = daily_store_ops_run_query(spark, args.data_dir, args.warehouse, args.run_date,
                                           _dt.datetime.now(_dt.timezone.utc), args.fail_on_error)
        for r in report.collect():
            print(f"{r.step} {r.stage:<13} {r.rows:>10}  {', '.join(r.failed_rules or [])}".rstrip())
        return 0
    df = _query(args.name)(spark, args.data_dir)
    df.write.mode("overwrite").partitionBy(*args.partition_by).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
