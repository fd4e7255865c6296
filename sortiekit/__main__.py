"""Command line: run the cleaning job or any query over a data folder.

    python -m sortiekit etl --data DIR --report OUT/report --serving OUT/serving
    python -m sortiekit query NAME --data DIR --out OUT/NAME [--format parquet|csv]
    python -m sortiekit list

``spark-submit -m``-style use works too: the session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are taken from the
submit command or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import SparkSession

from sortiekit.plans import analytics, etl, exports, missions, models, quality, reports, reviews
from sortiekit.sources.sinks import ServingTarget
from sortiekit.streaming import queries as streams

QUERY_MODULES = (missions, reports, quality, exports, reviews, analytics, models, etl, streams)


def query_functions() -> dict:
    """Public functions of (spark, data_dir) in the query modules, by name."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("run_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sortiekit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    e = sub.add_parser("etl", help="clean raw missions, write the anomaly report and the serving table")
    e.add_argument("--data", required=True, help="folder with mission_records.parquet and name_rules.parquet")
    e.add_argument("--report", required=True, help="folder for the weight anomaly report (CSV)")
    e.add_argument("--serving", required=True, help="serving table: a path, or a catalog table with --table")
    e.add_argument("--table", action="store_true", help="write the serving table to the catalog")
    q = sub.add_parser("query", help="run one query and write its result")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(query_functions())))
        return 0
    spark = SparkSession.builder.appName("sortiekit").getOrCreate()
    if args.command == "etl":
        target = ServingTarget("table" if args.table else "parquet", args.serving)
        result = etl.run_mission_etl(spark, os.path.join(args.data, "mission_records.parquet"),
                                     os.path.join(args.data, "name_rules.parquet"), args.report, target)
        print(f"report written: {result.report_written}")
        return 0
    functions = query_functions()
    if args.name not in functions:
        print(f"unknown query {args.name!r}; try 'list'", file=sys.stderr)
        return 2
    df = functions[args.name](spark, args.data)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
