"""Command line: list the reports, or run one and write its result.

    python -m staylens list
    python -m staylens run top_hosts_by_city --tables /data/rentals --out /out/top_hosts
    python -m staylens run avg_price_by_city --tables /data/rentals --out /out/p.csv --format csv
    python -m staylens explain top_hosts_by_city --tables /data/rentals
    python -m staylens import --out /data/rentals --listings listings.tsv --calendar calendar.tsv \
        --reviews reviews.tsv --neighbourhoods labels.tsv --shapes neighbourhoods.geojson

The session comes from ``spark-submit`` settings (or a local one when run
directly); ``--master`` overrides the master for a local run.
"""

from __future__ import annotations

import argparse
import sys

from staylens.plans.catalog import all_queries, describe
from staylens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="staylens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"])
    run.add_argument("--master", default=None)
    explain = sub.add_parser("explain", help="print a report's physical plan without running it")
    explain.add_argument("query")
    explain.add_argument("--tables", required=True)
    explain.add_argument("--mode", default="formatted",
                         choices=["simple", "extended", "codegen", "cost", "formatted"])
    explain.add_argument("--master", default=None)
    load = sub.add_parser("import", help="write text files as the Parquet tables the reports read")
    load.add_argument("--out", required=True)
    for table in ("listings", "calendar", "reviews", "neighbourhoods", "shapes"):
        load.add_argument(f"--{table}", default=None)
    load.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "import":
        from staylens.sources.text_files import import_tables
        spark = build_session("staylens-import", master=args.master)
        written = import_tables(spark, args.out, listings=args.listings, calendar=args.calendar,
                                reviews=args.reviews, neighbourhoods=args.neighbourhoods,
                                shapes=args.shapes)
        print("wrote " + ", ".join(written))
        return 0

    queries = all_queries()
    if args.command == "list":
        for name in sorted(queries):
            print(f"{name}\t{describe(queries[name])}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown report {args.query!r}; see 'python -m staylens list'")
    spark = build_session(f"staylens-{args.query}", master=args.master)
    result = queries[args.query](spark, args.tables)
    if args.command == "explain":
        result.explain(args.mode)
        return 0
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
