"""Command line for the warehouse load.

    python -m tillstar.cli load --product-master PATH --customer-master PATH \\
        --feed FOLDER --database NAME --location PATH [--master local[*]]

Masters may be parquet or delimited text (``.csv``); the feed folder holds
comma- or tab-separated feed files, each with its first line skipped.
"""

from __future__ import annotations

import argparse

from tillstar.plans.warehouse import load_warehouse_from_files
from tillstar.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillstar")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="clean, stage, ingest the feed and rebuild the star")
    load.add_argument("--product-master", required=True)
    load.add_argument("--customer-master", required=True)
    load.add_argument("--feed", required=True, help="folder of feed files")
    load.add_argument("--database", required=True)
    load.add_argument("--location", required=True, help="folder of the warehouse tables")
    load.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="tillstar-load")
    fact = load_warehouse_from_files(spark, args.product_master, args.customer_master,
                                     args.feed, args.database, args.location)
    print(f"fact_sales rows: {fact.count()}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
