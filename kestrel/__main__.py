"""Run one job from the command line.

    python -m kestrel plans.sales:sales_by_store /data/export --show 20
    python -m kestrel plans.stock:rental_fact_build /data/export --out /data/facts --format parquet

The job is named as ``module:function`` under the ``kestrel`` package; it is called with the
session and the table folder, and its result is shown or written.
"""

from __future__ import annotations

import argparse
import importlib

from kestrel.session import build_session


def resolve(name: str):
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit("name the job as module:function, for example plans.sales:sales_by_store")
    return getattr(importlib.import_module(f"kestrel.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description="Run one kestrel job.")
    parser.add_argument("job", help="module:function under kestrel, e.g. plans.sales:sales_by_store")
    parser.add_argument("root", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result to this path instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, csv, json, orc)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, when not submitted to a cluster")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = resolve(args.job)(spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
