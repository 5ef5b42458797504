"""Run one analysis from the command line.

    python -m eventlens <analysis> <tables_dir> [--out PATH] [--show N] [--master local[*]]

``<analysis>`` is a function name from ``eventlens.plans`` (for example ``hourly_page_views`` or
``order_reconciliation``). The result is written as Parquet to ``--out`` or printed.
"""

from __future__ import annotations

import argparse
import sys

from eventlens.plans import ads, clicks, marketing, messages, payments, sensors, streams, text

MODULES = (text, clicks, marketing, ads, payments, sensors, messages, streams)


def find(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and name.upper() != name:
            return fn
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    parser.add_argument("analysis")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    from eventlens.session import local_session

    spark = local_session() if args.master is None else SparkSession.builder.master(args.master).getOrCreate()
    df = find(args.analysis)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
