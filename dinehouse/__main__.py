"""Command line for scheduled runs.

    python -m dinehouse bootstrap --input DIR --root DIR --bootstrap-day 2025-03-30
    python -m dinehouse run-day   --input DIR --root DIR --date 2025-04-13
    python -m dinehouse catch-up  --input DIR --root DIR --from 2025-03-31 --to 2025-04-13
    python -m dinehouse land      --input DIR --out DIR --checkpoint DIR

The business date is always given explicitly; a failing step exits non-zero.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dinehouse.jobs import open_warehouse
from dinehouse.streaming import landing
from dinehouse.streaming.source import file_change_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dinehouse")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("bootstrap", "run-day", "catch-up"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="folder of the input Parquet tables")
        s.add_argument("--root", required=True, help="root folder of the stored warehouse")
        s.add_argument("--bootstrap-day", default="2025-03-30")
        s.add_argument("--landed", help="OUT/landed of the land command; the feed is then not parsed")
        s.add_argument("--serving", help="folder to which each run's reports are written as text")
        if name == "run-day":
            s.add_argument("--date", required=True)
        if name == "catch-up":
            s.add_argument("--from", dest="start", required=True)
            s.add_argument("--to", dest="end", required=True)
    s = sub.add_parser("land")
    s.add_argument("--input", required=True, help="folder receiving change-feed Parquet files")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="drain what is there and stop")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dinehouse-{args.command}").getOrCreate()
    if args.command == "land":
        trigger = {"availableNow": True} if args.once else {"processingTime": "10 seconds"}
        queries = landing.start_landing(
            file_change_stream(spark, args.input),
            f"{args.out}/landed",
            f"{args.out}/rejects",
            args.checkpoint,
            trigger=trigger,
        )
        for q in queries:
            q.awaitTermination()
        return 0
    wh = open_warehouse(spark, args.input, args.root, args.bootstrap_day, args.landed,
                        serving=args.serving)
    if args.command == "bootstrap":
        manifest = wh.bootstrap()
    elif args.command == "run-day":
        manifest = wh.run_day(args.date)
    else:
        manifest = wh.catch_up(args.start, args.end)
    manifest.orderBy("dt", "table_name").show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
