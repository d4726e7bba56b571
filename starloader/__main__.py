"""Command line: run the loading job, or one report into Parquet.

    python -m starloader job --landing DIR --warehouse DIR [--run-id ID] [--as-of TS]
    python -m starloader report NAME --landing DIR --out DIR

The session comes from ``spark-submit`` settings (master, checkpoint folder);
the recommended adaptive-execution settings are applied on top.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

from starloader.session import builder

# Report name -> module under starloader.plans (or starloader.streaming).
REPORT_MODULES = ["star", "sales", "feed_quality", "history", "marks", "runs", "ingest",
                  "approx", "pipeline"]


def _find_report(name: str):
    for mod in REPORT_MODULES:
        m = importlib.import_module(f"starloader.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    m = importlib.import_module("starloader.streaming.jobs")
    fn = getattr(m, name, None)
    if callable(fn):
        return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="starloader")
    sub = p.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("job", help="run the loading job once")
    j.add_argument("--landing", required=True)
    j.add_argument("--warehouse", required=True)
    j.add_argument("--run-id")
    j.add_argument("--as-of", type=dt.datetime.fromisoformat)
    j.add_argument("--skip-loaded-files", action="store_true")
    r = sub.add_parser("report", help="write one report as Parquet")
    r.add_argument("name")
    r.add_argument("--landing", required=True)
    r.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = builder().getOrCreate()
    if args.cmd == "job":
        from starloader.plans.pipeline import StarJob
        kw = {"as_of": args.as_of} if args.as_of else {}
        StarJob(spark, args.landing, args.warehouse, args.run_id,
                skip_loaded_files=args.skip_loaded_files, **kw).run()
    else:
        _find_report(args.name)(spark, args.landing).write.mode("errorifexists") \
            .parquet(args.out)


if __name__ == "__main__":
    main()
