"""Run one job from the command line.

    python -m tickertide coin_leaderboard /data/landed --show 5
    python -m tickertide hourly_candles /data/landed --out /data/reports/hourly_candles

With ``--out`` the result is written as Parquet to a new folder (an existing
folder is an error); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickertide.plans import market, mentions, messages, streams, training

JOB_MODULES = (mentions, messages, market, training, streams)


def find_job(name: str):
    """The job called ``name``: a function of a job module from (spark, tables_dir) to a DataFrame."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickertide", description="Run one tickertide job.")
    parser.add_argument("job", help="job name, e.g. coin_leaderboard")
    parser.add_argument("tables_dir", help="folder holding one Parquet dataset per landed table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if spark is None:
        from tickertide.session import build_session
        spark = build_session()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
