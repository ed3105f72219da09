"""Run one job from the command line.

    python -m transitlake JOB FOLDER [--root ROOT] [--out PATH] [--show N] [--master URL]

FOLDER holds the landing tables. Without --out the first rows are shown;
with --out the result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from transitlake.plans import loads, register, reports, ridership, streams

MODULES = (ridership, register, reports, loads, streams)


def jobs() -> dict:
    """Every job function of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="transitlake", description="Run a ridership job over a folder of landing tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder")
    parser.add_argument("--root", help="folder of the tables a writing job keeps between runs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from transitlake.session import build_session

    spark = build_session(master=args.master)
    fn = available[args.job]
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
