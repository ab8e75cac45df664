"""Run one batch job from the command line.

    spark-submit --py-files eventide.zip -m eventide hot_items /data/tables /data/out/hot_items
    python -m eventide hot_items_report /data/tables

The job reads the landing tables under the given folder; its result is
written as Parquet to a new output folder, or else printed: every row in full,
or the first ones as a table with ``--show``. Streaming jobs run with
``python -m eventide.streaming``.
"""

from __future__ import annotations

import argparse

from eventide.plans import access, behavior, ingest, journeys, orders, tables
from eventide.session import build_session
from eventide.streaming.sinks import print_rows

JOBS = {
    name: getattr(module, name)
    for module in (behavior, access, ingest, journeys, orders, tables)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "base_dir")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet landing tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--show", type=int, default=0, help="print only this many rows")
    args = parser.parse_args(argv)
    spark = build_session(f"eventide-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print_rows(result)


if __name__ == "__main__":
    main()
