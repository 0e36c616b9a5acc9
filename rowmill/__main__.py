"""Command line: ``python -m rowmill <query> <tables_dir> [--show N] [--out FOLDER]``.

Runs one query or job over the tables in ``tables_dir`` and prints its row
count (and the first N rows with ``--show``). Any failure ends the process
with a non-zero exit status, so schedulers see failed jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rowmill.plans import addresses, manifest, orders, scores, text, traffic


def _takes_one_input(fn) -> bool:
    """Whether ``fn`` runs on a session and one input folder and returns a table."""
    needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
    return len(needed) == 2 and needed[0] == "spark" and fn.__annotations__.get("return") == "DataFrame"


RUNNABLE = {
    module.__name__.rsplit(".", 1)[-1] + "." + name: fn
    for module in (addresses, manifest, orders, scores, text, traffic)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") and _takes_one_input(fn)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowmill", description=__doc__)
    parser.add_argument("query", help="module.function, e.g. text.top_words; 'list' shows all")
    parser.add_argument("tables_dir", nargs="?", default="")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--out", help="output folder of a job; by default a new one below spark.checkpoint.dir")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(sorted(RUNNABLE)))
        return 0
    if args.query not in RUNNABLE:
        print(f"unknown query {args.query!r}; try 'list'", file=sys.stderr)
        return 2
    run = RUNNABLE[args.query]
    if args.out and "out" not in inspect.signature(run).parameters:
        print(f"{args.query} writes no output; leave out --out", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"rowmill {args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        df = run(spark, args.tables_dir, **({"out": args.out} if args.out else {}))
        print(f"{args.query}: {df.count()} rows")
        if args.show:
            df.show(args.show, truncate=False)
        return 0
    except Exception as exc:
        print(f"{args.query} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
