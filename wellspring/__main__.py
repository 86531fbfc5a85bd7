"""Run one job from the command line.

    python -m wellspring JOB TABLES_DIR [--out PATH] [--format parquet|json|csv] [--show N]

JOB is any job in ``wellspring.plans`` (for example ``basin_percent_normal``);
TABLES_DIR is the folder of landed tables. With ``--out`` the result is
written there, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wellspring.plans import analytics, landing, observations, reconcile, refresh, stations

PLAN_MODULES = [observations, analytics, stations, reconcile, landing, refresh]


def jobs() -> dict:
    """Public ``(spark, tables_dir, ...)`` functions of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m wellspring", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wellspring {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
