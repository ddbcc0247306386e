"""Run one job from the command line.

    python -m twinmark JOB TABLES_DIR [--run-date DATE] [--state PATH] [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``--state`` names a folder that keeps suggestions and stream
progress between runs. ``python -m twinmark --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from twinmark import session
from twinmark.jobs import detection, feed_jobs, nightly, profiles, runs, suggestions

JOB_MODULES = [detection, runs, suggestions, profiles, feed_jobs, nightly]


def available_jobs() -> dict:
    """Public functions of the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m twinmark", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="business date of the run")
    parser.add_argument("--state", help="folder that keeps state between runs")
    parser.add_argument("--new-export", help="a later export of the products table, to compare with")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"give a job from --list and a tables folder (got {args.job!r})")
    options = {"run_date": args.run_date, "state_dir": args.state, "new_export": args.new_export}
    given = {name: value for name, value in options.items() if value}
    parameters = inspect.signature(jobs[args.job]).parameters
    for name, option in (("state_dir", "--state"), ("new_export", "--new-export")):
        if name in parameters and parameters[name].default is inspect.Parameter.empty and name not in given:
            parser.error(f"{args.job} needs {option}")
    unknown = set(given) - set(parameters)
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"twinmark-{args.job}")
    for key, value in session.RECOMMENDED_CONF.items():
        spark = spark.config(key, value)
    spark = spark.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
