"""Run one job from the command line.

    python -m steeped JOB ROOT [--out PATH] [--show N] [--master URL]

JOB is the name of a function in one of the ``steeped.jobs`` modules (for
example ``top_ingredients``, ``validate_model_tables`` or
``quarantine_staged_orders``); ROOT is the folder holding the tables as
``<name>.parquet``.  The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ("reports", "checks", "menu", "operations", "generate", "sources", "load", "forecast", "history", "summary")


def find_job(name: str):
    """The job function called ``name`` that takes (spark, root)."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"steeped.jobs.{module_name}")
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional:
                return fn
    return None


def job_names() -> list[str]:
    names = []
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"steeped.jobs.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and find_job(name) is fn:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m steeped", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print them")
    parser.add_argument("root", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; run 'python -m steeped list'")
    from steeped.session import build_session

    spark = build_session(f"steeped-{args.job}", args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
