"""Run the ready-made jobs from a shell or under ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurewatch import plans
from featurewatch.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions of the job modules in :mod:`featurewatch.plans`, keyed by name."""
    module_names = [
        module_info.name for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI: ``list`` the jobs, or ``run`` one and show or write its result."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="featurewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per table"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, rows are shown",
    )
    run_parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        print(
            "".join(f"{name:32}{inspect.getdoc(job)}\n" for name, job in jobs.items()),
            end="",
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featurewatch").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(args.master), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)
