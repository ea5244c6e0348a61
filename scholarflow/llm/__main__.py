"""Run one corpus job over a folder of Parquet tables, and write its report as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from scholarflow.llm import queries
from scholarflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if job.__module__ == queries.__name__}
    parser = argparse.ArgumentParser(
        prog="python -m scholarflow.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "--tables",
            required=True,
            help="a folder with documents.parquet, pages.parquet, ...",
        )
        subparser.add_argument(
            "--report", required=True, help="a folder that does not exist yet"
        )
        if "out" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--out", required=True, help="an empty folder for the files"
            )
    options = vars(parser.parse_args(argv))
    job, tables_dir, report_dir = (
        options.pop(name) for name in ("job", "tables", "report")
    )
    jobs[job](build_session(), tables_dir, **options).write.parquet(report_dir)


if __name__ == "__main__":
    main()
