"""Command-line interface: ``bindledger JOB DATA_DIR [options]``.

Options are generated from each job's keyword arguments, so ``--help`` always matches the code.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from bindledger.catalog import JOBS, Job
from bindledger.operators.cycles import InvalidRunError
from bindledger.session import build_session, local_settings
from bindledger.sources.store import TableInUseError
from bindledger.sources.workspace import staging_scope
from bindledger.streaming.runner import TriggerConfig


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, TriggerConfig):
        parser.add_argument(
            "--max-bytes",
            type=int,
            default=default.max_bytes,
            help="input per micro-batch",
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        parser.add_argument(
            "--max-file-age",
            help="forget and ignore files this much older than the newest, such as '90d'",
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif name == "consumers":
        parser.add_argument(flag, nargs="+", choices=default, default=default)
    elif isinstance(default, tuple) and isinstance(default[0], tuple):
        parser.add_argument(
            flag,
            nargs=len(default[0]),
            action="append",
            default=argparse.SUPPRESS,
            help="may be repeated",
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="*", default=default, help="default: %(default)s"
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument(
        "--result", help="new folder for the result as Parquet; default: a preview"
    )
    parser.add_argument(
        "--local", action="store_true", help="tune Spark for this one machine"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(parser, parameter.name, parameter.default)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="bindledger", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job and write its result to Parquet or show a preview."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("max_bytes"), options.pop("every"), options.pop("max_file_age")
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bindledger").setLevel(logging.INFO)
    spark = build_session(local_settings() if options.pop("local") else None)
    with staging_scope(spark):
        try:
            result = job(spark, **options)
        except (InvalidRunError, FileNotFoundError, TableInUseError) as error:
            parser.error(str(error))
        if result_dir:
            result.write.parquet(result_dir)
        else:
            result.show()
