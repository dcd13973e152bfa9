"""Run one of Tidemark's jobs over a data folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.catalog import JOBS
from tidemark.resources import RESOURCES_BY_NAME
from tidemark.session import STARTUP_SETTINGS
from tidemark.storage.current import CurrentTables
from tidemark.streaming.runner import StreamJob

_FORWARDED_OPTIONS = ("resource", "resources", "target")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        params = inspect.signature(job).parameters
        summary = description.splitlines()[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="folder with the settings, pages and stored tables"
        )
        command.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--state-from",
            metavar="WAREHOUSE",
            help="read stored tables and run records from here",
        )
        if "work_dir" in params or "job" in params:
            command.add_argument(
                "--work-dir",
                help="folder to publish to and resume from; default: a trial run",
            )
        if "resource" in params:
            default = params["resource"].default
            command.add_argument(
                "--resource", choices=RESOURCES_BY_NAME, default=default
            )
        if "resources" in params:
            command.add_argument(
                "--resource",
                choices=RESOURCES_BY_NAME,
                nargs="+",
                dest="resources",
                default=[*RESOURCES_BY_NAME],
            )
        if "target" in params:
            command.add_argument(
                "--target", help="folder to export to; default: a scratch folder"
            )
        if "job" in params:
            command.add_argument(
                "--interval", help="keep running, with a batch every INTERVAL"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most new files in a batch"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in `argv`, and write its result or show the first rows."""
    parser = build_parser()
    args = parser.parse_args(argv)
    options = {
        name: value for name, value in vars(args).items() if name in _FORWARDED_OPTIONS
    }
    if "interval" in args:
        trigger_options = (args.interval, args.files_per_batch)
        if args.work_dir:
            options["job"] = StreamJob(args.work_dir, *trigger_options)
        elif any(trigger_options):
            parser.error("--interval and --files-per-batch need --work-dir")
    elif "work_dir" in args:
        options["work_dir"] = args.work_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tidemark {args.job}").config(
        map=STARTUP_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    source = args.data_dir
    if args.state_from:
        source = CurrentTables(spark, source, args.state_from)
    result = JOBS[args.job](spark, source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
