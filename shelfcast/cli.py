"""Command-line interface: ``python -m shelfcast JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import Field, fields, is_dataclass

from pyspark.sql import SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.jobs import JOBS, REPORT_JOBS
from shelfcast.session import create_session_builder
from shelfcast.settings import Settings
from shelfcast.sources.csv_export import write_csv
from shelfcast.sources.folders import Location, get_shared_folder
from shelfcast.sources.tables import StoredTable

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single job. Return exit code 1 on an input, data quality or configuration error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        _run_job(create_session_builder(f"shelfcast {args.job}").getOrCreate(), args)
    except ShelfcastError as error:
        log.error("%s stopped: %s", args.job, error)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    log.info("intermediate tables go to %s", get_shared_folder(spark).path)
    job = JOBS[args.job]
    kwargs = {}
    if _has_parameter(job, "input_dir"):
        kwargs["input_dir"] = args.input
    if _has_parameter(job, "output_dir"):
        kwargs["output_dir"] = args.output
    if _has_parameter(job, "settings"):
        kwargs["settings"] = _parse_settings(Settings, args)
    result_df = job(spark, **kwargs)

    output = Location(spark, args.output)
    if job in REPORT_JOBS:
        result_df = StoredTable(output / "reports" / args.job).replace(result_df)
    if args.csv:
        write_csv(result_df, output / "csv" / args.job)
    if args.show:
        result_df.show(args.show)
    log.info("%s is done; its output is in %s", args.job, args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Retail demand forecasting and replenishment."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if _has_parameter(job, "input_dir"):
            subparser.add_argument(
                "--input",
                required=True,
                metavar="FOLDER",
                help="folder of the input tables",
            )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="folder of the stored tables",
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="also write the result as CSV, to csv/JOB",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        if _has_parameter(job, "settings"):
            _add_settings_arguments(subparser, Settings)
    return parser


def _has_parameter(job, param_name: str) -> bool:
    return param_name in inspect.signature(job).parameters


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_cls: type
) -> None:
    for setting in fields(settings_cls):
        flag = "--" + setting.name.replace("_", "-")
        if is_dataclass(setting.type):
            _add_settings_arguments(parser, setting.type)
        elif setting.type is bool:
            parser.add_argument(
                flag, action="store_true", help=setting.metadata["help"]
            )
        else:
            help_text = f"{setting.metadata['help']} (default: {setting.default})"
            parser.add_argument(
                flag,
                type=setting.type,
                default=setting.default,
                metavar="N",
                help=help_text,
            )


def _parse_settings(settings_cls: type, args: argparse.Namespace):
    def get_value(setting: Field):
        return (
            _parse_settings(setting.type, args)
            if is_dataclass(setting.type)
            else getattr(args, setting.name)
        )

    return settings_cls(*map(get_value, fields(settings_cls)))
