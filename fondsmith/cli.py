"""Command-line interface: `python -m fondsmith <job> --input <folder> [--output <folder>]`."""

import argparse
import inspect
import logging
from collections.abc import Container, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from fondsmith import jobs, models, reports, streaming
from fondsmith.jobs.scheduled import catalog_pending_packages
from fondsmith.session import build_session
from fondsmith.settings import DEFAULTS, Settings

JOBS = {
    name: getattr(package, name)
    for package in (jobs, streaming, reports, models)
    for name in package.__all__
}
COMMANDS = JOBS | {"catalog_pending_packages": catalog_pending_packages}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    job = COMMANDS[args.pop("job")]
    result_path = args.pop("result")
    logging.basicConfig()
    logging.getLogger("fondsmith").setLevel(logging.INFO)
    job_kwargs = {name: value for name, value in args.items() if value is not None}
    if "as_of" in job_kwargs:
        job_kwargs["settings"] = replace(
            job_kwargs.get("settings", DEFAULTS), as_of=job_kwargs.pop("as_of")
        )
    result = job(build_session(), **job_kwargs)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="fondsmith", description="Catalogue digital packages."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = inspect.signature(job).parameters
        subparser.add_argument(
            "--input",
            dest="input_dir",
            action="append",
            required=True,
            metavar="FOLDER",
            help="folder of input tables; if repeated, the first one that has a table is used",
        )
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                metavar="FOLDER",
                help="folder to write to; give it again to resume the run",
            )
        if "settings" in parameters:
            subparser.add_argument(
                "--settings",
                type=_read_settings,
                metavar="FILE",
                help="JSON file of settings",
            )
            _add_date_option(subparser, parameters)
        if "package_ids" in parameters:
            subparser.add_argument(
                "--package",
                dest="package_ids",
                action="append",
                metavar="ID",
                help="run only this package; may be repeated",
            )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="save the result as Parquet instead of showing it",
        )
    return parser


def _add_date_option(
    subparser: argparse.ArgumentParser, parameters: Container[str]
) -> None:
    """Add a required date option, since a default could number accessions in the wrong year."""
    date_kwargs = {"type": date.fromisoformat, "required": True, "metavar": "DATE"}
    if "run_date" in parameters:
        subparser.add_argument("--run-date", help="the day of the run", **date_kwargs)
    elif "run_dates" in parameters:
        subparser.add_argument(
            "--run-dates", nargs="+", help="the days of the runs", **date_kwargs
        )
    else:
        help_text = "the moment of the run, such as 2026-01-05T08:00+01:00; UTC without an offset"
        subparser.add_argument(
            "--as-of",
            type=_parse_timestamp,
            required=True,
            metavar="TIME",
            help=help_text,
        )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
