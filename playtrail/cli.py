"""The command line: update the marts, run any single job, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from playtrail.jobs import JOBS
from playtrail.plans.chain import RunMode, run_marts
from playtrail.session import build_session
from playtrail.sources.feeds import PLAY_SOURCES, PlaySource, parse_sources
from playtrail.sources.scope import day_range

# Options of ``run`` that are forwarded to the job as keyword arguments of the same name.
_JOB_OPTIONS = (
    "warehouse_dir",
    "days",
    "since",
    "interval",
    "sources",
    "windows",
    "cut_off",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtrail").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    options.windows = dict(getattr(options, "window", None) or ()) or None
    try:
        options.command(options)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    lines = (
        f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    print("\n".join(lines).replace("``", ""))


def _update_marts(options: argparse.Namespace) -> None:
    if (options.mode is RunMode.FULL) == bool(options.days):
        raise argparse.ArgumentError(None, "--days goes with every mode except full")
    run_marts(
        build_session(options.master),
        options.data_dir,
        options.warehouse_dir,
        options.mode,
        options.days or (),
        sources=options.sources or PLAY_SOURCES,
        redo=options.redo,
        windows=options.windows,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTIONS
        if getattr(options, name) is not None
    }
    parameters = inspect.signature(job).parameters
    unsupported_flags = [
        f"--{name.replace('_', '-')}" for name in job_kwargs if name not in parameters
    ]
    if unsupported_flags:
        raise argparse.ArgumentError(
            None, f"{options.job} takes no {', '.join(unsupported_flags)}"
        )
    for name in ("days", "cut_off"):
        # These default to dates in the sample data, which must never be applied to a real warehouse.
        if (
            options.warehouse_dir
            and name not in job_kwargs
            and name in parameters
            and parameters[name].default
        ):
            raise argparse.ArgumentError(
                None,
                f"{options.job} needs --{name.replace('_', '-')} to run on a warehouse",
            )
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _parse_days(text: str) -> tuple[date, ...]:
    start, _, end = text.partition("..")
    return day_range(date.fromisoformat(start), date.fromisoformat(end or start))


def _parse_window(text: str) -> tuple[str, int]:
    mart, _, days = text.partition("=")
    return mart, int(days)


def _load_sources(path: str) -> tuple[PlaySource, ...]:
    try:
        return parse_sources(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data-dir", required=True, help="folder of the raw tables")
    common.add_argument(
        "--days",
        type=_parse_days,
        action="extend",
        help="a day, or FIRST..LAST; may be repeated",
    )
    common.add_argument(
        "--sources", type=_load_sources, help="TOML file that lists the play sources"
    )
    common.add_argument(
        "--window",
        type=_parse_window,
        action="append",
        help="MART=DAYS that a run covers; may be repeated",
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")

    parser = argparse.ArgumentParser(prog="playtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    marts_parser = subparsers.add_parser(
        "marts", parents=[common], help="update the five marts"
    )
    marts_parser.add_argument("mode", type=RunMode, choices=list(RunMode))
    marts_parser.add_argument(
        "--warehouse-dir", required=True, help="folder of the stored tables"
    )
    marts_parser.add_argument(
        "--redo", action="store_true", help="also apply the steps that have finished"
    )
    marts_parser.set_defaults(command=_update_marts)

    run_parser = subparsers.add_parser("run", parents=[common], help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--warehouse-dir", help="folder of the stored tables; without it, none are kept"
    )
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of a development build"
    )
    run_parser.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        help="erase the accounts not seen since this day",
    )
    run_parser.add_argument(
        "--interval",
        help="keep a stream running, with a batch this often, such as '5 minutes'",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)
    return parser
