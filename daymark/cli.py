"""The command line: publish a calendar, or list and run the ready-made queries."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from daymark.jobs.dimension import write_calendar
from daymark.operators.dimension import build_calendar
from daymark.plans.catalog import discover_queries
from daymark.session import get_session
from daymark.spec import STANDARD_SPEC, CalendarSpec


def _publish_calendar(options: argparse.Namespace) -> None:
    if not (options.path or options.table):
        raise SystemExit("Say where the calendar goes with --path, --table or both")
    spec = CalendarSpec(
        options.start, options.end, as_of=options.as_of, parity=options.parity
    )
    report = write_calendar(
        build_calendar(get_session(), spec), options.path, options.table
    ).first()
    print(f"Loaded {report.rows_loaded} days into {report.target}")


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_query_kwargs(query: Callable, options: argparse.Namespace) -> dict:
    """Map CLI options to the query's keyword arguments, applying the rest as overrides to its default spec."""
    parameters = inspect.signature(query).parameters
    overrides = {
        name: value
        for name in ("output_dir", "start", "end", "as_of")
        if (value := getattr(options, name))
    }
    kwargs = {
        name: overrides.pop(name) for name in list(overrides) if name in parameters
    }
    if "output_dir" in overrides:
        raise SystemExit(
            f"{query.__name__} keeps no stored tables, so --store does not apply"
        )
    if overrides and "spec" not in parameters:
        raise SystemExit(f"{query.__name__} takes no {' or '.join(overrides)}")
    if overrides:
        kwargs["spec"] = replace(parameters["spec"].default, **overrides)
    return kwargs


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.query]
    kwargs = _build_query_kwargs(query, options)
    result_df = query(get_session(), options.data, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daymark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    calendar = subparsers.add_parser(
        "calendar", help="build, check and store one calendar dimension"
    )
    calendar.add_argument(
        "--start",
        type=dt.date.fromisoformat,
        default=STANDARD_SPEC.start,
        help="default: %(default)s",
    )
    calendar.add_argument(
        "--end",
        type=dt.date.fromisoformat,
        default=STANDARD_SPEC.end,
        help="default: %(default)s",
    )
    calendar.add_argument(
        "--as-of", type=dt.datetime.fromisoformat, help="the clock; default: now"
    )
    calendar.add_argument(
        "--parity", action="store_true", help="reproduce the legacy quirks"
    )
    calendar.add_argument("--path", help="where to store the rows")
    calendar.add_argument(
        "--table", help="the catalog name under which to publish them"
    )
    calendar.set_defaults(action=_publish_calendar)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        action=_list_queries
    )

    run = subparsers.add_parser("run", help="run a ready-made query")
    run.add_argument(
        "query",
        nargs="?",
        default="enrich_orders",
        choices=discover_queries(),
        metavar="QUERY",
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument(
        "--start",
        type=dt.date.fromisoformat,
        help="the calendar's first day, if the query has a spec",
    )
    run.add_argument("--end", type=dt.date.fromisoformat, help="its last day")
    run.add_argument(
        "--as-of",
        type=dt.datetime.fromisoformat,
        help="the clock, if the query has one",
    )
    run.add_argument(
        "--store",
        dest="output_dir",
        help="where the job keeps its tables from run to run",
    )
    run.add_argument(
        "--result",
        help="a new Parquet folder for the result; default: show its first rows",
    )
    run.set_defaults(action=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("daymark").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
