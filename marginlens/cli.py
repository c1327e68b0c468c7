"""Command-line interface. See `python -m marginlens --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginlens.jobs.dashboard import refresh_dashboard
from marginlens.jobs.etl import run_etl
from marginlens.jobs.load import load_tables
from marginlens.jobs.publish import Publication
from marginlens.jobs.refresh import FactStore
from marginlens.jobs.restatements import SpendLedger
from marginlens.jobs.study import run_study
from marginlens.operators.budget import DEFAULT_PLAN, ChannelPlan, Plan, validate_plan
from marginlens.plans import get_query_catalogue
from marginlens.session import build_session
from marginlens.shop import Shop
from marginlens.sources import schemas
from marginlens.sources.stored import publish_table
from marginlens.streaming.attribution import ChannelRoas, LastTouch
from marginlens.streaming.sessions import CleanSessions, FirstSessions

STREAMS = {
    "clean-sessions": CleanSessions,
    "first-sessions": FirstSessions,
    "last-touch": LastTouch,
    "channel-roas": ChannelRoas,
}
FORMATS = ("parquet", "csv")
MAX_DISPLAY_ROWS = 50


def read_plan(path: str) -> Plan:
    """Read a budget plan from a JSON file, e.g. `{"email": {"share_pct": 100, "haircut": 0.3}}`."""
    entries = json.loads(Path(path).read_text("utf-8"))
    return validate_plan(
        {channel: ChannelPlan(**entry) for channel, entry in entries.items()}
    )


# Parsers for `--set` values, keyed by the query parameter's type annotation.
_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Plan: read_plan,
    tuple[str, ...]: lambda text: tuple(text.split(",")),
    tuple[float, ...]: lambda text: tuple(map(float, text.split(","))),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marginlens").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"marginlens: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"marginlens: {error}") from error


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_query_catalogue().items():
        print(f"{name:<35}{_get_doc_summary(query)}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query, and show or store its result."""
    query = get_query_catalogue()[args.name]
    options = _parse_options(query, args.set)
    result = query(build_session(args.master), args.input, **options)
    if args.output:
        publish_table(result, args.output, args.name, args.format)
    else:
        _show_result(result)


def _etl(args: argparse.Namespace) -> None:
    """Turn the seven feeds of export files into the three facts."""
    report = run_etl(build_session(args.master), args.input, args.output, args.format)
    print(json.dumps(report, indent=2, default=str))


def _load(args: argparse.Namespace) -> None:
    """Turn the export files into the input tables that queries and the other jobs read."""
    spark = build_session(args.master)
    load_tables(spark, args.input, args.output, args.loaded_on, args.after_line_no)


def _publish(args: argparse.Namespace) -> None:
    """Store the three facts from the input tables, resuming a stopped run by its id."""
    spark = build_session(args.master)
    publication = Publication(spark, args.output, args.format)
    publication.publish(Shop.open(spark, args.input), args.run_id, args.stop_after)
    if not args.stop_after:
        _show_result(publication.monthly_totals())


def _dashboard(args: argparse.Namespace) -> None:
    """Write the dashboard's reports as CSV, from published facts alone."""
    refresh_dashboard(build_session(args.master), args.input, args.output)


def _study(args: argparse.Namespace) -> None:
    """Store the facts, reports, model and budget plan, and show the decision per channel."""
    _show_result(
        run_study(
            build_session(args.master), args.input, args.output, args.plan, args.format
        )
    )


def _refresh(args: argparse.Namespace) -> None:
    """Merge sessions, orders and spend into stored facts."""
    spark = build_session(args.master)
    shop = Shop.open(spark, args.input)
    fact_store = FactStore(spark, args.output)
    fact_store.merge(
        shop.delivered(col("loaded_on") >= args.since),
        fact_store.unseen_spend(shop.spend),
    )


def _restate(args: argparse.Namespace) -> None:
    """Merge spend corrections and withdrawals into a stored spend table."""
    spark = build_session(args.master)
    shop = Shop.open(spark, args.input)
    ledger = SpendLedger(spark, args.output)
    ledger.start_from(shop.spend)
    ledger.apply(shop.raw("spend_restatements").filter(col("loaded_on") >= args.since))


def _stream(args: argparse.Namespace) -> None:
    """Keep a stored table current from the files that land in the input folder."""
    job = STREAMS[args.job](build_session(args.master), args.input, args.output)
    if args.interval:
        job.start(args.interval)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    _show_result(job.result())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marginlens", description="Marketing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help=_get_doc_summary(_list)).set_defaults(run=_list)

    def add_command(name: str, handler: Callable, file_format: str | None = None):
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--input", required=True, help="folder or URI to read")
        subparser.add_argument(
            "--output", required=handler is not _query, help="folder or URI to write"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if file_format:
            subparser.add_argument("--format", choices=FORMATS, default=file_format)
        return subparser

    query = add_command("query", _query, "parquet")
    query.add_argument("name", choices=get_query_catalogue(), metavar="NAME")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    add_command("etl", _etl, "csv")

    load = add_command("load", _load)
    load.add_argument("--loaded-on", type=date.fromisoformat, default=date.today())
    load.add_argument(
        "--after-line-no", type=int, default=0, help="continue an earlier load"
    )

    publish = add_command("publish", _publish, "parquet")
    publish.add_argument("--run-id", help="use an id again to resume its run")
    publish.add_argument("--stop-after", choices=schemas.FACTS)

    add_command("dashboard", _dashboard)

    study = add_command("study", _study, "parquet")
    study.add_argument(
        "--plan", type=read_plan, default=DEFAULT_PLAN, help="JSON budget plan"
    )

    for name, handler in (("refresh", _refresh), ("restate", _restate)):
        add_command(name, handler).add_argument(
            "--since",
            type=date.fromisoformat,
            default=date(1970, 1, 1),
            help="take only the rows that were loaded on or after this date",
        )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    return parser


def _parse_options(query: Callable, assignments: Sequence[str]) -> dict:
    parameters = list(inspect.signature(query).parameters.values())[2:]
    parsers = {
        p.name: _OPTION_PARSERS[p.annotation]
        for p in parameters
        if p.annotation in _OPTION_PARSERS
    }
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            valid_names = ", ".join(parsers) or "none"
            raise SystemExit(
                f"marginlens: no parameter {name!r}; {query.__name__} takes {valid_names}"
            )
        try:
            options[name] = parsers[name](raw_value)
        except (ValueError, TypeError, OSError) as error:
            raise SystemExit(
                f"marginlens: cannot read {assignment}: {error}"
            ) from error
    return options


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show_result(result: DataFrame) -> None:
    sort_columns = ["place"] if result.columns[-1] == "place" else result.columns
    result.orderBy(*sort_columns).show(MAX_DISPLAY_ROWS, truncate=False)
