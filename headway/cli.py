"""Command-line interface. See `python -m headway --help`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from headway import dashboard, ml, plans, reports
from headway.dashboard.access import run_sql
from headway.dashboard.request import ChartRequest, RequestError, run_chart
from headway.operators.reshape import MissingColumnError, local_table
from headway.plans.subway_ingest import (
    FEED_TABLE,
    get_current_archives,
    ingest_new_dates,
    rejected_archives,
    reload_dates,
)
from headway.session import build_session
from headway.sources.archives import read_landed_files
from headway.sources.delimited import write_csv
from headway.sources.jdbc import JdbcWarehouse
from headway.sources.store import MissingTableError, TableStore
from headway.streaming.jobs import (
    Landing,
    ingest_archives,
    track_run_spans,
    track_zone_demand,
)
from headway.streaming.landing import ingest_landing_folder
from headway.streaming.scoring import deploy_fare_model, score_fares

STREAMS = {
    "archive_files": ingest_landing_folder,
    "archives": ingest_archives,
    "fares": score_fares,
    "run_spans": track_run_spans,
    "zone_demand": track_zone_demand,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs and reports: public functions that return a DataFrame and require only a session and paths."""
    jobs = {}
    for package in (plans, ml, reports, dashboard):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: f
                for name, f in functions
                if f.__module__ == module_info.name and _is_job(f)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = {
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    }
    is_public_df_function = (
        not function.__name__.startswith("_")
        and signature.return_annotation == "DataFrame"
    )
    return is_public_df_function and required_params - {"output_dir"} == {
        "spark",
        "input_dir",
    }


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    function = discover_jobs()[args.name]
    kwargs = dict(args.set)
    if args.output:
        kwargs["output_dir"] = args.output
    if args.jdbc:
        kwargs["warehouse"] = JdbcWarehouse(spark, **args.jdbc)
    return _invoke_job(args.name, function, spark, args.input, **kwargs)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    landing = Landing(args.landing, poll_every=args.poll_every)
    return _invoke_job(
        args.name, STREAMS[args.name], spark, landing, args.output, **dict(args.set)
    )


def _invoke_job(
    name: str, function: Callable[..., DataFrame], /, *args: Any, **kwargs: Any
) -> DataFrame:
    try:
        inspect.signature(function).bind(*args, **kwargs)
    except TypeError as error:
        raise SystemExit(f"headway: {name}: {error}") from error
    return function(*args, **kwargs)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    archives = read_landed_files(spark, args.landing)
    store = TableStore(spark, args.output)
    if args.reload:
        reload_dates(
            archives, local_table(spark, zip(args.reload), "service_date date"), store
        )
    else:
        ingest_new_dates(archives, store)
    return rejected_archives(get_current_archives(store.read(FEED_TABLE)))


def _deploy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return local_table(
        spark,
        [(deploy_fare_model(spark, args.input, args.output, args.cutoff),)],
        "model_dir string",
    )


def _chart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_chart(
        TableStore(spark, args.warehouse).read(args.table),
        ChartRequest.from_dict(args.request),
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.warehouse)
    tables = {name: store.read(name) for name in store.tables()}
    if not tables:
        raise MissingTableError(f"there are no tables in {args.warehouse}")
    return run_sql(spark, tables, args.query, dict(args.set), args.row_cap)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headway", description="Clean, report on and model city transit data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and reports")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many result rows",
        )
        subparser.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the result as CSV instead of printing it",
        )
        subparser.set_defaults(action=handler)
        return subparser

    set_option_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run = add_command("run", _run, "run a job or a report")
    run.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the list command"
    )
    run.add_argument("--input", required=True, metavar="FOLDER", help="the raw tables")
    run.add_argument(
        "--output",
        metavar="FOLDER",
        help="where a job keeps its stages and its warehouse",
    )
    run.add_argument(
        "--jdbc",
        type=_json_file,
        metavar="FILE",
        help="JSON url and properties of a database",
    )
    run.add_argument(
        "--set", help="another argument of the function", **set_option_kwargs
    )

    stream = add_command(
        "stream", _stream, "bring a table up to date with a landing folder"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--landing", required=True, metavar="FOLDER")
    stream.add_argument("--output", required=True, metavar="FOLDER")
    stream.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help='keep watching, such as every "1 minute"',
    )
    stream.add_argument(
        "--set", help="another argument of the function", **set_option_kwargs
    )

    ingest = add_command(
        "ingest",
        _ingest,
        "load new dates from a folder of archives, and list the rejected files",
    )
    ingest.add_argument("--landing", required=True, metavar="FOLDER")
    ingest.add_argument("--output", required=True, metavar="FOLDER")
    ingest.add_argument(
        "--reload",
        nargs="+",
        type=date.fromisoformat,
        metavar="DATE",
        help="load these anew instead",
    )

    deploy = add_command(
        "deploy", _deploy, "fit and save a fare model that prices raw trips"
    )
    deploy.add_argument(
        "--input", required=True, metavar="FOLDER", help="the raw tables"
    )
    deploy.add_argument("--output", required=True, metavar="FOLDER")
    deploy.add_argument(
        "--cutoff", required=True, metavar="DATE", help="fit on the trips before it"
    )

    chart = add_command("chart", _chart, "answer a chart request on a published table")
    chart.add_argument("table")
    chart.add_argument("request", type=_json_file, help="a JSON file")
    chart.add_argument("--warehouse", required=True, metavar="FOLDER")

    sql = add_command("sql", _sql, "answer a query on the published tables")
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True, metavar="FOLDER")
    sql.add_argument("--row-cap", type=int, default=1000, metavar="ROWS")
    sql.add_argument("--set", help="the value of a :name marker", **set_option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or export its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headway").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
    except (
        AnalysisException,
        MissingColumnError,
        MissingTableError,
        RequestError,
    ) as error:
        raise SystemExit(f"headway: {error}") from error
    if args.export:
        write_csv(result, args.export, escape_formulas=True)
    else:
        result.show(args.show, truncate=120)
