"""Command-line entry point. Run `python -m starloft --help`, or pass this file to spark-submit."""

import argparse
import ast
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from starloft.jobs import JOBS, JOBS_BY_LAYER
from starloft.plans.metadata.monitoring import summarize_load_status
from starloft.session import build_session, tune_shuffle_partitions
from starloft.sources.files import Folder
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse
from starloft.streaming.customers import start_tier_history
from starloft.streaming.deliveries import start_order_deliveries
from starloft.streaming.landing import Landing
from starloft.streaming.load_monitor import start_load_monitor
from starloft.streaming.sales import (
    start_csv_ingest,
    start_daily_revenue,
    start_sales_upsert,
)

STREAMS = {
    "csv_ingest": start_csv_ingest,
    "sales_upsert": start_sales_upsert,
    "daily_revenue": start_daily_revenue,
    "tier_history": start_tier_history,
    "load_monitor": start_load_monitor,
    "order_deliveries": start_order_deliveries,
}


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, evaluating the value as a Python literal and falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloft", description="Load and query the layered sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and streams")

    run = subparsers.add_parser("run", help="run a batch job and show its first rows")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the delivered tables")
    run.add_argument(
        "--warehouse",
        help="warehouse folder; by default a new one in spark.checkpoint.dir",
    )
    run.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job parameter",
    )
    run.add_argument(
        "--export",
        action="store_true",
        help="also export the result as CSV and Parquet",
    )

    stream = subparsers.add_parser("stream", help="load the files that have landed")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder with one subfolder per feed"
    )
    stream.add_argument("--warehouse", required=True)
    stream.add_argument(
        "--data", help="folder with the cities table, which daily_revenue needs"
    )
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )

    status = subparsers.add_parser(
        "status", help="count a warehouse's loads by day and outcome"
    )
    status.add_argument("--warehouse", required=True)
    return parser


def _list_jobs() -> None:
    sections = {
        layer: {job.__name__: job for job in jobs}
        for layer, jobs in JOBS_BY_LAYER.items()
    } | {"streams": STREAMS}
    for title, functions in sections.items():
        print(title)
        for name, function in functions.items():
            print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")


def _run_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    job, parameters = JOBS[args.job], dict(args.set)
    if "warehouse_dir" in inspect.signature(job).parameters:
        parameters["warehouse_dir"] = warehouse.root
        print(f"Warehouse: {warehouse.root}")
    tune_shuffle_partitions(warehouse.spark, Folder(warehouse.spark, args.data).size())
    result = job(warehouse.spark, args.data, **parameters)
    if args.export:
        extract = warehouse.export(f"extracts.{args.job}", result, inputs=())
        print(f"Extract: {extract.path}")
        result = extract.read_parquet()
    result.show()


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    start_stream = STREAMS[args.stream]
    if start_stream is start_daily_revenue:
        start_stream = partial(
            start_stream, cities=read_input(warehouse.spark, args.data, "cities")
        )
    start_stream(
        warehouse, Landing(args.landing, interval=args.interval)
    ).awaitTermination()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        return _list_jobs()
    if args.command == "stream" and args.stream == "daily_revenue" and not args.data:
        parser.error("daily_revenue needs --data")
    if args.command == "run":
        valid_params = list(inspect.signature(JOBS[args.job]).parameters)[2:]
        for name, _ in args.set:
            if name not in valid_params:
                parser.error(
                    f"{args.job} has no parameter {name}; it takes: {', '.join(valid_params) or 'none'}"
                )

    warehouse = Warehouse(spark or build_session(), args.warehouse)
    if args.command == "run":
        _run_job(warehouse, args)
    elif args.command == "stream":
        _run_stream(warehouse, args)
    else:
        summarize_load_status(warehouse.log.read()).orderBy(
            ["load_date", "status"], ascending=[False, True]
        ).show()


if __name__ == "__main__":
    main()
