"""Command-line interface."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crestcast import catalog
from crestcast.functions.clock import LOCAL_ZONE
from crestcast.functions.cost import LIST_PRICES, SERVICE_LEVEL_PCT, checked_level
from crestcast.operators.costs import TIMELINE_BUCKETS
from crestcast.plans.backtest import run_backtest, run_pool_backtest, run_traces_to_cost
from crestcast.plans.daily import run_daily_forecast
from crestcast.plans.diagnostics import run_capacity_report, run_usage_exploration
from crestcast.plans.feature_build import build_feature_file
from crestcast.plans.ingest import bucket_traces, load_trace_files
from crestcast.session import build_session
from crestcast.sources.storage import write_table
from crestcast.sources.tables import Tables, build_price_table
from crestcast.sources.trace_files import TraceFiles

_TRACE_FORMATS = {"parquet": Tables, "csv": TraceFiles}


def _load_traces(spark: SparkSession, options: Namespace) -> Tables:
    return _TRACE_FORMATS[options.format](spark, options.traces)


def _build_price_list(spark: SparkSession, options: Namespace) -> DataFrame:
    return build_price_table(spark, dict(options.price or LIST_PRICES))


def _run_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load headerless trace files into typed tables, quarantining malformed lines."""
    profile_df, failures = load_trace_files(spark, options.files, options.output)
    if failures:
        raise SystemExit(
            f"not loaded: {', '.join(sorted(failures))}; run again to load only those"
        )
    return (
        profile_df.select("file_kind", "n_rows", "n_rejected")
        .distinct()
        .orderBy("file_kind")
    )


def _run_bucket(spark: SparkSession, options: Namespace) -> None:
    """Write the traces bucketed by worker and by job so downstream joins avoid a shuffle."""
    bucket_traces(_load_traces(spark, options), options.output)


def _run_features(spark: SparkSession, options: Namespace) -> None:
    """Build the half-hourly feature file from the five traces."""
    build_feature_file(_load_traces(spark, options), options.output, options.zone)


def _run_backtest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit both forecasters on a feature file and compute the cost of their errors."""
    inputs = options.features, _build_price_list(spark, options)
    return run_backtest(*inputs, options.output, options.level, options.timeline)[
        "backtest"
    ]


def _run_backtest_pool(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backtest one pool of a feature file at one or more service levels."""
    inputs = options.features, _build_price_list(spark, options), options.pool
    return run_pool_backtest(*inputs, options.output, options.levels, options.timeline)[
        "costs"
    ]


def _run_capacity(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare a feature file with machine capacity."""
    machines_df = _load_traces(spark, options)["trace_machines"]
    return run_capacity_report(options.features, machines_df, options.output)


def _run_explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Summarize usage, waste, seasonality and queueing in a feature file."""
    return run_usage_exploration(spark, options.features, options.output, options.pool)


def _run_end_to_end(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run or resume the full pipeline from traces to stored forecasts and costs."""
    inputs = _load_traces(spark, options), _build_price_list(spark, options)
    return run_traces_to_cost(*inputs, options.output, options.level)["model_costs"]


def _run_daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a delivery into the stored traces and forecast each pool's next day."""
    traces = _load_traces(spark, options)
    delivery_df = Tables(spark, options.delivery)["landed_lines"]
    prices_df = _build_price_list(spark, options)
    return run_daily_forecast(
        traces, delivery_df, prices_df, options.output, options.level
    )


def _run_job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run any job shown by 'list' on a directory of Parquet tables."""
    job = catalog.JOBS[options.name]
    if catalog.writes_output(options.name):
        return job(spark, options.data, options.output)
    return write_table(job(spark, options.data), options.output, options.name)


def _parse_pool_price(text: str) -> tuple[str, float]:
    try:
        pool, price = text.rsplit("=", 1)
        return pool, float(price)
    except ValueError:
        raise ArgumentTypeError(f"expected POOL=PRICE, got {text!r}") from None


def _parse_service_level(text: str) -> float:
    try:
        return checked_level(float(text))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


_ARGUMENTS = {
    "name": {"choices": catalog.JOBS, "metavar": "NAME"},
    "pool": {"help": "the GPU type, spelled exactly"},
    "--delivery": {"required": True, "help": "folder that holds landed_lines.parquet"},
    "--data": {"required": True, "help": "folder of <table>.parquet files or folders"},
    "--files": {"required": True, "help": "folder of headerless trace CSV files"},
    "--traces": {"required": True, "help": "folder of the five traces"},
    "--format": {
        "choices": _TRACE_FORMATS,
        "default": "parquet",
        "help": "format of the traces",
    },
    "--features": {"required": True, "help": "a feature file written by 'features'"},
    "--pool": {"help": "look at this GPU type only"},
    "--zone": {"default": LOCAL_ZONE, "help": "time zone of the cluster's users"},
    "--price": {
        "type": _parse_pool_price,
        "action": "append",
        "metavar": "POOL=PRICE",
        "help": f"cost of an idle GPU per half-hour, once per pool (default: {LIST_PRICES})",
    },
    "--level": {
        "type": _parse_service_level,
        "default": SERVICE_LEVEL_PCT,
        "metavar": "PCT",
        "help": f"percentage of half-hours whose peak to cover (default: {SERVICE_LEVEL_PCT})",
    },
    "--levels": {
        "type": _parse_service_level,
        "nargs": "+",
        "default": [SERVICE_LEVEL_PCT],
        "metavar": "PCT",
        "help": f"service levels to compare (default: {SERVICE_LEVEL_PCT})",
    },
    "--timeline": {
        "type": int,
        "default": TIMELINE_BUCKETS,
        "metavar": "N",
        "help": f"half-hours in the shortage timeline (default: {TIMELINE_BUCKETS})",
    },
    "--output": {"required": True, "help": "folder to write into"},
}

_COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "ingest": (_run_ingest, ("--files",)),
    "bucket": (_run_bucket, ("--traces", "--format")),
    "features": (_run_features, ("--traces", "--format", "--zone")),
    "backtest": (_run_backtest, ("--features", "--price", "--level", "--timeline")),
    "backtest-pool": (
        _run_backtest_pool,
        ("pool", "--features", "--price", "--levels", "--timeline"),
    ),
    "capacity": (_run_capacity, ("--features", "--traces", "--format")),
    "explore": (_run_explore, ("--features", "--pool")),
    "end-to-end": (_run_end_to_end, ("--traces", "--format", "--price", "--level")),
    "daily": (_run_daily, ("--traces", "--format", "--delivery", "--price", "--level")),
    "job": (_run_job, ("name", "--data")),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="crestcast", description="GPU capacity planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'job' can run.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in (*arguments, "--output"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name in catalog.JOBS:
            print(f"{name:30}{catalog.get_job_description(name)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crestcast").setLevel(logging.INFO)
    result_df = options.action(build_session(f"crestcast {options.command}"), options)
    if result_df is not None:
        result_df.show(truncate=40)
