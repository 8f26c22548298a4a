"""Backtest the cost of each forecast model on the last 20% of the traced cluster's history."""

import logging
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, row_number

from crestcast.functions.cost import SERVICE_LEVEL_PCT, checked_level
from crestcast.models import evaluation
from crestcast.operators.capacity import UnknownPoolError, select_pool
from crestcast.operators.costs import TIMELINE_BUCKETS, shortage_timeline
from crestcast.plans.feature_build import ONE_CLUSTER, build_feature_file
from crestcast.runtime import materialize
from crestcast.schemas import POOL_KEYS, TRACE_SCHEMAS
from crestcast.sources import storage
from crestcast.sources.feature_files import FEATURE_FILE, scan_features
from crestcast.sources.tables import Tables
from crestcast.sources.trace_files import TraceFiles, land_traces

log = logging.getLogger(__name__)

# The most closely monitored pool, backtested at the default and a conservative service level.
WATCHED_POOL = "V100"
WATCHED_LEVEL_PCTS = (95, 99.5)

_SKIPS_NAMED_IN_LOG = 20


def log_skipped_series(summary_df: DataFrame, keys: Sequence[str]) -> None:
    """Log the first few series with no training rows. See ``status`` for the full list."""
    skipped_df = (
        summary_df.filter(col("status") == "skipped").select(*keys).orderBy(*keys)
    )
    names = [
        "/".join(map(str, key)) for key in skipped_df.take(_SKIPS_NAMED_IN_LOG + 1)
    ]
    if names:
        suffix = " and more" if len(names) > _SKIPS_NAMED_IN_LOG else ""
        log.warning(
            "no training rows for %s%s", ", ".join(names[:_SKIPS_NAMED_IN_LOG]), suffix
        )


def _split_train_test(features: DataFrame, prices_df: DataFrame) -> DataFrame:
    return materialize(
        evaluation.split_priced_series(
            features.drop("datetime_text"), prices_df, POOL_KEYS
        )
    )


def run_backtest(
    feature_path: str,
    prices_df: DataFrame,
    output_dir: str,
    level_pct: float = SERVICE_LEVEL_PCT,
    timeline_buckets: int = TIMELINE_BUCKETS,
) -> dict[str, DataFrame]:
    """Backtest a feature file, then write and return ``backtest`` and ``backtest_timeline``.

    ``level_pct`` sets both the forecast quantile and the shortage penalty.
    """
    split_df = _split_train_test(
        scan_features(prices_df.sparkSession, feature_path), prices_df
    )
    forecasts_df = materialize(
        evaluation.both_forecasts(split_df, POOL_KEYS, level_pct)
    )
    summary_df = evaluation.compare_models(
        evaluation.model_costs(forecasts_df, POOL_KEYS, level_pct),
        evaluation.split_summary(split_df, prices_df, POOL_KEYS),
        POOL_KEYS,
        ONE_CLUSTER,
    )
    test_df = forecasts_df.filter("is_test")
    timeline_df = shortage_timeline(
        test_df, [*POOL_KEYS, "model_name"], timeline_buckets
    )
    tables = {"backtest": summary_df, "backtest_timeline": timeline_df}
    outputs = storage.write_tables(prices_df.sparkSession, tables, output_dir)
    log_skipped_series(outputs["backtest"], POOL_KEYS)
    return outputs


def _backtest_from_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    output_path = storage.resolve_output_folder(spark, output_dir)
    return run_backtest(
        build_feature_file(tables, output_path).path, tables["gpu_prices"], output_path
    )


def backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return linear and boosted forecast costs per priced pool, and the lowest total cost."""
    return _backtest_from_tables(spark, data_dir, output_dir)["backtest"]


def backtest_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pool's last five days of actual peaks, both forecasts and shortage flags."""
    return _backtest_from_tables(spark, data_dir, output_dir)["backtest_timeline"]


def _forecasts_at_levels(
    features: DataFrame,
    prices_df: DataFrame,
    level_pcts: Sequence[float],
    timeline_buckets: int,
) -> DataFrame:
    split_df = _split_train_test(features, prices_df)
    model_keys = [*POOL_KEYS, "level_pct", "model_name"]
    forecast_dfs = [
        evaluation.both_forecasts(split_df, POOL_KEYS, level).withColumn(
            "level_pct", lit(level)
        )
        for level in dict.fromkeys(map(checked_level, level_pcts))
    ]
    recency_rank = row_number().over(
        Window.partitionBy(*model_keys).orderBy(desc("bucket_start"))
    )
    costs_df = evaluation.with_row_costs(
        reduce(DataFrame.union, forecast_dfs), col("level_pct")
    )
    return costs_df.withColumn(
        "in_timeline", col("is_test") & (recency_rank <= timeline_buckets)
    )


def run_pool_backtest(
    feature_path: str,
    prices_df: DataFrame,
    pool: str,
    output_dir: str,
    level_pcts: Sequence[float] = (SERVICE_LEVEL_PCT,),
    timeline_buckets: int = TIMELINE_BUCKETS,
) -> dict[str, DataFrame]:
    """Backtest one pool of a feature file at each service level.

    Writes and returns ``forecasts``, ``costs`` and ``timeline``, overwriting previous output in
    ``<output_dir>/pool-<name>``. The tables are empty if the pool has no price or no training
    rows. Raises ``UnknownPoolError`` if the feature file has no rows for the pool.
    """
    spark = prices_df.sparkSession
    pool_dir = f"{output_dir}/pool-{quote(pool, safe='')}"
    features = select_pool(scan_features(spark, feature_path), pool)
    forecasts_df = _forecasts_at_levels(
        features, prices_df, level_pcts, timeline_buckets
    )
    forecasts_df = storage.write_table(forecasts_df, pool_dir, "forecasts")

    level_keys = [*POOL_KEYS, "level_pct"]
    is_test = col("is_test")
    model_keys = [*level_keys, "model_name"]
    count_exprs = count_if(~is_test).alias("n_train"), count_if(is_test).alias("n_test")
    counts_df = forecasts_df.groupBy(*model_keys).agg(*count_exprs)
    tables = {
        "costs": counts_df.join(
            evaluation.model_costs(forecasts_df, level_keys, col("level_pct")),
            model_keys,
        ),
        "timeline": shortage_timeline(
            forecasts_df.filter(is_test), model_keys, timeline_buckets
        ),
    }
    outputs = storage.write_tables(spark, tables, pool_dir)
    if cost_row := outputs["costs"].first():
        log.info(
            "%s has %d training and %d test rows",
            pool,
            cost_row.n_train,
            cost_row.n_test,
        )
    else:
        log.warning("%s has no price or no training rows", pool)
    return {"forecasts": forecasts_df, **outputs}


def single_pool_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the V100 pool's forecasts and costs at the 95% and 99.5% service levels.

    The result is empty if the cluster has no V100 pool. Use ``run_pool_backtest`` for other pools.
    """
    tables = Tables(spark, data_dir)
    output_path = storage.resolve_output_folder(spark, output_dir)
    feature_path = build_feature_file(tables, output_path).path
    prices_df = tables["gpu_prices"]
    try:
        outputs = run_pool_backtest(
            feature_path, prices_df, WATCHED_POOL, output_path, WATCHED_LEVEL_PCTS
        )
        forecasts_df = outputs["forecasts"]
    except UnknownPoolError as exc:
        log.warning("%s", exc)
        empty_df = scan_features(spark, feature_path).limit(0)
        forecasts_df = _forecasts_at_levels(
            empty_df, prices_df, WATCHED_LEVEL_PCTS, TIMELINE_BUCKETS
        )
    model_keys = [*POOL_KEYS, "level_pct", "model_name"]
    datetime_col = col("bucket_start").alias("datetime")
    return forecasts_df.select(
        *model_keys,
        datetime_col,
        "is_test",
        "in_timeline",
        "actual",
        "forecast",
        "cost",
    )


def run_traces_to_cost(
    traces: Tables,
    prices_df: DataFrame,
    output_dir: str,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> dict[str, DataFrame]:
    """Write and return ``forecasts``, ``model_costs`` and ``total_cost`` from raw trace files.

    Traces passed as tables are written to files first. Each stage reads only the previous stage's
    persisted output, and is skipped if its own output is complete and matches the input version.
    Rerunning with the same ``output_dir`` therefore resumes an interrupted run, and changing the
    traces, prices or service level recomputes the affected stages.
    """
    spark, level_pct = traces.spark, checked_level(level_pct)
    if not isinstance(traces, TraceFiles):
        traces = TraceFiles(spark, land_traces(traces, output_dir))
    feature_path = f"{output_dir}/{FEATURE_FILE}"
    traces_version = storage.compute_version(
        *(traces[f"trace_{kind}"] for kind in TRACE_SCHEMAS)
    )
    if not storage.is_finished(spark, feature_path, traces_version):
        storage.write_version_marker(
            spark, build_feature_file(traces, output_dir).path, traces_version
        )

    def build_forecasts() -> DataFrame:
        split_df = _split_train_test(scan_features(spark, feature_path), prices_df)
        forecasts_df = evaluation.both_forecasts(split_df, POOL_KEYS, level_pct)
        return evaluation.with_row_costs(forecasts_df, level_pct)

    def build_model_costs() -> DataFrame:
        return evaluation.model_costs(outputs["forecasts"], POOL_KEYS, level_pct)

    def build_total_cost() -> DataFrame:
        min_costs_df = (
            outputs["model_costs"].groupBy(*POOL_KEYS).agg(F.min("cost").alias("cost"))
        )
        return min_costs_df.agg(coalesce(F.sum("cost"), lit(0.0)).alias("total_cost"))

    stages = {
        "forecasts": build_forecasts,
        "model_costs": build_model_costs,
        "total_cost": build_total_cost,
    }
    outputs = {}
    version = storage.compute_version(
        traces_version, sorted(prices_df.collect()), level_pct
    )
    for name, build_fn in stages.items():
        outputs[name] = storage.write_once(spark, build_fn, output_dir, name, version)
    return outputs


def trace_to_cost_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level_pct: float = SERVICE_LEVEL_PCT,
) -> DataFrame:
    """Run the resumable pipeline on the raw trace files and return each forecast with its cost."""
    tables = Tables(spark, data_dir)
    output_path = storage.resolve_output_folder(spark, output_dir)
    forecasts_df = run_traces_to_cost(
        tables, tables["gpu_prices"], output_path, level_pct
    )["forecasts"]
    datetime_col = col("bucket_start").alias("datetime")
    return forecasts_df.select(
        *POOL_KEYS, "model_name", datetime_col, "is_test", "actual", "forecast", "cost"
    )
