"""Rightsizing recommendations for users' recurring GPU requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit

from crestcast.functions.clock import BUCKET_SECONDS
from crestcast.functions.cost import SERVICE_LEVEL_PCT, error_cost, shortage, waste
from crestcast.functions.units import percent_to_gpus
from crestcast.operators.costs import with_prices
from crestcast.operators.quantiles import values_at_ranks
from crestcast.operators.running import running_sums
from crestcast.operators.skew import COPIES, row_multiplicity, join_summary

CALIBRATION_PCT = 80

_REQUEST_KEY = ["user_name", "gpu_type", "plan_gpu"]
_RUN_ORDER = ["end_time", "start_time", "gpu_wrk_util"]


def suggest_requests(
    runs: DataFrame, prices: DataFrame, level_pct: float = SERVICE_LEVEL_PCT
) -> DataFrame:
    """Suggest the ``level_pct`` usage percentile for each user, priced pool and request size.

    ``runs`` is the output of ``runs.positive_duration_runs`` with a ``user_name`` and optional copy
    counts. The first 80% by end time determine ``suggested_gpu``; the rest are held out to compare
    the cost of the original and suggested requests. Groups with a single run are omitted. No stage
    requires all runs of a group to fit in one task.
    """
    priced = with_prices(runs.filter(col("plan_gpu") > 0), prices)
    priced = priced.select(
        *_REQUEST_KEY, *_RUN_ORDER, "unit_price", row_multiplicity(runs).alias(COPIES)
    )
    copies = col(COPIES)
    numbered = running_sums(
        priced, _REQUEST_KEY, [*_REQUEST_KEY, *_RUN_ORDER], {"position": copies}
    )
    n_train = floor(F.sum(copies) * CALIBRATION_PCT / 100).alias("n_train")
    train_sizes = numbered.groupBy(*_REQUEST_KEY).agg(n_train)
    # The train/test boundary may fall between duplicates of the same run.
    n_test = greatest(least(col("position") - col("n_train"), copies), lit(0))
    split_df = join_summary(numbered, train_sizes, _REQUEST_KEY).withColumn(
        "n_test", n_test
    )

    train_df = split_df.filter(col("n_test") < copies)
    value_counts = train_df.groupBy(*_REQUEST_KEY, col("gpu_wrk_util").alias("value"))
    value_counts = value_counts.agg(F.sum(copies - col("n_test")).alias("weight"))
    rank = ceil(col("total") * level_pct / 100)
    suggestions = values_at_ranks(value_counts, _REQUEST_KEY, {"suggested_gpu": rank})

    def total_cost(request_col: str) -> Column:
        usage_and_request = col("gpu_wrk_util"), col(request_col)
        rate = percent_to_gpus(
            error_cost(
                waste(*usage_and_request),
                shortage(*usage_and_request),
                col("unit_price"),
                level_pct,
            )
        )
        n_buckets = (col("end_time") - col("start_time")) / BUCKET_SECONDS
        return F.sum(rate * n_buckets * col("n_test"))

    test_df = join_summary(
        split_df.filter(col("n_test") > 0), suggestions, _REQUEST_KEY
    )
    return test_df.groupBy(*_REQUEST_KEY, "n_train").agg(
        F.sum("n_test").alias("n_test"),
        F.max("suggested_gpu").alias("suggested_gpu"),
        total_cost("plan_gpu").alias("cost_before"),
        total_cost("suggested_gpu").alias("cost_after"),
    )
