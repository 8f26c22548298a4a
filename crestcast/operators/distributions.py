"""Statistics for box plots, density curves and autocorrelation charts.

``binned_density`` scales to any group size. The others expect time series of bounded length.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from crestcast.operators.series import series_head
from crestcast.operators.skew import row_multiplicity
from crestcast.runtime import broadcast_if_small, materialize

WHISKER_IQRS = 1.5
DENSITY_POINTS = 200
DENSITY_MARGIN_BANDWIDTHS = 3
AUTOCORRELATION_BUCKETS = 480

# Two-sided 95% and 99% critical values of the standard normal distribution.
Z_95 = 1.959964
Z_99 = 2.575829

# Prevents floating-point error from flagging a value exactly on an IQR fence as an outlier.
FENCE_TOLERANCE = 1e-9

_BINS_PER_BANDWIDTH = 64
_BINS_PER_CHUNK = 2048


def with_quartiles(
    series: DataFrame, keys: Sequence[str], value_col: str, unit: Column | float = 1.0
) -> DataFrame:
    """Add each series' ``q1``, ``median`` and ``q3``, and an IQR-based ``is_outlier`` flag.

    The fences are widened by ``FENCE_TOLERANCE`` times the ``unit`` in which the value is reported.
    """
    quartiles = percentile(value_col, [0.25, 0.5, 0.75]).over(Window.partitionBy(*keys))
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    fence_offset = (q3 - q1) * WHISKER_IQRS + unit * FENCE_TOLERANCE
    return series.withColumn("quartiles", quartiles).select(
        *series.columns,
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        (~col(value_col).between(q1 - fence_offset, q3 + fence_offset)).alias(
            "is_outlier"
        ),
    )


def box_plot_aggregates(value_col: str) -> list[Column]:
    """Return quartile, whisker and outlier count aggregates for ``with_quartiles`` output."""
    inlier = when(~col("is_outlier"), col(value_col))
    return [
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        F.min(least(inlier, "q1")).alias("low"),
        F.max(greatest(inlier, "q3")).alias("high"),
        count_if("is_outlier").alias("n_outliers"),
    ]


def scott_bandwidth(stddev: Column, n_values: Column) -> Column:
    """Compute the kernel bandwidth from the sample standard deviation using Scott's rule."""
    return stddev * F.pow(n_values, -0.2)


def kernel_density(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    clip: tuple[float, float] = (-math.inf, math.inf),
) -> DataFrame:
    """Evaluate each series' exact Gaussian kernel ``density`` at 200 evenly spaced points ``x``.

    ``clip`` only limits the evaluation range: values outside it still contribute, and the density
    is not renormalised. Series with fewer than two distinct values have no density and are dropped.
    """
    samples = series.groupBy(*keys).agg(
        collect_list(value_col).alias("values"),
        count(value_col).alias("n_values"),
        stddev_samp(value_col).alias("deviation"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    weights = array_repeat(lit(1.0), size("values"))
    return _evaluate_density_curves(
        _with_density_range(samples, clip).withColumn("weights", weights), keys
    )


def binned_density(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    clip: tuple[float, float] = (-math.inf, math.inf),
) -> DataFrame:
    """Approximate ``kernel_density`` for groups of any size, to within a fraction of a percent.

    Values are grouped into bins 1/64 of the bandwidth wide, each represented by its weighted mean.
    The kernel is then summed over chunks of bins, so no task holds more than one chunk of a group.
    The input may be pre-aggregated with row counts.
    """
    weight = F.sum(row_multiplicity(df)).alias("weight")
    value_counts = materialize(df.groupBy(*keys, value.alias("value")).agg(weight))
    kde_params = broadcast_if_small(
        _with_density_range(_weighted_moments(value_counts, keys), clip)
    )
    bin_no = floor(
        (col("value") - col("least")) / col("bandwidth") * _BINS_PER_BANDWIDTH
    )
    bins = (
        value_counts.join(kde_params.select(*keys, "least", "bandwidth"), list(keys))
        .groupBy(*keys, bin_no.alias("bin_no"))
        .agg(
            _weighted_mean(col("value")).alias("value"), F.sum("weight").alias("weight")
        )
    )
    chunks = (
        bins.groupBy(*keys, floor(col("bin_no") / _BINS_PER_CHUNK))
        .agg(collect_list(struct("value", "weight")).alias("bins"))
        .select(
            *keys,
            col("bins.value").alias("values"),
            col("bins.weight").alias("weights"),
        )
    )
    partials = _evaluate_density_curves(chunks.join(kde_params, list(keys)), keys)
    group_cols = [name for name in partials.columns if name != "density"]
    return (
        partials.groupBy(group_cols)
        .agg(F.sum("density").alias("density"))
        .select(partials.columns)
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def _weighted_moments(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = value_counts.groupBy(*keys).agg(_weighted_mean(col("value")).alias("mean"))
    sum_of_squares = F.sum(F.pow(col("value") - col("mean"), 2) * col("weight"))
    return (
        value_counts.join(broadcast_if_small(means), list(keys))
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("n_values"),
            sqrt(try_divide(sum_of_squares, F.sum("weight") - 1)).alias("deviation"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _with_density_range(moments: DataFrame, clip: tuple[float, float]) -> DataFrame:
    margin = col("bandwidth") * DENSITY_MARGIN_BANDWIDTHS
    return (
        moments.where(col("least") < col("greatest"))
        .withColumn("bandwidth", scott_bandwidth(col("deviation"), col("n_values")))
        .withColumn("first_x", greatest(col("least") - margin, lit(float(clip[0]))))
        .withColumn("last_x", least(col("greatest") + margin, lit(float(clip[1]))))
    )


def _evaluate_density_curves(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = _kernel_sums("values", "weights", "first_x", "last_x", "bandwidth")
    points = samples.select(
        *keys,
        "first_x",
        "last_x",
        "bandwidth",
        "n_values",
        posexplode(sums).alias("point_no", "kernel_sum"),
    )
    fraction = col("point_no") / (DENSITY_POINTS - 1)
    norm_factor = col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi)
    return points.select(
        *keys,
        "point_no",
        (col("first_x") * (1 - fraction) + col("last_x") * fraction).alias("x"),
        (col("kernel_sum") / norm_factor).alias("density"),
        "bandwidth",
        "n_values",
    )


@pandas_udf(ArrayType(DoubleType()))
def _kernel_sums(
    values: pd.Series,
    weights: pd.Series,
    first: pd.Series,
    last: pd.Series,
    bandwidth: pd.Series,
) -> pd.Series:
    def sum_kernels(sample, sample_weights, first_x, last_x, width):
        distance = np.linspace(first_x, last_x, DENSITY_POINTS)[:, None] - sample
        distance *= distance
        distance *= -0.5 / width**2
        return np.exp(distance, out=distance) @ sample_weights

    return pd.Series(
        list(map(sum_kernels, values, weights, first, last, bandwidth)), dtype=object
    )


def autocorrelation(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_buckets: int = AUTOCORRELATION_BUCKETS,
) -> DataFrame:
    """Compute the autocorrelation of each gap-free series' first ``n_buckets`` values at every lag.

    All lags use the mean and variance of the whole sample, so the last lag is zero and a constant
    series yields nulls. ``band_95`` is the 95% confidence band for white noise.
    """
    ordered_values = sort_array(collect_list(struct("bucket_start", value_col)))[
        value_col
    ]
    samples = (
        series_head(series, keys, n_buckets)
        .groupBy(*keys)
        .agg(
            ordered_values.alias("values"),
            count("*").alias("n_values"),
            (F.min(value_col) < F.max(value_col)).alias("varies"),
        )
    )
    lags = samples.select(
        *keys,
        "n_values",
        "varies",
        posexplode(_lag_correlations("values")).alias("index", "r"),
    )
    return lags.select(
        *keys,
        (col("index") + 1).alias("lag_steps"),
        "n_values",
        when(col("varies"), col("r")).alias("autocorrelation"),
        (Z_95 / sqrt("n_values")).alias("band_95"),
        (Z_99 / sqrt("n_values")).alias("band_99"),
    )


@pandas_udf(ArrayType(DoubleType()))
def _lag_correlations(values: pd.Series) -> pd.Series:
    def compute_acf(sample):
        centred = sample - sample.mean()
        products = np.correlate(centred, centred, "full")[len(centred) - 1 :]
        return np.append(products[1:], 0.0) / (products[0] or 1.0)

    return pd.Series(list(map(compute_acf, values)), dtype=object)
