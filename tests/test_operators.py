"""Test the general-purpose operators against brute-force reference implementations."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pytest import approx

from crestcast.operators import distributions, intervals, quantiles, relations, running
from tests.support import bucket, rows

pytestmark = pytest.mark.usefixtures("as_if_large")

few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)

KEYS = st.sampled_from("aaabc")
INTERVALS = st.lists(
    st.tuples(KEYS, st.integers(-20, 60), st.integers(1, 25), st.integers(0, 5)),
    min_size=8,
)


# Intervals are measured in clock ticks; per_second is the number of ticks per second.
parametrize_time_resolution = pytest.mark.parametrize("per_second", [1, 4])


def build_steps(spark, spans, per_second):
    schema = "key string, start_time double, end_time double, amount long"
    data = [
        (key, start / per_second, (start + length) / per_second, amount)
        for key, start, length, amount in spans
    ]
    return intervals.sum_overlapping(
        spark.createDataFrame(data, schema), ["key"], ["amount"], 10
    )


def to_ticks(steps_df, per_second):
    return steps_df.withColumns(
        {name: col(name) * per_second for name in ("start_time", "end_time")}
    )


def levels_by_tick(spans):
    levels = {}
    for key, start, length, amount in spans:
        for tick in range(start, start + length):
            levels[key, tick] = levels.get((key, tick), 0) + amount
    return levels


def make_series(spark, **values):
    data = [
        (key, bucket(n), float(v)) for key in values for n, v in enumerate(values[key])
    ]
    return spark.createDataFrame(data, "key string, bucket_start timestamp, v double")


@few_examples
@given(st.lists(st.tuples(KEYS, st.integers(0, 5), st.integers(-3, 3)), min_size=30))
def test_running_sums_match_sequential_cumulative_sum(spark, data):
    df = spark.createDataFrame(data, "key string, t int, delta int")
    result_df = running.running_sums(
        df, ["key"], ["t", "delta"], {"seq": lit(1), "level": col("delta")}
    )
    expected = [
        (key, seq, level)
        for key in "abc"
        for seq, level in enumerate(
            accumulate(d for k, _, d in sorted(data) if k == key), start=1
        )
    ]
    assert rows(result_df, "key", "seq", "level") == expected


@parametrize_time_resolution
@few_examples
@given(spans=INTERVALS)
def test_sum_overlapping_matches_per_tick_totals(spark, per_second, spans):
    steps_df = to_ticks(build_steps(spark, spans, per_second), per_second)
    steps = rows(steps_df, "key", "start_time", "end_time", "amount", "n_started")
    actual = [
        ((k, t), n)
        for k, start, end, n, _ in steps
        for t in range(int(start), int(end))
    ]
    assert sorted(actual) == sorted(levels_by_tick(spans).items())
    assert sum(step[-1] for step in steps) == len(spans)


@parametrize_time_resolution
@few_examples
@given(spans=INTERVALS)
def test_merged_steps_ignore_period_boundaries(spark, per_second, spans):
    aggregates = [F.max("amount").alias("amount")]
    merged_df = intervals.merge_steps(
        build_steps(spark, spans, per_second), ["key"], aggregates, 10
    )
    expected = []
    for (key, tick), level in sorted(levels_by_tick(spans).items()):
        if expected and (expected[-1][0], expected[-1][2]) == (key, tick):
            expected[-1] = (key, expected[-1][1], tick + 1, max(level, expected[-1][3]))
        else:
            expected.append((key, tick, tick + 1, level))
    assert sorted(rows(to_ticks(merged_df, per_second))) == expected


@few_examples
@given(
    st.lists(
        st.tuples(
            KEYS,
            st.floats(-1e9, 1e9) | st.floats(100, 100.2) | st.sampled_from([0.0, 7.0]),
        ),
        min_size=25,
    )
)
def test_quantiles_are_exact(spark, data):
    df = spark.createDataFrame(data, "key string, value double")
    counts_df = df.groupBy("key", "value").agg(count("*").alias("weight"))
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    result_df = quantiles.interpolated_quantiles(counts_df, ["key"], probabilities)
    actual = {key: values for key, *values in rows(result_df)}
    assert actual.keys() == dict(data).keys()
    for key, values in actual.items():
        group = [value for k, value in data if k == key]
        assert values == approx(
            np.quantile(group, list(probabilities.values())), rel=1e-12, abs=1e-6
        )


def test_box_plot_statistics(spark):
    quartiles_df = distributions.with_quartiles(
        make_series(spark, a=[1, 2, 4, 100], b=[5]), ["key"], "v"
    )
    assert rows(
        quartiles_df.groupBy("key").agg(*distributions.box_plot_aggregates("v"))
    ) == [
        ("a", 1.75, 3, 28, 1, 28, 1),
        ("b", 5, 5, 5, 5, 5, 0),
    ]


def test_autocorrelation_uses_full_window_mean_for_all_lags(spark):
    df = make_series(spark, a=[1, 2, 3, 4, 99], flat=[0.1, 0.1, 0.1], single=[3])
    acf_df = distributions.autocorrelation(df, ["key"], "v", n_buckets=4)
    actual = [
        value for *_, value in rows(acf_df, "key", "lag_steps", "autocorrelation")
    ]
    assert actual[:4] == approx([0.25, -0.3, -0.45, 0])
    assert actual[4:] == [None] * 4


def test_kernel_density_integrates_to_one_and_skips_constant_series(spark):
    df = make_series(spark, a=[0, 1], flat=[0.1, 0.1, 0.1])
    curve = (
        distributions.kernel_density(df, ["key"], "v")
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curve.key) == {"a"}
    assert curve.bandwidth.iloc[0] == approx(0.615572, abs=1e-6)
    assert np.trapezoid(curve.density, curve.x) == approx(1, abs=0.002)


def test_binned_density_approximates_exact_density_including_tails(spark):
    rng = np.random.default_rng(0)
    df = make_series(
        spark,
        spiky=np.append(rng.normal(30, 0.01, 1500), [99, 2000]),
        wide=rng.lognormal(3, 1, 1500),
        beyond=rng.normal(104, 1, 200),
    )
    exact, binned = (
        curve.toPandas().sort_values(["key", "point_no"], ignore_index=True)
        for curve in (
            distributions.kernel_density(df, ["key"], "v", (0, 100)),
            distributions.binned_density(df, ["key"], col("v"), (0, 100)),
        )
    )
    assert binned.x.to_numpy() == approx(exact.x.to_numpy())
    tolerance = 0.002 * exact.groupby("key").density.transform("max")
    assert ((binned.density - exact.density).abs() <= tolerance).all()


def test_max_row_per_key_treats_null_as_smallest(spark):
    data = [("a", None, "z"), ("a", 1, None), ("a", 1, "b"), (None, None, None)]
    df = spark.createDataFrame(data, "key string, version int, note string")
    result_df = relations.max_row_per_key(df, ["key"], ["version"])
    assert rows(result_df) == [("a", 1, "b"), (None, None, None)]
