from datetime import date

import pytest
from pyspark.sql.functions import expr, lit, timestamp_seconds, unix_seconds
from pytest import approx

from crestcast.functions import clock, cost, units
from tests.support import MONDAY, from_epoch, rows

NULL = "cast(null as double)"


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns):
        return rows(
            spark.range(1).select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))
        )[0]

    return evaluate_columns


def timestamp_literal(seconds):
    return timestamp_seconds(lit(seconds))


def test_bucket_includes_start_and_excludes_end(evaluate):
    starts = evaluate(
        *(clock.floor_to_bucket(lit(t)) for t in (0.0, 1799.999, 1800.0, -0.5))
    )
    assert starts == (from_epoch(0), from_epoch(0), from_epoch(1800), from_epoch(-1800))


def test_day_buckets_can_start_at_local_midnight(evaluate):
    day = clock.floor_to_bucket(lit(MONDAY + 80_000.0), clock.DAY_SECONDS, 8 * 3600)
    assert evaluate(day) == (from_epoch(MONDAY),)


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Chatham"])
def test_calendar_functions_ignore_session_time_zone(evaluate, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    epoch = timestamp_literal(0)
    assert evaluate(
        *clock.encode_time_of_day(epoch), clock.day_of_week(epoch)
    ) == approx((3**0.5 / 2, -0.5, 3))
    days = evaluate(
        clock.local_day(timestamp_literal(MONDAY - 1)),
        clock.local_day(timestamp_literal(MONDAY)),
    )
    assert days == (date(2025, 3, 2), date(2025, 3, 3))


def test_dst_shortens_local_day_but_does_not_affect_shift_time(evaluate):
    sunday, monday = (
        clock.local_midnight(lit(date(2025, 3, day)), "America/St_Johns")
        for day in (9, 10)
    )
    shifted = unix_seconds(
        clock.shift_time(timestamp_seconds(sunday), clock.DAY_SECONDS)
    )
    assert evaluate(monday - sunday, shifted - sunday) == (23 * 3600, 24 * 3600)


def exact_sum(*percents):
    parts = [units.to_fixed_point_parts("sum", lit(percent)) for percent in percents]
    return units.parts_to_gpus("sum", lambda name: sum(part[name] for part in parts))


def test_fixed_point_sum_avoids_floating_point_error(evaluate):
    assert 0.1 + 0.2 - 0.3 != 0
    assert evaluate(exact_sum(0.1, 0.2, -0.3)) == (0,)


def test_fixed_point_remainders_preserve_precision_and_cancel_exactly(evaluate):
    amounts = (100 / 3, 800 / 7, 1e-9)
    assert evaluate(exact_sum(*amounts, *(-amount for amount in amounts))) == (0,)
    assert evaluate(exact_sum(*amounts)) == pytest.approx(
        (sum(amounts) / 100,), rel=1e-15, abs=0
    )


def test_null_input_or_zero_denominator_returns_null(evaluate):
    one, null = lit(1.0), expr(NULL)
    results = evaluate(
        units.percent_of(one, lit(0.0)),
        cost.waste(null, one),
        cost.shortage(one, null),
        cost.pinball_loss(null, one),
    )
    assert results == (None,) * 4


def test_shortage_costs_19_times_waste_by_default(evaluate):
    cost_args = lit(2.0), lit(5.0), lit(10.0)
    assert evaluate(cost.error_cost(*cost_args), cost.error_cost(*cost_args, 50)) == (
        970,
        70,
    )
    losses = cost.pinball_loss(lit(3.0), lit(1.0)), cost.pinball_loss(
        lit(1.0), lit(3.0)
    )
    assert evaluate(*losses) == approx((1.9, 0.1))
