"""Pool names and unit conversions for GPU amounts.

Traces report amounts in percent, where 100 is one GPU. To avoid floating-point drift in long chains
of additions and subtractions, each amount is split into two fixed-point parts that doubles sum
exactly: a coarse part in whole millionths of a percent (``*_grains`` columns) and a fine remainder
(``*_dust`` columns). Running totals therefore return to exactly zero, equal peaks compare equal,
and results do not depend on Spark's summation order. This holds for up to 90 million GPUs and at
least four million concurrent runs with a remainder; beyond that, normal double rounding applies.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

# The fallback pool for tasks and machines with no GPU type, and the pool for CPU-only machines.
DEFAULT_POOL = "MISC"
CPU_POOL = "CPU"

PERCENT_PER_GPU = 100
COARSE_UNITS_PER_PERCENT = 1_000_000

# One fine unit is the ULP (unit in the last place) of a double at one percent.
_FINE_UNITS_PER_PERCENT = 2.0**52


def pool_name() -> Column:
    """Return ``gpu_type`` with nulls replaced by the default pool."""
    return coalesce("gpu_type", lit(DEFAULT_POOL)).alias("gpu_type")


def percent_to_gpus(percent: Column) -> Column:
    """Convert a trace amount in percent to GPUs."""
    return percent / PERCENT_PER_GPU


def fixed_point_column_names(*metrics: str) -> list[str]:
    """Return the column names for the coarse and fine parts of each metric."""
    return [f"{metric}_{suffix}" for metric in metrics for suffix in ("grains", "dust")]


def to_fixed_point_parts(
    metric: str, percent: Column, multiplier: Column | int = 1
) -> dict[str, Column]:
    """Split ``percent * multiplier`` into coarse and fine ``metric`` columns to sum separately."""
    coarse_units = rint(percent * COARSE_UNITS_PER_PERCENT)
    fine_units = rint(
        (percent - coarse_units / COARSE_UNITS_PER_PERCENT) * _FINE_UNITS_PER_PERCENT
    )
    return dict(
        zip(
            fixed_point_column_names(metric),
            (coarse_units * multiplier, fine_units * multiplier),
        )
    )


def parts_to_coarse_units(
    metric: str, column_fn: Callable[[str], Column] = col
) -> Column:
    """Combine a metric's parts into coarse units, first applying ``column_fn`` (e.g. a sum)."""
    coarse_units, fine_units = map(column_fn, fixed_point_column_names(metric))
    return coarse_units + fine_units * (
        COARSE_UNITS_PER_PERCENT / _FINE_UNITS_PER_PERCENT
    )


def parts_to_gpus(metric: str, column_fn: Callable[[str], Column] = col) -> Column:
    """Combine a metric's parts with ``parts_to_coarse_units`` and convert the result to GPUs."""
    return coarse_units_to_gpus(parts_to_coarse_units(metric, column_fn))


def coarse_units_to_gpus(coarse_units: Column) -> Column:
    """Convert coarse units to GPUs."""
    return coarse_units / (COARSE_UNITS_PER_PERCENT * PERCENT_PER_GPU)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as an uncapped percentage of ``total``; null if ``total`` is null or zero."""
    return try_divide(part * 100, total)


def excess(amount: Column, limit: Column) -> Column:
    """Return ``max(amount - limit, 0)``, or null if either input is null."""
    return when(amount > limit, amount - limit).when(amount <= limit, 0.0)
