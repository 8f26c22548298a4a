"""Cost and loss functions for forecast errors in GPU provisioning."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest

from crestcast.functions.units import excess

# Percentage of buckets whose peak the provisioned GPUs should cover.
SERVICE_LEVEL_PCT = 95

# Cost of one idle GPU for one bucket, by pool. Used when a job is given no price list.
LIST_PRICES = {"V100": 10.0, "P100": 5.0, "T4": 2.0, "MISC": 1.0}


def checked_level(level_pct: float) -> float:
    """A service level, once it is seen to lie strictly between 0 and 100."""
    if not 0 < level_pct < 100:
        raise ValueError(
            f"expected a percentage strictly between 0 and 100, got {level_pct}"
        )
    return float(level_pct)


def waste(actual: Column, forecast: Column) -> Column:
    """Return the number of over-provisioned GPUs."""
    return excess(forecast, actual)


def shortage(actual: Column, forecast: Column) -> Column:
    """Return the number of GPUs needed but not provisioned."""
    return excess(actual, forecast)


def error_cost(
    waste_gpus: Column,
    shortage_gpus: Column,
    unit_price: Column,
    level_pct: float | Column = SERVICE_LEVEL_PCT,
) -> Column:
    """Compute the waste and shortage cost, which is minimized at the ``level_pct`` demand quantile.

    At 95%, a shortage of one GPU costs as much as 19 idle GPUs.
    """
    return unit_price * (waste_gpus + shortage_gpus * (level_pct / (100 - level_pct)))


def pinball_loss(
    actual: Column, forecast: Column, level_pct: float | Column = SERVICE_LEVEL_PCT
) -> Column:
    """Compute the pinball (quantile) loss, which is proportional to ``error_cost``."""
    residual = actual - forecast
    return greatest(residual * level_pct, residual * (level_pct - 100)) / 100
