"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit, struct


def explode_literals(values: Iterable[int | str]) -> Column:
    """Return a generator expression that emits one row per literal in ``values``."""
    return explode(array(*map(lit, values)))


def explode_rows(*rows: Mapping[str, Column | int | float | str | None]) -> Column:
    """Return a generator expression that emits one row per mapping of column names to values."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def with_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``summary``, which must have one row per key.

    If ``keys`` is empty, it must have a single row, which is evaluated once as a scalar subquery.
    """
    if keys:
        return df.join(summary, list(keys), "left")
    summary_struct = summary.select(struct("*")).scalar()
    return df.withColumn("summary", summary_struct).select(*df.columns, "summary.*")


def with_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-key sum of ``value_col`` as ``output_col``, or zero if all values are null.

    Unlike a window function, this never needs all of a key's rows in one task. It reads ``df`` twice.
    """
    totals = df.groupBy(*keys).agg(
        coalesce(F.sum(value_col), lit(0.0)).alias(output_col)
    )
    return with_summary(df, totals, keys)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order``, then by the other columns. Nulls sort lowest.

    Using an aggregation reduces skewed keys map-side, before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("winner"))
    return max_rows.select(*keys, "winner.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    For limits up to 1,000 Spark ranks within each task first, so a large key shuffles at most
    ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
