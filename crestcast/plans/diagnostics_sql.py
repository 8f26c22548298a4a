"""DuckDB SQL equivalents of the reports in ``diagnostics``."""

from crestcast.plans.feature_build_sql import FEATURE_TABLE


def kernel_density_sql(
    values: str, keys: str, lower_bound: str = "'-inf'", upper_bound: str = "'inf'"
) -> str:
    """Build SQL for the kernel density of column ``v`` in the ``values`` query, per ``keys``."""
    return f"""
WITH sample AS ({values}),
axes AS (
    SELECT {keys}, count(*) AS n_values, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
           greatest(min(v) - 3 * bandwidth, {lower_bound}::DOUBLE) AS first_x,
           least(max(v) + 3 * bandwidth, {upper_bound}::DOUBLE) AS last_x
    FROM sample GROUP BY {keys} HAVING count(DISTINCT v) > 1),
points AS (
    SELECT *, first_x + (last_x - first_x) * point_no / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM axes))
SELECT {keys}, point_no, x,
       avg(exp(-pow((x - v) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
       bandwidth, n_values
FROM points JOIN sample USING ({keys}) GROUP BY ALL
"""


def autocorrelation_sql(grid: str, keys: str) -> str:
    """Build SQL for the autocorrelation of the ``grid`` query's first 480 peaks, per ``keys``."""
    return f"""
WITH head AS (
    SELECT {keys}, util_max, row_number() OVER (PARTITION BY {keys} ORDER BY bucket_start) AS t
    FROM ({grid}) QUALIFY t <= 480),
centred AS (SELECT *, util_max - avg(util_max) OVER (PARTITION BY {keys}) AS c FROM head),
spread AS (
    SELECT {keys}, count(*) AS n_values, if(count(DISTINCT util_max) > 1, sum(c * c), NULL) AS ss
    FROM centred GROUP BY {keys}),
products AS (
    SELECT {keys}, b.t - a.t AS t, sum(a.c * b.c) AS product
    FROM centred a JOIN centred b USING ({keys}) WHERE b.t > a.t GROUP BY ALL)
SELECT {keys}, t::INT AS lag_steps, n_values, coalesce(product, 0) / ss AS autocorrelation,
       1.959964 / sqrt(n_values) AS band_95, 2.575829 / sqrt(n_values) AS band_99
FROM head JOIN spread USING ({keys}) LEFT JOIN products USING ({keys}, t)
"""


def with_quartiles_sql(values: str, keys: str) -> str:
    """Build SQL that adds quartiles and an outlier flag for ``v`` to the ``values`` query."""
    return f"""
SELECT *, greatest(q1_pct - v, v - q3_pct) > 1.5 * (q3_pct - q1_pct) + 1e-9 AS is_outlier
FROM (
    SELECT *, quantile_cont(v, 0.25) OVER whole AS q1_pct,
           quantile_cont(v, 0.5) OVER whole AS median_pct,
           quantile_cont(v, 0.75) OVER whole AS q3_pct
    FROM ({values}) WINDOW whole AS (PARTITION BY {keys}))
"""


BOX_FIGURES = """
count(*) AS n_buckets, max(q1_pct) AS q1_pct, max(median_pct) AS median_pct, max(q3_pct) AS q3_pct,
least(min(v) FILTER (NOT is_outlier), max(q1_pct)) AS whisker_low,
greatest(max(v) FILTER (NOT is_outlier), max(q3_pct)) AS whisker_high
"""

POOL_CAPACITY = """
SELECT coalesce(gpu_type, 'MISC') AS gpu_type, coalesce(sum(cap_gpu), 0) AS total_capacity
FROM trace_machines GROUP BY 1
"""

CAPACITY_INVENTORY = f"""
SELECT *, 100 * total_capacity / nullif(sum(total_capacity) OVER (), 0) AS weight_pct,
       (row_number() OVER (ORDER BY total_capacity DESC, gpu_type))::INT AS capacity_rank
FROM ({POOL_CAPACITY})
"""

_FEATURES = f"SELECT * RENAME (datetime AS bucket_start) FROM ({FEATURE_TABLE})"

_SIZED = f"""
SELECT *, nullif(total_capacity, 0) AS gpus, 100 * util_max / gpus AS v
FROM ({_FEATURES}) LEFT JOIN ({POOL_CAPACITY}) USING (gpu_type) WHERE gpu_type <> 'CPU'
"""

_IN_FIRST_WEEK = "QUALIFY bucket_start <= min(bucket_start) OVER () + INTERVAL 168 HOUR"

SATURATION = f"""
SELECT gpu_type, bucket_start, total_capacity, 100 * util_mean / gpus AS util_mean_pct,
       v AS util_max_pct, 100 * plan_mean / gpus AS plan_mean_pct
FROM ({_SIZED})
"""

SATURATION_OUTLIERS = f"""
SELECT gpu_type, bucket_start, v AS util_max_pct FROM ({with_quartiles_sql(_SIZED, "gpu_type")}) WHERE is_outlier
"""

RESERVATION_WASTE_PCT = f"""
SELECT gpu_type, bucket_start, 100 * plan_mean / gpus AS plan_mean_pct, v AS util_max_pct,
       100 * greatest(0, plan_mean - util_max) / gpus AS waste_pct
FROM ({_SIZED}) {_IN_FIRST_WEEK}
"""

LOAD_FOOTPRINT = kernel_density_sql(
    f"SELECT * FROM ({_SIZED}) WHERE v > 0", "gpu_type", "0", "100"
)

CAPACITY_REPORT = f"""
SELECT *
FROM (SELECT gpu_type, total_capacity, {BOX_FIGURES}
      FROM ({with_quartiles_sql(_SIZED, "gpu_type")}) GROUP BY gpu_type, total_capacity)
LEFT JOIN (SELECT gpu_type, avg(waste_pct) AS week_waste_pct
           FROM ({RESERVATION_WASTE_PCT}) GROUP BY gpu_type) USING (gpu_type)
"""

USAGE_SERIES = f"SELECT gpu_type, bucket_start, util_mean FROM ({_FEATURES})"

RESERVATION_WASTE = f"""
SELECT gpu_type, bucket_start, plan_mean, util_max, plan_mean > util_max AS is_waste,
       greatest(0, plan_mean - util_max) AS waste_gpus
FROM ({_FEATURES}) {_IN_FIRST_WEEK}
"""

AUTOCORRELATION = autocorrelation_sql(_FEATURES, "gpu_type")

QUEUE_DENSITY = kernel_density_sql(
    f"SELECT gpu_type, queue_trend AS v FROM ({_FEATURES}) WHERE abs(v) > 1e-9",
    "gpu_type",
)

USAGE_EXPLORATION = f"""
WITH moves AS (SELECT *, if(abs(queue_trend) > 1e-9, queue_trend, NULL) AS v FROM ({_FEATURES})),
week AS (SELECT gpu_type, sum(waste_gpus) AS waste FROM ({RESERVATION_WASTE}) GROUP BY gpu_type),
daily AS (SELECT * FROM ({AUTOCORRELATION}) WHERE lag_steps = 48 AND n_values > 48)
SELECT gpu_type, count(*) AS n_buckets, min(bucket_start) AS first_bucket,
       max(bucket_start) AS last_bucket, avg(util_mean) AS mean_usage,
       coalesce(max(waste), 0) AS week_waste, max(autocorrelation) AS daily_autocorrelation,
       count(v) AS n_queue_moves, stddev_samp(v) * pow(nullif(count(v), 0), -0.2) AS queue_bandwidth
FROM moves LEFT JOIN week USING (gpu_type) LEFT JOIN daily USING (gpu_type)
GROUP BY gpu_type
"""
