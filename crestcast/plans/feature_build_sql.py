"""DuckDB SQL equivalents of the tables in ``feature_build``."""

from crestcast.plans.timeline_sql import POOL_GRID

LOCAL_TIME = "timezone('Asia/Shanghai', bucket_start)"

CALENDAR = f"""
sin(2 * pi() * (hour({LOCAL_TIME}) + minute({LOCAL_TIME}) / 60) / 24) AS hour_sin,
cos(2 * pi() * (hour({LOCAL_TIME}) + minute({LOCAL_TIME}) / 60) / 24) AS hour_cos,
(isodow({LOCAL_TIME}) - 1)::INT AS day_of_week
"""

LABELLED_ROWS = f"""
WITH grid AS ({POOL_GRID})
SELECT g.bucket_start, g.gpu_type, g.util_mean, g.util_max, g.plan_mean, g.queue_trend,
       later.util_max AS target_util_max_24h, earlier.util_max AS lag_util_max_24h
FROM grid g
JOIN grid later
  ON later.gpu_type = g.gpu_type AND later.bucket_start = g.bucket_start + INTERVAL 24 HOUR
JOIN grid earlier
  ON earlier.gpu_type = g.gpu_type AND earlier.bucket_start = g.bucket_start - INTERVAL 24 HOUR
"""

CLUSTER_LOAD = f"""
SELECT bucket_start, count(*) AS n_pools, sum(util_mean) AS load
FROM ({LABELLED_ROWS}) GROUP BY bucket_start
"""

STEADY_WINDOW = f"""
WITH loads AS (
    SELECT *, (SELECT coalesce(sum(cap_gpu), 0) FROM trace_machines) AS total_capacity
    FROM ({CLUSTER_LOAD})),
bounded AS (
    SELECT *, coalesce(min(bucket_start) FILTER (load > total_capacity * 0.075) OVER (),
                       min(bucket_start) OVER ()) AS steady_from,
           max(bucket_start) OVER () - INTERVAL 72 HOUR AS steady_to
    FROM loads)
SELECT total_capacity, max(load) AS peak_load, max(load) > total_capacity * 0.075 AS warmed_up,
       steady_from, steady_to,
       sum(if(bucket_start < steady_from, n_pools, 0))::BIGINT AS n_warmup,
       sum(if(bucket_start BETWEEN steady_from AND steady_to, n_pools, 0))::BIGINT AS n_kept,
       sum(n_pools)::BIGINT - n_warmup - n_kept AS n_warmdown
FROM bounded GROUP BY total_capacity, steady_from, steady_to
"""

FEATURE_TABLE = f"""
WITH labelled AS ({LABELLED_ROWS}),
busy AS (
    SELECT bucket_start FROM labelled GROUP BY bucket_start
    HAVING sum(util_mean) > (SELECT coalesce(sum(cap_gpu), 0) * 0.075 FROM trace_machines)),
warm AS (
    SELECT * FROM labelled
    WHERE coalesce(bucket_start >= (SELECT min(bucket_start) FROM busy), true))
SELECT bucket_start AS datetime, * EXCLUDE (bucket_start), {CALENDAR}
FROM warm WHERE bucket_start <= (SELECT max(bucket_start) - INTERVAL 72 HOUR FROM warm)
"""
