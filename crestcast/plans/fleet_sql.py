"""DuckDB SQL equivalents of the ``fleet`` plans."""

from crestcast.plans.diagnostics_sql import (
    BOX_FIGURES,
    autocorrelation_sql,
    with_quartiles_sql,
    kernel_density_sql,
)
from crestcast.plans.feature_build_sql import CALENDAR, LOCAL_TIME
from crestcast.plans.timeline_sql import BUCKET_SEQUENCE, FILLED_MEASURES

SERIES = "cluster_id, gpu_type"

FLEET_GRID = f"""
WITH readings AS (SELECT DISTINCT *, true AS reported FROM pool_readings),
buckets AS (SELECT {SERIES}, {BUCKET_SEQUENCE} AS bucket_start FROM readings GROUP BY {SERIES}),
filled AS (
    SELECT {SERIES}, bucket_start, reported IS NOT NULL AS was_reported, {FILLED_MEASURES}
    FROM buckets LEFT JOIN readings USING ({SERIES}, bucket_start)
    WINDOW so_far AS (PARTITION BY {SERIES} ORDER BY bucket_start))
SELECT *, coalesce(queue_mean - lag(queue_mean) OVER by_time, 0) AS queue_trend
FROM filled WINDOW by_time AS (PARTITION BY {SERIES} ORDER BY bucket_start)
"""

READING_GAPS = f"""
WITH stretches AS (
    SELECT *, count(*) FILTER (was_reported) OVER so_far AS stretch
    FROM ({FLEET_GRID}) WINDOW so_far AS (PARTITION BY {SERIES} ORDER BY bucket_start)),
gaps AS (SELECT {SERIES}, stretch, count(*) - 1 AS gap FROM stretches GROUP BY ALL)
SELECT *
FROM (SELECT {SERIES}, sum(gap + 1)::BIGINT AS n_buckets, sum(gap)::BIGINT AS n_missing,
             max(gap) AS longest_gap
      FROM gaps GROUP BY ALL)
JOIN (SELECT {SERIES}, count(DISTINCT bucket_start) FILTER (util_max IS NULL) AS n_without_peak,
             count(*) - count(DISTINCT bucket_start) AS n_repeated
      FROM pool_readings GROUP BY ALL) USING ({SERIES})
"""

POOLING_GAIN = f"""
WITH dated AS (SELECT *, {LOCAL_TIME}::DATE AS local_day FROM ({FLEET_GRID})),
peaks AS (
    SELECT {SERIES}, local_day, max(util_max) AS own, max(together) AS together
    FROM (SELECT *, sum(util_max) OVER (PARTITION BY gpu_type, bucket_start) AS together FROM dated)
    GROUP BY ALL)
SELECT gpu_type, local_day, count(*) AS n_clusters, sum(own) AS gpus_apart,
       max(together) AS gpus_together,
       100 * (gpus_apart - gpus_together) / nullif(gpus_apart, 0) AS saving_pct
FROM peaks GROUP BY gpu_type, local_day
"""

SERIES_CAPACITY = """
SELECT cluster_id, coalesce(gpu_type, 'MISC') AS gpu_type,
       coalesce(sum(cap_gpu), 0) AS total_capacity
FROM fleet_machines GROUP BY 1, 2
"""

_WINDOWED_ROWS = f"""
WITH grid AS ({FLEET_GRID}),
later AS (
    SELECT {SERIES}, bucket_start - INTERVAL 24 HOUR AS bucket_start,
           util_max AS target_util_max_24h
    FROM grid),
earlier AS (
    SELECT {SERIES}, bucket_start + INTERVAL 24 HOUR AS bucket_start, util_max AS lag_util_max_24h
    FROM grid),
loaded AS (
    SELECT *, sum(util_mean) OVER (PARTITION BY cluster_id, bucket_start) AS load,
           (SELECT coalesce(sum(cap_gpu), 0) FROM fleet_machines m
            WHERE m.cluster_id = grid.cluster_id) AS total_capacity
    FROM grid JOIN later USING ({SERIES}, bucket_start) JOIN earlier USING ({SERIES}, bucket_start))
SELECT *, coalesce(min(bucket_start) FILTER (load > total_capacity * 0.075) OVER site,
                   min(bucket_start) OVER site) AS steady_from,
       max(bucket_start) OVER site - INTERVAL 72 HOUR AS steady_to
FROM loaded WINDOW site AS (PARTITION BY cluster_id)
"""

FLEET_FEATURES = f"""
SELECT {SERIES}, bucket_start, util_mean, util_max, plan_mean, queue_trend, target_util_max_24h,
       lag_util_max_24h, {CALENDAR}
FROM ({_WINDOWED_ROWS}) WHERE bucket_start BETWEEN steady_from AND steady_to
"""

FLEET_STEADY_WINDOW = f"""
SELECT cluster_id, total_capacity, max(load) AS peak_load,
       max(load) > total_capacity * 0.075 AS warmed_up, steady_from, steady_to,
       count(*) FILTER (bucket_start < steady_from) AS n_warmup,
       count(*) FILTER (bucket_start BETWEEN steady_from AND steady_to) AS n_kept,
       count(*) - n_warmup - n_kept AS n_warmdown
FROM ({_WINDOWED_ROWS}) GROUP BY cluster_id, total_capacity, steady_from, steady_to
"""

FEATURE_FILE_ROUND_TRIP = f"""
SELECT strftime({LOCAL_TIME}, '%Y-%m-%d %H:%M:%S+08:00') AS datetime_text, * FROM ({FLEET_FEATURES})
"""

USAGE_BY_GPU_TYPE = f"""
SELECT gpu_type, bucket_start, count(*) AS n_clusters, sum(util_mean) AS total_usage,
       avg(util_mean) AS mean_usage, stddev_samp(util_mean) AS usage_stddev
FROM ({FLEET_GRID}) GROUP BY ALL
"""

_GRID_WITH_CAPACITY = f"""
SELECT *, if(gpu_type <> 'CPU' AND total_capacity > 0, total_capacity, NULL) AS gpus,
       100 * util_max / gpus AS v
FROM ({FLEET_GRID}) LEFT JOIN ({SERIES_CAPACITY}) USING ({SERIES})
"""

_GRID_WITH_GPUS = f"SELECT * FROM ({_GRID_WITH_CAPACITY}) WHERE gpus IS NOT NULL"

WEEKLY_PEAK_PROFILE = f"""
SELECT gpu_type, (isodow({LOCAL_TIME}) - 1)::INT AS day_of_week,
       hour({LOCAL_TIME})::INT AS local_hour, count(*) AS n_buckets, avg(v) AS mean_pct,
       quantile_cont(v, 0.95) AS p95_pct
FROM ({_GRID_WITH_GPUS}) GROUP BY ALL
"""

SATURATION_SERIES = f"""
SELECT {SERIES}, bucket_start, total_capacity, 100 * util_mean / gpus AS util_mean_pct,
       v AS util_max_pct, 100 * plan_mean / gpus AS plan_mean_pct
FROM ({_GRID_WITH_CAPACITY}) WHERE gpu_type <> 'CPU'
"""

RESERVATION_WASTE_WEEK = f"""
SELECT {SERIES}, bucket_start, plan_mean, util_max, plan_mean > util_max AS is_waste,
       greatest(0, plan_mean - util_max) AS waste_gpus, 100 * waste_gpus / gpus AS waste_pct
FROM ({_GRID_WITH_CAPACITY})
QUALIFY bucket_start <= min(bucket_start) OVER (PARTITION BY cluster_id) + INTERVAL 168 HOUR
"""

PEAK_AUTOCORRELATION = autocorrelation_sql(FLEET_GRID, SERIES)

QUEUE_TREND_DENSITY = kernel_density_sql(
    f"SELECT {SERIES}, queue_trend AS v FROM ({FLEET_GRID}) WHERE v <> 0", SERIES
)

SATURATION_DENSITY = kernel_density_sql(
    f"SELECT * FROM ({_GRID_WITH_CAPACITY}) WHERE v > 0", SERIES, "0", "100"
)

SATURATION_BOX = f"""
SELECT {SERIES}, {BOX_FIGURES}, count(*) FILTER (is_outlier) AS n_outliers,
       count(*) FILTER (util_max > gpus) AS n_over_capacity
FROM ({with_quartiles_sql(_GRID_WITH_GPUS, SERIES)}) GROUP BY {SERIES}
"""

# Gaps-and-islands key: constant across a series' consecutive buckets, changes after every gap.
ISLAND_KEY = f"""
epoch(bucket_start) - 1800 * row_number() OVER (PARTITION BY {SERIES} ORDER BY bucket_start)
"""

UNDERUSE_SPELLS = f"""
SELECT {SERIES}, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       count(*) AS n_buckets, max(v) AS peak_pct, sum((gpus - util_mean) / 2) AS idle_gpu_hours
FROM (SELECT *, {ISLAND_KEY} AS spell FROM ({_GRID_WITH_CAPACITY}) WHERE 5 * util_max < gpus)
GROUP BY {SERIES}, spell
"""
