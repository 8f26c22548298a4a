"""DuckDB SQL equivalents of the ``readings`` streaming tables after all input is processed."""

from crestcast.plans.feature_build_sql import LOCAL_TIME
from crestcast.plans.fleet_sql import SERIES, SERIES_CAPACITY, ISLAND_KEY
from crestcast.plans.planners_sql import ERROR_TOTALS, PLANNER, PRICED_FORECASTS

STREAM_DAY_AHEAD_LABELS = f"""
WITH readings AS (SELECT DISTINCT * EXCLUDE (queue_mean) FROM pool_readings)
SELECT * FROM readings
JOIN (SELECT {SERIES}, bucket_start - INTERVAL 24 HOUR AS bucket_start,
             util_max AS target_util_max_24h
      FROM readings WHERE util_max IS NOT NULL) USING ({SERIES}, bucket_start)
JOIN (SELECT {SERIES}, bucket_start + INTERVAL 24 HOUR AS bucket_start,
             util_max AS lag_util_max_24h
      FROM readings WHERE util_max IS NOT NULL) USING ({SERIES}, bucket_start)
"""

STREAM_SATURATION_ALERTS = f"""
SELECT {SERIES}, min(bucket_start) AS first_bucket, max(bucket_start) AS last_bucket,
       count(*) AS n_buckets, max(100 * util_max / total_capacity) AS peak_pct
FROM (
    SELECT *, {ISLAND_KEY} AS spell
    FROM (SELECT DISTINCT * FROM pool_readings) JOIN ({SERIES_CAPACITY}) USING ({SERIES})
    WHERE gpu_type <> 'CPU' AND total_capacity > 0 AND util_max > total_capacity)
GROUP BY {SERIES}, spell
"""

STREAM_FORECAST_COST = f"""
SELECT {PLANNER}, {LOCAL_TIME}::DATE AS local_day, count(*) AS n_buckets, {ERROR_TOTALS}
FROM ({PRICED_FORECASTS}) GROUP BY ALL
"""
