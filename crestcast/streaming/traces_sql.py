"""DuckDB SQL equivalents of the ``traces`` tables after all input has been processed."""

from crestcast.plans.demand_sql import POSITIVE_DURATION_RUNS
from crestcast.plans.timeline_sql import EVENT_TIMELINE

STREAM_POOL_USAGE = f"""
WITH runs AS ({POSITIVE_DURATION_RUNS}),
edges AS (
    SELECT *, start_time AS t, 1 AS sign FROM runs UNION ALL SELECT *, end_time, -1 FROM runs),
bucketed AS (SELECT *, to_timestamp(floor(t / 1800) * 1800) AS bucket_start FROM edges)
SELECT gpu_type, bucket_start, count(*) FILTER (sign > 0) AS n_started,
       count(*) FILTER (sign < 0) AS n_ended,
       sum(sum(sign * gpu_wrk_util)) OVER so_far / 100 AS used_close,
       sum(sum(sign * plan_gpu)) OVER so_far / 100 AS reserved_close
FROM bucketed GROUP BY gpu_type, bucket_start
WINDOW so_far AS (PARTITION BY gpu_type ORDER BY bucket_start)
"""

STREAM_QUEUE_DEPTH = f"""
SELECT *, sum(gpus_in - gpus_out) OVER (PARTITION BY gpu_type ORDER BY bucket_start) AS queue_close
FROM (
    SELECT gpu_type, to_timestamp(floor(event_time / 1800) * 1800) AS bucket_start,
           sum(greatest(0, d_queue)) / 100 AS gpus_in, sum(greatest(0, -d_queue)) / 100 AS gpus_out
    FROM ({EVENT_TIMELINE}) WHERE d_queue IS NOT NULL GROUP BY ALL)
"""

STREAM_INSTANCE_SENSOR_JOIN = """
SELECT DISTINCT worker_name, i.job_name, i.task_name, start_time, end_time, cpu_usage, gpu_wrk_util
FROM trace_instances i JOIN trace_sensors USING (worker_name)
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
"""
