"""DuckDB SQL equivalents of the ``timeline`` plans."""

GPU_RUNS = """
SELECT i.job_name, i.task_name, i.worker_name, i.machine, coalesce(t.gpu_type, 'MISC') AS gpu_type,
       i.start_time, i.end_time, t.plan_gpu, s.cpu_usage, s.gpu_wrk_util
FROM trace_instances i
JOIN trace_sensors s ON s.worker_name = i.worker_name
LEFT JOIN trace_tasks t ON t.job_name = i.job_name AND t.task_name = i.task_name
WHERE (t.plan_gpu > 0 OR s.gpu_wrk_util > 0)
  AND i.start_time IS NOT NULL AND i.end_time IS NOT NULL
"""

TASK_QUEUE_SPANS = """
SELECT t.job_name, t.task_name, coalesce(t.gpu_type, 'MISC') AS gpu_type, t.plan_gpu,
       j.start_time AS submit_time, t.start_time, t.start_time - j.start_time AS wait_seconds
FROM trace_tasks t LEFT JOIN trace_jobs j ON j.job_name = t.job_name
WHERE t.plan_gpu > 0
"""

EVENT_TIMELINE = f"""
WITH runs AS ({GPU_RUNS}), spans AS ({TASK_QUEUE_SPANS})
SELECT gpu_type, start_time AS event_time, 'start' AS kind, job_name, task_name, worker_name,
       coalesce(gpu_wrk_util, 0) AS d_gpu_util, plan_gpu AS d_gpu_plan, NULL::DOUBLE AS d_queue
FROM runs
UNION ALL
SELECT gpu_type, end_time, 'end', job_name, task_name, worker_name,
       0 - coalesce(gpu_wrk_util, 0), 0 - plan_gpu, NULL
FROM runs
UNION ALL
SELECT gpu_type, submit_time, 'enqueue', job_name, task_name, NULL, NULL, NULL, plan_gpu
FROM spans WHERE submit_time IS NOT NULL
UNION ALL
SELECT gpu_type, start_time, 'dequeue', job_name, task_name, NULL, NULL, NULL, -plan_gpu
FROM spans WHERE start_time IS NOT NULL
"""

# Sum as decimals, because floating-point error would leave an idle pool slightly off zero.
RUNNING_LEVEL_TEMPLATE = (
    "CASE WHEN {0} IS NOT NULL THEN sum({0}::DECIMAL(18, 9)) OVER so_far / 100 END"
)

POOL_LEVELS = f"""
SELECT gpu_type, row_number() OVER so_far AS seq, * EXCLUDE (gpu_type),
       {RUNNING_LEVEL_TEMPLATE.format("d_gpu_util")} AS gpu_util,
       {RUNNING_LEVEL_TEMPLATE.format("d_gpu_plan")} AS gpu_plan,
       {RUNNING_LEVEL_TEMPLATE.format("d_queue")} AS gpu_queue
FROM ({EVENT_TIMELINE})
WINDOW so_far AS (
    PARTITION BY gpu_type
    ORDER BY event_time, list_position(['start', 'end', 'enqueue', 'dequeue'], kind),
             worker_name, job_name, task_name, d_gpu_util, d_gpu_plan, d_queue
    ROWS UNBOUNDED PRECEDING)
"""

MULTI_WIDTH_STATS = f"""
SELECT width_seconds, gpu_type,
       to_timestamp(floor((event_time + 28800) / width_seconds) * width_seconds - 28800)
           AS bucket_start,
       count(*) AS n_events, avg(gpu_util) AS util_mean, max(gpu_util) AS util_max,
       avg(gpu_plan) AS plan_mean, avg(gpu_queue) AS queue_mean
FROM (SELECT *, unnest([300, 1800, 86400]) AS width_seconds FROM ({POOL_LEVELS}))
GROUP BY ALL
"""

BUCKET_STATS = f"""
SELECT * EXCLUDE (width_seconds) FROM ({MULTI_WIDTH_STATS}) WHERE width_seconds = 1800
"""

# The enclosing query must define the ``so_far`` window.
FILLED_MEASURES = ", ".join(
    f"coalesce(last_value({measure} IGNORE NULLS) OVER so_far, 0) AS {measure}"
    for measure in ("util_mean", "util_max", "plan_mean", "queue_mean")
)

BUCKET_SEQUENCE = (
    "unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 30 MINUTE))"
)

POOL_GRID = f"""
WITH stats AS ({BUCKET_STATS}),
buckets AS (SELECT gpu_type, {BUCKET_SEQUENCE} AS bucket_start FROM stats GROUP BY gpu_type),
filled AS (
    SELECT gpu_type, bucket_start, coalesce(n_events, 0) AS n_events, {FILLED_MEASURES}
    FROM buckets LEFT JOIN stats USING (gpu_type, bucket_start)
    WINDOW so_far AS (PARTITION BY gpu_type ORDER BY bucket_start))
SELECT *, coalesce(queue_mean - lag(queue_mean) OVER by_time, 0) AS queue_trend
FROM filled WINDOW by_time AS (PARTITION BY gpu_type ORDER BY bucket_start)
"""
