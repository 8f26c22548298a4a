"""DuckDB SQL equivalents of the exact (non-approximate) reports in ``demand``."""

from crestcast.plans.diagnostics_sql import POOL_CAPACITY
from crestcast.plans.timeline_sql import GPU_RUNS, TASK_QUEUE_SPANS

POSITIVE_DURATION_RUNS = f"""
SELECT r.* REPLACE (coalesce(plan_gpu, 0) AS plan_gpu, coalesce(gpu_wrk_util, 0) AS gpu_wrk_util),
       coalesce((SELECT min(user_name) FROM trace_jobs j WHERE j.job_name = r.job_name), 'unknown')
           AS user_name
FROM ({GPU_RUNS}) r WHERE end_time > start_time
"""


def _steps(keys: str, condition: str = "true") -> str:
    return f"""
WITH runs AS (SELECT * FROM ({POSITIVE_DURATION_RUNS}) WHERE {condition}),
edges AS (
    SELECT *, start_time AS t, 1 AS sign FROM runs UNION ALL SELECT *, end_time, -1 FROM runs)
SELECT {keys}, t AS start_time, lead(t) OVER so_far AS end_time,
       count(*) FILTER (sign > 0) AS n_started, sum(sum(sign)) OVER so_far AS n_open,
       sum(sum(sign * gpu_wrk_util)) OVER so_far / 100 AS used,
       sum(sum(sign * plan_gpu)) OVER so_far / 100 AS reserved
FROM (SELECT * EXCLUDE (start_time, end_time) FROM edges) GROUP BY {keys}, t
WINDOW so_far AS (PARTITION BY {keys} ORDER BY t) QUALIFY end_time IS NOT NULL
"""


def _split_intervals_sql(intervals_sql: str, width: int, utc_offset: int = 0) -> str:
    return f"""
SELECT *, greatest(start_time, slot * {width} - {utc_offset}) AS piece_start,
       least(end_time, (slot + 1) * {width} - {utc_offset}) - piece_start AS seconds
FROM (SELECT *, unnest(range(floor((start_time + {utc_offset}) / {width})::BIGINT,
                             ceil((end_time + {utc_offset}) / {width})::BIGINT)) AS slot
      FROM ({intervals_sql}))
"""


_POOL_STEPS = _steps("gpu_type")
_LOCAL_DAY = "DATE '1970-01-01' + slot::INT AS local_day"

RUN_DAYS = f"SELECT *, {_LOCAL_DAY} FROM ({_split_intervals_sql(POSITIVE_DURATION_RUNS, 86400, 28800)})"

TIME_WEIGHTED_USAGE = f"""
SELECT gpu_type, to_timestamp(slot * 1800) AS bucket_start,
       sum(used * seconds) / 1800 AS used_mean, max(used) AS used_peak,
       sum(reserved * seconds) / 1800 AS reserved_mean, max(reserved) AS reserved_peak
FROM ({_split_intervals_sql(_POOL_STEPS, 1800)}) GROUP BY ALL
"""

OVERCOMMIT_EPISODES = f"""
SELECT gpu_type, min(start_time) AS from_time, max(end_time) AS to_time, total_capacity,
       max(reserved) AS peak_reserved,
       sum((reserved - total_capacity) * (end_time - start_time)) / 3600 AS excess_gpu_hours
FROM (
    SELECT *, count(*) FILTER (reserved <= total_capacity)
                  OVER (PARTITION BY gpu_type ORDER BY start_time) AS episode
    FROM ({_POOL_STEPS}) JOIN ({POOL_CAPACITY}) USING (gpu_type))
WHERE reserved > total_capacity GROUP BY gpu_type, total_capacity, episode
"""

MACHINE_PEAK_LOAD = f"""
SELECT machine, cap_gpu, coalesce(sum(n_started), 0)::BIGINT AS n_runs,
       coalesce(max(reserved), 0) AS peak_reserved, coalesce(max(used), 0) AS peak_used,
       sum(if(n_open > 0, end_time - start_time, 0)) AS busy_seconds,
       sum(if(reserved > cap_gpu, end_time - start_time, 0)) AS overbooked_seconds
FROM (SELECT machine, max(coalesce(cap_gpu, 0)) AS cap_gpu
      FROM trace_machines WHERE machine IS NOT NULL GROUP BY machine)
LEFT JOIN ({_steps("machine")}) USING (machine)
GROUP BY machine, cap_gpu
"""

USER_PEAK_DEMAND = f"""
SELECT user_name, gpu_type, (sum(n_started) OVER holder)::BIGINT AS n_runs,
       reserved AS peak_reserved, start_time AS peak_time, used AS used_at_peak
FROM ({_steps("user_name, gpu_type", "plan_gpu > 0")})
WINDOW holder AS (PARTITION BY user_name, gpu_type)
QUALIFY row_number() OVER (holder ORDER BY reserved DESC, start_time) = 1
"""


def _duration_percentiles_sql(metric_col: str) -> str:
    return f"""
SELECT gpu_type, time_pct, min({metric_col}) AS {metric_col}_gpus
FROM (
    SELECT *, unnest([50, 75, 90, 95, 99, 100]) AS time_pct
    FROM (SELECT *, sum(end_time - start_time) OVER (pool ORDER BY {metric_col}) AS covered,
                 sum(end_time - start_time) OVER pool AS period
          FROM ({_POOL_STEPS}) WINDOW pool AS (PARTITION BY gpu_type)))
WHERE 100 * covered >= time_pct * period GROUP BY ALL
"""


LOAD_DURATION_CURVE = f"""
SELECT * FROM ({_duration_percentiles_sql("used")}) JOIN ({_duration_percentiles_sql("reserved")}) USING (gpu_type, time_pct)
"""

DAILY_PEAK_CONTRIBUTORS = f"""
WITH peaks AS (
    SELECT gpu_type, {_LOCAL_DAY}, used AS peak_used, piece_start AS peak_time
    FROM ({_split_intervals_sql(_POOL_STEPS, 86400, 28800)})
    QUALIFY row_number() OVER (PARTITION BY gpu_type, slot ORDER BY used DESC, piece_start) = 1),
shares AS (
    SELECT gpu_type, local_day, job_name, sum(gpu_wrk_util) / 100 AS job_used, peak_used, peak_time
    FROM peaks JOIN ({POSITIVE_DURATION_RUNS}) USING (gpu_type)
    WHERE start_time <= peak_time AND peak_time < end_time AND job_name IS NOT NULL
    GROUP BY ALL HAVING job_used > 0)
SELECT gpu_type, local_day, (row_number() OVER ranking)::INT AS job_rank,
       * EXCLUDE (gpu_type, local_day)
FROM shares WINDOW ranking AS (PARTITION BY gpu_type, local_day ORDER BY job_used DESC, job_name)
QUALIFY job_rank <= 5
"""

BACKLOG_AT_SUBMISSION = f"""
WITH spans AS (SELECT * FROM ({TASK_QUEUE_SPANS}) WHERE submit_time IS NOT NULL),
ahead AS (
    SELECT own.gpu_type, own.submit_time, count(*) AS tasks, sum(other.plan_gpu) / 100 AS gpus
    FROM (SELECT DISTINCT gpu_type, submit_time FROM spans) own
    JOIN spans other
      ON other.gpu_type = own.gpu_type AND other.submit_time < own.submit_time
     AND coalesce(other.start_time, 'inf') > own.submit_time
    GROUP BY ALL)
SELECT job_name, task_name, gpu_type, submit_time, coalesce(tasks, 0) AS tasks_ahead,
       coalesce(gpus, 0) AS gpus_ahead, wait_seconds
FROM spans LEFT JOIN ahead USING (gpu_type, submit_time)
"""

QUEUE_WAIT_STATS = f"""
SELECT gpu_type, plan_gpu, count(*) AS n_spans, count(*) - count(start_time) AS n_never_started,
       count(wait_seconds) AS n_waits, avg(wait_seconds) AS mean_wait,
       quantile_cont(wait_seconds, 0.5) AS median_wait,
       quantile_cont(wait_seconds, 0.95) AS p95_wait, max(wait_seconds) AS max_wait
FROM ({TASK_QUEUE_SPANS}) GROUP BY ALL
"""

_DURATION_HOURS = "(end_time - start_time) / 3600"
_WASTED_GPU_HOURS = (
    f"sum(greatest(0, plan_gpu - gpu_wrk_util) / 100 * {_DURATION_HOURS})"
)

USER_WASTE_COST = f"""
SELECT user_name, gpu_type, count(*) AS n_runs,
       sum(plan_gpu / 100 * {_DURATION_HOURS}) AS reserved_gpu_hours,
       sum(gpu_wrk_util / 100 * {_DURATION_HOURS}) AS used_gpu_hours,
       {_WASTED_GPU_HOURS} AS wasted_gpu_hours, 2 * {_WASTED_GPU_HOURS} * max(unit_price) AS waste_cost
FROM ({POSITIVE_DURATION_RUNS}) LEFT JOIN gpu_prices USING (gpu_type) GROUP BY user_name, gpu_type
"""

REQUEST_RIGHTSIZING = f"""
WITH ordered AS (
    SELECT *, unit_price / 100 * (end_time - start_time) / 1800 AS price,
           row_number() OVER (request ORDER BY end_time, start_time, gpu_wrk_util)
               > count(*) OVER request * 4 // 5 AS is_test
    FROM ({POSITIVE_DURATION_RUNS}) JOIN gpu_prices USING (gpu_type) WHERE plan_gpu > 0
    WINDOW request AS (PARTITION BY user_name, gpu_type, plan_gpu)),
suggested AS (
    SELECT user_name, gpu_type, plan_gpu, count(*) AS n_train,
           list(gpu_wrk_util ORDER BY gpu_wrk_util)[(19 * count(*) + 19) // 20] AS suggested_gpu
    FROM ordered WHERE NOT is_test GROUP BY user_name, gpu_type, plan_gpu)
SELECT user_name, gpu_type, plan_gpu, n_train, count(*) AS n_test, suggested_gpu,
       sum(price * greatest(plan_gpu - gpu_wrk_util, 19 * (gpu_wrk_util - plan_gpu)))
           AS cost_before,
       sum(price * greatest(suggested_gpu - gpu_wrk_util, 19 * (gpu_wrk_util - suggested_gpu)))
           AS cost_after
FROM ordered JOIN suggested USING (user_name, gpu_type, plan_gpu) WHERE is_test
GROUP BY user_name, gpu_type, plan_gpu, n_train, suggested_gpu
"""

TOP_WASTEFUL_JOBS = f"""
WITH jobs AS (
    SELECT gpu_type, job_name, count(*) AS n_runs, {_WASTED_GPU_HOURS} AS wasted_gpu_hours,
           100 * {_WASTED_GPU_HOURS} / nullif(sum({_WASTED_GPU_HOURS}) OVER (PARTITION BY gpu_type), 0) AS share_pct
    FROM ({POSITIVE_DURATION_RUNS}) GROUP BY gpu_type, job_name)
SELECT gpu_type, (row_number() OVER ranking)::INT AS job_rank, * EXCLUDE (gpu_type)
FROM jobs WHERE job_name IS NOT NULL AND wasted_gpu_hours > 0
WINDOW ranking AS (PARTITION BY gpu_type ORDER BY round(wasted_gpu_hours, 6) DESC, job_name)
QUALIFY job_rank <= 20
"""

DAILY_GPU_HOURS = f"""
SELECT job_name, gpu_type, local_day, count(*) AS n_runs,
       sum(plan_gpu / 100 * seconds / 3600) AS reserved_gpu_hours,
       sum(gpu_wrk_util / 100 * seconds / 3600) AS used_gpu_hours
FROM ({RUN_DAYS}) WHERE job_name IS NOT NULL GROUP BY ALL
"""
