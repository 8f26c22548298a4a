"""DuckDB SQL equivalents of the ``waits`` plans, using a self-join of the queue spans."""

from crestcast.plans.feature_build_sql import CALENDAR
from crestcast.plans.timeline_sql import TASK_QUEUE_SPANS

QUEUE_WAIT_EXAMPLES = f"""
WITH stays AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY gpu_type ORDER BY submit_time) AS place,
           count(*) OVER (PARTITION BY gpu_type) AS n_stays,
           to_timestamp(floor(submit_time / 60) * 60) AS bucket_start
    FROM ({TASK_QUEUE_SPANS}) WHERE submit_time IS NOT NULL),
backlogs AS (
    SELECT own.gpu_type, own.place, count(other.place) AS tasks_ahead,
           coalesce(sum(other.plan_gpu) / 100, 0) AS gpus_ahead
    FROM stays own LEFT JOIN stays other
      ON other.gpu_type = own.gpu_type AND other.submit_time < own.submit_time
     AND coalesce(other.start_time, 'infinity') > own.submit_time
    GROUP BY ALL),
cutoffs AS (SELECT gpu_type, submit_time AS cutoff FROM stays WHERE place = n_stays * 4 // 5 + 1)
SELECT job_name, task_name, gpu_type, submit_time, plan_gpu, tasks_ahead, gpus_ahead, {CALENDAR},
       wait_seconds, coalesce(submit_time < cutoff AND start_time < cutoff, false) AS is_train,
       submit_time >= cutoff AS is_test
FROM stays JOIN backlogs USING (gpu_type, place) JOIN cutoffs USING (gpu_type)
"""
