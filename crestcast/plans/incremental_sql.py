"""DuckDB SQL equivalents of the ``incremental`` plans, computed as a full refresh."""

from crestcast.plans.ingest_sql import PARSE_INSTANCE_LINES
from crestcast.plans.planners_sql import ACTIVE_FORECASTS
from crestcast.plans.timeline_sql import POOL_GRID

MERGE_INSTANCE_DELIVERY = f"""
WITH stored AS (
    SELECT * FROM trace_instances WHERE worker_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY worker_name
        ORDER BY end_time DESC, job_name DESC, task_name DESC, inst_name DESC, inst_id DESC,
                 status DESC, start_time DESC, machine DESC) = 1),
delivered AS (
    SELECT * EXCLUDE (line_id) FROM ({PARSE_INSTANCE_LINES}) WHERE worker_name IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY worker_name))
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (worker_name)
UNION ALL SELECT *, 'updated' FROM delivered SEMI JOIN stored USING (worker_name)
UNION ALL SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (worker_name)
"""

INCREMENTAL_GRID_REFRESH = POOL_GRID

CURRENT_FORECAST_UPSERT = ACTIVE_FORECASTS
