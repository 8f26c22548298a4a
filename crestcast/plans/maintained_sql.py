"""DuckDB SQL equivalents of the ``maintained`` plans, with the joins recomputed in full."""

from crestcast.operators.audit import INTENDED_KEYS
from crestcast.plans.ingest_sql import (
    PARSE_INSTANCE_LINES,
    PARSE_SENSOR_LINES,
    PARSE_TASK_LINES,
)
from crestcast.plans.timeline_sql import GPU_RUNS


def _upsert_sql(table: str, updates_sql: str) -> str:
    keys = INTENDED_KEYS[table]
    return f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id) FROM ({updates_sql})
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {", ".join(keys)}))
SELECT * FROM {table} ANTI JOIN latest USING ({", ".join(keys)})
UNION ALL SELECT * FROM latest
"""


DELIVERY_RUN_CHANGES = f"""
WITH merged_instances AS ({_upsert_sql("trace_instances", PARSE_INSTANCE_LINES)}),
merged_sensors AS ({_upsert_sql("trace_sensors", PARSE_SENSOR_LINES)}),
merged_tasks AS ({_upsert_sql("trace_tasks", PARSE_TASK_LINES)}),
runs AS (
    SELECT *, false AS is_after FROM ({GPU_RUNS})
    UNION ALL SELECT *, true FROM ({GPU_RUNS.replace("trace_", "merged_")}))
SELECT * EXCLUDE (is_after), count(*) FILTER (NOT is_after) AS n_before,
       count(*) FILTER (is_after) AS n_after
FROM runs GROUP BY ALL HAVING n_before <> n_after
"""
