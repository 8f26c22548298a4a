"""DuckDB SQL equivalents of the ``ingest`` plans."""

from crestcast.operators.audit import INTENDED_KEYS, PARENTS
from crestcast.plans.timeline_sql import GPU_RUNS, TASK_QUEUE_SPANS
from crestcast.schemas import DOUBLE, TABLE_SCHEMAS, TRACE_SCHEMAS

# A comma is a field delimiter only if the quotes before it are balanced.
_FIELDS = """
WITH parts AS (
    SELECT *, unnest(string_split(line_text, ',')) AS part,
           generate_subscripts(string_split(line_text, ','), 1) AS part_no
    FROM landed_lines WHERE line_text <> ''),
quoted AS (
    SELECT *, coalesce(sum(len(part) - len(replace(part, '"', ''))) OVER earlier, 0) % 2 AS is_open
    FROM parts
    WINDOW earlier AS (
        PARTITION BY line_id ORDER BY part_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
raw AS (
    SELECT line_id, file_kind, line_text, field_no, string_agg(part, ',' ORDER BY part_no) AS field
    FROM (SELECT *, sum(1 - is_open) OVER (PARTITION BY line_id ORDER BY part_no) AS field_no
          FROM quoted)
    GROUP BY ALL),
bare AS (SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text FROM raw)
SELECT line_id, file_kind, line_text,
       list(if(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, text)
            ORDER BY field_no) AS fields
FROM bare GROUP BY ALL
"""

_DECIMAL = r" *[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *"


def _validate_lines_sql(kind: str) -> str:
    when_clauses = " ".join(
        f"WHEN NOT regexp_full_match(fields[{position}], '{_DECIMAL}') THEN '{column.name}'"
        for position, column in enumerate(TRACE_SCHEMAS[kind], start=1)
        if column.dataType == DOUBLE
    )
    return f"""
SELECT *, len(fields)::INT AS n_fields,
       CASE WHEN n_fields <> {len(TRACE_SCHEMAS[kind])} THEN NULL {when_clauses} END AS bad_column,
       CASE WHEN n_fields <> {len(TRACE_SCHEMAS[kind])} THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
FROM ({_FIELDS}) WHERE file_kind = '{kind}'
"""


def _parse_lines_sql(kind: str) -> str:
    columns = ", ".join(
        f"TRY_CAST(fields[{position}] AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(TRACE_SCHEMAS[kind], start=1)
    )
    return f"SELECT line_id, {columns} FROM ({_validate_lines_sql(kind)}) WHERE reason IS NULL"


def _column_profile_sql(kind: str) -> str:
    stats_sql = " UNION ALL ".join(
        f"""SELECT '{kind}' AS file_kind, '{c.name}' AS column_name, count(*) AS n_rows,
                   count(*) - count({c.name}) AS n_null,
                   coalesce(sum({"" if c.dataType == DOUBLE else "len"}({c.name})), 0)::DOUBLE
                       AS total
            FROM loaded""" for c in TRACE_SCHEMAS[kind]
    )
    return f"""
WITH loaded AS ({_parse_lines_sql(kind)})
SELECT *, (SELECT count(reason) FROM ({_validate_lines_sql(kind)})) AS n_rejected FROM ({stats_sql})
"""


PARSE_JOB_LINES = _parse_lines_sql("jobs")
PARSE_TASK_LINES = _parse_lines_sql("tasks")
PARSE_INSTANCE_LINES = _parse_lines_sql("instances")
PARSE_SENSOR_LINES = _parse_lines_sql("sensors")
PARSE_MACHINE_LINES = _parse_lines_sql("machines")

# Bucketing changes only the storage layout, so the results are the same.
BUCKETED_GPU_RUNS = GPU_RUNS
BUCKETED_QUEUE_SPANS = TASK_QUEUE_SPANS

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT line_id, file_kind, line_text, n_fields, reason, bad_column
        FROM ({_validate_lines_sql(kind)}) WHERE reason IS NOT NULL"""
    for kind in TRACE_SCHEMAS
)

INGEST_TRACES = " UNION ALL ".join(
    f"({_column_profile_sql(kind)})" for kind in TRACE_SCHEMAS
)


def _integrity_checks_sql(table: str) -> str:
    key_columns = ", ".join(INTENDED_KEYS[table])
    has_null_key = " OR ".join(f"{name} IS NULL" for name in INTENDED_KEYS[table])
    distinct_sql = f"SELECT DISTINCT * FROM {table}"
    conflicts_sql = (
        f"SELECT {key_columns} FROM ({distinct_sql}) GROUP BY ALL HAVING count(*) > 1"
    )
    failed_rows = {
        "repeated_row": f"(FROM {table} EXCEPT ALL {distinct_sql})",
        "null_key": f"{table} WHERE {has_null_key}",
        "conflicting_key": f"{table} SEMI JOIN ({conflicts_sql}) USING ({key_columns})",
    }
    if "start_time" in TABLE_SCHEMAS[table].names:
        failed_rows["missing_time"] = (
            f"{table} WHERE start_time IS NULL OR end_time IS NULL"
        )
        failed_rows["ends_before_start"] = f"{table} WHERE end_time < start_time"
    if parent := PARENTS.get(table):
        failed_rows["orphan"] = (
            f"{table} ANTI JOIN {parent} USING ({', '.join(INTENDED_KEYS[parent])})"
        )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name,
                   (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_failed
            FROM {from_clause}""" for check_name, from_clause in failed_rows.items()
    )


TRACE_INTEGRITY_AUDIT = " UNION ALL ".join(map(_integrity_checks_sql, INTENDED_KEYS))

UNCOUNTED_RESERVATIONS = """
SELECT *, 100 * reserved_gpus / sum(reserved_gpus) OVER (PARTITION BY gpu_type) AS share_pct
FROM (
    SELECT coalesce(t.gpu_type, 'MISC') AS gpu_type,
           CASE WHEN i.start_time IS NULL THEN 'not_started'
                WHEN i.end_time IS NULL THEN 'not_ended'
                WHEN i.worker_name IN (SELECT worker_name FROM trace_sensors) THEN 'counted'
                ELSE 'unmeasured' END AS fate,
           count(*) AS n_instances, sum(plan_gpu / 100) AS reserved_gpus,
           sum(plan_gpu / 100 * greatest(0, i.end_time - i.start_time) / 3600)
               FILTER (i.end_time - i.start_time IS NOT NULL) AS reserved_gpu_hours
    FROM trace_instances i JOIN trace_tasks t USING (job_name, task_name)
    WHERE plan_gpu > 0 GROUP BY 1, 2)
"""
