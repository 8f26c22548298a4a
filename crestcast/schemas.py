"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
DATE = DateType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Trace files have no header, so the column order here must match the files.
TRACE_SCHEMAS = {
    "jobs": build_schema(
        job_name=STRING,
        inst_id=STRING,
        user_name=STRING,
        status=STRING,
        start_time=DOUBLE,
        end_time=DOUBLE,
    ),
    "tasks": build_schema(
        job_name=STRING,
        task_name=STRING,
        inst_num=DOUBLE,
        status=STRING,
        start_time=DOUBLE,
        end_time=DOUBLE,
        plan_cpu=DOUBLE,
        plan_mem=DOUBLE,
        plan_gpu=DOUBLE,
        gpu_type=STRING,
    ),
    "instances": build_schema(
        job_name=STRING,
        task_name=STRING,
        inst_name=STRING,
        worker_name=STRING,
        inst_id=STRING,
        status=STRING,
        start_time=DOUBLE,
        end_time=DOUBLE,
        machine=STRING,
    ),
    "sensors": build_schema(
        job_name=STRING,
        task_name=STRING,
        worker_name=STRING,
        inst_id=STRING,
        machine=STRING,
        gpu_name=STRING,
        cpu_usage=DOUBLE,
        gpu_wrk_util=DOUBLE,
        avg_mem=DOUBLE,
        max_mem=DOUBLE,
        avg_gpu_wrk_mem=DOUBLE,
        max_gpu_wrk_mem=DOUBLE,
        read_bytes=DOUBLE,
        write_bytes=DOUBLE,
        read_count=DOUBLE,
        write_count=DOUBLE,
    ),
    "machines": build_schema(
        machine=STRING,
        gpu_type=STRING,
        cap_cpu=DOUBLE,
        cap_mem=DOUBLE,
        cap_gpu=DOUBLE,
    ),
}

TABLE_SCHEMAS = {
    **{f"trace_{kind}": schema for kind, schema in TRACE_SCHEMAS.items()},
    "landed_lines": build_schema(line_id=LONG, file_kind=STRING, line_text=STRING),
    "pool_readings": build_schema(
        cluster_id=LONG,
        gpu_type=STRING,
        bucket_start=TIMESTAMP,
        util_mean=DOUBLE,
        util_max=DOUBLE,
        plan_mean=DOUBLE,
        queue_mean=DOUBLE,
    ),
    "fleet_machines": build_schema(
        machine=STRING,
        cluster_id=LONG,
        gpu_type=STRING,
        cap_cpu=DOUBLE,
        cap_mem=DOUBLE,
        cap_gpu=DOUBLE,
    ),
    "forecast_log": build_schema(
        forecast_id=LONG,
        cluster_id=LONG,
        gpu_type=STRING,
        model_name=STRING,
        bucket_start=TIMESTAMP,
        issued_at=TIMESTAMP,
        predicted_peak=DOUBLE,
    ),
    "gpu_prices": build_schema(gpu_type=STRING, unit_price=DOUBLE),
}

# Time series are keyed by pool in the traced cluster, and by cluster and pool in the fleet.
POOL_KEYS = ("gpu_type",)
CLUSTER_KEYS = ("cluster_id",)
SERIES_KEYS = (*CLUSTER_KEYS, *POOL_KEYS)
