"""Test that Spark's generated code for per-row transformations fits the JIT method size limit."""

import re

import pytest

from crestcast.plans import ingest, timeline
from tests.support import sample_dir

# The JVM does not JIT-compile larger methods, no matter how often they run.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.mark.parametrize(
    "job",
    [
        ingest.parse_job_lines,
        ingest.parse_task_lines,
        ingest.parse_instance_lines,
        ingest.parse_sensor_lines,
        ingest.parse_machine_lines,
        timeline.bucket_stats,
    ],
)
def test_generated_methods_stay_within_jit_size_limit(spark, configure, capsys, job):
    configure({"spark.sql.adaptive.enabled": "false"})
    job(spark, sample_dir("sf0.001")).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, sizes)) <= MAX_COMPILED_METHOD_BYTES
