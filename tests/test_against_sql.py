"""Compare every job that can be expressed in SQL against its reference query in DuckDB.

Query planning dominates the runtime of small jobs, so each dataset's jobs run concurrently
up front.
"""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col

from crestcast.catalog import JOBS
from crestcast.operators import skew
from crestcast.plans import demand, timeline
from crestcast.sources.tables import Tables
from crestcast.streaming import traces
from tests.support import (
    assert_tables_equal,
    executed_plans,
    planned_as_if_crowded,
    planned_as_if_large,
    run_sql,
    sample_dir,
    write_tables,
)


def get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

TRACE_MODULES = [module.__name__ for module in (timeline, demand, traces)]
TRACE_JOIN_JOBS = [
    name for name in JOBS_WITH_SQL if JOBS[name].__module__ in TRACE_MODULES
]
TRACE_JOIN_JOBS += ["uncounted_reservations", "incremental_grid_refresh"]


def run_selected(request, spark, data_dir):
    """Run the selected tests' jobs and return completed futures of Arrow tables, keyed by job."""

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample(request, spark):
    return run_selected(request, spark, sample_dir("sf0.01"))


@pytest.fixture(scope="module")
def on_dirty(request, spark, invented_dir):
    """Run the selected jobs on dirty data.

    Also checks every executed plan, including intermediate ones, for Cartesian products,
    nested loop joins and row-at-a-time Python UDFs.
    """
    with planned_as_if_large(spark), executed_plans(spark) as plans:
        results = run_selected(request, spark, invented_dir)
    assert len(plans) >= len(results)
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    return results


@pytest.fixture(scope="module")
def on_crowded(request, spark, invented_dir):
    with planned_as_if_crowded(spark):
        events_df = timeline.build_event_timeline(
            Tables(spark, invented_dir), fold_copies=True
        )
        assert (
            events_df.filter(col(skew.COPIES) > 1).select("kind_no").distinct().count()
            == 4
        )
        return run_selected(request, spark, invented_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return run_selected(request, spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, name):
    result = on_sample[name].result()
    assert_tables_equal(result, run_sql(get_reference_sql(name), sample_dir("sf0.01")))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_dirty_data_with_large_input_plans(on_dirty, invented_dir, name):
    result = on_dirty[name].result()
    assert result.num_rows > 0
    assert_tables_equal(result, run_sql(get_reference_sql(name), invented_dir))


@pytest.mark.parametrize("name", TRACE_JOIN_JOBS)
def test_matches_sql_with_hot_keys_salted_and_preaggregated(
    on_crowded, invented_dir, name
):
    result = on_crowded[name].result()
    assert_tables_equal(result, run_sql(get_reference_sql(name), invented_dir))


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(on_empty, name):
    result = on_empty[name].result()
    assert result.num_rows == {"ingest_traces": 46, "trace_integrity_audit": 24}.get(
        name, 0
    )
