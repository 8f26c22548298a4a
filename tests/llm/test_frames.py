"""Tests for staging and cleanup of intermediate tables in iterative algorithms."""

from crestcast.llm.components import connected_components
from crestcast.llm.frames import IterationStager, staged
from crestcast.runtime import get_checkpoint_root
from crestcast.sources.storage import is_finished, glob_names


def is_stored(df):
    return is_finished(df.sparkSession, df.inputFiles()[0].rpartition("/")[0])


def test_stager_deletes_only_its_own_obsolete_tables(spark):
    stager = IterationStager()
    input_df = staged(spark.range(3))
    previous_df = stager.stage(input_df)
    latest_df = stager.stage(previous_df)
    stager.keep_only(latest_df)
    assert [is_stored(df) for df in (input_df, previous_df, latest_df)] == [
        True,
        False,
        True,
    ]
    assert latest_df.count() == 3


def test_connected_components_cleans_up_intermediate_tables(spark):
    def count_staged_tables():
        return len(glob_names(spark, f"{get_checkpoint_root(spark)}/output-*"))

    initial_count = count_staged_tables()
    roots = connected_components(spark.range(8).selectExpr("id", "id + 1 AS next"))
    assert dict(roots.collect()) == dict.fromkeys(range(1, 9), 0)
    assert count_staged_tables() == initial_count + 1
