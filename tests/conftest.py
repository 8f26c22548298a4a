from contextlib import ExitStack

import pytest

from crestcast.runtime import configured
from crestcast.session import build_session
from tests.invented import generate_tables
from tests.support import planned_as_if_large, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from both UTC and the cluster's.

    Results must not depend on the session time zone.
    """
    session = build_session(
        "crestcast tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.retainedExecutions": "3000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(spark):
    with planned_as_if_large(spark):
        yield


@pytest.fixture
def twelve_tasks(as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "12"})


@pytest.fixture(scope="session")
def invented():
    return generate_tables()


@pytest.fixture(scope="session")
def invented_dir(invented, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("invented"), **invented)
