import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from itertools import count

import pytest

from memberflow.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONF, changed_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "memberflow tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Neither UTC nor the business time zone, so jobs that depend on the session time zone fail.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def make_tables(tmp_path):
    """Return a factory that writes the given tables to a new data directory, leaving all others empty."""
    dir_ids = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(dir_ids)}", **tables)


@pytest.fixture
def setting(spark):
    """Return a function that overrides a session config value for the current test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


@pytest.fixture
def no_broadcasts(spark):
    with changed_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="class")
def side_by_side(request):
    """Return a function that runs `check(job)` concurrently for each parametrized job in the test class.

    A single job leaves most cores idle on small tables. The function returns a future per job,
    whose `result()` re-raises any exception from its check.
    """
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_concurrently(check):
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {job: pool.submit(check, job) for job in dict.fromkeys(jobs)}

    return run_concurrently
