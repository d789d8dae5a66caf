"""Test each job against its reference SQL query and check its physical plan."""

import pytest

from memberflow.catalog import all_jobs
from memberflow.definitions import get_reference_query
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql_definition,
    changed_settings,
    get_executed_plan,
    write_tables,
)

JOBS = list(all_jobs().values())
JOBS_WITH_DEFINITION = [job for job in JOBS if get_reference_query(job)]


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(spark, sample_dir, side_by_side):
        def check_job(job):
            result_df = job(spark, sample_dir)
            assert assert_matches_sql_definition(result_df, job, sample_dir) > 0
            plan = get_executed_plan(result_df)
            assert not [
                node
                for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
                if node in plan
            ]

        return side_by_side(check_job)

    @pytest.mark.parametrize("job", JOBS_WITH_DEFINITION)
    def test_job_matches_reference_query(self, outcomes, job):
        outcomes[job].result()


class TestAwkwardTablesWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(spark, awkward_dir, side_by_side):
        def check_job(job):
            result_df = job(spark, awkward_dir)
            assert assert_matches_sql_definition(result_df, job, awkward_dir) > 0
            assert "BroadcastExchange" not in get_executed_plan(result_df)

        with changed_settings(spark, NO_BROADCAST_CONF):
            return side_by_side(check_job)

    @pytest.mark.parametrize("job", JOBS_WITH_DEFINITION)
    def test_job_matches_reference_query(self, outcomes, job):
        outcomes[job].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(spark, tmp_path_factory, side_by_side):
        empty_dir = write_tables(tmp_path_factory.mktemp("empty"), ip_ranges=[])
        return side_by_side(lambda job: job(spark, empty_dir).collect())

    @pytest.mark.parametrize("job", JOBS)
    def test_job_returns_no_rows(self, outcomes, job):
        assert outcomes[job].result() == []
