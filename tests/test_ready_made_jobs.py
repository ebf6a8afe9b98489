"""Test every built-in job against its reference SQL, using sample, edge-case and empty tables."""

import inspect
import re

import pytest

from millrace.plans.catalogue import ready_made_jobs
from millrace.plans.statements import load_duckdb_sql, has_sql
from millrace.sinks import tables as table_sinks
from tests.building import write_tables
from tests.comparing import assert_same_rows, get_physical_plan, run_sql

JOBS = ready_made_jobs().values()

# Operators that compute a Cartesian product, call Python per row or per group, or shuffle to a single partition.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|SinglePartition"
)


def _assert_scalable_plan(df) -> None:
    assert not _UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(df))


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark):
    """Check the physical plan at each write and checkpoint, since these truncate the result's lineage."""

    def with_plan_check(write_fn):
        def check_and_write(df, *args):
            _assert_scalable_plan(df)
            return write_fn(df, *args)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for target, attr_name in [
            (table_sinks, "_stage"),
            (type(spark.range(0)), "checkpoint"),
        ]:
            patch.setattr(
                target, attr_name, with_plan_check(getattr(target, attr_name))
            )
        yield


def test_unscalable_plan_is_detected_before_write(spark, folder):
    with pytest.raises(AssertionError):
        table_sinks.write_atomically(
            spark.range(9).crossJoin(spark.range(9).toDF("other")), folder
        )


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", list(filter(has_sql, JOBS)))
def test_job_matches_reference_sql(side_by_side, sample_dir, odd_dir, job, tables):
    def check_job(spark, job, tables):
        data_dir = odd_dir if tables == "odd" else sample_dir
        result_df = job(spark, data_dir)
        expected_columns, expected_rows = run_sql(load_duckdb_sql(job), data_dir)
        assert result_df.columns == expected_columns
        assert_same_rows(result_df, expected_rows)
        assert (
            expected_rows or tables == "sample"
        ), "the odd plant should give every job something to find"
        _assert_scalable_plan(result_df)

    side_by_side(check_job)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_job_accepts_empty_tables(side_by_side, empty_dir, job):
    side_by_side(lambda spark, job: assert_same_rows(job(spark, empty_dir), []))


def test_every_job_has_docstring():
    assert [job for job in JOBS if not inspect.getdoc(job)] == []
