"""Test that every job with a reference SQL query matches its result on sample, edge-case and empty data.

The edge-case tables run in a session that treats most of their keys as hot keys, so they also cover the skew-handling
paths. In that session, the physical plan of every table write is checked as well.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from starloft.crosscheck import find_sql_path
from starloft.jobs import JOBS
from starloft.sources.warehouse import Warehouse
from tests.compare import (
    assert_schemas_match_model,
    assert_matches_sql,
    library_sql,
    get_physical_plan,
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(job, session, data_dir, warehouse_dir):
    uses_warehouse = "warehouse_dir" in inspect.signature(JOBS[job]).parameters
    result_df = JOBS[job](session, data_dir, *[warehouse_dir] * uses_warehouse)
    assert_matches_sql(result_df, data_dir, library_sql(job))
    assert_scalable(result_df)
    assert_schemas_match_model(Warehouse(session, warehouse_dir))


@pytest.fixture(scope="module")
def outcomes(
    request, spark, skewed_spark, sample_dirs, odd_dir, empty_dir, tmp_path_factory
):
    """Yield futures for the selected test cases, run concurrently because one small job leaves most cores idle."""
    sample_dir = str(sample_dirs / "sf0.01")
    original_write = DataFrameWriter.parquet
    setups = {
        "sample": (spark, sample_dir),
        "odd": (skewed_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def write_with_plan_check(writer, *args, **kwargs):
        if writer._df.sparkSession is skewed_spark:
            assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    def submit_case(job, tables):
        return pool.submit(
            check, job, *setups[tables], str(tmp_path_factory.mktemp(job))
        )

    pool = ThreadPoolExecutor(max_workers=6)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield {(case["job"], case["tables"]): submit_case(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", [name for name in JOBS if find_sql_path(name)])
def test_job_matches_reference_sql(outcomes, job, tables):
    outcomes[job, tables].result()
