"""Compare each named query with its reference SQL on sample, edge case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_table, physical_plan, run_sql
from tests.named_queries import QUERIES, SQL

_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Fail any job that writes or checkpoints a DataFrame whose physical plan has an unscalable operator."""

    def with_plan_check(method, get_df):
        def wrapper(self, *args, **kwargs):
            assert not _UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    """Submit the selected queries to a thread pool up front, since planning dominates small queries."""

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(request, outcomes, name, folder):
    expected = run_sql(SQL[name], request.getfixturevalue(folder))
    assert expected.num_rows > 0 or folder == "empty_dir"
    result_df, actual = outcomes[name, folder].result()
    assert_same_table(actual, expected)
    assert not _UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result_df))


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    outcomes, name, folder
):
    _, actual = outcomes[name, folder].result()
    assert actual.num_rows == 0
