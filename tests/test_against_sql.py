"""Check every job that can be expressed in SQL against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import subscriber_mart
from subscriber_mart.catalog import JOBS
from tests.support import assert_same_table, run_sql

SQL_FILES = {
    file.stem: file
    for file in Path(subscriber_mart.__file__).parent.glob("*/sql/*.sql")
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently as small jobs leave cores idle."""

    def run_job(name: str, lake_dir: str):
        return JOBS[name](spark, lake_dir).toArrow()

    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["which_lake"]),
        )
        for item in request.session.items
        if getattr(item, "function", None) is test_result_equals_sql
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("which_lake", ["sample_lake", "awkward_lake", "empty_lake"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_result_equals_sql(request, results, name, which_lake):
    lake_dir = request.getfixturevalue(which_lake)
    expected = run_sql(lake_dir, SQL_FILES[name].read_text("utf-8"))
    assert_same_table(results[name, lake_dir].result(), expected)
    if which_lake == "sample_lake":
        assert expected.num_rows > 0
