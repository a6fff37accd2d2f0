"""Run every query on sample, edge-case and empty tables, comparing to reference SQL if defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from contactloom.queries.catalog import QUERIES
from contactloom.queries.sql import list_sql_queries
from tests.folders import make_edge_case_tables, write_folder
from tests.stated import assert_matches_sql


def _check_query(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in list_sql_queries():
        assert_matches_sql(result_df, name, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently as each leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_folder(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
        ),
        "empty": write_folder(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(_check_query, spark, name, data_dirs[data])
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query(checks, name, data):
    checks[name, data].result()


def test_every_reference_sql_has_a_registered_query():
    assert set(list_sql_queries()) <= set(QUERIES)
