"""Every query matches its DuckDB reference SQL, if it has any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from tallystar.queries.catalog import QUERIES
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_reference_sql,
    settings,
    get_reference_sql,
)

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_REFERENCE_SQL),
    *(("awkward", name) for name in QUERIES_WITH_REFERENCE_SQL),
    *(("empty", name) for name in QUERIES),
]


def check(spark, name, folder):
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(spark, name, folder)
    else:
        assert QUERIES[name](spark, str(folder)).collect() == []


@pytest.fixture(scope="module")
def outcome_of(request, spark, data_root, awkward_dir, empty_dir):
    """Run a dataset's selected checks concurrently, as one small query leaves most cores idle."""
    non_utc_cluster_conf = {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    dataset_configs = {
        "sample": (data_root / "sf0.01", {}),
        "awkward": (awkward_dir, non_utc_cluster_conf),
        "empty": (empty_dir, {}),
    }
    test_items = (
        item for item in request.session.items if "outcome_of" in item.fixturenames
    )
    selected_cases = [item.callspec.params for item in test_items]

    @cache
    def run_checks(dataset):
        folder, conf_overrides = dataset_configs[dataset]
        query_names = [
            case["name"] for case in selected_cases if case["tables"] == dataset
        ]
        with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(check, spark, name, folder) for name in query_names
            }

    return lambda dataset, name: run_checks(dataset)[name].result()


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_returns_expected_result(outcome_of, tables, name):
    outcome_of(tables, name)
