"""Compare each plan row by row with its reference SQL, if it has any, on sample, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from buswake.plans.catalog import discover_plans
from tests.support import assert_same_rows, run_sql


def get_reference_sql(name, plan):
    module_name = f"{plan.__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


PLANS = discover_plans()
REFERENCE_SQL = {
    name: sql for name, plan in PLANS.items() if (sql := get_reference_sql(name, plan))
}
CASES = [
    *[(name, "data_dir") for name in REFERENCE_SQL],
    *[(name, "awkward_dir") for name in REFERENCE_SQL],
    *[(name, "empty_dir") for name in PLANS],
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Cases run concurrently, as one plan on small tables leaves most cores idle."""

    def run_plan(name, capture_dir):
        return PLANS[name](spark, capture_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["capture"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["capture"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "capture"), CASES)
def test_plan_matches_reference_sql(request, results, name, capture):
    result = results[name, capture].result()
    if name not in REFERENCE_SQL:
        assert result.num_rows == 0
        return
    expected = run_sql(request.getfixturevalue(capture), REFERENCE_SQL[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert result.num_rows > 0 or capture != "data_dir"
