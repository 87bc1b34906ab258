"""Tests for every plan that has a DuckDB reference query."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.plans import has_expected_sql
from tallyhouse.plans.registry import all_plans
from tallyhouse.sources.event_log import recording

PLANS = {name: plan for name, plan in all_plans().items() if has_expected_sql(name)}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def event_log_dir(tmp_path_factory, data_dir) -> Path:
    return tmp_path_factory.mktemp(f"events_{Path(data_dir).name}")


@pytest.fixture(scope="module")
def results(request, spark, data_dir, event_log_dir) -> dict[str, Future]:
    """Run the selected plans concurrently, as an application might, and return their futures."""
    tests = [test for test in request.session.items if test.module is request.module]
    selected_names = {test.callspec.params.get("name") for test in tests} & set(
        PLANS
    ) or set(PLANS)
    with recording(spark, str(event_log_dir)), ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, data_dir).collect(), plan)
            for name, plan in PLANS.items()
            if name in selected_names
        }


def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    results, event_log_dir
):
    events = b"".join(
        log.read_bytes() for log in event_log_dir.rglob("events_*_local*")
    )
    nodes = (
        "Scan parquet",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    )
    assert [node for node in nodes if node.encode() in events] == ["Scan parquet"]
