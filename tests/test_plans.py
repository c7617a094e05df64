"""Physical-plan checks: no row-at-a-time Python, no cartesian products, filters and columns pruned at the scan."""

import pytest

from lectern.plans import serving, watch_next


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
     watch_next.build_watch_next, watch_next.watch_next_first_list,
    serving.request_status, serving.serve_talk_by_id, watch_next.co_related_pairs,
])
def test_no_python_udf_or_cartesian(spark, fn):
    from tests.conftest import data_root

    plan = _plan(fn(spark, f"{data_root()}/sf0.001"))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_are_pruned(spark):
    from tests.conftest import data_root

    df = serving.parse_id_requests(spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,/talk/by-id)]" in plan
    assert "logged_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
