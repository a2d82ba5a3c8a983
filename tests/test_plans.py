"""Physical plans of the batch queries stay JVM-side and distributed.

No Python evaluation appears in any batch plan, and the only operator that
gathers rows into a single partition is the running maximum over per-chunk
maxima of the watermark jobs, whose size is bounded by the chunk count.
"""

from __future__ import annotations

import os

import pytest

from eventlens.plans import  connectors, ingest, logins, sensors, text

QUERIES = {
    name: getattr(module, name)
    for module in ( logins, sensors, text, ingest, connectors)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}
WATERMARK_JOBS = {"late_row_labels", "event_window_rows", "event_window_rows_punctuated", "event_window_rows_lateness"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_batch_plan_is_jvm_side_and_partitioned(spark, data_root, name):
    plan = _plan(QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    if name not in WATERMARK_JOBS:
        assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(QUERIES["login_failures"](spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,fail)" in plan
    assert "ReadSchema: struct<seq:bigint,user_id:bigint,event_type:string,ts_s:bigint>" in plan
