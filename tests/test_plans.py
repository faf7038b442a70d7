"""Physical plans: filters reach the scan, reports stay in the JVM, ordered scans avoid per-key tasks."""

from __future__ import annotations

import os
from datetime import date

from daylake.plans import meters

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_scan_windows_are_segmented(spark, data_dir):
    plan = _plan(meters.energy_daily_consumption(spark, os.path.join(data_dir, "sf0.001")))
    assert "windowspecdefinition(entity_id" in plan
    for line in plan.splitlines():
        if "row_number()" in line:
            assert "__segment" in line
