"""Physical plan checks: no Python evaluation, no pairwise joins, every window partitioned."""

import os
import re

import pytest

from ledgerlens.plans import reports

QUERIES = ("score_with_overlays", "monthly_panel", "replay_counts", "store_sales_monthly", "tiktok_rollup_30d",
           "catalog_metrics", "snapshot_health_report", "score_policy_grid")


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, data_dir, name):
    df = getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line


def test_store_sales_reads_only_what_it_needs(spark, data_dir):
    df = reports.store_sales_monthly(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "uploaded_at" not in scan and "size_bytes" not in scan
    assert "EndsWith(path,/tiendanube/snapshot-latest.json)" in scan.replace(" ", "")
