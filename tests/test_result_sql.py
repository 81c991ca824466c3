"""Queries compared with SQL stating their result, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from ledgerlens.operators import panel
from ledgerlens.plans import reports
from ledgerlens.sources import snapshots

TABLES = ("snapshot_objects", "snapshot_cursor", "ga_daily", "run_requests")
CASES = {
    "snapshot_scan": (reports.snapshot_scan, snapshots.SNAPSHOT_SCAN_SQL),
    "snapshot_resolve": (reports.snapshot_resolve, snapshots.SNAPSHOT_RESOLVE_SQL),
    "platform_detect": (reports.platform_detect, snapshots.PLATFORM_DETECT_SQL),
    "platform_route": (reports.platform_route, snapshots.PLATFORM_ROUTE_SQL),
    "changed_snapshots": (reports.changed_snapshots, snapshots.CHANGED_SNAPSHOTS_SQL),
    "panel_ga_daily": (reports.panel_ga_daily, panel.PANEL_GA_DAILY_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, data_dir, name, sf):
    folder = os.path.join(data_dir, sf)
    fn, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    want = _rows(con.execute(sql).fetchall())
    got_df = fn(spark, folder)
    got = _rows([tuple(r) for r in got_df.collect()])
    assert got == want
