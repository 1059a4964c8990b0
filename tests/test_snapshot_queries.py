"""Snapshot queries against their DuckDB statements, on sf0.01 and on the table copy with odd rows."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_views
from gridpulse.plans import snapshots

CHECKED = [
    "snapshot_scan",
    "snapshot_bad_lines",
    "snapshot_latest_per_kind",
    "snapshot_incomplete_dirs",
    "snapshot_summary",
    "live_layer_staleness",
    "snapshot_cell_history",
    "live_heat_layer",
    "live_cell_state",
    "run_restart_gaps",
    "cell_corner_points",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf_small, duck_small, name):
    n = assert_same_rows(getattr(snapshots, name)(spark, sf_small), duck_small, getattr(snapshots, name.upper() + "_SQL"))
    assert n > 0


@pytest.mark.parametrize("name", ["snapshot_scan", "snapshot_bad_lines", "live_cell_state", "run_restart_gaps"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    assert_same_rows(getattr(snapshots, name)(spark, folder), duck_views(folder), getattr(snapshots, name.upper() + "_SQL"))


def test_known_corner(spark):
    from gridpulse.operators.snapshots import cell_corner_points

    lines = spark.createDataFrame([("(dr5ru6,1.0)",), ("(DR5RU6,1.0)",), ("(dr5ru,2)",)], "line string")
    rows = {r.code: r for r in cell_corner_points(lines).collect()}
    assert rows["dr5ru6"].corner_lon == -73.992919921875
    assert rows["dr5ru6"].corner_lat == 40.748291015625
    assert rows["DR5RU6"].corner_lon is None
    assert rows["dr5ru"].corner_lat is None
