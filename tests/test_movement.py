"""Steps and visits at the edges of the blocks in which pings are put in order."""

from __future__ import annotations

from datetime import datetime

from gridpulse.operators.movement import BLOCK_MS, cell_dwell, cell_speed, driver_steps


def pings(spark, rows):
    """Made-up pings: driver, seconds after the epoch, and the number of a cell of 0.01 degrees."""
    at = [(driver, 0.01 * cell, 0.0, 1000 * s, cell) for driver, s, cell in rows]
    return spark.createDataFrame(at, "driver_id int, lon double, lat double, ts_ms long, cell_key long")


def at(minutes: int) -> datetime:
    return datetime(1970, 1, 1, 0, minutes)


def test_a_visit_may_last_over_several_blocks(spark):
    stay = [(1, s, 5) for s in range(570, 1860, 30)]
    rows = cell_dwell(driver_steps(pings(spark, [*stay, (1, 1890, 6)]))).collect()
    found = {(r.window_start, r.cell_key): (r.n_visits, r.n_left, r.mean_stay_s, r.max_stay_s) for r in rows}
    assert found == {(at(0), 5): (1, 1, 1320.0, 1320.0), (at(30), 6): (1, 0, None, None)}


def test_a_lost_driver_begins_a_new_visit(spark):
    rows = cell_dwell(driver_steps(pings(spark, [(1, 590, 5), (1, 651, 5), (1, 700, 5), (2, 590, 5), (2, 599, 5), (2, 601, 5)]))).collect()
    assert {(r.window_start, r.n_visits, r.n_left) for r in rows} == {(at(0), 2, 0), (at(10), 1, 0)}


def test_speed_counts_the_step_over_a_block_edge_once(spark):
    assert BLOCK_MS == 600_000
    (row,) = cell_speed(driver_steps(pings(spark, [(1, 590, 5), (1, 640, 6), (1, 641, 9)]))).collect()
    # 0.01 degrees on the equator in 50 seconds; the last step is too fast to count.
    assert (row.window_start, row.cell_key, row.n_drivers, row.n_steps) == (at(0), 5, 1, 1)
    assert abs(row.speed_kmh - 6371.0 * 3.141592653589793 / 18000 * 72) < 1e-9


def test_no_pings(spark):
    steps = driver_steps(pings(spark, []))
    assert cell_speed(steps).count() == cell_dwell(steps).count() == 0
