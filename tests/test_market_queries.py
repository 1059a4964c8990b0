"""Message queries against their DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from gridpulse.plans import market

CHECKED = [
    "ping_message_parse_query",
    "request_message_parse_query",
    "ping_cells",
    "request_cells",
    "cell_supply",
    "cell_demand",
    "driver_minute_pings",
    "driver_cell_rate",
    "cell_flow_index",
    "supply_demand_ratio",
    "shortage_cells",
    "shortage_nearby_supply",
    "shortage_window_counts",
    "cell_speed_from_pings",
    "driver_cell_dwell",
    "driver_activity_summary",
    "late_ping_report",
    "malformed_message_counts",
    "duplicate_message_report",
    "arrival_vs_event_supply_drift",
    "cell_rectangles",
    "cell_rectangles_legacy",
    "window_heat_layers",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf_small, duck_small, name):
    n = assert_same_rows(getattr(market, name)(spark, sf_small), duck_small, getattr(market, name.upper() + "_SQL"))
    assert n > 0


def test_distinct_drivers_estimate_within_bounds(spark, sf_small):
    est = market.distinct_drivers_approx(spark, sf_small)
    exact = (
        market._flow_pings(spark, sf_small)
        .withColumn("window_start", F.timestamp_millis(F.col("ts_ms") - F.pmod("ts_ms", F.lit(600000))))
        .groupBy("window_start", "cell_key")
        .agg(F.countDistinct("driver_id").alias("d"), F.count(F.lit(1)).alias("n"))
    )
    rows = market.mk.spell(exact).join(est, ["window_start", "cell"]).collect()
    assert rows
    assert all(r.n == r.n_pings for r in rows)
    assert all(abs(r.n_drivers_est - r.d) <= 0.1 * r.d + 1 for r in rows)
    close = sum(abs(r.n_drivers_est - r.d) <= 0.05 * r.d + 1 for r in rows)
    assert close >= 0.95 * len(rows)
