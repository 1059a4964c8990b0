"""Trip queries against their DuckDB statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from gridpulse.plans import trips

CHECKED = [
    "trip_normalize",
    "trip_clean",
    "trip_rejects",
    "trip_quality_by_file",
    "trip_calendar_slice",
    "trip_cells_sampled",
    "trip_cells_exact",
    "trip_cell_time",
    "cell_congestion",
    "cell_congestion_exact",
    "cell_congestion_by_calendar",
    "slowest_cells_top_k",
    "congestion_period_change",
    "peak_hour_per_cell",
    "trip_endpoint_cell_counts",
    "trip_origin_destination",
    "route_cover_gap",
    "trip_heat_layer",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf_small, duck_small, name):
    n = assert_same_rows(getattr(trips, name)(spark, sf_small), duck_small, getattr(trips, name.upper() + "_SQL"))
    assert n > 0


def test_block_time_quantiles_within_rank_error(spark, sf_small):
    from pyspark.sql import functions as F

    times = trips.trip_cell_time(spark, sf_small).select("cell", "block_time")
    qs = trips.cell_block_time_quantiles(spark, sf_small)
    counts = times.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    assert qs.join(counts, "cell").filter(F.col("n") != F.col("n_trips")).count() == 0
    assert qs.count() == counts.count()
    for q, col in ((0.5, "p50"), (0.9, "p90")):
        ranks = (
            times.join(qs.select("cell", "n_trips", F.col(col).alias("v")), "cell")
            .groupBy("cell", "n_trips", "v")
            .agg(
                F.sum(F.when(F.col("block_time") < F.col("v"), 1).otherwise(0)).alias("lo"),
                F.sum(F.when(F.col("block_time") <= F.col("v"), 1).otherwise(0)).alias("hi"),
            )
        )
        target = F.ceil(F.lit(q) * F.col("n_trips"))
        tol = F.lit(0.01) * F.col("n_trips") + 1
        bad = ranks.filter(
            (F.col("hi") == F.col("lo"))
            | (F.col("lo") + 1 > target + tol)
            | (F.col("hi") < target - tol)
        )
        assert bad.count() == 0, bad.limit(5).collect()
