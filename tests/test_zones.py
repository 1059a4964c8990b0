"""Congested-cell zones against a union-find over the same cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse.functions.geohash import SIDE, key_ix, key_iy, key_to_code
from gridpulse.operators import congestion as cg
from gridpulse.plans import trips


def _brute_zones(cells: dict[str, tuple[int, int]]) -> dict[str, tuple[str, int]]:
    """Zone id and size per cell code, by union-find over the four grid neighbours."""
    parent = {c: c for c in cells}
    at = {xy: c for c, xy in cells.items()}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for c, (x, y) in cells.items():
        for n in (at.get((x + 1, y)), at.get((x, y + 1))):
            if n is not None:
                a, b = find(c), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for c in cells:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def _check(zones, congestion, threshold=300.0):
    hot = congestion.filter(F.col("avg_block_time") > threshold).select(
        "cell", key_ix(cg.code_to_key("cell")).alias("x"), key_iy(cg.code_to_key("cell")).alias("y")
    )
    expected = _brute_zones({r.cell: (r.x, r.y) for r in hot.collect()})
    got = {r.cell: (r.zone_id, r.zone_size) for r in zones.collect()}
    assert got == expected
    return expected


def test_zones_of_the_trip_table(spark, sf_small):
    congestion = trips.cell_congestion(spark, sf_small)
    expected = _check(trips.congested_cell_zones(spark, sf_small), congestion)
    assert any(size > 1 for _, size in expected.values())


def test_long_winding_zone_and_grid_edges(spark):
    # Made-up cells: a serpentine zone of 15 rows of 20 cells, a ring with a hole,
    # lone cells, and cells on the last column and row of the grid.
    keys = []
    x0, y0 = 9000, 20000
    for row in range(15):
        y = y0 + 2 * row
        keys += [(x0 + i) * SIDE + y for i in range(20)]
        link_x = x0 + 19 if row % 2 == 0 else x0
        if row < 14:
            keys.append(link_x * SIDE + y + 1)
    ring = [(x, y) for x in range(100, 105) for y in range(300, 305) if x in (100, 104) or y in (300, 304)]
    keys += [x * SIDE + y for x, y in ring]
    keys += [5 * SIDE + 5, 7 * SIDE + 5, (SIDE - 1) * SIDE + 10, (SIDE - 1) * SIDE + 11, 42 * SIDE + SIDE - 1]
    rows = [(k, 400.0 + (k % 7)) for k in keys] + [(11 * SIDE + 11, 100.0)]
    df = spark.createDataFrame(rows, "k long, avg_block_time double").select(
        key_to_code("k").alias("cell"), "avg_block_time", F.lit(1).cast("long").alias("n_trips")
    )
    expected = _check(cg.congested_cell_zones(df, 300.0), df)
    sizes = sorted({v for v in expected.values()}, key=lambda v: -v[1])
    assert sizes[0][1] == 15 * 20 + 14
    assert sizes[1][1] == 16
