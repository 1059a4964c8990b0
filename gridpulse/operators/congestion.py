"""Historical congestion: mean time a trip spends in each cell.

All metrics group on the long grid key and spell the geohash once per result
row. Each is a keyed partial-plus-final aggregation: one shuffle, with the
map-side partial aggregate absorbing hot cells (a midtown cell holding a
large share of trips costs one partial row per task, not one row per trip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.geohash import SIDE, bits_to_code, code_to_key, key_bits, key_ix, key_iy, key_to_code, legacy_bounds, true_bounds
from gridpulse.functions.time import slot_of
from gridpulse.operators.routes import trip_cell_keys


def congestion_by_key(cell_time: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean block time and trip-cell rows per grid key (and extra grouping columns)."""
    by = by or []
    return cell_time.groupBy(*by, "cell_key").agg(
        F.avg("block_time").alias("avg_block_time"),
        F.count(F.lit(1)).alias("n_trips"),
    )


def cell_congestion(clean: DataFrame, cover: str = "sampled") -> DataFrame:
    """Unweighted mean block time per cell over the clean trips given."""
    agg = congestion_by_key(trip_cell_keys(clean, cover))
    return agg.select(key_to_code("cell_key").alias("cell"), "avg_block_time", "n_trips")


def flow_vs_congestion(congestion: DataFrame, flow_index: DataFrame) -> DataFrame:
    """Historical congestion beside the mean live flow index, for cells present in both.

    ``congestion`` comes from :func:`congestion_by_key` and ``flow_index``
    holds one row per batch and ``cell_key``. Each side is reduced to one row
    per cell before the join, so the join carries at most one row per cell
    from each side.
    """
    flow = flow_index.groupBy("cell_key").agg(
        F.avg("flow_index").alias("mean_flow_index"), F.count(F.lit(1)).alias("n_batches")
    )
    both = congestion.join(flow, "cell_key")
    return both.select(
        key_to_code("cell_key").alias("cell"), "avg_block_time", "n_trips", "mean_flow_index", "n_batches"
    )


def cell_congestion_by_calendar(clean: DataFrame, unit: str, cover: str = "sampled") -> DataFrame:
    """Congestion per calendar slot (UTC pickup month, day, weekday or hour) and cell."""
    slotted = clean.withColumn("slot", slot_of("pickup_time", unit))
    agg = congestion_by_key(trip_cell_keys(slotted, cover, extra=["slot"]), by=["slot"])
    return agg.select("slot", key_to_code("cell_key").alias("cell"), "avg_block_time", "n_trips")


def slowest_cells_top_k(congestion: DataFrame, k: int = 20) -> DataFrame:
    """The k cells with the highest mean block time, ties by cell code.

    A global top-k: each task keeps its own k best rows before the single
    final merge (Spark's TakeOrderedAndProject), so nothing but k rows per
    task moves.
    """
    top = congestion.orderBy(F.col("avg_block_time").desc(), F.col("cell").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("avg_block_time").desc(), F.col("cell").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "cell", "avg_block_time", "n_trips")


def congestion_period_change(clean: DataFrame, boundary_s: int, cover: str = "sampled") -> DataFrame:
    """Per cell, the congestion before and after a boundary side by side, and their difference.

    ``clean`` holds the clean trips of the whole span; a trip belongs to
    period a when it ends before the boundary and to period b when it starts
    after it, so a trip spanning the boundary counts in neither, exactly as
    two separate period filters would have it. Both periods come from one
    scan, one route explode and one keyed aggregation with conditional
    averages, instead of two aggregations and a full outer join.
    """
    t = F.lit(boundary_s)
    period = F.when(F.col("dropoff_time") < t, F.lit("a")).when(F.col("pickup_time") > t, F.lit("b"))
    tagged = clean.withColumn("period", period).filter(F.col("period").isNotNull())
    rows = trip_cell_keys(tagged, cover, extra=["period"])
    in_a, in_b = F.col("period") == "a", F.col("period") == "b"
    agg = rows.groupBy("cell_key").agg(
        F.avg(F.when(in_a, F.col("block_time"))).alias("avg_a"),
        F.count(F.when(in_a, 1)).alias("n_a"),
        F.avg(F.when(in_b, F.col("block_time"))).alias("avg_b"),
        F.count(F.when(in_b, 1)).alias("n_b"),
    )
    return agg.select(
        key_to_code("cell_key").alias("cell"),
        "avg_a",
        F.when(F.col("n_a") > 0, F.col("n_a")).alias("n_a"),
        "avg_b",
        F.when(F.col("n_b") > 0, F.col("n_b")).alias("n_b"),
        (F.col("avg_b") - F.col("avg_a")).alias("change"),
    )


def peak_hour_per_cell(by_hour: DataFrame) -> DataFrame:
    """The slowest hour of each cell, ties to the smaller hour; a grouped max_by, no window sort."""
    order = F.struct(F.col("avg_block_time"), -F.col("slot"))
    best = F.max_by(F.struct("slot", "avg_block_time", "n_trips"), order)
    agg = by_hour.groupBy("cell").agg(best.alias("best"), F.count(F.lit(1)).alias("n_hours"))
    return agg.select(
        "cell",
        F.col("best.slot").cast("int").alias("peak_hour"),
        F.col("best.avg_block_time").alias("avg_block_time"),
        F.col("best.n_trips").alias("n_trips"),
        "n_hours",
    )


def cell_block_time_quantiles(clean: DataFrame, accuracy: int = 10000, cover: str = "sampled") -> DataFrame:
    """Approximate median and 90th percentile of block time per cell.

    ``percentile_approx`` keeps a mergeable sketch per cell, so a hot cell is
    summarised per task before the shuffle instead of being gathered whole.
    With ``accuracy`` a, the rank error is at most n / a.
    """
    q = F.percentile_approx("block_time", [0.5, 0.9], accuracy)
    agg = trip_cell_keys(clean, cover).groupBy("cell_key").agg(F.count(F.lit(1)).alias("n_trips"), q.alias("q"))
    return agg.select(
        key_to_code("cell_key").alias("cell"),
        "n_trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def trip_endpoint_cell_counts(clean: DataFrame) -> DataFrame:
    """Clean trips starting and ending in each cell."""
    from gridpulse.functions.geohash import grid_key

    ends = clean.select(
        F.explode(
            F.array(
                F.struct(grid_key("pu_lon", "pu_lat").alias("k"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(grid_key("do_lon", "do_lat").alias("k"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("e")
    )
    agg = ends.groupBy(F.col("e.k").alias("cell_key")).agg(
        F.sum("e.p").cast("long").alias("n_pickups"), F.sum("e.d").cast("long").alias("n_dropoffs")
    )
    return agg.select(key_to_code("cell_key").alias("cell"), "n_pickups", "n_dropoffs")


def trip_origin_destination(clean: DataFrame) -> DataFrame:
    """Clean trips and their mean duration from each pickup cell to each dropoff cell."""
    from gridpulse.functions.geohash import grid_key

    pairs = clean.select(
        grid_key("pu_lon", "pu_lat").alias("p"), grid_key("do_lon", "do_lat").alias("q"), (F.col("dropoff_time") - F.col("pickup_time")).alias("s")
    )
    agg = pairs.groupBy("p", "q").agg(F.count(F.lit(1)).alias("n_trips"), F.avg("s").alias("mean_duration"))
    return agg.select(key_to_code("p").alias("pickup_cell"), key_to_code("q").alias("dropoff_cell"), "n_trips", "mean_duration")


def route_cover_gap(clean: DataFrame) -> DataFrame:
    """How far the sampled cover is from the exact one, over clean trips that moved."""
    from gridpulse.operators.routes import with_route

    moving = clean.filter((F.col("do_lon") != F.col("pu_lon")) | (F.col("do_lat") != F.col("pu_lat")))
    ends = moving.select("pu_lon", "pu_lat", "do_lon", "do_lat")
    both = with_route(with_route(ends, "exact", "e"), "sampled", "s").select("e", "s")
    return both.agg(
        F.count(F.lit(1)).alias("n_moving_trips"),
        F.coalesce(F.sum(F.size("e")), F.lit(0)).cast("long").alias("pairs_exact"),
        F.coalesce(F.sum(F.size("s")), F.lit(0)).cast("long").alias("pairs_sampled"),
        F.coalesce(F.sum(F.size(F.array_except("e", "s"))), F.lit(0)).cast("long").alias("pairs_missed"),
        F.coalesce(F.sum(F.size(F.array_except("s", "e"))), F.lit(0)).cast("long").alias("pairs_added"),
        F.coalesce(F.sum(F.when(F.size("s") == 0, 1).otherwise(0)), F.lit(0)).cast("long").alias(
            "trips_no_sampled_route"
        ),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood.

    Edges are canonical pairs ``(v, p)`` with ``v > p``. The neighbourhood
    minimum is a partial-plus-final min per node, so no node ever collects
    its neighbours.
    """
    both = edges.select(F.col("v").alias("u"), F.col("p").alias("nb")).unionByName(
        edges.select(F.col("p").alias("u"), F.col("v").alias("nb"))
    )
    low = both.groupBy("u").agg(F.least(F.min("nb"), F.col("u")).alias("m"))
    return edges.join(low, edges.p == low.u).select("v", F.col("m").alias("p")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("v").agg(F.min("p").alias("m"))
    moved = edges.join(low, "v").select(F.col("p").alias("v"), F.col("m").alias("p")).filter(F.col("v") != F.col("p"))
    return moved.unionByName(low.select("v", F.col("m").alias("p"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a node to its component's smallest node."""
    if edges.join(edges.select(F.col("v").alias("p")), "p", "left_semi").limit(1).count():
        return False
    return edges.groupBy("v").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, for long node ids ``k`` and pairs ``(k, nk)``.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    the graph into one star per component around its smallest node, in
    about O(log n) rounds rather than the diameter that plain label
    propagation needs. Every step is a join or a keyed min, so a component
    of any size is spread over many tasks. The loop runs until the star
    form is reached, with no cap on rounds; each round is checkpointed to
    the shared work folder so lineage and plans stay flat.
    """
    from gridpulse.session import checkpoint

    e = edges.select(F.greatest("k", "nk").alias("v"), F.least("k", "nk").alias("p")).filter(
        F.col("v") != F.col("p")
    ).distinct()
    e = checkpoint(e)
    while not _is_star_forest(e):
        e = checkpoint(_small_star(_large_star(e)))
    return nodes.join(e, nodes.k == e.v, "left").select(nodes.k, F.coalesce(e.p, nodes.k).alias("root"))


def congested_cell_zones(congestion: DataFrame, threshold: float = 300.0) -> DataFrame:
    """Zones of edge-adjacent congested cells, labelled by their smallest cell code.

    Each congested cell meets its at most four grid neighbours through an
    equi-join on the neighbour's key; zones are the connected components of
    that graph. Components run on the cells' interleaved bits, which sort
    like the codes, so each zone's smallest node is its smallest code.
    """
    from gridpulse.session import checkpoint

    cells = congestion.filter(F.col("avg_block_time") > F.lit(threshold)).select(code_to_key("cell").alias("k"))
    cells = checkpoint(cells)
    ix, iy = key_ix("k"), key_iy("k")
    neighbours = cells.select(
        "k",
        F.explode(
            F.array(
                F.when(ix < SIDE - 1, F.col("k") + F.lit(SIDE)),
                F.when(iy < SIDE - 1, F.col("k") + F.lit(1)),
            )
        ).alias("nk"),
    ).filter(F.col("nk").isNotNull())
    edges = neighbours.join(cells.select(F.col("k").alias("nk")), "nk").select(
        key_bits("k").alias("k"), key_bits("nk").alias("nk")
    )
    roots = connected_components(cells.select(key_bits("k").alias("k")), edges)
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("zone_size"))
    return roots.join(sizes, "root").select(
        bits_to_code("k").alias("cell"), bits_to_code("root").alias("zone_id"), "zone_size"
    )


def trip_heat_layer(
    congestion: DataFrame, threshold: float = 300.0, carry: list[str] | None = None, legacy: bool = False
) -> DataFrame:
    """Heat rectangles of per-cell congestion; opacity saturates at the threshold.

    Rectangles are the cells' true bounds or, with ``legacy``, the fixed boxes of older maps.

    ``carry`` names further congestion columns to keep beside the layer, so
    callers never need to join the layer back to its own input.
    """
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    t = F.lit(float(threshold))
    v = F.col("avg_block_time")
    k = code_to_key("cell")
    return congestion.select(
        "cell",
        *(carry or []),
        v.alias("value"),
        F.when(v > t, F.lit(1.0)).otherwise(v / t).alias("opacity"),
        *(legacy_bounds(k) if legacy else true_bounds(k)),
    )
