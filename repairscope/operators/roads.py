"""Which map cells planned routes pass through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Colours of the two highest congestion levels.
SLOW_COLORS = ["#FF6D00", "#D50000"]


def _cuts(start: Column, end: Column, cell_deg: float) -> Column:
    """Where a straight stretch crosses grid lines of one axis, as shares of its length."""
    first, last = F.floor(F.least(start, end) / cell_deg) + 1, F.ceil(F.greatest(start, end) / cell_deg) - 1
    lines = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(lines, lambda k: F.try_divide(k * cell_deg - start, end - start))


def busiest_road_cells(segments: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Per grid cell that a route's lines cross, how many routes do, and how many of them are slow
    there: (cell_lat, cell_lng, routes, slow_routes).

    ``segments`` has (route_id, points, color), as from ``route_segments``.  Lines run straight
    from point to point, so they also cross cells without a point of their own: each
    stretch is cut where it meets the grid, and the middle of each piece tells its cell.
    Stretches with a missing coordinate are left out."""
    stretches = segments.select("route_id", F.col("color").isin(SLOW_COLORS).alias("slow"), F.explode(F.expr(
        "transform(slice(points, 1, greatest(size(points) - 1, 0)), (p, i) -> struct(p.lat as lat1, p.lng as lng1, "
        "points[i + 1].lat as lat2, points[i + 1].lng as lng2))")).alias("s")).select("route_id", "slow", "s.*")
    stretches = stretches.where("lat1 is not null and lng1 is not null and lat2 is not null and lng2 is not null")
    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), *[
        _cuts(F.col(f"{axis}1"), F.col(f"{axis}2"), cell_deg) for axis in ("lat", "lng")]))
    pieces = stretches.withColumn("cuts", cuts).select("route_id", "slow", "lat1", "lng1", "lat2", "lng2", F.explode(F.expr(
        "filter(transform(slice(cuts, 1, size(cuts) - 1), (t, i) -> struct(t as t1, cuts[i + 1] as t2)), x -> x.t2 > x.t1)")).alias("cut"))
    middle = (F.col("cut.t1") + F.col("cut.t2")) / 2

    def cell(axis: str) -> Column:
        start, end = F.col(f"{axis}1"), F.col(f"{axis}2")
        return F.floor((start + (end - start) * middle) / cell_deg).cast("long")

    # A point that a line only repeats has no length.
    crossed = pieces.where("lat1 <> lat2 or lng1 <> lng2").select("route_id", "slow", cell("lat").alias("cell_lat"), cell("lng").alias("cell_lng"))
    routes = crossed.groupBy("route_id", "cell_lat", "cell_lng").agg(F.bool_or("slow").alias("slow"))
    return routes.groupBy("cell_lat", "cell_lng").agg(F.count(F.lit(1)).alias("routes"), F.count_if("slow").alias("slow_routes"))
