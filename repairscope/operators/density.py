"""Areas of any shape where many shops stand close together.

Points are placed in a grid of cubes around the Earth's centre, so that poles, the
antimeridian and swapped axes need no case of their own.  Two points of one cube are always
near each other.  A cube with enough shops therefore needs no distance at all, and areas grow
from cube to cube instead of from shop to shop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairscope.functions import geo
from repairscope.operators import skew
from repairscope.operators.entities import MAX_GROUP_ROWS, connected_components
from repairscope.session import materialize

CUBE = ["cx", "cy", "cz"]
PART = ["px", "py", "pz"]
# Parts of a cube along each side; links between cubes are first looked for between parts.
PARTS_PER_SIDE = 8


def _attach(df: DataFrame, per_key: DataFrame, key: list[str], by: str = "shop_id", how: str = "inner") -> DataFrame:
    """Join what is known per key to the rows, with crowded keys spread over several tasks."""
    hot = skew.hot_keys(df, key, MAX_GROUP_ROWS)
    return skew.spread(df, hot, key, by).join(skew.repeat(per_key, hot, key), [*key, "salt"], how).drop("salt")


def _length(*parts: Column) -> Column:
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def _points(shops: DataFrame, side: float) -> DataFrame:
    """Distinct finite points with their shops' number and lowest id, their cube and their part of it."""
    usable = (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf"))
    points = shops.where(usable).groupBy("latitude", "longitude").agg(F.min("shop_id").alias("shop_id"), F.count(F.lit(1)).alias("n"))
    lat, lng = F.radians("latitude"), F.radians("longitude")
    metres = [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]
    part = side / PARTS_PER_SIDE
    points = points.withColumns({p: F.floor(m * geo.EARTH_RADIUS_M / part) for p, m in zip(PART, metres)})
    return points.withColumns({c: F.floor(F.col(p) / PARTS_PER_SIDE) for c, p in zip(CUBE, PART)})


def _neighbours(cubes: DataFrame, side: float) -> DataFrame:
    """Pairs (cube, other) of occupied cubes that may hold points near each other, each cube with itself included."""
    around = cubes.select("cube", *CUBE)
    for c in CUBE:
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)))
    # Only cubes that the Earth's surface passes through can hold points.
    depth = F.abs(_length(*[(F.col(c) + 0.5) * side for c in CUBE]) - geo.EARTH_RADIUS_M)
    return around.where(depth <= side).join(cubes.select(F.col("cube").alias("other"), *CUBE), CUBE).select("cube", "other")


def _near(points: DataFrame, others: DataFrame, neighbours: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of rows at most ``radius_m`` apart; the columns of ``others`` begin with ``o_``."""
    probes = points.select("shop_id", "latitude", "longitude", "cube").join(neighbours, "cube")
    found = others.select(F.col("cube").alias("other"), *[F.col(c).alias(f"o_{c}") for c in ("shop_id", "latitude", "longitude", "n", "cube")])
    pairs = _attach(found, probes, ["other"], "o_shop_id")
    dist = geo.haversine_m(F.col("latitude"), F.col("longitude"), F.col("o_latitude"), F.col("o_longitude"))
    return pairs.withColumn("dist", dist).where(F.col("dist") <= radius_m)


def _cube_links(central: DataFrame, neighbours: DataFrame, side: float, chord: float, radius_m: float) -> DataFrame:
    """Pairs (a, b) of cubes that hold central shops near each other.

    Most pairs are settled by which parts of the cubes are occupied: some parts are near each other
    wherever their points lie, others never.  Points are compared only for cubes without a sure
    pair of parts, and only between parts at the edge of the radius."""
    parts = central.select("cube", *PART).distinct()
    ours = parts.select(F.col("cube").alias("a"), *[F.col(p).alias(f"a_{p}") for p in PART])
    theirs = parts.select(F.col("cube").alias("b"), *[F.col(p).alias(f"b_{p}") for p in PART])
    sides = neighbours.where("cube < other").select(F.col("cube").alias("a"), F.col("other").alias("b"))
    apart = _length(*[F.col(f"a_{p}") - F.col(f"b_{p}") for p in PART]) * (side / PARTS_PER_SIDE)
    # Two points lie at most this much nearer or farther than the middles of their parts.
    slack = side / PARTS_PER_SIDE * math.sqrt(3) * 1.001
    pairs = sides.join(ours, "a").join(theirs, "b").withColumn("apart", apart).where(F.col("apart") <= chord + slack)
    sure = materialize(pairs.where(F.col("apart") <= chord - slack).select("a", "b").distinct(), "sure-links")
    ends = {side_: central.select(F.col("cube").alias(side_), *[F.col(p).alias(f"{side_}_{p}") for p in PART],
                                  F.col("latitude").alias(f"{side_}_lat"), F.col("longitude").alias(f"{side_}_lng")) for side_ in "ab"}
    unsure = pairs.join(sure, ["a", "b"], "left_anti")
    for side_, points in ends.items():
        unsure = unsure.join(points, [side_, *[f"{side_}_{p}" for p in PART]])
    dist = geo.haversine_m(F.col("a_lat"), F.col("a_lng"), F.col("b_lat"), F.col("b_lng"))
    return sure.unionByName(unsure.where(dist <= radius_m).select("a", "b").distinct())


def dense_shop_areas(shops: DataFrame, radius_m: float = 500.0, min_shops: int = 10) -> DataFrame:
    """(shop_id, area_id, is_central, area_shops) for every shop.

    A shop is central if at least ``min_shops`` shops, itself included, lie within ``radius_m``.
    Central shops near each other form one area, also through chains of them, named after its
    lowest central shop_id.  Any other shop joins the area of its nearest central shop within the
    radius (ties to the lowest shop_id) without linking areas.  Scattered shops, and those
    without a finite position, have neither area nor ``area_shops``."""
    chord = 2 * geo.EARTH_RADIUS_M * math.sin(radius_m / (2 * geo.EARTH_RADIUS_M))
    side = chord / math.sqrt(3) * 0.9999
    points = _points(shops, side)
    cubes = materialize(points.groupBy(*CUBE).agg(F.min("shop_id").alias("cube"), F.sum("n").alias("held")), "cubes")
    neighbours = materialize(_neighbours(cubes, side), "cube-neighbours")
    points = materialize(_attach(points, cubes, CUBE).drop(*CUBE), "cube-points")

    thin = points.where(F.col("held") < min_shops)
    crowded = _near(thin, points, neighbours, radius_m).groupBy("shop_id").agg(F.sum("o_n").alias("near")).where(F.col("near") >= min_shops)
    central = materialize(points.where(F.col("held") >= min_shops).unionByName(thin.join(crowded.select("shop_id"), "shop_id", "left_semi")), "central-points")

    heads = central.groupBy("cube").agg(F.min("shop_id").alias("head"))
    links = _cube_links(central, neighbours, side, chord, radius_m)
    areas = connected_components(heads.select(F.col("cube").alias("id")), links).join(heads, F.col("id") == F.col("cube")).select("cube", "component", "head")
    names = areas.groupBy("component").agg(F.min("head").alias("area_id"))
    areas = _attach(areas, names, ["component"], "cube").select("cube", "area_id")

    outer = thin.join(central.select("shop_id"), "shop_id", "left_anti")
    nearest = _near(outer, central, neighbours, radius_m).groupBy("shop_id").agg(F.min(F.struct("dist", "o_shop_id", "o_cube")).alias("best"))
    joined = outer.drop("cube").join(nearest.select("shop_id", F.col("best.o_cube").alias("cube")), "shop_id")
    columns = ["shop_id", "latitude", "longitude", "n", "cube", "is_central"]
    members = central.withColumn("is_central", F.lit(True)).select(*columns).unionByName(joined.withColumn("is_central", F.lit(False)).select(*columns))
    members = materialize(_attach(members, areas, ["cube"]), "area-points")
    sizes = members.groupBy("area_id").agg(F.sum("n").alias("area_shops"))
    members = _attach(members, sizes, ["area_id"]).select("latitude", "longitude", "area_id", "is_central", "area_shops")
    out = _attach(shops.select("shop_id", "latitude", "longitude"), members, ["latitude", "longitude"], how="left")
    return out.select("shop_id", "area_id", F.coalesce("is_central", F.lit(False)).alias("is_central"), "area_shops")
