"""Entity resolution of shop records: links by shared phone or by the same
name close by, and connected components over those links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.functions import geo
from repairscope.functions.text import digits_only, strip_ws
from repairscope.operators import skew
from repairscope.session import materialize

MIN_PHONE_DIGITS = 9
NAME_DISTANCE_M = 100.0
# Groups of more rows are spread over several tasks.
MAX_GROUP_ROWS = 50_000


def _band_width(band, cell_deg: float):
    edge = F.greatest(F.abs(band * cell_deg), F.abs((band + 1) * cell_deg)) + 2 * cell_deg
    return F.lit(cell_deg) / F.cos(F.radians(F.least(edge, F.lit(89.9))))


def _star_edges(df: DataFrame, key: list[str]) -> DataFrame:
    """Link every member of a group to the group's lowest shop_id.  This
    connects the group with one edge per member instead of all pairs, and
    the minimum is a partial aggregate, so a group holding a large share of
    rows never gathers in one task."""
    heads = df.groupBy(*key).agg(F.min("shop_id").alias("head"))
    hot = skew.hot_keys(df, key, MAX_GROUP_ROWS)
    members = skew.spread(df, hot, key, "shop_id")
    return members.join(skew.repeat(heads, hot, key), [*key, "salt"]).where(F.col("shop_id") != F.col("head")).select(
        F.col("shop_id").alias("a"), F.col("head").alias("b"))


def phone_edges(shop: DataFrame) -> DataFrame:
    """Shops whose phones, reduced to digits, are equal with 9+ digits."""
    phones = shop.select("shop_id", digits_only(F.col("phone")).alias("digits"))
    phones = phones.where(F.length("digits") >= MIN_PHONE_DIGITS)
    return _star_edges(phones, ["digits"])


def name_edges(shop: DataFrame, max_m: float = NAME_DISTANCE_M) -> DataFrame:
    """Shops with equal stripped, non-empty names at most ``max_m`` apart.

    Records at exactly the same point with the same name (reloaded copies)
    are first joined by a star to their lowest id.  The remaining distinct
    points of a name are matched on a grid of cells at least ``max_m`` wide:
    a point meets the points of its own and the neighbouring cells with the
    same name, and the exact distance decides."""
    named = shop.select("shop_id", strip_ws(F.col("shop_name")).alias("name"), "latitude", "longitude")
    named = named.where((F.col("name") != "") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    same_point = _star_edges(named, ["name", "latitude", "longitude"])
    points = named.groupBy("name", "latitude", "longitude").agg(F.min("shop_id").alias("shop_id"))
    cell_deg = max_m / geo.METRES_PER_DEGREE * 1.001
    # Longitude cells are widened per latitude band (with a margin of two
    # bands) so that they stay at least max_m wide.
    band = F.floor(F.col("latitude") / cell_deg).cast("long")
    cells = points.withColumn("band", band)
    cells = cells.withColumn("col", F.floor(F.col("longitude") / _band_width(F.col("band"), cell_deg)).cast("long"))
    # Each point looks at the 3 x 3 block around it; bands differ in column
    # width, so the block is taken in the neighbour band's own columns.
    probes = cells.select("shop_id", "name", "latitude", "longitude",
                          F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("nband"))
    nwidth = _band_width(F.col("nband"), cell_deg)
    probes = probes.withColumn("ncol0", F.floor(F.col("longitude") / nwidth).cast("long")).withColumn(
        "ncol", F.explode(F.sequence(F.col("ncol0") - 1, F.col("ncol0") + 1)))
    left = probes.select(F.col("shop_id").alias("a"), "name", F.col("latitude").alias("lat_a"),
                         F.col("longitude").alias("lng_a"), F.col("nband").alias("band"), F.col("ncol").alias("col"))
    right = cells.select(F.col("shop_id").alias("b"), "name", F.col("latitude").alias("lat_b"),
                         F.col("longitude").alias("lng_b"), "band", "col")
    pairs = left.join(right, ["name", "band", "col"]).where(F.col("a") < F.col("b"))
    close = pairs.where(geo.haversine_m(F.col("lat_a"), F.col("lng_a"), F.col("lat_b"), F.col("lng_b")) <= max_m)
    return same_point.unionByName(close.select("a", "b"))


def connected_components(vertices: DataFrame, edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """(id, component) with component the lowest id reachable over the
    undirected edges (a, b).

    Minimum-label propagation with pointer jumping: each round every vertex
    takes the lowest label among itself and its neighbours, then the label
    of its label.  Rounds stop when no label changes; each round's labels are
    saved as a table in the shared checkpoint folder, which keeps the plan
    short and lets a lost executor resume from the last round."""
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    und = und.where(F.col("a") != F.col("b")).distinct()
    und = materialize(und, "components-edges")
    labels = vertices.select(F.col("id"), F.col("id").alias("label"))
    from_edges = und.groupBy("a").agg(F.min("b").alias("m"))
    labels = labels.join(from_edges.withColumnRenamed("a", "id"), "id", "left").select(
        "id", F.least("label", F.coalesce("m", "label")).alias("label"))
    labels = materialize(labels, "components-labels")
    rounds = 0
    while True:
        rounds += 1
        spread_ = und.join(labels.withColumnRenamed("id", "a"), "a").groupBy("b").agg(
            F.min("label").alias("m")).withColumnRenamed("b", "id")
        step = labels.join(spread_, "id", "left").select(
            "id", F.least("label", F.coalesce("m", "label")).alias("label"))
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = materialize(jumped, "components-labels") if rounds % checkpoint_every == 0 else jumped
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def shop_entity_resolution(shop: DataFrame) -> DataFrame:
    """(shop_id, entity_id, size): entity_id is the lowest shop_id of the
    connected component of phone and name-distance links."""
    edges = phone_edges(shop).unionByName(name_edges(shop))
    vertices = shop.select(F.col("shop_id").alias("id")).distinct()
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    hot = skew.hot_keys(comps, ["component"], MAX_GROUP_ROWS)
    out = skew.spread(comps, hot, ["component"], "id").join(skew.repeat(sizes, hot, ["component"]), ["component", "salt"])
    return out.select(F.col("id").alias("shop_id"), F.col("component").alias("entity_id"), "size")
