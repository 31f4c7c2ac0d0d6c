"""Districts by their boundaries and by their names: which one a point lies in, whether
landed shops stand where they were reported, and what misspelt district names mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairscope.functions import geo
from repairscope.operators.cleaning import drop_missing_coordinates, with_region

CELL_DEG = 0.05


def _inside(lat: Column, lng: Column, edges: Column) -> Column:
    """Whether a line from the point eastwards crosses an odd number of the edges."""

    def crossed(edge: Column) -> Column:
        at = F.try_divide((edge["lng2"] - edge["lng1"]) * (lat - edge["lat1"]), edge["lat2"] - edge["lat1"]) + edge["lng1"]
        return ((edge["lat1"] > lat) != (edge["lat2"] > lat)) & (lng < at)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def district_cells(areas: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """The grid cells that each area touches: (region_id, cell_lat, cell_lng, edges).

    A cell wholly inside has no edges.  A cell that the border may cross keeps those
    that a line eastwards from one of its points can cross.  Boundaries may run either
    way round and need not repeat their first corner."""
    closed = F.expr("""transform(boundary, (p, i) -> struct(p.lat as lat1, p.lng as lng1,
        boundary[(i + 1) % size(boundary)].lat as lat2, boundary[(i + 1) % size(boundary)].lng as lng2))""")
    shapes = areas.where(F.size("boundary") >= 3).select("region_id", "boundary", closed.alias("all_edges"))

    def range_of(axis: str) -> Column:
        values = F.col(f"boundary.{axis}")
        return F.explode(F.sequence(geo.cell_index(F.array_min(values), cell_deg), geo.cell_index(F.array_max(values), cell_deg)))

    cells = shapes.withColumn("cell_lat", range_of("lat")).withColumn("cell_lng", range_of("lng"))
    south, west = F.col("cell_lat") * cell_deg, F.col("cell_lng") * cell_deg
    # A little wider than the cell, as its edges are rounded.
    north, east, south, west = south + cell_deg + 1e-9, west + cell_deg + 1e-9, south - 1e-9, west - 1e-9
    near = F.filter("all_edges", lambda e: (F.greatest(e["lat1"], e["lat2"]) >= south) & (F.least(e["lat1"], e["lat2"]) <= north)
                    & (F.greatest(e["lng1"], e["lng2"]) >= west))
    cells = cells.select("region_id", "cell_lat", "cell_lng", near.alias("edges"), west.alias("west"), east.alias("east"))
    border = F.exists("edges", lambda e: F.least(e["lng1"], e["lng2"]) <= F.col("east"))
    centre = [(F.col(axis) + 0.5) * cell_deg for axis in ("cell_lat", "cell_lng")]
    cells = cells.withColumn("border", border).where(F.col("border") | _inside(*centre, F.col("edges")))
    return cells.select("region_id", "cell_lat", "cell_lng", F.when(F.col("border"), F.col("edges")).alias("edges"))


def in_districts(points: DataFrame, areas: DataFrame, lat: str, lng: str, how: str = "inner", cell_deg: float = CELL_DEG) -> DataFrame:
    """The points once for each area that holds them, with its ``region_id``.

    Points meet the areas' grid cells in an equi-join, and only those in a cell on a
    border are tested against its edges.  With ``how="left"`` a point in no area
    stays, with a null region_id; one near a border may then have further such rows."""
    cells = district_cells(areas, cell_deg)
    keyed = points.withColumns({"cell_lat": geo.cell_index(F.col(lat), cell_deg), "cell_lng": geo.cell_index(F.col(lng), cell_deg)})
    # The cells with their edges are far larger than the areas' file, by which Spark would
    # take them for small and broadcast them without the hint.
    met = keyed.join(cells.hint("merge"), ["cell_lat", "cell_lng"], how)
    holds = F.col("edges").isNull() | _inside(F.col(lat), F.col(lng), F.col("edges"))
    met = met.where(holds) if how == "inner" else met.withColumn("region_id", F.when(holds, F.col("region_id")))
    return met.drop("cell_lat", "cell_lng", "edges")


def validate_listing_positions(listings: DataFrame, regions: DataFrame, areas: DataFrame) -> DataFrame:
    """Per landed shop with coordinates, whether it stands in the district that its file
    reports: (source_file, row_no, region_id, verdict, found_region_id).

    The verdict is ``inside``, ``swapped`` (inside once latitude and longitude are
    exchanged), ``elsewhere`` (in another district) or ``nowhere``.  Districts that
    aren't stored or have no boundary are left out.  Rows landed twice count once."""
    mapped = regions.join(areas.select("region_id").distinct(), "region_id", "left_semi")
    mapped = mapped.groupBy("sido", "sigungu").agg(F.min("region_id").alias("reported"))
    points = with_region(drop_missing_coordinates(listings).dropDuplicates(["source_file", "row_no"])).join(mapped, ["sido", "sigungu"])
    as_landed = F.struct("latitude", "longitude", F.lit(False).alias("swapped"))
    exchanged = F.struct(F.col("longitude").alias("latitude"), F.col("latitude").alias("longitude"), F.lit(True).alias("swapped"))
    tried = points.select("source_file", "row_no", "reported", F.inline(F.array(as_landed, exchanged)))
    found = in_districts(tried, areas, "latitude", "longitude", "left")
    own = F.col("region_id") == F.col("reported")
    judged = found.groupBy("source_file", "row_no", "reported").agg(
        F.coalesce(F.bool_or(own & ~F.col("swapped")), F.lit(False)).alias("inside"),
        F.coalesce(F.bool_or(own & F.col("swapped")), F.lit(False)).alias("swapped"),
        F.min(F.when(~F.col("swapped"), F.col("region_id"))).alias("lowest"))
    verdict = F.when(F.col("inside"), "inside").when(F.col("swapped"), "swapped").when(F.col("lowest").isNotNull(), "elsewhere").otherwise("nowhere")
    return judged.select("source_file", "row_no", F.col("reported").alias("region_id"), verdict.alias("verdict"),
                         F.when(F.col("inside"), F.col("reported")).otherwise(F.col("lowest")).alias("found_region_id"))


def _variants(name: str) -> Column:
    """The name and all names with one character less.  Two names that are one edit apart share one of these."""
    return F.expr(f"array_distinct(array_append(transform(sequence(1, greatest(char_length({name}), 1)), "
                  f"i -> concat(left({name}, i - 1), substring({name}, i + 1))), {name}))")


def match_misspelt_districts(listings: DataFrame, regions: DataFrame) -> DataFrame:
    """Landed districts that aren't stored, with the stored ones they most likely mean:
    (sido, sigungu, region_id, stored_sido, stored_sigungu, listings).

    A stored district is a candidate if one of the two names is equal and the other
    one edit away: a character put in, left out or replaced.  Without a candidate there
    is one row with nulls.  ``listings`` counts the landed rows, repeats once.  Names
    meet by their variants with one character less, so each is compared with few."""
    files = listings.select("source_file", "row_no").distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    landed = with_region(files).groupBy("sido", "sigungu").agg(F.sum("n").alias("listings"))
    unknown = landed.join(regions.select("sido", "sigungu"), ["sido", "sigungu"], "left_anti")
    stored = regions.select("region_id", F.col("sido").alias("stored_sido"), F.col("sigungu").alias("stored_sigungu"))
    close = None
    for same, other in (("sido", "sigungu"), ("sigungu", "sido")):
        left = unknown.select("sido", "sigungu", F.explode(_variants(other)).alias("variant"))
        right = stored.select("*", F.col(f"stored_{same}").alias(same), F.explode(_variants(f"stored_{other}")).alias("variant")).withColumnRenamed(same, "_same")
        found = left.join(right, (F.col(same) == F.col("_same")) & (left["variant"] == right["variant"])).where(
            F.levenshtein(other, f"stored_{other}") == 1).select("sido", "sigungu", "region_id", "stored_sido", "stored_sigungu")
        close = found if close is None else close.unionByName(found)
    return unknown.join(close.distinct(), ["sido", "sigungu"], "left").select(
        "sido", "sigungu", "region_id", "stored_sido", "stored_sigungu", "listings")
