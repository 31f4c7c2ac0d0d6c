"""Positions for landed shops without coordinates, from shops with the same start of address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.functions.text import WHITESPACE
from repairscope.operators import skew
from repairscope.operators.cleaning import with_address, with_parsed_coordinates
from repairscope.operators.ordering import assign_positions
from repairscope.session import materialize

MAX_START_ROWS = 50_000


def _with_starts(df: DataFrame, least_words: int) -> DataFrame:
    """One row per start of the address with at least ``least_words`` whole words."""
    words = F.filter(F.split("address", f"[{WHITESPACE}]+"), lambda w: w != "")
    df = df.withColumn("words", words).where(F.size("words") >= least_words)
    df = df.withColumn("matched_words", F.explode(F.sequence(F.lit(least_words), F.size("words"))))
    return df.withColumn("start", F.array_join(F.slice("words", F.lit(1), F.col("matched_words")), " ")).drop("words", "address")


def _medians(points: DataFrame, axis: str) -> DataFrame:
    """Per start, the value at rank ceil(n / 2).  All values are ranked in one distributed sort, so
    a start shared by very many points needs no task of its own."""
    ranked = assign_positions(points.select("start", axis, "source_file", "row_no"), ["start", axis, "source_file", "row_no"], "position")
    middle = ranked.groupBy("start").agg((F.min("position") + F.ceil(F.count(F.lit(1)) / 2) - 1).alias("position"))
    return ranked.join(middle.select("position"), "position").select("start", axis)


def recover_listing_coordinates(listings: DataFrame, least_words: int = 2) -> DataFrame:
    """(source_file, row_no, matched_words, points, latitude, longitude) of landed rows whose
    coordinates are missing or unreadable.

    A row is placed by the rows with coordinates whose addresses share the most leading words with its
    own: shops of the same street, or else of the same district.  ``points`` counts them, and
    the position is their median on each axis, never interpolated.  Rows that share fewer than
    ``least_words`` words with any known address are left out, as are rows without an address.
    Repeated landings of a row count once."""
    columns = ["source_file", "row_no", "road_address", "lot_address", "latitude", "longitude"]
    rows = with_address(with_parsed_coordinates(listings.select(*columns).dropDuplicates(["source_file", "row_no"])))
    rows = materialize(rows.where("address is not null").drop("road_address", "lot_address"), "addressed-listings")
    is_known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    known = _with_starts(rows.where(is_known), least_words)
    lost = _with_starts(rows.where(~is_known).drop("latitude", "longitude"), least_words)

    # Known starts are counted before the join: a district's name then is one row, however many shops it has.
    counts = known.groupBy("start").agg(F.count(F.lit(1)).alias("points"))
    hot = skew.hot_keys(lost, ["start"], MAX_START_ROWS)
    found = skew.spread(lost, hot, ["start"], "row_no").join(skew.repeat(counts, hot, ["start"]), ["start", "salt"])
    best = found.groupBy("source_file", "row_no").agg(F.max(F.struct("matched_words", "start", "points")).alias("best"))
    best = materialize(best.select("source_file", "row_no", "best.*"), "listing-matches")

    wanted = best.select("start").distinct()
    near = materialize(known.join(wanted, "start", "left_semi"), "points-by-start")
    places = _medians(near, "latitude").join(_medians(near, "longitude"), "start")
    hot = skew.hot_keys(best, ["start"], MAX_START_ROWS)
    out = skew.spread(best, hot, ["start"], "row_no").join(skew.repeat(places, hot, ["start"]), ["start", "salt"])
    return out.select("source_file", "row_no", "matched_words", "points", "latitude", "longitude")
