"""Landed shops over time: the newest state of each, and what was known at any moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.functions.hours import wall_clock_instant
from repairscope.functions.text import strip_ws
from repairscope.operators import brands, cleaning, nearby, spatial
from repairscope.session import materialize

# One shop is all landed rows with these in common, nulls being equal.
SHOP_KEY = ["sido", "sigungu", "shop_name", "address"]
# Business states in which a shop is not open to customers.
LEFT_OUT = {"폐업": "closed", "휴업": "suspended"}
# The end, in microseconds, of what is still known.
FOREVER = 2 ** 63 - 1


def newest_rows(listings: DataFrame) -> DataFrame:
    """Each shop's last landed row, as landed.  Rows that landed together follow their file's
    name and line.  The maximum is a partial aggregate, so a shop with very many rows is
    combined before the shuffle."""
    keyed = cleaning.with_address(cleaning.with_region(listings))
    order = ["landed_at", "source_file", "row_no"]
    rest = [c for c in listings.columns if c not in [*order, "shop_name"]]
    newest = keyed.groupBy(*SHOP_KEY).agg(F.max(F.struct(*order, *rest)).alias("row"))
    return newest.select("shop_name", "row.*").select(*listings.columns)


def publish_open_directory(listings: DataFrame, brand: DataFrame, keyword: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(directory, left out): the shops still in business by their newest row, each with
    its brand if a keyword is in its name; and the others, with the reason.

    A shop is left out as ``closed``, as ``suspended`` or for having ``no coordinates`` in its
    newest row; an older row never takes its place.  Landing rows again changes nothing."""
    newest = newest_rows(listings)
    status = strip_ws(F.col("business_status"))
    reason = F.coalesce(*[F.when(status == word, F.lit(name)) for word, name in LEFT_OUT.items()])
    judged = newest.withColumn("reason", reason)
    shops = cleaning.clean_listings(judged.where("reason is null").select(*listings.columns))
    shops = shops.withColumn("shop_id", F.struct("source_file", "row_no"))
    keywords = brands.match_keywords(brands.brand_keywords(brand, keyword))
    directory = shops.join(brands.chosen_brands(brands.keyword_matches(shops, keywords)), "shop_id", "left").drop("shop_id")
    placed = cleaning.with_parsed_coordinates(judged)
    nowhere = F.col("latitude").isNull() | F.col("longitude").isNull()
    left_out = placed.withColumn("reason", F.coalesce("reason", F.when(nowhere, F.lit("no coordinates")))).where("reason is not null")
    return directory, left_out.select("source_file", "row_no", "shop_name", "business_status", "reason")


def shop_versions(listings: DataFrame) -> DataFrame:
    """Cleaned rows with coordinates and the time for which each was its shop's newest:
    from ``known_from`` until before ``known_until`` (null: still)."""
    keyed = cleaning.with_address(cleaning.with_region(listings.dropDuplicates(["source_file", "row_no"])))
    order = Window.partitionBy(*SHOP_KEY).orderBy("landed_at", "source_file", "row_no")
    timed = keyed.withColumn("known_until", F.lead("landed_at").over(order)).withColumnRenamed("landed_at", "known_from")
    timed = timed.where(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from")))
    typed = cleaning.with_type_code(cleaning.with_coordinates(timed))
    return typed.select("source_file", "row_no", "latitude", "longitude", "repair_type_code", "known_from", "known_until")


def replay_requests_as_known(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Each search answered with the shops as they had landed when it was received: the
    nearest suitable one in its radius, (request_id, source_file, row_no, landed_at, distance_m).

    Requests with an origin that find nothing have nulls.  Ties go to the lowest file
    name and line.  A crowded part of the map bounds a search if one of its shops had landed
    by then for good."""
    asked = spatial.request_keys(requests)
    asked = asked.select("request_id", *spatial.SEARCH_KEY, _micros(F.col("received_at")).alias("received"))
    versions = spatial.usable_points(shop_versions(listings)).withColumns({
        "shop_id": F.xxhash64("source_file", "row_no"), "known_from": _micros(F.col("known_from")),
        "known_until": F.coalesce(_micros(F.col("known_until")), F.lit(FOREVER))})
    # Read by several branches of the search, and costly to clean.
    versions = materialize(versions, "shop-versions")
    lasting = F.when(F.col("known_until") == FOREVER, F.col("known_from"))
    crowd = {f"up_to_{cls}": F.min(F.when(F.col("repair_type_code") <= cls, lasting)) for cls in (1, 2, 3)}
    found = nearby.nearest_shops(asked, versions, [*spatial.SEARCH_KEY, "received"], 1, crowd, spatial.of_class(crowd) <= F.col("received"),
                                 _known_then, {"source_file": "string", "row_no": "long", "known_from": "long"})
    best = found.groupBy("request_id").agg(F.min(F.struct("metres", "source_file", "row_no", "known_from")).alias("best"))
    located = requests.where("lat is not null and lng is not null").select("request_id")
    landed = F.expr("timestampadd(MICROSECOND, best.known_from, TIMESTAMP_NTZ '1970-01-01 00:00:00')").cast(listings.schema["landed_at"].dataType)
    return located.join(best, "request_id", "left").select(
        "request_id", "best.source_file", "best.row_no", landed.alias("landed_at"), F.bround("best.metres", 0).alias("distance_m"))


def _micros(at: Column) -> Column:
    return F.unix_micros(wall_clock_instant(at))


def _known_then(search, shops):
    return spatial.of_eligible_type(search, shops) & (shops["known_from"] <= search.received) & (search.received < shops["known_until"])
