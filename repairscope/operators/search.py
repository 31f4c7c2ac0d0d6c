"""The shop view and the searches over it: the repository's public queries
(all shops, filtered, by radius, open at a time, by brand, region and brand
lists) and the map's filters, facets, extents, clusters and cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.functions import codes, geo, hours
from repairscope.functions.region import ALL_REGIONS
from repairscope.operators.ordering import assign_positions

# Columns of the shop view shared by all shop queries, in order.
SHOP_VIEW_COLUMNS = ["shop_id", "sido", "sigungu", "shop_name", "repair_type_code", "address",
                     "latitude", "longitude", "open_time", "close_time", "phone"]

# Source-file (Korean) headers of the shop view, for clients that expect them.
SOURCE_HEADERS = {
    "sido": "시도",
    "sigungu": "시군구",
    "shop_name": "자동차정비업체명",
    "repair_type_code": "자동차정비업체종류",
    "address": "소재지주소",
    "latitude": "위도",
    "longitude": "경도",
    "open_time": "운영시작시각",
    "close_time": "운영종료시각",
    "phone": "전화번호",
}

DEFAULT_ORIGIN = (37.4810, 126.8820)
DEFAULT_RADIUS_M = 5000
DEFAULT_LIMIT = 1500
# Phone text shown on a card when the shop has none.
NO_PHONE_TEXT = "정보 없음"
# Hours shown on a card when a bound is missing.
DEFAULT_OPEN_TEXT = "09:00"
DEFAULT_CLOSE_TEXT = "18:00"


def all_shops(shop: DataFrame, region: DataFrame) -> DataFrame:
    """Every stored shop with its province and district (inner join on the
    region id; shops of unknown regions drop).  The region table is a small
    dimension; Spark broadcasts it when its size estimate is under the
    broadcast threshold and falls back to a shuffle join otherwise."""
    r = region.select("region_id", "sido", "sigungu")
    return shop.join(r, "region_id").select(*SHOP_VIEW_COLUMNS)


def _given(value) -> bool:
    return value is not None and value != "" and not (isinstance(value, (list, tuple)) and not value)


def shops_filtered(shops: DataFrame, sido: str | None = None, sigungu: str | None = None,
                   repair_types: Sequence[int] | None = None) -> DataFrame:
    """AND of the given equality and IN conditions; None, '' and [] apply none.
    The district filters even without a province."""
    cond = F.lit(True)
    if _given(sido):
        cond = cond & (F.col("sido") == sido)
    if _given(sigungu):
        cond = cond & (F.col("sigungu") == sigungu)
    if _given(repair_types):
        cond = cond & F.col("repair_type_code").isin(list(repair_types))
    return shops.where(cond)


def shops_open_at(shops: DataFrame, at_seconds: int | None = None, sido: str | None = None,
                  sigungu: str | None = None,
                  repair_types: Sequence[int] | None = None) -> DataFrame:
    """Shops with open_time <= at <= close_time (seconds since midnight, both
    inclusive).  ``at_seconds`` defaults to the current time of day in the
    session time zone."""
    at = F.lit(at_seconds) if at_seconds is not None else hours.seconds_of_day(F.current_timestamp())
    filtered = shops_filtered(shops, sido, sigungu, repair_types)
    return filtered.where(hours.is_open_at(F.col("open_time"), F.col("close_time"), at))


def eligible_shops(shops: DataFrame, vehicle: str | None = codes.CAR,
                   purpose: str | None = codes.LIGHT) -> DataFrame:
    """Shops whose repair type suits the vehicle and purpose."""
    return shops.where(F.col("repair_type_code").isin(codes.allowed_types_for(vehicle, purpose)))


def region_cascade_filter(shops: DataFrame, sido: str = ALL_REGIONS,
                          sigungu: str = ALL_REGIONS) -> DataFrame:
    """The map's cascading region choice: the all-word disables a level, and
    the district only counts once a province is chosen."""
    if sido == ALL_REGIONS:
        return shops
    cond = F.col("sido") == sido
    if sigungu != ALL_REGIONS:
        cond = cond & (F.col("sigungu") == sigungu)
    return shops.where(cond)


def with_distance(df: DataFrame, lat: float, lng: float, name: str = "distance_m",
                  lat_col: str = "latitude", lng_col: str = "longitude") -> DataFrame:
    """Great-circle metres from one origin to every row; null coordinates give
    a null distance."""
    return df.withColumn(name, geo.haversine_m(F.lit(lat), F.lit(lng), F.col(lat_col), F.col(lng_col)))


def _within(lat: float, lng: float, radius_m: float) -> Column:
    """Box predicate (pushed to the scan) and the exact distance test."""
    box = geo.in_box(F.col("latitude"), F.col("longitude"), geo.box_bounds_py(lat, lng, radius_m))
    dist = geo.haversine_m(F.lit(lat), F.lit(lng), F.col("latitude"), F.col("longitude"))
    return box & (dist <= F.lit(float(radius_m)))


def within_radius(shops: DataFrame, origin: tuple[float, float] | None = DEFAULT_ORIGIN,
                  radius_m: float | None = 3000) -> DataFrame:
    """Shops at most ``radius_m`` from the origin.  A radius of 0 (or none) or
    no origin turns the filter off; (0, 0) is a real origin."""
    if origin is None or origin[0] is None or origin[1] is None or not radius_m:
        return shops
    return shops.where(_within(origin[0], origin[1], radius_m))


def shops_by_radius(shops: DataFrame, lat: float, lng: float, radius_m: float = DEFAULT_RADIUS_M,
                    repair_types: Sequence[int] | None = None,
                    limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The flagship search: shops of the given types within ``radius_m`` of a
    point (on the unrounded distance), with ``distance_m`` rounded to a whole
    metre (halves to even), nearest first, ties by shop_id, first ``limit``.

    The search box becomes range filters on latitude and longitude that reach
    the Parquet scan; the exact distance is evaluated only for rows in the box,
    and sort-plus-limit runs as a per-partition top-k."""
    df = shops
    if repair_types:
        df = df.where(F.col("repair_type_code").isin(list(repair_types)))
    dist = geo.haversine_m(F.lit(lat), F.lit(lng), F.col("latitude"), F.col("longitude"))
    df = df.where(_within(lat, lng, radius_m)).withColumn("distance_m", F.bround(dist, 0))
    return df.orderBy("distance_m", "shop_id").limit(limit)


def map_search(shops: DataFrame, vehicle: str | None = codes.CAR, purpose: str | None = codes.LIGHT,
               sido: str = ALL_REGIONS, sigungu: str = ALL_REGIONS,
               origin: tuple[float, float] | None = DEFAULT_ORIGIN, radius_m: float = 10000,
               cap: int = DEFAULT_LIMIT) -> DataFrame:
    """The map's result set: grade, cascade region, usable coordinates and
    radius filters, then the ``cap`` shops with the smallest ids (not the
    nearest)."""
    df = _map_candidates(shops, vehicle, purpose, sido, sigungu)
    df = within_radius(df, origin, radius_m)
    return df.orderBy("shop_id").limit(cap)


def _map_candidates(shops: DataFrame, vehicle, purpose, sido, sigungu) -> DataFrame:
    df = region_cascade_filter(eligible_shops(shops, vehicle, purpose), sido, sigungu)
    return df.where(usable_coordinates())


def usable_coordinates() -> Column:
    return (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & ~F.isnan("latitude") & ~F.isnan("longitude"))


def bounding_box(points: DataFrame, by: Sequence[str] = (), lat_col: str = "latitude",
                 lng_col: str = "longitude", count_name: str = "points") -> DataFrame:
    """Extent of the usable points, per group of ``by`` (one row overall when
    empty); groups without a usable point give no row."""
    usable = points.where(F.col(lat_col).isNotNull() & F.col(lng_col).isNotNull()
                          & ~F.isnan(lat_col) & ~F.isnan(lng_col))
    out = usable.groupBy(*by).agg(F.min(lat_col).alias("min_lat"), F.max(lat_col).alias("max_lat"),
                                  F.min(lng_col).alias("min_lng"), F.max(lng_col).alias("max_lng"),
                                  F.count(F.lit(1)).alias(count_name))
    return out.where(F.col(count_name) > 0)


def search_bounding_box(shops: DataFrame, vehicle: str | None = codes.CAR,
                        purpose: str | None = codes.LIGHT, sido: str = ALL_REGIONS,
                        sigungu: str = ALL_REGIONS) -> DataFrame:
    """Extent of the shops a map search considers before its radius and cap;
    no qualifying point gives no row."""
    return bounding_box(_map_candidates(shops, vehicle, purpose, sido, sigungu))


def shops_by_brand(shops: DataFrame, shop_brand: DataFrame, brand: DataFrame,
                   brand_name: str) -> DataFrame:
    """Shops linked to brands named ``brand_name`` (binary equality), one row
    per link.  The brand filter runs first, so only the matching links are
    joined to the shop view."""
    chosen = brand.where(F.col("brand_name") == brand_name).select("brand_id", "brand_name")
    links = shop_brand.select("shop_id", "brand_id").join(chosen, "brand_id")
    out = links.join(shops, "shop_id")
    return out.select("shop_id", "brand_id", *SHOP_VIEW_COLUMNS[1:], "brand_name")


def sido_list(region: DataFrame) -> DataFrame:
    """Distinct provinces of the region table, numbered in code-point order."""
    distinct = region.select("sido").distinct()
    return _positioned(distinct, ["sido"], ["sido"])


def sigungu_list(region: DataFrame, sido: str) -> DataFrame:
    """Distinct districts of one province, numbered in code-point order."""
    distinct = region.where(F.col("sido") == sido).select("sigungu").distinct()
    return _positioned(distinct, ["sigungu"], ["sigungu"])


def brand_list(brand: DataFrame) -> DataFrame:
    """Brand names, one per brand row (no distinct), nulls first, then
    code-point order."""
    df = brand.select("brand_name")
    return _positioned(df, [F.col("brand_name").asc_nulls_first()], ["brand_name"], first=True)


def sido_facet(shops: DataFrame) -> DataFrame:
    """Sorted non-empty provinces that have shops."""
    distinct = shops.where(F.col("sido").isNotNull() & (F.col("sido") != "")).select("sido").distinct()
    return _positioned(distinct, ["sido"], ["sido"])


def sigungu_facet(shops: DataFrame, sido: str) -> DataFrame:
    """Sorted non-empty districts with shops in one province; empty for the
    all-word."""
    df = shops.where((F.col("sido") == sido) & (F.lit(sido) != ALL_REGIONS)
                     & F.col("sigungu").isNotNull() & (F.col("sigungu") != ""))
    return _positioned(df.select("sigungu").distinct(), ["sigungu"], ["sigungu"])


def _positioned(df: DataFrame, order, cols: list[str], first: bool = False) -> DataFrame:
    out = assign_positions(df, order, "position").withColumn("position", F.col("position").cast("int"))
    return out.select("position", *cols) if first else out.select(*cols, "position")


def cluster_shops(shops: DataFrame, cell_deg: float = 0.01, min_count: int = 10) -> DataFrame:
    """Grid clusters for map markers: count and mean point per cell, flagged
    as a cluster from ``min_count`` shops.  A plain aggregate, so hot cells are
    combined map-side before the shuffle."""
    cells = shops.select(geo.cell_index(F.col("latitude"), cell_deg).alias("cell_lat"),
                         geo.cell_index(F.col("longitude"), cell_deg).alias("cell_lng"),
                         "latitude", "longitude")
    out = cells.groupBy("cell_lat", "cell_lng").agg(
        F.count(F.lit(1)).alias("shops"), F.avg("latitude").alias("avg_lat"),
        F.avg("longitude").alias("avg_lng"))
    return out.withColumn("is_cluster", F.col("shops") >= min_count)


def region_extents(shops: DataFrame) -> DataFrame:
    """Bounding box and shop count of every district with usable points."""
    return bounding_box(shops, ["sido", "sigungu"], count_name="shops")


def shop_cards(shops: DataFrame) -> DataFrame:
    """Display text per shop: title, address, grade label, phone (with a
    placeholder) and 'HH:mm ~ HH:mm' hours with separate defaults."""
    open_text = F.coalesce(hours.hhmm_text(F.col("open_time")), F.lit(DEFAULT_OPEN_TEXT))
    close_text = F.coalesce(hours.hhmm_text(F.col("close_time")), F.lit(DEFAULT_CLOSE_TEXT))
    phone = F.when(F.col("phone").isNull() | (F.col("phone") == ""), F.lit(NO_PHONE_TEXT)).otherwise(F.col("phone"))
    return shops.select("shop_id", F.col("shop_name").alias("title"), "address",
                        codes.grade_label(F.col("repair_type_code")).alias("grade"),
                        phone.alias("phone"),
                        F.concat(open_text, F.lit(" ~ "), close_text).alias("hours"))


def shop_counts_by_region_type(shops: DataFrame, at_seconds: int = 12 * 3600) -> DataFrame:
    """Facet counts per province, district and type, with how many are open
    at ``at_seconds``."""
    is_open = hours.is_open_at(F.col("open_time"), F.col("close_time"), F.lit(at_seconds))
    return (shops.groupBy("sido", "sigungu", "repair_type_code")
            .agg(F.count(F.lit(1)).alias("shops"), F.count_if(is_open).alias("open_noon")))


def open_hours_profile(shops: DataFrame) -> DataFrame:
    """Shops of each province open at each full hour (24 rows per province).

    Each shop contributes +1 at the first full hour inside its range and -1
    after the last; a running sum over the 24 hours then gives the open count.
    This keeps the shuffle to one row per (province, hour) boundary instead
    of 24 rows per shop."""
    s = shops.where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull()
                    & (F.col("open_time") <= F.col("close_time")))
    first_hour = F.ceil(F.col("open_time") / 3600).cast("int")
    last_hour = F.floor(F.col("close_time") / 3600).cast("int")
    bounded = s.select("sido", first_hour.alias("h0"), F.least(last_hour, F.lit(23)).alias("h1"))
    bounded = bounded.where(F.col("h0") <= F.col("h1"))
    deltas = bounded.select("sido", F.col("h0").alias("hour"), F.lit(1).alias("d")).unionByName(
        bounded.select("sido", (F.col("h1") + 1).alias("hour"), F.lit(-1).alias("d")))
    per_hour = deltas.where(F.col("hour") <= 23).groupBy("sido", "hour").agg(F.sum("d").alias("d"))
    grid = shops.select("sido").distinct().select(
        "sido", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    running = Window.partitionBy("sido").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    out = grid.join(per_hour, ["sido", "hour"], "left").withColumn(
        "open", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("long"))
    return out.select("sido", "hour", "open")


def relabel_to_source_headers(shops: DataFrame) -> DataFrame:
    """The shop view under the source files' Korean headers."""
    return shops.withColumnsRenamed(SOURCE_HEADERS)


def relabel_from_source_headers(df: DataFrame) -> DataFrame:
    """Korean headers back to engine names; the district is accepted under
    either name, preferring the engine name."""
    reverse = {v: k for k, v in SOURCE_HEADERS.items()}
    present = {k: v for k, v in reverse.items() if k in df.columns}
    if "sigungu" in df.columns and "시군구" in df.columns:
        df = df.withColumn("sigungu", F.coalesce(F.col("sigungu"), F.col("시군구"))).drop("시군구")
        present.pop("시군구", None)
    return df.withColumnsRenamed(present)


def export_shop_view_json(shops: DataFrame) -> DataFrame:
    """One JSON object per shop with usable coordinates, under the source
    headers, nulls kept as JSON null and non-ASCII text unescaped."""
    usable = shops.where(usable_coordinates())
    labelled = relabel_to_source_headers(usable)
    cols = ["shop_id"] + [SOURCE_HEADERS[c] for c in SHOP_VIEW_COLUMNS[1:]]
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return labelled.select("shop_id", payload.alias("json"))
