"""SQL fragments shared by the reference SQL of several jobs (DuckDB dialect)."""

from __future__ import annotations

from repairscope.functions.geo import EARTH_RADIUS_M


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))")
    return f"(2 * {EARTH_RADIUS_M!r} * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


SHOP_VIEW_SQL = (
    "SELECT s.shop_id, r.sido, r.sigungu, s.shop_name, s.repair_type_code, s.address, "
    "s.latitude, s.longitude, s.open_time, s.close_time, s.phone "
    "FROM shop s JOIN shop_region r ON s.region_id = r.region_id")

# Largest eligible repair type of a request: the eligible set is 1..class.
ELIGIBLE_CLASS_SQL = ("CASE WHEN vehicle = 'car' AND purpose = 'light' THEN 3 "
                      "WHEN vehicle = 'car' THEN 2 ELSE 1 END")


def strip_sql(x: str) -> str:
    """Remove surrounding Unicode white space."""
    return f"regexp_replace({x}, '^[\\s\\pZ\\x{{85}}\\x{{1c}}-\\x{{1f}}]+|[\\s\\pZ\\x{{85}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g')"


def decimal_sql(x: str) -> str:
    """Stripped text as a finite double, else NULL."""
    s = strip_sql(x)
    v = f"TRY_CAST({s} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({v}) THEN {v} END)")


def address_part_sql(x: str) -> str:
    s = strip_sql(x)
    return f"(CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END)"


def address_sql(road: str, lot: str) -> str:
    return f"coalesce({address_part_sql(road)}, {address_part_sql(lot)})"


def type_code_sql(x: str) -> str:
    return f"coalesce(TRY_CAST(trunc({decimal_sql(x)}) AS INTEGER), 99)"


def hours_sql(x: str) -> str:
    s = f"replace({strip_sql(x)}, '.', ':')"
    t = (f"(CASE WHEN position(':' IN {s}) = 0 AND length({s}) IN (3, 4) THEN "
         f"substr(lpad({s}, 4, '0'), 1, 2) || ':' || substr(lpad({s}, 4, '0'), 3, 2) ELSE {s} END)")
    h = f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, ':', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}') AND {h} <= 23 AND {m} <= 59 "
            f"THEN CAST({h} * 3600 + {m} * 60 AS INTEGER) END)")


def sido_sql(name: str) -> str:
    parts = f"string_split(replace({name}, '.csv', ''), '_')"
    return f"(CASE WHEN len({parts}) >= 2 THEN {parts}[1] ELSE '미분류' END)"


def sigungu_sql(name: str) -> str:
    parts = f"string_split(replace({name}, '.csv', ''), '_')"
    return (f"(CASE WHEN len({parts}) >= 3 THEN {parts}[2] WHEN len({parts}) = 2 THEN {parts}[1] "
            "ELSE '미분류' END)")


# Cleaned landed rows with usable coordinates (the typed shop records, no ids).
CLEAN_LISTINGS_SQL = (
    f"SELECT source_file, row_no, {sido_sql('source_file')} AS sido, {sigungu_sql('source_file')} AS sigungu, "
    f"shop_name, {address_sql('road_address', 'lot_address')} AS address, "
    f"{decimal_sql('latitude')} AS latitude, {decimal_sql('longitude')} AS longitude, "
    "CASE WHEN phone = '' THEN NULL ELSE phone END AS phone, "
    f"{hours_sql('open_raw')} AS open_time, {hours_sql('close_raw')} AS close_time, "
    f"{type_code_sql('repair_type_raw')} AS repair_type_code, landed_at FROM shop_listings "
    f"WHERE {decimal_sql('latitude')} IS NOT NULL AND {decimal_sql('longitude')} IS NOT NULL")
