"""Search jobs over the stored shop view: the repository's public queries and
the map page's filters, facets, extents, clusters and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import search
from repairscope.plans.sql_snippets import SHOP_VIEW_SQL, haversine_sql
from repairscope.sources.store import read_table

ORIGIN = search.DEFAULT_ORIGIN
_DIST_SQL = haversine_sql(str(ORIGIN[0]), str(ORIGIN[1]), "latitude", "longitude")


def shop_view(spark: SparkSession, store: str) -> DataFrame:
    return search.all_shops(read_table(spark, store, "shop"), read_table(spark, store, "shop_region"))


def all_shops(spark: SparkSession, store: str) -> DataFrame:
    """Every stored shop with its province and district."""
    return shop_view(spark, store)


ALL_SHOPS_SQL = SHOP_VIEW_SQL


def shops_filtered(spark: SparkSession, store: str) -> DataFrame:
    """Shops of Gwangmyeong, Gyeonggi, of types 1 and 2."""
    return search.shops_filtered(shop_view(spark, store), "경기도", "광명시", [1, 2])


SHOPS_FILTERED_SQL = (f"SELECT * FROM ({SHOP_VIEW_SQL}) v WHERE sido = '경기도' AND sigungu = '광명시' "
                      "AND repair_type_code IN (1, 2)")


def shops_open_at(spark: SparkSession, store: str) -> DataFrame:
    """Shops open at 12:00:00."""
    return search.shops_open_at(shop_view(spark, store), 12 * 3600)


SHOPS_OPEN_AT_SQL = (f"SELECT * FROM ({SHOP_VIEW_SQL}) v "
                     "WHERE open_time <= 43200 AND 43200 <= close_time")


def eligible_shops(spark: SparkSession, store: str) -> DataFrame:
    """Shops suitable for a car and light work (types 1 to 3)."""
    return search.eligible_shops(shop_view(spark, store), "car", "light")


ELIGIBLE_SHOPS_SQL = f"SELECT * FROM ({SHOP_VIEW_SQL}) v WHERE repair_type_code IN (1, 2, 3)"


def region_cascade_filter(spark: SparkSession, store: str) -> DataFrame:
    """The map's cascade filter for Gwangmyeong, Gyeonggi."""
    return search.region_cascade_filter(shop_view(spark, store), "경기도", "광명시")


REGION_CASCADE_FILTER_SQL = f"SELECT * FROM ({SHOP_VIEW_SQL}) v WHERE sido = '경기도' AND sigungu = '광명시'"


def within_radius(spark: SparkSession, store: str) -> DataFrame:
    """Shops within 3 km of the default map centre."""
    return search.within_radius(shop_view(spark, store), ORIGIN, 3000)


WITHIN_RADIUS_SQL = f"SELECT * FROM ({SHOP_VIEW_SQL}) v WHERE {_DIST_SQL} <= 3000"


def with_distance(spark: SparkSession, store: str) -> DataFrame:
    """Metres from the default map centre to every stored shop."""
    shop = read_table(spark, store, "shop")
    return search.with_distance(shop, ORIGIN[0], ORIGIN[1]).select("shop_id", "distance_m")


WITH_DISTANCE_SQL = f"SELECT shop_id, {_DIST_SQL} AS distance_m FROM shop"


def shops_by_radius(spark: SparkSession, store: str) -> DataFrame:
    """Flagship: types 1-3 within 5 km of the default centre, nearest first."""
    return search.shops_by_radius(shop_view(spark, store), ORIGIN[0], ORIGIN[1], 5000, [1, 2, 3], 1500)


SHOPS_BY_RADIUS_SQL = (
    f"SELECT *, round_even({_DIST_SQL}, 0) AS distance_m FROM ({SHOP_VIEW_SQL}) v "
    f"WHERE repair_type_code IN (1, 2, 3) AND {_DIST_SQL} <= 5000 "
    "ORDER BY distance_m, shop_id LIMIT 1500")


def map_search(spark: SparkSession, store: str) -> DataFrame:
    """Map results for a car and light work within 10 km, first 1,500 by id."""
    return search.map_search(shop_view(spark, store), "car", "light", "전체", "전체", ORIGIN, 10000, 1500)


MAP_SEARCH_SQL = (
    f"SELECT * FROM ({SHOP_VIEW_SQL}) v WHERE repair_type_code IN (1, 2, 3) "
    "AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) "
    f"AND NOT isnan(longitude) AND {_DIST_SQL} <= 10000 ORDER BY shop_id LIMIT 1500")


def shops_by_brand(spark: SparkSession, store: str) -> DataFrame:
    """Shops linked to brands named 그린카케어."""
    return search.shops_by_brand(shop_view(spark, store), read_table(spark, store, "shop_brand"),
                                 read_table(spark, store, "brand"), "그린카케어")


SHOPS_BY_BRAND_SQL = (
    "SELECT v.shop_id, b.brand_id, v.sido, v.sigungu, v.shop_name, v.repair_type_code, v.address, "
    "v.latitude, v.longitude, v.open_time, v.close_time, v.phone, b.brand_name "
    f"FROM shop_brand sb JOIN brand b ON sb.brand_id = b.brand_id JOIN ({SHOP_VIEW_SQL}) v "
    "ON v.shop_id = sb.shop_id WHERE b.brand_name = '그린카케어'")


def sido_list(spark: SparkSession, store: str) -> DataFrame:
    """Distinct provinces of the region table."""
    return search.sido_list(read_table(spark, store, "shop_region"))


SIDO_LIST_SQL = ("SELECT sido, CAST(row_number() OVER (ORDER BY sido) AS INTEGER) AS position "
                 "FROM (SELECT DISTINCT sido FROM shop_region)")


def sigungu_list(spark: SparkSession, store: str) -> DataFrame:
    """Distinct districts of Gyeonggi in the region table."""
    return search.sigungu_list(read_table(spark, store, "shop_region"), "경기도")


SIGUNGU_LIST_SQL = ("SELECT sigungu, CAST(row_number() OVER (ORDER BY sigungu) AS INTEGER) AS position "
                    "FROM (SELECT DISTINCT sigungu FROM shop_region WHERE sido = '경기도')")


def brand_list(spark: SparkSession, store: str) -> DataFrame:
    """Brand names, one per brand row."""
    return search.brand_list(read_table(spark, store, "brand"))


BRAND_LIST_SQL = ("SELECT CAST(row_number() OVER (ORDER BY brand_name NULLS FIRST) AS INTEGER) AS position, "
                  "brand_name FROM brand")


def sido_facet(spark: SparkSession, store: str) -> DataFrame:
    """Provinces that have shops."""
    return search.sido_facet(shop_view(spark, store))


SIDO_FACET_SQL = ("SELECT sido, CAST(row_number() OVER (ORDER BY sido) AS INTEGER) AS position FROM "
                  f"(SELECT DISTINCT sido FROM ({SHOP_VIEW_SQL}) v WHERE sido IS NOT NULL AND sido <> '')")


def sigungu_facet(spark: SparkSession, store: str) -> DataFrame:
    """Districts of Gyeonggi that have shops."""
    return search.sigungu_facet(shop_view(spark, store), "경기도")


SIGUNGU_FACET_SQL = (
    "SELECT sigungu, CAST(row_number() OVER (ORDER BY sigungu) AS INTEGER) AS position FROM "
    f"(SELECT DISTINCT sigungu FROM ({SHOP_VIEW_SQL}) v WHERE sido = '경기도' "
    "AND sigungu IS NOT NULL AND sigungu <> '')")


def search_bounding_box(spark: SparkSession, store: str) -> DataFrame:
    """Extent of Gyeonggi shops a car-and-light map search considers."""
    return search.search_bounding_box(shop_view(spark, store), "car", "light", "경기도", "전체")


SEARCH_BOUNDING_BOX_SQL = (
    "SELECT min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng, "
    f"max(longitude) AS max_lng, count(*) AS points FROM ({SHOP_VIEW_SQL}) v "
    "WHERE repair_type_code IN (1, 2, 3) AND sido = '경기도' AND latitude IS NOT NULL "
    "AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) HAVING count(*) > 0")


def cluster_shops(spark: SparkSession, store: str) -> DataFrame:
    """0.01-degree grid clusters of all shops, clusters from 10 shops."""
    return search.cluster_shops(shop_view(spark, store), 0.01, 10)


CLUSTER_SHOPS_SQL = (
    "SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, "
    "CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lng, count(*) AS shops, "
    "avg(latitude) AS avg_lat, avg(longitude) AS avg_lng, count(*) >= 10 AS is_cluster "
    f"FROM ({SHOP_VIEW_SQL}) v GROUP BY 1, 2")


def shop_cards(spark: SparkSession, store: str) -> DataFrame:
    """Display card text of every shop."""
    return search.shop_cards(shop_view(spark, store))


def _hhmm_sql(c: str, default: str) -> str:
    return (f"coalesce(lpad(CAST(CAST(floor({c} / 3600) AS BIGINT) AS VARCHAR), 2, '0') || ':' || "
            f"lpad(CAST(CAST(floor(({c} % 3600) / 60) AS BIGINT) AS VARCHAR), 2, '0'), '{default}')")


SHOP_CARDS_SQL = (
    "SELECT shop_id, shop_name AS title, address, CASE repair_type_code WHEN 1 THEN '1급 (종합)' "
    "WHEN 2 THEN '2급 (소형)' ELSE '3급 (전문/카센터)' END AS grade, "
    "CASE WHEN phone IS NULL OR phone = '' THEN '정보 없음' ELSE phone END AS phone, "
    f"{_hhmm_sql('open_time', '09:00')} || ' ~ ' || {_hhmm_sql('close_time', '18:00')} AS hours "
    f"FROM ({SHOP_VIEW_SQL}) v")


def shop_counts_by_region_type(spark: SparkSession, store: str) -> DataFrame:
    """Shops and shops open at noon per province, district and type."""
    return search.shop_counts_by_region_type(shop_view(spark, store))


SHOP_COUNTS_BY_REGION_TYPE_SQL = (
    "SELECT sido, sigungu, repair_type_code, count(*) AS shops, "
    "count(*) FILTER (WHERE open_time <= 43200 AND 43200 <= close_time) AS open_noon "
    f"FROM ({SHOP_VIEW_SQL}) v GROUP BY 1, 2, 3")


def open_hours_profile(spark: SparkSession, store: str) -> DataFrame:
    """Shops of each province open at each full hour."""
    return search.open_hours_profile(shop_view(spark, store))


OPEN_HOURS_PROFILE_SQL = (
    "SELECT p.sido, CAST(h.hour AS INTEGER) AS hour, count(v.shop_id) AS open "
    f"FROM (SELECT DISTINCT sido FROM ({SHOP_VIEW_SQL}) x) p CROSS JOIN range(24) h(hour) "
    f"LEFT JOIN ({SHOP_VIEW_SQL}) v ON v.sido IS NOT DISTINCT FROM p.sido "
    "AND v.open_time <= h.hour * 3600 AND h.hour * 3600 <= v.close_time GROUP BY 1, 2")


def region_extents(spark: SparkSession, store: str) -> DataFrame:
    """Bounding box and shop count of every district."""
    return search.region_extents(shop_view(spark, store))


REGION_EXTENTS_SQL = (
    "SELECT sido, sigungu, min(latitude) AS min_lat, max(latitude) AS max_lat, "
    "min(longitude) AS min_lng, max(longitude) AS max_lng, count(*) AS shops "
    f"FROM ({SHOP_VIEW_SQL}) v WHERE latitude IS NOT NULL AND longitude IS NOT NULL "
    "AND NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY 1, 2")


def export_shop_view_json(spark: SparkSession, store: str) -> DataFrame:
    """The shop view as JSON records under the source headers."""
    return search.export_shop_view_json(shop_view(spark, store))
