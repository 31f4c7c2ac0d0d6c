"""Model jobs: region upserts, shop loads, full refresh, natural-key merge,
de-duplication and the load report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import model
from repairscope.plans.search import shop_view
from repairscope.plans.sql_snippets import CLEAN_LISTINGS_SQL, SHOP_VIEW_SQL
from repairscope.sources.store import read_table


def _t(spark, store, name):
    return read_table(spark, store, name)


def upsert_regions(spark: SparkSession, store: str) -> DataFrame:
    """Region table after get-or-create for the landed rows' pairs."""
    return model.upsert_regions(_t(spark, store, "shop_listings"), _t(spark, store, "shop_region"))


_FIRSTS_SQL = ("(SELECT sido, sigungu, arg_min(source_file, (source_file, row_no)) AS fs, "
               f"arg_min(row_no, (source_file, row_no)) AS fr FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1, 2)")
_NEW_REGIONS_SQL = (
    "(SELECT (SELECT coalesce(max(region_id), 0) FROM shop_region) + row_number() OVER (ORDER BY fs, fr) "
    f"AS region_id, f.sido, f.sigungu FROM {_FIRSTS_SQL} f WHERE NOT EXISTS (SELECT 1 FROM shop_region r "
    "WHERE r.sido = f.sido AND r.sigungu = f.sigungu))")
_ALL_REGIONS_SQL = (f"(SELECT region_id, sido, sigungu FROM shop_region UNION ALL "
                    f"SELECT region_id, sido, sigungu FROM {_NEW_REGIONS_SQL} n)")

UPSERT_REGIONS_SQL = (f"SELECT region_id, sido, sigungu, false AS is_new FROM shop_region UNION ALL "
                      f"SELECT region_id, sido, sigungu, true AS is_new FROM {_NEW_REGIONS_SQL} n")


def load_listings_into_model(spark: SparkSession, store: str) -> DataFrame:
    """Shop rows one load of the landed rows appends."""
    return model.load_listings_into_model(_t(spark, store, "shop_listings"), _t(spark, store, "shop_region"),
                                          _t(spark, store, "shop"))


LOAD_LISTINGS_INTO_MODEL_SQL = (
    "SELECT (SELECT coalesce(max(shop_id), 0) FROM shop) + row_number() OVER (ORDER BY c.source_file, c.row_no) "
    "AS shop_id, c.shop_name, r.region_id, c.address, c.latitude, c.longitude, c.phone, c.open_time, "
    f"c.close_time, c.repair_type_code FROM ({CLEAN_LISTINGS_SQL}) c JOIN {_ALL_REGIONS_SQL} r "
    "ON r.sido = c.sido AND r.sigungu = c.sigungu")


def rebuild_model_full_refresh(spark: SparkSession, store: str) -> DataFrame:
    """Region and shop rows rebuilt from the landed rows, ids from 1."""
    return model.rebuild_model(_t(spark, store, "shop_listings"))


REBUILD_MODEL_FULL_REFRESH_SQL = (
    "SELECT row_number() OVER (ORDER BY c.source_file, c.row_no) AS shop_id, c.shop_name, r.region_id, "
    "c.sido, c.sigungu, c.address, c.latitude, c.longitude, c.phone, c.open_time, c.close_time, "
    f"c.repair_type_code FROM ({CLEAN_LISTINGS_SQL}) c JOIN (SELECT row_number() OVER (ORDER BY fs, fr) "
    f"AS region_id, sido, sigungu FROM {_FIRSTS_SQL} f) r ON r.sido = c.sido AND r.sigungu = c.sigungu")


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """Counts of one load of the landed rows."""
    return model.load_report(_t(spark, store, "shop_listings"), _t(spark, store, "shop_region"),
                             _t(spark, store, "shop"), _t(spark, store, "brand"),
                             _t(spark, store, "brand_keyword"))


_KW = ("(SELECT DISTINCT k.keyword FROM brand b JOIN brand_keyword k ON b.brand_id = k.brand_id "
       "WHERE k.keyword IS NOT NULL)")
LOAD_REPORT_SQL = (
    "SELECT (SELECT count(*) FROM shop_listings) AS rows_landed, "
    f"(SELECT count(*) FROM shop_listings) - (SELECT count(*) FROM ({CLEAN_LISTINGS_SQL}) c) AS rows_dropped, "
    f"(SELECT count(*) FROM (SELECT DISTINCT sido, sigungu FROM ({CLEAN_LISTINGS_SQL}) c) p) AS regions_in_batch, "
    f"(SELECT count(*) FROM (SELECT DISTINCT sido, sigungu FROM ({CLEAN_LISTINGS_SQL}) c) p WHERE NOT EXISTS "
    "(SELECT 1 FROM shop_region r WHERE r.sido = p.sido AND r.sigungu = p.sigungu)) AS new_regions, "
    "(SELECT count(*) FROM brand b JOIN brand_keyword k ON b.brand_id = k.brand_id) AS keywords, "
    f"(SELECT count(*) FROM ({CLEAN_LISTINGS_SQL}) c) AS shops_appended, "
    f"(SELECT count(*) FROM shop s WHERE EXISTS (SELECT 1 FROM {_KW} kw WHERE contains(s.shop_name, kw.keyword))) "
    f"+ (SELECT count(*) FROM ({CLEAN_LISTINGS_SQL}) c WHERE EXISTS (SELECT 1 FROM {_KW} kw "
    "WHERE contains(c.shop_name, kw.keyword))) AS brand_matches")


def duplicate_shop_groups(spark: SparkSession, store: str) -> DataFrame:
    """Groups of shops stored more than once."""
    return model.duplicate_shop_groups(_t(spark, store, "shop"))


_VALUES = ("shop_name, region_id, address, latitude, longitude, phone, open_time, close_time, "
           "repair_type_code")
DUPLICATE_SHOP_GROUPS_SQL = (
    "SELECT min(shop_id) AS keep_shop_id, list_sort(list(shop_id)) AS shop_ids, count(*) AS copies "
    f"FROM shop GROUP BY {_VALUES} HAVING count(*) >= 2")


def dedupe_shops(spark: SparkSession, store: str) -> DataFrame:
    """The shop table with reloaded copies removed."""
    return model.dedupe_shops(_t(spark, store, "shop"))


DEDUPE_SHOPS_SQL = (f"SELECT min(shop_id) AS shop_id, {_VALUES} FROM shop GROUP BY {_VALUES}")


def upsert_shops_by_natural_key(spark: SparkSession, store: str) -> DataFrame:
    """The shop table after merging the landed rows by natural key."""
    return model.upsert_shops_by_natural_key(_t(spark, store, "shop_listings"),
                                             _t(spark, store, "shop_region"), _t(spark, store, "shop"))


_SRC = (f"(SELECT r.region_id, c.* FROM ({CLEAN_LISTINGS_SQL}) c JOIN {_ALL_REGIONS_SQL} r "
        "ON r.sido = c.sido AND r.sigungu = c.sigungu)")
_WIN = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY region_id, shop_name, address "
        f"ORDER BY landed_at DESC, source_file DESC, row_no DESC) AS rn FROM {_SRC} s) x WHERE rn = 1)")
_NK = ("s.region_id IS NOT DISTINCT FROM w.region_id AND s.shop_name IS NOT DISTINCT FROM w.shop_name "
       "AND s.address IS NOT DISTINCT FROM w.address")
_VCOLS = ["latitude", "longitude", "phone", "open_time", "close_time", "repair_type_code"]
UPSERT_SHOPS_BY_NATURAL_KEY_SQL = (
    "SELECT s.shop_id, s.shop_name, s.region_id, s.address, "
    + ", ".join(f"CASE WHEN w.source_file IS NOT NULL THEN w.{c} ELSE s.{c} END AS {c}" for c in _VCOLS)
    + ", CASE WHEN w.source_file IS NOT NULL AND ("
    + " OR ".join(f"s.{c} IS DISTINCT FROM w.{c}" for c in _VCOLS)
    + f") THEN 'updated' ELSE 'unchanged' END AS action FROM shop s LEFT JOIN {_WIN} w ON {_NK} "
    "UNION ALL SELECT (SELECT max(shop_id) FROM shop) + row_number() OVER (ORDER BY w.source_file, w.row_no), "
    "w.shop_name, w.region_id, w.address, " + ", ".join(f"w.{c}" for c in _VCOLS)
    + f", 'inserted' FROM {_WIN} w WHERE NOT EXISTS (SELECT 1 FROM shop s WHERE {_NK})")


def listings_not_in_model(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows matching no stored shop."""
    return model.listings_not_in_model(_t(spark, store, "shop_listings"), shop_view(spark, store))


LISTINGS_NOT_IN_MODEL_SQL = (
    f"SELECT c.source_file, c.row_no, c.sido, c.sigungu, c.shop_name, c.address FROM ({CLEAN_LISTINGS_SQL}) c "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({SHOP_VIEW_SQL}) v WHERE v.sido IS NOT DISTINCT FROM c.sido AND "
    "v.sigungu IS NOT DISTINCT FROM c.sigungu AND v.shop_name IS NOT DISTINCT FROM c.shop_name AND "
    "v.address IS NOT DISTINCT FROM c.address)")
