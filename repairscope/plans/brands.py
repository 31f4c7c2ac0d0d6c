"""Brand jobs: keyword tables, keyword matching, tagging and link checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import brands, names
from repairscope.plans.search import shop_view
from repairscope.plans.sql_snippets import SHOP_VIEW_SQL
from repairscope.sources.store import read_table


def _t(spark, store, name):
    return read_table(spark, store, name)


def brand_keywords(spark: SparkSession, store: str) -> DataFrame:
    """Brands joined to their name keywords."""
    return brands.brand_keywords(_t(spark, store, "brand"), _t(spark, store, "brand_keyword"))


BRAND_KEYWORDS_SQL = ("SELECT b.brand_id, b.brand_name, k.keyword FROM brand b "
                      "JOIN brand_keyword k ON b.brand_id = k.brand_id")

_KW_SQL = ("(SELECT DISTINCT b.brand_id, k.keyword FROM brand b JOIN brand_keyword k "
           "ON b.brand_id = k.brand_id WHERE k.keyword IS NOT NULL)")
_MATCH_SQL = (f"(SELECT s.shop_id, kw.brand_id, kw.keyword FROM shop s JOIN {_KW_SQL} kw "
              "ON contains(s.shop_name, kw.keyword))")


def keywords_by_brand(spark: SparkSession, store: str) -> DataFrame:
    """Keyword list of each brand that has keywords."""
    return brands.keywords_by_brand(brand_keywords(spark, store))


KEYWORDS_BY_BRAND_SQL = (
    "SELECT brand_id, coalesce(list_sort(list(keyword) FILTER (WHERE keyword IS NOT NULL)), []) AS keywords, "
    f"count(*) AS n_rows FROM ({BRAND_KEYWORDS_SQL}) j GROUP BY brand_id")


def brand_match_candidates(spark: SparkSession, store: str) -> DataFrame:
    """Every brand keyword found in every shop name."""
    return brands.brand_match_candidates(_t(spark, store, "shop"), _t(spark, store, "brand"),
                                         _t(spark, store, "brand_keyword"))


BRAND_MATCH_CANDIDATES_SQL = f"SELECT * FROM {_MATCH_SQL} m"


def brand_conflicts(spark: SparkSession, store: str) -> DataFrame:
    """Shops matching keywords of two or more brands."""
    return brands.brand_conflicts(brand_match_candidates(spark, store))


BRAND_CONFLICTS_SQL = (
    "SELECT shop_id, list_sort(list(DISTINCT brand_id)) AS brand_ids, min(brand_id) AS chosen_brand_id "
    f"FROM {_MATCH_SQL} m GROUP BY shop_id HAVING count(DISTINCT brand_id) >= 2")


def keyword_hit_counts(spark: SparkSession, store: str) -> DataFrame:
    """Shops each keyword matches and how many its brand wins."""
    return brands.keyword_hit_counts(_t(spark, store, "shop"), _t(spark, store, "brand"),
                                     _t(spark, store, "brand_keyword"))


KEYWORD_HIT_COUNTS_SQL = (
    "SELECT kw.brand_id, kw.keyword, count(m.shop_id) AS shops, count(m.shop_id) FILTER "
    "(WHERE w.winner = kw.brand_id) AS won "
    f"FROM {_KW_SQL} kw LEFT JOIN {_MATCH_SQL} m ON m.brand_id = kw.brand_id AND m.keyword = kw.keyword "
    f"LEFT JOIN (SELECT shop_id, min(brand_id) AS winner FROM {_MATCH_SQL} x GROUP BY shop_id) w "
    "ON w.shop_id = m.shop_id GROUP BY kw.brand_id, kw.keyword")


def tag_shop_brands(spark: SparkSession, store: str) -> DataFrame:
    """New brand links for stored shops by keyword in the name."""
    return brands.tag_shop_brands(_t(spark, store, "shop"), _t(spark, store, "brand"),
                                  _t(spark, store, "brand_keyword"), _t(spark, store, "shop_brand"))


TAG_SHOP_BRANDS_SQL = (
    f"SELECT shop_id, min(brand_id) AS brand_id FROM {_MATCH_SQL} m GROUP BY shop_id "
    "EXCEPT SELECT shop_id, brand_id FROM shop_brand")


def brand_share_by_region(spark: SparkSession, store: str) -> DataFrame:
    """Per province, linked shops and share of each brand."""
    return brands.brand_share_by_region(shop_view(spark, store), _t(spark, store, "shop_brand"),
                                        _t(spark, store, "brand"))


BRAND_SHARE_BY_REGION_SQL = (
    "SELECT l.sido, l.brand_id, l.linked, t.shops, l.linked / t.shops AS share FROM "
    f"(SELECT v.sido, sb.brand_id, count(DISTINCT sb.shop_id) AS linked FROM shop_brand sb JOIN ({SHOP_VIEW_SQL}) v "
    "ON v.shop_id = sb.shop_id WHERE sb.brand_id IN (SELECT brand_id FROM brand) GROUP BY 1, 2) l "
    f"JOIN (SELECT sido, count(*) AS shops FROM ({SHOP_VIEW_SQL}) v GROUP BY sido) t ON t.sido = l.sido")


def orphan_brand_links(spark: SparkSession, store: str) -> DataFrame:
    """Stored links to missing shops or brands."""
    return brands.orphan_brand_links(_t(spark, store, "shop_brand"), _t(spark, store, "shop"),
                                     _t(spark, store, "brand"))


ORPHAN_BRAND_LINKS_SQL = (
    "SELECT shop_id, brand_id, CASE WHEN ns AND nb THEN 'both' WHEN ns THEN 'shop' ELSE 'brand' END AS missing "
    "FROM (SELECT sb.shop_id, sb.brand_id, sb.shop_id NOT IN (SELECT shop_id FROM shop) AS ns, "
    "sb.brand_id NOT IN (SELECT brand_id FROM brand) AS nb FROM shop_brand sb) x WHERE ns OR nb")


def stale_brand_links(spark: SparkSession, store: str) -> DataFrame:
    """Stored links the current keywords would not produce."""
    return brands.stale_brand_links(_t(spark, store, "shop_brand"), _t(spark, store, "shop"),
                                    _t(spark, store, "brand"), _t(spark, store, "brand_keyword"))


STALE_BRAND_LINKS_SQL = (
    "SELECT sb.shop_id, sb.brand_id, c.current_brand_id FROM shop_brand sb "
    f"LEFT JOIN (SELECT shop_id, min(brand_id) AS current_brand_id FROM {_MATCH_SQL} m GROUP BY shop_id) c "
    "ON c.shop_id = sb.shop_id WHERE sb.shop_id IN (SELECT shop_id FROM shop) "
    "AND sb.brand_id IS DISTINCT FROM c.current_brand_id")


def new_brand_words(spark: SparkSession, store: str) -> DataFrame:
    """Words shared by many shop names that no brand keyword covers."""
    return names.new_brand_words(*(read_table(spark, store, name) for name in ("shop", "brand", "brand_keyword")))


def similar_shop_names(spark: SparkSession, store: str) -> DataFrame:
    """Almost equal shop names within a district, to find misspelt repeats."""
    return names.similar_shop_names(read_table(spark, store, "shop"))
