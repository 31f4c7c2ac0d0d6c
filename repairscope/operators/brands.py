"""Brand keywords, keyword matching against shop names, brand tagging and the
checks on stored shop-brand links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def brand_keywords(brand: DataFrame, keyword: DataFrame) -> DataFrame:
    """Inner join of brands and their keywords: repeats and null keywords stay,
    brands without keywords and keywords of unknown brands drop."""
    return brand.select("brand_id", "brand_name").join(
        keyword.select("brand_id", "keyword"), "brand_id").select("brand_id", "brand_name", "keyword")


def keywords_by_brand(brand_kw: DataFrame) -> DataFrame:
    """Each brand's non-null keywords in code-point order, repeats kept, with
    the number of its keyword rows (nulls included)."""
    return brand_kw.groupBy("brand_id").agg(
        F.sort_array(F.collect_list("keyword")).alias("keywords"),
        F.count(F.lit(1)).alias("n_rows"))


def match_keywords(brand_kw: DataFrame) -> DataFrame:
    """The distinct non-null (brand_id, keyword) pairs used for matching."""
    return brand_kw.where(F.col("keyword").isNotNull()).select("brand_id", "keyword").distinct()


def keyword_matches(shops: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every (shop_id, brand_id, keyword) where the keyword is a literal,
    case-sensitive substring of the shop name.

    A substring test is a theta join; instead of a nested loop over shops and
    keywords, every start position of every name is keyed by the character
    there and joined on a keyword's first character, then verified exactly
    with ``substring``.  The extra position after the last character carries
    the empty key, which matches empty keywords (contained in every name).
    This is an equi-join, so it scales with the number of keywords too; the
    keyword side is a dimension that Spark broadcasts when small.
    """
    names = shops.where(F.col("shop_name").isNotNull()).select("shop_id", "shop_name")
    starts = names.select("shop_id", "shop_name", F.explode(
        F.sequence(F.lit(1), F.char_length("shop_name") + 1)).alias("pos"))
    starts = starts.withColumn("first_char", F.substring("shop_name", F.col("pos"), 1))
    kws = keywords.select("brand_id", "keyword", F.substring("keyword", 1, 1).alias("first_char"),
                          F.char_length("keyword").alias("kw_len"))
    hits = starts.join(kws, "first_char").where(
        F.substring(F.col("shop_name"), F.col("pos"), F.col("kw_len")) == F.col("keyword"))
    return hits.select("shop_id", "brand_id", "keyword").distinct()


def chosen_brands(matches: DataFrame) -> DataFrame:
    """The tagging rule: each matching shop takes its lowest brand_id (0 is a
    real id).  A partial aggregate, so hot shops combine map-side."""
    return matches.groupBy("shop_id").agg(F.min("brand_id").alias("brand_id"))


def tag_shop_brands(shops: DataFrame, brand: DataFrame, keyword: DataFrame,
                    shop_brand: DataFrame) -> DataFrame:
    """New links: each shop's chosen brand, unless that pair is already stored."""
    kws = match_keywords(brand_keywords(brand, keyword))
    chosen = chosen_brands(keyword_matches(shops, kws))
    return chosen.join(shop_brand.select("shop_id", "brand_id"), ["shop_id", "brand_id"], "left_anti")


def brand_match_candidates(shops: DataFrame, brand: DataFrame, keyword: DataFrame) -> DataFrame:
    return keyword_matches(shops, match_keywords(brand_keywords(brand, keyword)))


def brand_conflicts(candidates: DataFrame) -> DataFrame:
    """Shops matching keywords of two or more brands, with the chosen brand."""
    per_shop = candidates.groupBy("shop_id").agg(F.sort_array(F.collect_set("brand_id")).alias("brand_ids"))
    return per_shop.where(F.size("brand_ids") >= 2).select(
        "shop_id", "brand_ids", F.array_min("brand_ids").alias("chosen_brand_id"))


def keyword_hit_counts(shops: DataFrame, brand: DataFrame, keyword: DataFrame) -> DataFrame:
    """Per keyword pair: shops whose name contains it, and how many of those
    its brand wins under the lowest-id rule.  Pairs matching nothing count 0."""
    kws = match_keywords(brand_keywords(brand, keyword))
    matches = keyword_matches(shops, kws)
    winners = chosen_brands(matches).withColumnRenamed("brand_id", "winner")
    scored = matches.join(winners, "shop_id").groupBy("brand_id", "keyword").agg(
        F.count(F.lit(1)).alias("shops"),
        F.count_if(F.col("winner") == F.col("brand_id")).alias("won"))
    return kws.join(scored, ["brand_id", "keyword"], "left").select(
        "brand_id", "keyword", F.coalesce("shops", F.lit(0)).alias("shops"),
        F.coalesce("won", F.lit(0)).alias("won"))


def brand_share_by_region(shops: DataFrame, shop_brand: DataFrame, brand: DataFrame) -> DataFrame:
    """Per province and brand: linked shops, all shops of the province and
    their ratio."""
    links = shop_brand.select("shop_id", "brand_id").join(brand.select("brand_id"), "brand_id", "left_semi")
    linked = (links.join(shops.select("shop_id", "sido"), "shop_id")
              .groupBy("sido", "brand_id").agg(F.count_distinct("shop_id").alias("linked")))
    totals = shops.groupBy("sido").agg(F.count(F.lit(1)).alias("shops"))
    return linked.join(totals, "sido").select(
        "sido", "brand_id", "linked", "shops", (F.col("linked") / F.col("shops")).alias("share"))


def orphan_brand_links(shop_brand: DataFrame, shop: DataFrame, brand: DataFrame) -> DataFrame:
    """Stored links whose shop or brand no longer exists."""
    shops = shop.select("shop_id").distinct().withColumn("_shop", F.lit(True))
    brands = brand.select("brand_id").distinct().withColumn("_brand", F.lit(True))
    j = shop_brand.select("shop_id", "brand_id").join(shops, "shop_id", "left").join(brands, "brand_id", "left")
    missing = (F.when(F.col("_shop").isNull() & F.col("_brand").isNull(), F.lit("both"))
               .when(F.col("_shop").isNull(), F.lit("shop"))
               .when(F.col("_brand").isNull(), F.lit("brand")))
    return j.select("shop_id", "brand_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def stale_brand_links(shop_brand: DataFrame, shop: DataFrame, brand: DataFrame,
                      keyword: DataFrame) -> DataFrame:
    """Stored links of existing shops that the current keywords would not
    produce, with the brand the rule picks now (null when none matches)."""
    kws = match_keywords(brand_keywords(brand, keyword))
    current = chosen_brands(keyword_matches(shop, kws)).withColumnRenamed("brand_id", "current_brand_id")
    links = shop_brand.select("shop_id", "brand_id").join(shop.select("shop_id"), "shop_id", "left_semi")
    j = links.join(current, "shop_id", "left")
    return j.where(~F.col("brand_id").eqNullSafe(F.col("current_brand_id"))).select(
        "shop_id", "brand_id", "current_brand_id")
