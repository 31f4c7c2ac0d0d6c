"""Shop names: almost equal ones within a district, and frequent words that no brand covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.operators import brands


def similar_shop_names(shop: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of different names in one district that share at least ``percent`` of their
    pairs of neighbouring characters: (region_id, name_a, name_b, similarity, shops_a, shops_b).

    White space and the case of A to Z don't count.  Null names and those of one
    character are left out.  Two sets of pairs that similar have one of their rarest
    members in common (as many as the larger set may have alone, and one more), so
    names only meet in a join on those, rarest in the district first."""
    name = F.translate(F.regexp_replace("shop_name", r"(?U)\s", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    names = shop.select("region_id", name.alias("name")).where(F.char_length("name") >= 2).groupBy("region_id", "name").agg(
        F.count(F.lit(1)).alias("shops"))
    names = names.withColumn("pairs", F.expr("array_distinct(transform(sequence(1, char_length(name) - 1), i -> substring(name, i, 2)))"))
    each = names.select("region_id", "name", "shops", F.explode("pairs").alias("pair"))
    uses = each.groupBy("region_id", "pair").agg(F.count(F.lit(1)).alias("uses"))
    ranked = each.join(uses, ["region_id", "pair"]).groupBy("region_id", "name").agg(
        F.first("shops").alias("shops"), F.sort_array(F.collect_list(F.struct("uses", "pair")))["pair"].alias("pairs"))  # one name's pairs
    size = F.size("pairs")
    kept = ranked.select("*", F.posexplode(F.slice("pairs", 1, (size - F.ceil(size * percent / 100) + 1).cast("int"))).alias("at", "pair"))
    a, b = (kept.select("region_id", "pair", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "shops", "pairs", "at")]) for side in "ab")
    # Names that meet are far more than similar ones, so they are compared where they meet, and
    # only at the first pair that they share.  The later it stands, the fewer can follow.
    both = F.size("pairs_a") + F.size("pairs_b")
    most = F.least(F.size("pairs_a") - F.col("at_a"), F.size("pairs_b") - F.col("at_b"))
    met = a.join(b, ["region_id", "pair"]).where((F.col("name_a") < F.col("name_b")) & (most * (100 + percent) >= both * percent))
    common = F.array_intersect("pairs_a", "pairs_b")
    shared = F.size(common)
    return met.where((shared * (100 + percent) >= both * percent) & (common[0] == F.col("pair"))).select(
        "region_id", "name_a", "name_b", (shared / (both - shared)).alias("similarity"), "shops_a", "shops_b")


def new_brand_words(shop: DataFrame, brand: DataFrame, keyword: DataFrame, per_thousand: int = 5) -> DataFrame:
    """Words that at least ``per_thousand`` of a thousand shops without a brand keyword have in
    their name: (word, shops).

    Words are runs of letters and digits, case kept; one that a name repeats counts once.
    The counts are exact: they are partial aggregates, so a common word costs one row a task."""
    named = shop.where("shop_name is not null").select("shop_id", "shop_name")
    keywords = brands.match_keywords(brands.brand_keywords(brand, keyword))
    free = named.join(brands.keyword_matches(named, keywords).select("shop_id").distinct(), "shop_id", "left_anti")
    words = free.select(F.explode(F.array_distinct(F.regexp_extract_all("shop_name", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))).alias("word"))
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("shops"))
    return counted.where(F.col("shops") * 1000 >= free.agg(F.count(F.lit(1))).scalar() * per_thousand)
