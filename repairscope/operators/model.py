"""Loading landed rows into the relational model: region get-or-create, shop
appends with surrogate ids, full refresh, natural-key upsert, de-duplication
of reloaded shops, and the load report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repairscope.functions import hours
from repairscope.operators import brands, cleaning
from repairscope.operators.ordering import assign_positions
from repairscope.session import materialize
from repairscope.sources.store import SHOP_COLUMNS

SHOP_VALUE_COLUMNS = [c for c in SHOP_COLUMNS if c != "shop_id"]


def _next_id(table: DataFrame, id_col: str) -> Column:
    """max(id) + 1 of a table as a scalar subquery (1 for an empty table)."""
    return F.coalesce(table.agg(F.max(id_col)).scalar(), F.lit(0)) + 1


def first_seen_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (sido, sigungu) with the first (source_file, row_no)."""
    firsts = clean.groupBy("sido", "sigungu").agg(F.min(F.struct("source_file", "row_no")).alias("first"))
    return firsts.select("sido", "sigungu", F.col("first.source_file").alias("first_source_file"),
                         F.col("first.row_no").alias("first_row_no"))


def upsert_regions_from_clean(clean: DataFrame, region: DataFrame) -> DataFrame:
    """Stored regions unchanged plus one new row per unseen pair, numbered
    from max(region_id) + 1 in first-occurrence order; ``is_new`` marks them.
    Running it again on its own result adds nothing."""
    stored = region.select("region_id", "sido", "sigungu")
    new_pairs = first_seen_pairs(clean).join(stored, ["sido", "sigungu"], "left_anti")
    numbered = assign_positions(new_pairs, ["first_source_file", "first_row_no", "sido", "sigungu"],
                                "region_id", start=_next_id(stored, "region_id"))
    added = numbered.select("region_id", "sido", "sigungu", F.lit(True).alias("is_new"))
    return stored.withColumn("is_new", F.lit(False)).unionByName(added)


def upsert_regions(listings: DataFrame, region: DataFrame) -> DataFrame:
    return upsert_regions_from_clean(cleaning.region_pairs(listings), region)


def shops_from_clean(clean: DataFrame, regions: DataFrame, shop: DataFrame) -> DataFrame:
    """Typed shop rows for cleaned landed rows: region ids by exact pair and
    shop ids from max(shop_id) + 1 in (source_file, row_no) order."""
    r = regions.select("region_id", "sido", "sigungu")
    joined = clean.join(r, ["sido", "sigungu"])
    return assign_positions(joined, ["source_file", "row_no"], "shop_id", start=_next_id(shop, "shop_id"))


def load_listings_into_model(listings: DataFrame, region: DataFrame, shop: DataFrame) -> DataFrame:
    """The shop rows one load appends (no de-duplication of shops)."""
    clean = materialize(cleaning.clean_listings(listings), "clean-listings")
    regions = upsert_regions_from_clean(clean, region)
    return shops_from_clean(clean, regions, shop).select(*SHOP_COLUMNS)


def rebuild_model(listings: DataFrame) -> DataFrame:
    """Region and shop rows rebuilt from scratch: ids start at 1."""
    spark = listings.sparkSession
    clean = materialize(cleaning.clean_listings(listings), "clean-listings")
    empty_regions = spark.createDataFrame([], "region_id long, sido string, sigungu string")
    empty_shops = spark.createDataFrame([], "shop_id long")
    regions = upsert_regions_from_clean(clean, empty_regions)
    out = shops_from_clean(clean, regions, empty_shops)
    return out.select("shop_id", "shop_name", "region_id", "sido", "sigungu", "address", "latitude",
                      "longitude", "phone", "open_time", "close_time", "repair_type_code")


def load_report(listings: DataFrame, region: DataFrame, shop: DataFrame, brand: DataFrame,
                keyword: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One row of counts for one load; every count is a scalar aggregate.
    ``clean`` is the load's cleaned rows, where the caller has them."""
    spark = listings.sparkSession
    clean = clean or materialize(cleaning.clean_listings(listings), "clean-listings")
    pairs = clean.select("sido", "sigungu").distinct()
    new_pairs = pairs.join(region.select("sido", "sigungu"), ["sido", "sigungu"], "left_anti")
    kw_rows = brands.brand_keywords(brand, keyword)
    kws = brands.match_keywords(kw_rows)
    # Appended rows become distinct shops; a per-evaluation unique key stands
    # in for the ids they will get.
    appended = clean.select(F.monotonically_increasing_id().alias("shop_id"), "shop_name")
    stored_hits = brands.keyword_matches(shop.select("shop_id", "shop_name"), kws).select("shop_id").distinct()
    new_hits = brands.keyword_matches(appended, kws).select("shop_id").distinct()
    matches = stored_hits.agg(F.count(F.lit(1))).scalar() + new_hits.agg(F.count(F.lit(1))).scalar()
    rows = listings.agg(F.count(F.lit(1))).scalar()
    kept = clean.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        rows.alias("rows_landed"), (rows - kept).alias("rows_dropped"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("regions_in_batch"),
        new_pairs.agg(F.count(F.lit(1))).scalar().alias("new_regions"),
        kw_rows.agg(F.count(F.lit(1))).scalar().alias("keywords"),
        kept.alias("shops_appended"),
        matches.alias("brand_matches"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def duplicate_shop_groups(shop: DataFrame) -> DataFrame:
    """Groups of shops equal in every column but the id (nulls equal)."""
    groups = shop.groupBy(*SHOP_VALUE_COLUMNS).agg(
        F.min("shop_id").alias("keep_shop_id"), F.sort_array(F.collect_list("shop_id")).alias("shop_ids"),
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("keep_shop_id", "shop_ids", "copies")


def dedupe_shops(shop: DataFrame) -> DataFrame:
    """One row per group of identical shops, keeping the lowest id.  Grouping
    on all value columns with a partial minimum keeps even a group holding a
    large share of rows to one row per map task before the shuffle."""
    kept = shop.groupBy(*SHOP_VALUE_COLUMNS).agg(F.min("shop_id").alias("shop_id"))
    return kept.select(*SHOP_COLUMNS)


def repoint_brand_links(shop: DataFrame, kept: DataFrame, shop_brand: DataFrame) -> DataFrame:
    """Links moved from dropped copies to the kept shop of their group, each
    (shop_id, brand_id) once."""
    link_shops = shop.join(shop_brand.select("shop_id").distinct(), "shop_id", "left_semi")
    k = kept.withColumnRenamed("shop_id", "keep_id")
    mapping = link_shops.join(k, _null_safe_on(link_shops, k, SHOP_VALUE_COLUMNS)).select(
        link_shops["shop_id"], F.col("keep_id"))
    moved = shop_brand.join(mapping, "shop_id", "left").select(
        F.coalesce("keep_id", "shop_id").alias("shop_id"), "brand_id")
    return moved.distinct()


NATURAL_KEY = ["region_id", "shop_name", "address"]


def upsert_shops_by_natural_key(listings: DataFrame, region: DataFrame, shop: DataFrame) -> DataFrame:
    """Merge landed rows into the shop table by (region_id, shop_name,
    address), nulls equal.  Per key the latest landed row wins (ties to the
    largest (source_file, row_no)); matching shops take its values, keys
    matching no shop are inserted with new ids."""
    # The cleaned rows feed the region numbering, the per-key winners and the
    # merge; they are saved once in the shared checkpoint folder rather than
    # cleaned three times.
    typed = materialize(cleaning.clean_listings(listings, carry=("landed_at",)), "merge-rows")
    regions = upsert_regions_from_clean(typed, region)
    src = typed.join(regions.select("region_id", "sido", "sigungu"), ["sido", "sigungu"])
    value_cols = ["latitude", "longitude", "phone", "open_time", "close_time", "repair_type_code"]
    winners = src.groupBy(*NATURAL_KEY).agg(F.max(F.struct(
        "landed_at", "source_file", "row_no", *value_cols)).alias("w"))
    winners = winners.select(*NATURAL_KEY, *[F.col(f"w.{c}").alias(c) for c in
                                             ["source_file", "row_no", *value_cols]])
    w = winners.alias("w")
    s = shop.alias("s")
    on = None
    for c in NATURAL_KEY:
        term = F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}"))
        on = term if on is None else on & term
    merged = s.join(w, on, "left")
    has = F.col("w.source_file").isNotNull()
    changed = None
    for c in value_cols:
        term = ~F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}"))
        changed = term if changed is None else changed | term
    out_cols = []
    for c in SHOP_COLUMNS:
        if c in value_cols:
            out_cols.append(F.when(has, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out_cols.append(F.col(f"s.{c}").alias(c))
    action = F.when(has & changed, F.lit("updated")).otherwise(F.lit("unchanged"))
    updated = merged.select(*out_cols, action.alias("action"))
    stored_keys = shop.select(*[F.col(c).alias(f"k_{c}") for c in NATURAL_KEY]).distinct()
    key_on = None
    for c in NATURAL_KEY:
        term = winners[c].eqNullSafe(stored_keys[f"k_{c}"])
        key_on = term if key_on is None else key_on & term
    fresh = winners.join(stored_keys, key_on, "left_anti")
    inserted = assign_positions(fresh, ["source_file", "row_no"], "shop_id", start=_next_id(shop, "shop_id"))
    inserted = inserted.select(*SHOP_COLUMNS, F.lit("inserted").alias("action"))
    return updated.unionByName(inserted)


def listings_not_in_model(listings: DataFrame, shops_view: DataFrame) -> DataFrame:
    """Cleaned landed rows matching no stored shop by province, district,
    name and address (nulls equal)."""
    clean = cleaning.clean_listings(listings).select("source_file", "row_no", "sido", "sigungu",
                                                     "shop_name", "address")
    keys = ["sido", "sigungu", "shop_name", "address"]
    view = shops_view.select(*keys).distinct()
    return clean.join(view, _null_safe_on(clean, view, keys), "left_anti")


def directory_from_records(records: DataFrame, brand: DataFrame, keyword: DataFrame) -> DataFrame:
    """A new directory from consolidated file records: typed shops with coordinates,
    each with its district and, if a keyword is in its name, its brand.

    Shops are numbered from 1 by file path and record.  Districts are numbered from 1
    by their first shop.  The order in which files are read changes nothing."""
    typed = cleaning.with_coordinates(records)
    typed = hours.with_hour_seconds(typed, {"open_raw": "open_time", "close_raw": "close_time"})
    typed = cleaning.with_type_code(typed)
    shops = assign_positions(typed, ["path", "row_no"], "shop_id")
    pair = ["sido", "sigungu"]
    regions = assign_positions(shops.groupBy(*pair).agg(F.min("shop_id").alias("first")), ["first"], "region_id")
    keywords = brands.match_keywords(brands.brand_keywords(brand, keyword))
    chosen = brands.chosen_brands(brands.keyword_matches(shops, keywords))
    # A district's name is never null, as it comes from the file's name.
    out = shops.join(regions.select(*pair, "region_id"), pair).join(chosen, "shop_id", "left")
    return out.select("shop_id", "region_id", *pair, "shop_name", "address", "latitude", "longitude", "phone",
                      "open_time", "close_time", "repair_type_code", "brand_id")
