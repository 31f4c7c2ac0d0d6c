"""Jobs that change a store: region upserts, loads, full refreshes, brand
tagging, de-duplication, natural-key merges and exports.

Each reads its inputs from ``source`` and writes to ``target`` (the same store
by default).  A table that is rewritten from its own contents is first
checkpointed to the shared checkpoint folder, which cuts its lineage from the
files about to be replaced; appends never touch existing files.  Every job is
safe to run again: the second run adds or changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import brands, cleaning, model, payloads, search
from repairscope.plans.search import shop_view
from repairscope.session import materialize
from repairscope.sources import listing_pages
from repairscope.sources.csv_io import export_json_lines
from repairscope.sources.store import read_table, table_exists, write_table


def _settled(df: DataFrame) -> DataFrame:
    """Save a result once in the shared checkpoint folder so it no longer
    depends on the files it was computed from."""
    return materialize(df, "job-result")


def _table(spark: SparkSession, source: str, target: str, name: str) -> DataFrame:
    """The target's version of a table when it has one, else the source's."""
    return read_table(spark, target if table_exists(spark, target, name) else source, name)


def upsert_regions_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the region table with the landed rows' new pairs added."""
    target = target or source
    regions = model.upsert_regions(read_table(spark, source, "shop_listings"),
                                   _table(spark, source, target, "shop_region"))
    regions = _settled(regions)
    write_table(regions.drop("is_new"), target, "shop_region")
    return regions


def load_listings_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """One load: upsert regions, append the landed rows as new shops and
    write the load report.  Shops are appended as they are (no
    de-duplication), so running the load twice appends the rows twice, as a
    reload of the same files does."""
    target = target or source
    listings = read_table(spark, source, "shop_listings")
    region = _table(spark, source, target, "shop_region")
    shop = _table(spark, source, target, "shop")
    clean = _settled(cleaning.clean_listings(listings))
    report = _settled(model.load_report(listings, region, shop, read_table(spark, source, "brand"),
                                        read_table(spark, source, "brand_keyword"), clean))
    regions = _settled(model.upsert_regions_from_clean(clean, region))
    appended = _settled(model.shops_from_clean(clean, regions, shop).select(*model.SHOP_COLUMNS))
    write_table(regions.drop("is_new"), target, "shop_region")
    if not table_exists(spark, target, "shop"):
        write_table(shop, target, "shop")
    write_table(appended, target, "shop", mode="append")
    write_table(report, target, "load_report", mode="append")
    return appended


def full_refresh_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Replace the region and shop tables with ones rebuilt from the landed
    rows, ids from 1; brand tables are left as they are."""
    target = target or source
    rebuilt = _settled(model.rebuild_model(read_table(spark, source, "shop_listings")))
    regions = rebuilt.select("region_id", "sido", "sigungu").distinct()
    write_table(regions, target, "shop_region")
    write_table(rebuilt.select(*model.SHOP_COLUMNS), target, "shop")
    return rebuilt


def tag_brands_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Append the new brand links; stored links are never removed."""
    target = target or source
    links = _table(spark, source, target, "shop_brand")
    new = _settled(brands.tag_shop_brands(_table(spark, source, target, "shop"), read_table(spark, source, "brand"),
                                          read_table(spark, source, "brand_keyword"), links))
    if not table_exists(spark, target, "shop_brand"):
        write_table(_settled(links), target, "shop_brand")
    write_table(new, target, "shop_brand", mode="append")
    return new


def dedupe_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Overwrite the shop table without reloaded copies and rewrite the
    brand links onto the kept shops, each pair once."""
    target = target or source
    shop = _table(spark, source, target, "shop")
    links = _table(spark, source, target, "shop_brand")
    kept = model.dedupe_shops(shop)
    relinked = _settled(model.repoint_brand_links(shop, kept, links))
    kept = _settled(kept)
    # The links first: they can only be moved while the copies are still stored.
    write_table(relinked, target, "shop_brand")
    write_table(kept, target, "shop")
    return kept


def upsert_shops_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge the landed rows into the shop table by natural key, after
    upserting the regions."""
    target = target or source
    listings = read_table(spark, source, "shop_listings")
    region = _table(spark, source, target, "shop_region")
    merged = _settled(model.upsert_shops_by_natural_key(listings, region, _table(spark, source, target, "shop")))
    regions = _settled(model.upsert_regions(listings, region))
    write_table(regions.drop("is_new"), target, "shop_region")
    write_table(merged.drop("action"), target, "shop")
    return merged


def download_manifest_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the download plan, error rows included."""
    target = target or source
    links = listing_pages.extract_listing_links(read_table(spark, source, "listing_pages"))
    manifest = payloads.build_download_manifest(links, read_table(spark, source, "file_responses"))
    write_table(manifest, target, "download_manifest")
    return manifest


def export_shop_view_job(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the shop view as JSON Lines: one object per shop, nulls kept,
    non-ASCII text unescaped."""
    exported = search.export_shop_view_json(shop_view(spark, source))
    export_json_lines(exported, path)
    return exported


