"""Jobs that check landed shops, publish those in business, and replay what was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import districts, history, placement
from repairscope.session import materialize, scratch_path
from repairscope.sources.store import read_table, write_table


def validate_listing_positions(spark: SparkSession, store: str, target: str | None = None) -> DataFrame:
    """Whether each landed shop stands in the district it was reported for.  Those that
    don't are written to the table ``misplaced_listings`` of ``target``, by default a new
    store in the checkpoint folder."""
    judged = materialize(districts.validate_listing_positions(
        *(read_table(spark, store, name) for name in ("shop_listings", "shop_region", "district_area"))), "listing-positions")
    write_table(judged.where("verdict <> 'inside'"), target or scratch_path(spark, "quarantine"), "misplaced_listings")
    return judged


def match_misspelt_districts(spark: SparkSession, store: str) -> DataFrame:
    """Stored districts that the unknown district names of landed files most likely mean."""
    return districts.match_misspelt_districts(read_table(spark, store, "shop_listings"), read_table(spark, store, "shop_region"))


def recover_listing_coordinates(spark: SparkSession, store: str) -> DataFrame:
    """Positions for landed shops without coordinates, from shops on the same street or in the same district."""
    return placement.recover_listing_coordinates(read_table(spark, store, "shop_listings"))


def publish_open_directory(spark: SparkSession, store: str, target: str | None = None) -> DataFrame:
    """Shops still in business by their newest landed row.  They are written to the table
    ``open_directory`` of ``target``, by default a new store in the checkpoint folder, and the
    others with the reason to ``left_out_shops``."""
    target = target or scratch_path(spark, "published")
    directory, left_out = history.publish_open_directory(*(read_table(spark, store, name) for name in ("shop_listings", "brand", "brand_keyword")))
    directory = materialize(directory, "open-directory")
    write_table(directory, target, "open_directory")
    write_table(left_out, target, "left_out_shops")
    return directory


def replay_requests_as_known(spark: SparkSession, store: str) -> DataFrame:
    """Every past search answered with the shops that had landed when it was received."""
    return history.replay_requests_as_known(read_table(spark, store, "shop_listings"), read_table(spark, store, "search_requests"))
