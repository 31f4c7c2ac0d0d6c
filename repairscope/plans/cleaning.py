"""Cleaning jobs over landed listing rows and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.operators import cleaning
from repairscope.plans.sql_snippets import (CLEAN_LISTINGS_SQL, address_sql, decimal_sql, hours_sql,
                                             sido_sql, sigungu_sql, type_code_sql)
from repairscope.sources.store import read_table


def _listings(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "shop_listings")


def normalize_hours(spark: SparkSession, store: str) -> DataFrame:
    """Raw opening and closing hours of every landed row as seconds."""
    return cleaning.normalize_hours(_listings(spark, store))


NORMALIZE_HOURS_SQL = (f"SELECT source_file, row_no, open_raw, close_raw, {hours_sql('open_raw')} AS open_time, "
                       f"{hours_sql('close_raw')} AS close_time FROM shop_listings")


def merge_address(spark: SparkSession, store: str) -> DataFrame:
    """One address per landed row, road address preferred."""
    return cleaning.merge_address(_listings(spark, store))


MERGE_ADDRESS_SQL = (f"SELECT source_file, row_no, road_address, lot_address, "
                     f"{address_sql('road_address', 'lot_address')} AS address FROM shop_listings")


def default_repair_type(spark: SparkSession, store: str) -> DataFrame:
    """Integer repair-type codes of landed rows, 99 when unreadable."""
    return cleaning.default_repair_type(_listings(spark, store))


DEFAULT_REPAIR_TYPE_SQL = (f"SELECT source_file, row_no, repair_type_raw, "
                           f"{type_code_sql('repair_type_raw')} AS repair_type_code FROM shop_listings")


def drop_missing_coordinates(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows whose coordinates both parse, as doubles."""
    return cleaning.drop_missing_coordinates(_listings(spark, store))


DROP_MISSING_COORDINATES_SQL = (
    f"SELECT source_file, row_no, {decimal_sql('latitude')} AS latitude, {decimal_sql('longitude')} AS longitude "
    f"FROM shop_listings WHERE {decimal_sql('latitude')} IS NOT NULL AND {decimal_sql('longitude')} IS NOT NULL")


def clean_listings(spark: SparkSession, store: str) -> DataFrame:
    """Typed shop records from landed rows, ready for any store."""
    return cleaning.clean_listings(_listings(spark, store))


CLEAN_LISTINGS_SQL = (
    "SELECT source_file, row_no, sido, sigungu, shop_name, address, latitude, longitude, phone, "
    f"open_time, close_time, repair_type_code FROM ({CLEAN_LISTINGS_SQL}) c")


def region_from_filename(spark: SparkSession, store: str) -> DataFrame:
    """Province and district of each landed CSV file."""
    return cleaning.region_from_filename(read_table(spark, store, "source_files"))


REGION_FROM_FILENAME_SQL = (
    "SELECT path, source_file, " + sido_sql("source_file") + " AS sido, " + sigungu_sql("source_file")
    + " AS sigungu FROM (SELECT path, regexp_extract(path, '[^/]*$') AS source_file FROM source_files) f "
    "WHERE ends_with(source_file, '.csv')")


def distinct_regions(spark: SparkSession, store: str) -> DataFrame:
    """Distinct region pairs of landed rows in first-seen order."""
    return cleaning.distinct_regions(_listings(spark, store))


DISTINCT_REGIONS_SQL = (
    "SELECT sido, sigungu, first_source_file, first_row_no, "
    "CAST(row_number() OVER (ORDER BY first_source_file, first_row_no) AS INTEGER) AS seen_order FROM ("
    "SELECT sido, sigungu, arg_min(source_file, (source_file, row_no)) AS first_source_file, "
    "arg_min(row_no, (source_file, row_no)) AS first_row_no "
    f"FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY sido, sigungu) g")


def attach_region_id(spark: SparkSession, store: str) -> DataFrame:
    """Stored region id of each landed row with coordinates."""
    return cleaning.attach_region_id(_listings(spark, store), read_table(spark, store, "shop_region"))


ATTACH_REGION_ID_SQL = (
    f"SELECT c.source_file, c.row_no, c.sido, c.sigungu, r.region_id FROM ({CLEAN_LISTINGS_SQL}) c "
    "JOIN shop_region r ON r.sido = c.sido AND r.sigungu = c.sigungu")


def repeated_landed_rows(spark: SparkSession, store: str) -> DataFrame:
    """Landed rows that arrived more than once."""
    return cleaning.repeated_landed_rows(_listings(spark, store))


REPEATED_LANDED_ROWS_SQL = (
    "SELECT source_file, row_no, sum(n) AS copies, count(*) = 1 AS identical FROM "
    "(SELECT *, count(*) AS n FROM shop_listings GROUP BY ALL) d "
    "GROUP BY source_file, row_no HAVING sum(n) > 1")


def listing_quality_by_file(spark: SparkSession, store: str) -> DataFrame:
    """Per landed file, rows and what each cleaning rule does to them."""
    return cleaning.listing_quality_by_file(_listings(spark, store))


LISTING_QUALITY_BY_FILE_SQL = (
    "SELECT s.source_file, rows, no_coordinates, no_address, type_defaulted, bad_open, bad_close, "
    "no_phone, rows - distinct_rows AS repeated FROM ("
    "SELECT source_file, count(*) AS rows, "
    f"count(*) FILTER (WHERE {decimal_sql('latitude')} IS NULL OR {decimal_sql('longitude')} IS NULL) AS no_coordinates, "
    f"count(*) FILTER (WHERE {address_sql('road_address', 'lot_address')} IS NULL) AS no_address, "
    f"count(*) FILTER (WHERE {decimal_sql('repair_type_raw')} IS NULL) AS type_defaulted, "
    f"count(*) FILTER (WHERE open_raw IS NOT NULL AND {hours_sql('open_raw')} IS NULL) AS bad_open, "
    f"count(*) FILTER (WHERE close_raw IS NOT NULL AND {hours_sql('close_raw')} IS NULL) AS bad_close, "
    "count(*) FILTER (WHERE phone IS NULL OR phone = '') AS no_phone FROM shop_listings GROUP BY source_file) s "
    "JOIN (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM shop_listings) d "
    "GROUP BY source_file) d ON s.source_file = d.source_file")
