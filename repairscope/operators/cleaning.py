"""Cleaning of landed municipal rows: regions from file names, merged
addresses, repair-type codes, hours, coordinates, and per-file quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.functions import codes, hours, region
from repairscope.functions.text import (MISSING_ADDRESS_TOKENS, decimal_of_stripped, null_if_in, strip_ws,
                                        with_stripped)
from repairscope.operators.ordering import assign_positions

# Landed administrative columns that the model does not carry: registration
# date, area, business status, closure date, suspension start and end,
# authority name and phone, as-of date; plus the two source address columns
# once merged.  Both the engine names and the source headers are listed.
ADMIN_COLUMNS = ["registered_on", "area", "business_status", "closed_on", "suspended_from",
                 "suspended_to", "authority_name", "authority_phone", "as_of_date"]
ADMIN_HEADERS = ["사업등록일자", "면적", "영업상태", "폐업일자", "휴업시작일자", "휴업종료일자",
                 "관리기관명", "관리기관전화번호", "데이터기준일자"]
ADDRESS_COLUMNS = ["road_address", "lot_address"]
ADDRESS_HEADERS = ["소재지도로명주소", "소재지지번주소"]

CLEAN_COLUMNS = ["source_file", "row_no", "sido", "sigungu", "shop_name", "address", "latitude",
                 "longitude", "phone", "open_time", "close_time", "repair_type_code"]


def with_region(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add sido and sigungu derived from a base file name column.  The name is
    split once in its own projection and both levels read the pieces."""
    parts = F.split(F.replace(F.col(name_col), F.lit(".csv"), F.lit("")), "_", -1)
    df = df.withColumn("_parts", parts).withColumn("_n", F.size("_parts"))
    n, p = F.col("_n"), F.col("_parts")
    return df.withColumns({
        "sido": F.when(n >= 2, F.get(p, 0)).otherwise(F.lit(region.UNCLASSIFIED)),
        "sigungu": F.when(n >= 3, F.get(p, 1)).when(n == 2, F.get(p, 0)).otherwise(F.lit(region.UNCLASSIFIED)),
    }).drop("_parts", "_n")


def region_from_filename(files: DataFrame) -> DataFrame:
    """Province and district of each landed CSV file (by base name)."""
    named = files.select("path", region.base_name(F.col("path")).alias("source_file"))
    named = named.where(region.is_csv_name(F.col("source_file")))
    return with_region(named).select("path", "source_file", "sido", "sigungu")






def with_address(df: DataFrame, name: str = "address", road: str = "road_address",
                 lot: str = "lot_address") -> DataFrame:
    """Add the merged address, stripping each source column once."""
    df = with_stripped(df, {road: "_road_s", lot: "_lot_s"})
    return df.withColumn(name, F.coalesce(null_if_in(F.col("_road_s"), MISSING_ADDRESS_TOKENS),
                                          null_if_in(F.col("_lot_s"), MISSING_ADDRESS_TOKENS))
                         ).drop("_road_s", "_lot_s")


def merge_address(listings: DataFrame) -> DataFrame:
    df = listings.select("source_file", "row_no", "road_address", "lot_address")
    return with_address(df)


def drop_admin_columns(df: DataFrame) -> DataFrame:
    """Drop the administrative and source address columns present, under
    either name; everything else passes through."""
    names = ADMIN_COLUMNS + ADMIN_HEADERS + ADDRESS_COLUMNS + ADDRESS_HEADERS
    return df.drop(*[c for c in names if c in df.columns])


def normalize_hours(listings: DataFrame) -> DataFrame:
    df = listings.select("source_file", "row_no", "open_raw", "close_raw")
    return hours.with_hour_seconds(df, {"open_raw": "open_time", "close_raw": "close_time"})


def with_type_code(df: DataFrame, raw: str = "repair_type_raw", name: str = "repair_type_code") -> DataFrame:
    df = with_stripped(df, {raw: "_type_s"}).withColumn("_type_v", decimal_of_stripped(F.col("_type_s")))
    return df.withColumn(name, F.coalesce(F.col("_type_v").try_cast("int"), F.lit(codes.UNKNOWN_TYPE))
                         .cast("int")).drop("_type_s", "_type_v")


def default_repair_type(listings: DataFrame) -> DataFrame:
    return with_type_code(listings.select("source_file", "row_no", "repair_type_raw"))


def with_parsed_coordinates(df: DataFrame) -> DataFrame:
    """Raw coordinate strings replaced by parsed finite doubles (or null)."""
    df = with_stripped(df, {"latitude": "_lat_s", "longitude": "_lng_s"})
    return df.withColumns({"latitude": decimal_of_stripped(F.col("_lat_s")),
                           "longitude": decimal_of_stripped(F.col("_lng_s"))}).drop("_lat_s", "_lng_s")


def with_coordinates(df: DataFrame) -> DataFrame:
    """Replace the raw coordinate strings by parsed finite doubles and drop
    rows where either does not parse.  No range check: (0, 0) stays."""
    return with_parsed_coordinates(df).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def drop_missing_coordinates(listings: DataFrame) -> DataFrame:
    return with_coordinates(listings.select("source_file", "row_no", "latitude", "longitude"))


def phone_or_null(c):
    return F.when(c != "", c)


def clean_listings(listings: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed shop records (no ids) from landed rows with usable coordinates,
    repeats included; ``carry`` names landed columns to keep alongside."""
    needed = ["source_file", "row_no", "shop_name", "road_address", "lot_address", "latitude", "longitude",
              "phone", "open_raw", "close_raw", "repair_type_raw", *carry]
    df = with_coordinates(listings.select(*dict.fromkeys(needed)))
    df = with_region(df)
    df = with_address(df)
    df = hours.with_hour_seconds(df, {"open_raw": "open_time", "close_raw": "close_time"})
    df = with_type_code(df)
    return df.select(*carry, *[c if c != "phone" else phone_or_null(F.col("phone")).alias("phone")
                               for c in CLEAN_COLUMNS])


def region_pairs(listings: DataFrame) -> DataFrame:
    """(source_file, row_no, sido, sigungu) of landed rows with coordinates."""
    return with_region(drop_missing_coordinates(listings)).select("source_file", "row_no", "sido", "sigungu")


def distinct_regions(listings: DataFrame) -> DataFrame:
    """Distinct (sido, sigungu) pairs with their first occurrence in
    (source_file, row_no) order, numbered in that order.  The minimum is a
    partial aggregate, so a file holding a large share of rows is combined
    map-side."""
    firsts = (region_pairs(listings).groupBy("sido", "sigungu")
              .agg(F.min(F.struct("source_file", "row_no")).alias("first")))
    firsts = firsts.select("sido", "sigungu", F.col("first.source_file").alias("first_source_file"),
                           F.col("first.row_no").alias("first_row_no"))
    out = assign_positions(firsts, ["first_source_file", "first_row_no", "sido", "sigungu"], "seen_order")
    return out.withColumn("seen_order", F.col("seen_order").cast("int")).select(
        "sido", "sigungu", "first_source_file", "first_row_no", "seen_order")


def attach_region_id(listings: DataFrame, region_table: DataFrame) -> DataFrame:
    """Stored region id of each landed row with coordinates, by exact pair;
    rows of unknown regions drop.  The region table is a dimension joined by
    Spark's size-checked broadcast."""
    r = region_table.select("sido", "sigungu", "region_id")
    return region_pairs(listings).join(r, ["sido", "sigungu"]).select(
        "source_file", "row_no", "sido", "sigungu", "region_id")


def repeated_landed_rows(listings: DataFrame) -> DataFrame:
    """(source_file, row_no) pairs landed more than once, with whether all
    copies are identical (nulls equal).  Rows are first reduced to distinct
    full rows with multiplicities, so the check is exact and each stage is a
    hash aggregate."""
    variants = listings.groupBy(*listings.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy("source_file", "row_no").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_key.where(F.col("copies") > 1).select(
        "source_file", "row_no", "copies", (F.col("variants") == 1).alias("identical"))


def listing_quality_by_file(listings: DataFrame) -> DataFrame:
    """Per landed file: rows, and the rows each cleaning rule drops, defaults
    or nulls, plus how many rows are repeats of another row."""
    df = with_parsed_coordinates(listings.select(
        "source_file", "latitude", "longitude", "road_address", "lot_address", "repair_type_raw",
        "open_raw", "close_raw", "phone"))
    df = with_address(df)
    df = with_stripped(df, {"repair_type_raw": "_type_s"}).withColumn(
        "_type_v", decimal_of_stripped(F.col("_type_s")))
    df = hours.with_hour_seconds(df, {"open_raw": "open_time", "close_raw": "close_time"})
    stats = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("no_coordinates"),
        F.count_if(F.col("address").isNull()).alias("no_address"),
        F.count_if(F.col("_type_v").isNull()).alias("type_defaulted"),
        F.count_if(F.col("open_raw").isNotNull() & F.col("open_time").isNull()).alias("bad_open"),
        F.count_if(F.col("close_raw").isNotNull() & F.col("close_time").isNull()).alias("bad_close"),
        F.count_if(F.col("phone").isNull() | (F.col("phone") == "")).alias("no_phone"))
    distinct_rows = (listings.groupBy(*listings.columns).agg(F.lit(1).alias("_one"))
                     .groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows")))
    out = stats.join(distinct_rows, "source_file")
    return out.select("source_file", "rows", "no_coordinates", "no_address", "type_defaulted",
                      "bad_open", "bad_close", "no_phone",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated"))
