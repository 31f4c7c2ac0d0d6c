"""Operational report jobs over landed rows and search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repairscope.operators import reports
from repairscope.operators.cleaning import drop_missing_coordinates
from repairscope.plans.payloads import build_download_manifest, extract_listing_links
from repairscope.plans.search import shop_view
from repairscope.plans.sql_snippets import sido_sql, strip_sql
from repairscope.sources.landed_files import loadable_files
from repairscope.sources.store import read_table


def listing_landing_lag(spark: SparkSession, store: str) -> DataFrame:
    """Per landed file, how long rows took to land after their as-of date."""
    return reports.listing_landing_lag(read_table(spark, store, "shop_listings"))


def request_arrival_lag_hourly(spark: SparkSession, store: str) -> DataFrame:
    """Per hour of request time, how late requests arrived."""
    return reports.request_arrival_lag_hourly(read_table(spark, store, "search_requests"))


def region_demand_vs_supply(spark: SparkSession, store: str) -> DataFrame:
    """Per district, requests made inside its boundary against eligible shops stored there."""
    return reports.region_demand_vs_supply(shop_view(spark, store), read_table(spark, store, "search_requests"),
                                           read_table(spark, store, "shop_region"), read_table(spark, store, "district_area"))


def shop_openings_closures_monthly(spark: SparkSession, store: str) -> DataFrame:
    """Per province and month, how many shops opened, closed and were operating."""
    return reports.shop_openings_closures_monthly(read_table(spark, store, "shop_listings"))


def _date_sql(column: str) -> str:
    s = strip_sql(column)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END")


SHOP_OPENINGS_CLOSURES_MONTHLY_SQL = (
    f"WITH l AS (SELECT DISTINCT source_file, row_no, {sido_sql('source_file')} AS sido, {_date_sql('registered_on')} AS r, "
    f"{_date_sql('closed_on')} AS c FROM shop_listings), "
    "b AS (SELECT sido, date_trunc('month', min(least(r, c))) AS lo, date_trunc('month', max(greatest(r, c))) AS hi "
    "FROM l GROUP BY sido HAVING lo IS NOT NULL), "
    "m AS (SELECT sido, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b) "
    "SELECT m.sido, m.month, count(*) FILTER (WHERE date_trunc('month', r) = m.month) AS opened, "
    "count(*) FILTER (WHERE date_trunc('month', c) = m.month) AS closed, "
    "count(*) FILTER (WHERE r <= last_day(m.month) AND (c IS NULL OR c > last_day(m.month))) AS operating "
    "FROM m JOIN l USING (sido) GROUP BY m.sido, m.month")


def region_lineage_audit(spark: SparkSession, store: str) -> DataFrame:
    """Follow every district from the portal's file list to the stored shops."""
    listings = read_table(spark, store, "shop_listings")
    plan = build_download_manifest(spark, store).where("status = 'ok'")
    named = {
        "listed": extract_listing_links(spark, store).select(F.col("file_name").alias("source_file")).distinct(),
        "downloadable": plan.select(F.col("file_name").alias("source_file")).distinct(),
        "loaded": loadable_files(read_table(spark, store, "source_files")),
        "landed": listings,
        "mappable": drop_missing_coordinates(listings),
    }
    return reports.region_lineage(read_table(spark, store, "shop_region"), named, shop_view(spark, store))
