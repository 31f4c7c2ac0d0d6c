"""Operational reports over landed rows and search requests: how stale the
municipal uploads are, how late requests arrive, and where demand outgrows
the stored shops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.functions.text import strip_ws
from repairscope.operators import spatial
from repairscope.operators.cleaning import with_region
from repairscope.operators.districts import in_districts

# Rows landing more than this many days after their as-of date count as late.
LATE_LANDING_DAYS = 30
# Requests received more than this many seconds after they were made count as
# late (one hour), and past the streaming lateness limit (one day).
LATE_REQUEST_S = 3600
DROPPED_REQUEST_S = 24 * 3600
ACCURACY = 10000


def landed_date(raw: Column) -> Column:
    """A date written as YYYY-MM-DD or YYYYMMDD; anything else is null."""
    s = strip_ws(raw)
    return F.coalesce(F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
                      F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd")))


def listing_landing_lag(listings: DataFrame, late_days: int = LATE_LANDING_DAYS) -> DataFrame:
    """Per landed file: rows, rows with a readable as-of date, approximate
    median and 90th percentile and the maximum of the landing lag in days,
    and rows landing more than ``late_days`` late.  The percentile sketches
    merge map-side, so a file holding a large share of rows never gathers."""
    lag = F.datediff(F.to_date("landed_at"), landed_date(F.col("as_of_date")))
    df = listings.select("source_file", lag.alias("lag_days"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("lag_days").alias("dated_rows"),
        F.percentile_approx("lag_days", 0.5, ACCURACY).alias("p50_days"),
        F.percentile_approx("lag_days", 0.9, ACCURACY).alias("p90_days"),
        F.max("lag_days").alias("max_days"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"))


def _hour_start(ts: Column) -> Column:
    """Start of the hour of a zone-less timestamp, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def request_arrival_lag_hourly(requests: DataFrame) -> DataFrame:
    """Per hour of request time: requests, those received over an hour late
    and over a day late, and the approximate median and 90th percentile and
    maximum arrival lag in seconds."""
    lag = F.expr("timestampdiff(SECOND, requested_at, received_at)")
    df = requests.select(_hour_start(F.col("requested_at")).alias("hour_start"), lag.alias("lag_s"))
    return df.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("lag_s") > LATE_REQUEST_S).alias("late_requests"),
        F.count_if(F.col("lag_s") > DROPPED_REQUEST_S).alias("over_day_requests"),
        F.percentile_approx("lag_s", 0.5, ACCURACY).alias("p50_lag_s"),
        F.percentile_approx("lag_s", 0.9, ACCURACY).alias("p90_lag_s"),
        F.max("lag_s").alias("max_lag_s"))


def region_demand_vs_supply(shops_view: DataFrame, requests: DataFrame, regions: DataFrame, areas: DataFrame) -> DataFrame:
    """Per district: requests made inside its boundary, eligible shops stored there (types 1
    to 3), requests per shop, and the median distance of those requests to their nearest
    eligible shop anywhere.

    A request in several areas counts for the lowest region_id, one in none for no
    district.  Districts with shops but no requests show 0 requests, and districts with
    requests but no shops show 0 shops."""
    req = spatial.request_keys(requests)
    placed = in_districts(req.select("request_id", *spatial.NEAREST_KEY), areas, "k_lat", "k_lng")
    placed = placed.groupBy("request_id", *spatial.NEAREST_KEY).agg(F.min("region_id").alias("region_id"))
    nearest = spatial.nearest_eligible_shop(shops_view, spatial.distinct_keys(req, spatial.NEAREST_KEY))
    placed = spatial.fan_out(placed, nearest, spatial.NEAREST_KEY, how="left")
    demand = placed.groupBy("region_id").agg(F.count(F.lit(1)).alias("requests"), F.percentile_approx("dist", 0.5, ACCURACY).alias("p50_nearest_m"))
    demand = demand.join(regions.select("region_id", "sido", "sigungu"), "region_id").drop("region_id")
    supply = (shops_view.where(F.col("repair_type_code").between(1, 3))
              .groupBy("sido", "sigungu").agg(F.count(F.lit(1)).alias("shops")))
    out = supply.join(demand, ["sido", "sigungu"], "full")
    count = {name: F.coalesce(name, F.lit(0)) for name in ("requests", "shops")}
    return out.select("sido", "sigungu", count["requests"].alias("requests"), count["shops"].alias("shops"),
                      (count["requests"] / F.col("shops")).alias("requests_per_shop"), "p50_nearest_m")


def shop_openings_closures_monthly(listings: DataFrame) -> DataFrame:
    """Per province and calendar month: shops registered, shops closed, and shops
    operating at the month's end, from the first to the last month with either.

    Rows landed more than once count once.  A shop without a readable
    registration date never operates; without a closure date it never stops."""
    shops = listings.groupBy("source_file", "row_no").agg(F.max(landed_date(F.col("registered_on"))).alias("registered"),
                                                          F.max(landed_date(F.col("closed_on"))).alias("left"))
    opened, closed = (F.trunc(c, "month") for c in ("registered", "left"))

    def event(month: Column, opens: int, closes: int, change: int) -> Column:
        return F.struct(month.cast("date").alias("month"), F.lit(opens).alias("opened"), F.lit(closes).alias("closed"),
                        F.lit(change).alias("change"))

    # A shop stops operating when it closes, but not before it has started.
    stops = F.when(opened.isNotNull() & closed.isNotNull(), F.greatest(opened, closed))
    events = with_region(shops).select("sido", F.inline(F.array(
        event(opened, 1, 0, 1), event(closed, 0, 1, 0), event(stops, 0, 0, -1)))).where("month is not null")
    monthly = events.groupBy("sido", "month").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "change")])
    months = monthly.groupBy("sido").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "sido", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # One row per month and province, whatever the number of shops.
    filled = months.join(monthly.withColumnRenamed("sido", "_sido").withColumnRenamed("month", "_month"),
                         F.col("sido").eqNullSafe(F.col("_sido")) & (F.col("month") == F.col("_month")), "left")
    filled = filled.select("sido", "month", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed", "change")])
    return filled.select("sido", "month", "opened", "closed",
                         F.sum("change").over(Window.partitionBy("sido").orderBy("month")).alias("operating"))


# The steps from the portal's list to the stored shops, in order.
LINEAGE_STAGES = ["listed", "downloadable", "loaded", "landed", "mappable", "stored"]


def region_lineage(regions: DataFrame, named: dict[str, DataFrame], stored: DataFrame) -> DataFrame:
    """Per district, how much of it each stage holds and the first stage with nothing.

    ``named`` maps each stage before the last to its items, one row each, with a
    ``source_file`` name that tells the district; ``stored`` has the shops with
    their province and district.  Every district of ``regions`` or of any stage
    has a row.  Each stage is counted before the counts are put together."""
    pair = ["sido", "sigungu"]
    counts = regions.select(*pair, F.lit(None).cast("string").alias("stage"), F.lit(0).cast("long").alias("n"))
    for stage, items in named.items():
        per_file = items.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.unionByName(with_region(per_file).select(*pair, F.lit(stage).alias("stage"), "n"))
    counts = counts.unionByName(stored.groupBy(*pair).agg(F.lit("stored").alias("stage"), F.count(F.lit(1)).alias("n")))
    out = counts.groupBy(*pair).agg(*[
        F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("n"))), F.lit(0)).alias(stage) for stage in LINEAGE_STAGES])
    return out.withColumn("lost_at", F.coalesce(*[F.when(F.col(stage) == 0, F.lit(stage)) for stage in LINEAGE_STAGES]))
