"""Operational reports against brute-force pandas computations."""

import math

import pandas as pd
import pytest

from repairscope.functions.geo import haversine_py
from repairscope.operators import reports as operators
from repairscope.operators.districts import in_districts
from repairscope.plans import reports
from repairscope.sources.store import table_path
from tests.compare import assert_same, duckdb_frame
from tests.plain import districts_holding


def _within_rank(values, q, got):
    values = sorted(values)
    if not values:
        return got is None
    target = math.ceil(q * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))


def test_listing_landing_lag(spark, sf001):
    got = {r.source_file: r for r in reports.listing_landing_lag(spark, sf001).collect()}
    df = pd.read_parquet(table_path(sf001, "shop_listings"))
    s = df["as_of_date"].fillna("").str.strip()
    date = pd.to_datetime(s, format="%Y-%m-%d", errors="coerce").fillna(
        pd.to_datetime(s, format="%Y%m%d", errors="coerce"))
    df["lag"] = (df["landed_at"].dt.normalize() - date).dt.days
    assert len(got) == df["source_file"].nunique()
    for name, part in df.groupby("source_file"):
        r = got[name]
        lags = part["lag"].dropna().astype(int).tolist()
        assert (r.rows, r.dated_rows) == (len(part), len(lags))
        assert r.late_rows == sum(1 for v in lags if v > 30)
        assert r.max_days == (max(lags) if lags else None)
        assert _within_rank(lags, 0.5, r.p50_days) and _within_rank(lags, 0.9, r.p90_days)


def test_request_arrival_lag(spark, sf001):
    got = {r.hour_start: r for r in reports.request_arrival_lag_hourly(spark, sf001).collect()}
    df = pd.read_parquet(table_path(sf001, "search_requests"))
    df["hour"] = df["requested_at"].dt.floor("h")
    df["lag"] = ((df["received_at"] - df["requested_at"]).dt.total_seconds()).astype("int64")
    assert len(got) == df["hour"].nunique()
    for hour, part in df.groupby("hour"):
        r = got[hour.to_pydatetime()]
        lags = part["lag"].tolist()
        assert r.requests == len(part) and r.max_lag_s == max(lags)
        assert r.late_requests == sum(1 for v in lags if v > 3600)
        assert r.over_day_requests == sum(1 for v in lags if v > 86400)
        assert _within_rank(lags, 0.5, r.p50_lag_s)


def test_region_demand_vs_supply(spark, sf0001):
    got = {(r.sido, r.sigungu): r for r in reports.region_demand_vs_supply(spark, sf0001).collect()}
    regions = pd.read_parquet(table_path(sf0001, "shop_region")).set_index("region_id")
    shops = pd.read_parquet(table_path(sf0001, "shop")).join(regions, on="region_id")
    eligible = shops[shops.repair_type_code.between(1, 3)]
    held = districts_holding(sf0001)
    demand = {}
    for r in pd.read_parquet(table_path(sf0001, "search_requests")).itertuples():
        if not (pd.isna(r.lat) or pd.isna(r.lng)) and (found := held(r.lat, r.lng)):
            demand.setdefault(tuple(regions.loc[min(found), ["sido", "sigungu"]]), []).append(min(
                haversine_py(r.lat, r.lng, s.latitude, s.longitude) for s in eligible.itertuples()
                if s.repair_type_code <= (3 if (r.vehicle, r.purpose) == ("car", "light") else 2 if r.vehicle == "car" else 1)))
    supply = eligible.groupby(["sido", "sigungu"]).size().to_dict()
    assert set(got) == set(demand) | set(supply) and set(demand) - set(supply), "no district without shops in the test"
    for k, row in got.items():
        distances = sorted(demand.get(k, []))
        assert (row.requests, row.shops) == (len(distances), supply.get(k, 0))
        assert row.p50_nearest_m == (None if not distances else pytest.approx(distances[(len(distances) - 1) // 2]))


def test_openings_and_closures(spark, sf001, odd_dir):
    for store in (sf001, odd_dir):
        assert_same(reports.shop_openings_closures_monthly(spark, store),
                    duckdb_frame(store, reports.SHOP_OPENINGS_CLOSURES_MONTHLY_SQL))


def test_shops_closed_before_their_registration_never_operate(spark):
    """Made-up listings: an ordinary one landed twice, one closed too early, one without registration."""
    rows = [("A_x.csv", 1, "2020-01-31", "20200301"), ("A_x.csv", 1, "2020-01-31", "20200301"),
            ("A_x.csv", 2, "2020-03-05", "2020-02-01"), ("A_x.csv", 3, "2020-02-30", " 2020-02-02 "), ("B_x.csv", 1, "2020-1-1", None)]
    listings = spark.createDataFrame(rows, "source_file string, row_no long, registered_on string, closed_on string")
    got = operators.shop_openings_closures_monthly(listings).orderBy("month").collect()
    assert [(r.sido, str(r.month), r.opened, r.closed, r.operating) for r in got] == [
        ("A", "2020-01-01", 1, 0, 1), ("A", "2020-02-01", 0, 2, 1), ("A", "2020-03-01", 1, 1, 0)]


def test_lineage_names_the_first_empty_stage(spark):
    regions = spark.createDataFrame([("A", "X"), ("A", "Y")], "sido string, sigungu string")
    files = spark.createDataFrame([("A_X_t.csv",), ("A_X_t.csv",), ("B_t",)], "source_file string")
    named = {stage: files for stage in operators.LINEAGE_STAGES[:-1]} | {"landed": files.where("source_file = 'B_t'")}
    got = {(r.sido, r.sigungu): (r.listed, r.landed, r.stored, r.lost_at) for r in
           operators.region_lineage(regions, named, regions.limit(1)).collect()}
    assert got[("A", "Y")][0] == 0 and got[("A", "Y")][3] == "listed"
    assert got[("A", "X")][:2] == (2, 0) and got[("A", "X")][3] == "landed"
    assert got[("B", "B")] == (1, 1, 0, "stored")


def test_areas_are_never_broadcast_with_their_edges(spark):
    # Made-up areas: two squares side by side, and searches in one, both or none of them.
    square = "array(struct({0}D as lat, {1}D as lng), struct({2}D as lat, {1}D as lng), struct({2}D as lat, {3}D as lng), struct({0}D as lat, {3}D as lng))"
    areas = spark.sql(f"select 1L as region_id, {square.format(37.0, 127.0, 37.2, 127.2)} as boundary "
                      f"union all select 2L, {square.format(37.1, 127.1, 37.3, 127.3)}")
    points = spark.createDataFrame([(1, 37.01, 127.01), (2, 37.15, 127.15), (3, 36.0, 127.0)], "id long, lat double, lng double")
    placed = in_districts(points, areas, "lat", "lng")
    assert sorted((r.id, r.region_id) for r in placed.collect()) == [(1, 1), (2, 1), (2, 2)]
    assert "Broadcast" not in placed._jdf.queryExecution().executedPlan().toString()
