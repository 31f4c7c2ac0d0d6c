"""Recovered positions against a plain search over all starts of addresses."""

import math
from collections import defaultdict

import pytest

from repairscope.operators import cleaning, placement
from repairscope.plans import directory
from repairscope.sources.store import read_table


def _plain(listings):
    rows = cleaning.with_parsed_coordinates(cleaning.with_address(listings.dropDuplicates(["source_file", "row_no"]))).collect()
    known, expected = defaultdict(list), {}
    for r in rows:
        if r.address and r.latitude is not None and r.longitude is not None:
            words = r.address.split()
            for n in range(2, len(words) + 1):
                known[tuple(words[:n])].append((r.latitude, r.longitude))
    for r in rows:
        if r.address and (r.latitude is None or r.longitude is None):
            words = r.address.split()
            n = max((n for n in range(2, len(words) + 1) if tuple(words[:n]) in known), default=0)
            if n:
                points = known[tuple(words[:n])]
                middle = math.ceil(len(points) / 2) - 1
                expected[r.source_file, r.row_no] = (n, len(points), *[sorted(axis)[middle] for axis in zip(*points)])
    return expected


def _got(df):
    return {(r.source_file, r.row_no): r[2:] for r in df.collect()}


@pytest.mark.parametrize("store", ["sf001", "odd_dir"])
def test_landed_shops(spark, request, store):
    store = request.getfixturevalue(store)
    expected = _plain(read_table(spark, store, "shop_listings"))
    assert _got(directory.recover_listing_coordinates(spark, store)) == expected
    assert expected


def test_odd_addresses(spark):
    """Made-up rows: other kinds of space, a word that only begins alike, repeats, and addresses known to nobody."""
    rows = [("f", 1, "가 나 다길 1", "1", "10"), ("f", 1, "가 나 다길 1", "1", "10"), ("f", 2, "가　나 다길 2", "3", "-30"),
            ("f", 3, "가 나 다", "0", "0"), ("f", 4, "가 나  다길 9", None, "5"), ("f", 5, "가 나", "x", "y"), ("f", 6, "가 라 1", None, None),
            ("f", 7, "가", None, None), ("f", 8, None, None, None), ("f", 9, " nan ", "1", "1"), ("g", 4, "가 나 다길 1 2층", "", "")]
    df = spark.createDataFrame(rows, "source_file string, row_no long, road_address string, latitude string, longitude string")
    got = _got(placement.recover_listing_coordinates(df.selectExpr("*", "cast(null as string) as lot_address")))
    assert got == {("f", 4): (3, 2, 1.0, -30.0), ("f", 5): (2, 3, 1.0, 0.0), ("g", 4): (4, 1, 1.0, 10.0)}
    assert _got(placement.recover_listing_coordinates(df.selectExpr("*", "road_address as lot_address").limit(0))) == {}
