"""District checks, open directory, replayed searches, new sites, names and roads, against plain versions."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd

from repairscope.functions.geo import haversine_py
from repairscope.operators import cleaning, districts, roads
from repairscope.plans import brands, directory
from repairscope.plans import cleaning as cleaning_plans
from repairscope.sources.store import read_table, table_path
from tests.plain import districts_holding


def _cleaned(spark, store):
    """(source_file, row_no) to the cleaned values of all landed rows, with or without coordinates."""
    listings = read_table(spark, store, "shop_listings").dropDuplicates(["source_file", "row_no"])
    rows = cleaning.with_type_code(cleaning.with_parsed_coordinates(cleaning.with_address(cleaning.with_region(listings))))
    return {(r.source_file, r.row_no): r for r in rows.collect()}


def test_positions_are_checked_against_boundaries(spark, sf001, tmp_store):
    got = {(r.source_file, r.row_no): r[2:] for r in directory.validate_listing_positions(spark, sf001, tmp_store).collect()}
    regions = {(r.sido, r.sigungu): r.region_id for r in pd.read_parquet(table_path(sf001, "shop_region")).itertuples()}
    mapped, held = set(pd.read_parquet(table_path(sf001, "district_area")).region_id), districts_holding(sf001)
    expected = {}
    for key, r in _cleaned(spark, sf001).items():
        own = regions.get((r.sido, r.sigungu))
        if own in mapped and r.latitude is not None and r.longitude is not None:
            found, other = held(r.latitude, r.longitude), held(r.longitude, r.latitude)
            verdict = "inside" if own in found else "swapped" if own in other else "elsewhere" if found else "nowhere"
            expected[key] = (own, verdict, own if own in found else min(found, default=None))
    assert got == expected and len(set(v[1] for v in got.values())) == 4
    assert read_table(spark, tmp_store, "misplaced_listings").count() == sum(v[1] != "inside" for v in got.values())


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def test_misspelt_districts(spark, sf001):
    regions = [(r.region_id, r.sido, r.sigungu) for r in pd.read_parquet(table_path(sf001, "shop_region")).itertuples()]
    landed = Counter((r.sido, r.sigungu) for r in _cleaned(spark, sf001).values())
    expected = []
    for (sido, sigungu), n in landed.items():
        if (sido, sigungu) not in {r[1:] for r in regions}:
            close = [r for r in regions if r[1] == sido and _one_edit(r[2], sigungu) or r[2] == sigungu and _one_edit(r[1], sido)]
            expected += [(sido, sigungu, *r, n) for r in close or [(None, None, None)]]
    assert sorted(map(tuple, directory.match_misspelt_districts(spark, sf001).collect()), key=str) == sorted(expected, key=str)


def test_misspelt_districts_are_one_edit_away(spark):
    """Made-up names over a small alphabet, so that many are close to each other."""
    names = ["", "a", "b", "ab", "ba", "aab", "abb", "bab", "가나", "가다"]
    stored = [(i, names[i % 7], names[(i * 3) % 10]) for i in range(0, 40, 3)]
    regions = spark.createDataFrame(stored, "region_id long, sido string, sigungu string").dropDuplicates(["sido", "sigungu"])
    stored = [tuple(r) for r in regions.collect()]
    pairs = [(a, b) for a in names for b in names]
    files = spark.createDataFrame([(f"{a}_{b}_x.csv", i) for a, b in pairs for i in (1, 2, 2)], "source_file string, row_no long")
    expected = []
    for a, b in pairs:
        if (a, b) not in {r[1:] for r in stored}:
            close = [r for r in stored if r[1] == a and _one_edit(r[2], b) or r[2] == b and _one_edit(r[1], a)]
            expected += [(a, b, *r, 2) for r in close or [(None, None, None)]]
    got = districts.match_misspelt_districts(files, regions).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert sum(row[2] is not None for row in expected) > 20


def test_open_directory(spark, sf001, tmp_store):
    got = {(r.source_file, r.row_no): r for r in directory.publish_open_directory(spark, sf001, tmp_store).collect()}
    clean = {(r.source_file, r.row_no): r for r in cleaning_plans.clean_listings(spark, sf001).collect()}
    newest = {}
    for key, r in _cleaned(spark, sf001).items():
        shop = (r.sido, r.sigungu, r.shop_name, r.address)
        newest[shop] = max(newest.get(shop, (r.landed_at, *key)), (r.landed_at, *key))
    status = {key: (r.business_status or "").strip() for key, r in _cleaned(spark, sf001).items()}
    kept = {key[1:] for key in newest.values() if status[key[1:]] not in ("폐업", "휴업") and key[1:] in clean}
    assert got.keys() == kept
    brand = set(pd.read_parquet(table_path(sf001, "brand")).brand_id)
    words = [(r.brand_id, r.keyword) for r in pd.read_parquet(table_path(sf001, "brand_keyword")).itertuples() if r.brand_id in brand and r.keyword]
    for key, row in got.items():
        assert tuple(row)[:-1] == tuple(clean[key])
        assert row.brand_id == min((b for b, w in words if w in (row.shop_name or "")), default=None)
    assert read_table(spark, tmp_store, "open_directory").count() + spark.read.parquet(table_path(tmp_store, "left_out_shops")).count() == len(newest)


def test_replayed_requests(spark, sf0001):
    versions = defaultdict(list)
    for key, r in _cleaned(spark, sf0001).items():
        versions[(r.sido, r.sigungu, r.shop_name, r.address)].append((r.landed_at, *key, r.latitude, r.longitude, r.repair_type_code))
    expected = {}
    for r in read_table(spark, sf0001, "search_requests").where("lat is not null and lng is not null").collect():
        top = 3 if (r.vehicle, r.purpose) == ("car", "light") else 2 if r.vehicle == "car" else 1
        known = [max(v for v in rows if v[0] <= r.received_at) for rows in versions.values() if any(v[0] <= r.received_at for v in rows)]
        near = [(haversine_py(r.lat, r.lng, v[3], v[4]), v[1], v[2], v[0]) for v in known
                if v[3] is not None and v[4] is not None and 1 <= v[5] <= top]
        best = min((n for n in near if n[0] <= (5000 if r.radius_m is None else r.radius_m)), default=(None,) * 4)
        expected[r.request_id] = best
    got = {r.request_id: r for r in directory.replay_requests_as_known(spark, sf0001).collect()}
    assert got.keys() == expected.keys() and any(e[0] is not None for e in expected.values())
    for i, (dist, file, row, landed) in expected.items():
        assert (got[i].source_file, got[i].row_no, got[i].landed_at) == (file, row, landed)
        assert (got[i].distance_m is None) == (dist is None) and abs((dist or 0) - (got[i].distance_m or 0)) <= 0.51


def _plain_sites(gaps, sites=20):
    left = [(g.lat, g.lng, g.radius_used) for g in gaps if g.radius_used > 0 and (g.lat, g.lng) != (0, 0)]
    cells = sorted({(math.floor(lat / 0.01), math.floor(lng / 0.01)) for lat, lng, _ in left})
    chosen, total = [], 0
    while len(chosen) < sites:
        gains = [(-sum(haversine_py(lat, lng, (a + 0.5) * 0.01, (b + 0.5) * 0.01) <= radius for lat, lng, radius in left), a, b) for a, b in cells]
        gain, a, b = min(gains, default=(0, 0, 0))
        if not gain:
            break
        left = [r for r in left if haversine_py(r[0], r[1], (a + 0.5) * 0.01, (b + 0.5) * 0.01) > r[2]]
        total -= gain
        chosen.append((len(chosen) + 1, a, b, -gain, total))
    return chosen


def test_similar_names_equal_all_pairs(spark, sf001):
    names = defaultdict(Counter)
    for r in pd.read_parquet(table_path(sf001, "shop")).itertuples():
        if r.shop_name and len(name := re.sub("[A-Z]+", lambda m: m[0].lower(), re.sub(r"[\s]+", "", r.shop_name))) > 1:
            names[r.region_id][name] += 1
    expected = {}
    for region, counts in names.items():
        sets = {n: {n[i:i + 2] for i in range(len(n) - 1)} for n in counts}
        for a, b in combinations(sorted(sets, key=lambda n: n.encode()), 2):
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                expected[region, a, b] = (len(sets[a] & sets[b]) / len(sets[a] | sets[b]), counts[a], counts[b])
    got = {(r.region_id, r.name_a, r.name_b): (r.similarity, r.shops_a, r.shops_b) for r in brands.similar_shop_names(spark, sf001).collect()}
    assert got == expected and expected
    # Names that meet without being similar are not shuffled.
    plan = brands.similar_shop_names(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(region_id" in plan and not re.search(r"hashpartitioning\([^)]*name_[ab]#", plan)


def test_new_brand_words(spark, sf001):
    known = set(pd.read_parquet(table_path(sf001, "brand")).brand_id)
    words = [r.keyword for r in pd.read_parquet(table_path(sf001, "brand_keyword")).itertuples() if r.brand_id in known and r.keyword is not None]
    free = [n for n in pd.read_parquet(table_path(sf001, "shop")).shop_name if n is not None and not any(w in n for w in words)]
    counts = Counter(w for n in free for w in set(re.findall(r"[^\W_]+", n)))
    assert {r.word: r.shops for r in brands.new_brand_words(spark, sf001).collect()} == {w: c for w, c in counts.items() if 200 * c >= len(free)}


def test_road_cells_equal_finely_sampled_lines(spark):
    """Made-up routes: long and short lines, one that turns back, gaps, and a slow one."""
    lines = [(1, [(37.004, 127.003), (37.047, 127.081)], "x"), (1, [(37.0041, 127.0031), (37.0042, 127.0032)], "#D50000"),
             (2, [(37.0153, 127.0167), (36.9821, 127.0172), (37.0151, 127.0168), (None, 127.0), (37.1, 127.1)], "#FF6D00"), (3, [(37.0, 127.0)], "x"), (3, [], "x"),
             (4, [(-0.0052, 0.0031), (0.0171, -0.0262)], "x")]
    segments = spark.createDataFrame(lines, "route_id long, points array<struct<lat double, lng double>>, color string")
    crossed = defaultdict(set)
    for route, points, color in lines:
        for (lat1, lng1), (lat2, lng2) in zip(points, points[1:]):
            if lat1 is not None and lat2 is not None:
                for i in range(1, 20_000):
                    cell = math.floor((lat1 + (lat2 - lat1) * i / 20_000) / 0.01), math.floor((lng1 + (lng2 - lng1) * i / 20_000) / 0.01)
                    crossed[cell].add((route, color in roads.SLOW_COLORS))
    expected = {cell: (len({r for r, _ in found}), len({r for r, slow in found if slow})) for cell, found in crossed.items()}
    assert {(r.cell_lat, r.cell_lng): (r.routes, r.slow_routes) for r in roads.busiest_road_cells(segments).collect()} == expected
