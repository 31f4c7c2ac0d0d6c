"""Entity resolution against brute force; approximate and learned outputs
against exact counts and a hold-out."""

import math
import re

import pytest
from pyspark.sql import functions as F

from repairscope.functions.geo import haversine_py
from repairscope.operators import entities, learning
from repairscope.plans.search import shop_view
from repairscope.sources.store import read_table


def _brute_entities(rows):
    parent = {r.shop_id: r.shop_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    digits = {r.shop_id: re.sub(r"[^0-9]", "", r.phone or "") for r in rows}
    names = {r.shop_id: (r.shop_name or "").strip() for r in rows}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if len(digits[a.shop_id]) >= 9 and digits[a.shop_id] == digits[b.shop_id]:
                union(a.shop_id, b.shop_id)
            elif (names[a.shop_id] and names[a.shop_id] == names[b.shop_id] and a.latitude is not None
                  and b.latitude is not None
                  and haversine_py(a.latitude, a.longitude, b.latitude, b.longitude) <= 100.0):
                union(a.shop_id, b.shop_id)
    comp = {s: find(s) for s in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {s: (c, sizes[c]) for s, c in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_resolution_matches_brute_force(spark, folder):
    import os

    shop = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "shop")
    got = {r.shop_id: (r.entity_id, r.size) for r in entities.shop_entity_resolution(shop).collect()}
    assert got == _brute_entities(shop.collect())


def test_entity_chains_are_transitive(spark):
    # Made-up shops: 1-2 share a phone, 2-3 share a name 50 m apart, 4 alone,
    # 5 shares a name with 3 but 500 m away.
    rows = [(1, "A", "010-1234-5678", 37.0, 127.0), (2, "B", "01012345678", 37.1, 127.1),
            (3, " B ", None, 37.10045, 127.1), (4, "B", "02-1", 38.0, 127.0),
            (5, "B", "1234", 37.1045, 127.1)]
    shop = spark.createDataFrame(rows, "shop_id long, shop_name string, phone string, latitude double, "
                                       "longitude double")
    got = {r.shop_id: (r.entity_id, r.size) for r in entities.shop_entity_resolution(shop).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_approx_distinct_names_within_five_percent(spark, sf001):
    view = shop_view(spark, sf001)
    approx = {r.sido: (r.names, r.shops) for r in learning.approx_distinct_names_by_region(view).collect()}
    exact = (view.where(F.col("shop_name").isNotNull())
             .withColumn("n", F.regexp_replace("shop_name", r"(?U)^\s+|\s+$", ""))
             .groupBy("sido").agg(F.count_distinct("n").alias("names"), F.count("*").alias("shops")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        names, shops = approx[r.sido]
        assert shops == r.shops
        assert abs(names - r.names) <= 0.05 * r.names


def test_repair_type_model_holds_out_at_majority_level(spark, sf001):
    # In these tables the stored type is independent of name, region and
    # hours, so the best a model can do on held-out shops is the majority
    # class; a model that overfits the name n-grams falls below it.
    accuracy, majority = learning.repair_type_holdout_accuracy(shop_view(spark, sf001))
    assert accuracy >= majority - 0.03


def test_kmeans_covers_every_located_shop(spark, sf0001):
    shop = read_table(spark, sf0001, "shop")
    areas = learning.kmeans_service_areas(shop, k=5)
    assert areas.count() == shop.where(~F.isnan("latitude") & ~F.isnan("longitude")).count()
    assert areas.select("area_id").distinct().count() <= 5


def test_repair_type_model_learns_from_names(spark, sf001):
    # Made up for the test: the name decides the type.
    view = shop_view(spark, sf001).withColumn("repair_type_code", (F.col("shop_id") % 3 + 1).cast("int"))
    names = F.array(F.lit("종합정비"), F.lit("소형카센터"), F.lit("전문수리"))
    view = view.withColumn("shop_name", names[F.col("repair_type_code") - 1])
    accuracy, majority = learning.repair_type_holdout_accuracy(view)
    assert accuracy > 0.95 > majority + 0.4


def test_kmeans_areas_have_the_nearest_centre(spark, sf0001):
    shop = read_table(spark, sf0001, "shop").select("shop_id", "latitude", "longitude")
    areas = learning.kmeans_service_areas(shop, k=5).join(shop, "shop_id").collect()
    centres = {(r.center_lat, r.center_lng) for r in areas}
    scale = math.cos(math.radians(learning.SCALE_LATITUDE))

    def away(r, c):
        return (r.latitude - c[0]) ** 2 + ((r.longitude - c[1]) * scale) ** 2

    assert all(away(r, (r.center_lat, r.center_lng)) <= min(away(r, c) for c in centres) + 1e-9 for r in areas)
