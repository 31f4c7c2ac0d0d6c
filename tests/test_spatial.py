"""Spatial joins against brute force, with the skew paths forced on."""

import math
from repairscope.operators import skew
from repairscope.sources.store import read_table


def _points(spark, rows):
    return spark.createDataFrame(rows, "shop_id long, latitude double, longitude double, repair_type_code int, "
                                       "sido string")


def test_hot_keys_are_broadcast_by_a_single_long(spark):
    rows = spark.createDataFrame([(1.5, 2, i) for i in range(9)] + [(2.5, 3, 9)], "a double, b long, id long")
    hot = skew.hot_keys(rows, ["a", "b"], 3)
    spread = skew.spread(rows, hot, ["a", "b"], "id")
    assert "HashedRelationBroadcastMode(List(input[0, bigint, false])" in spread._jdf.queryExecution().executedPlan().toString()
    joined = spread.join(skew.repeat(rows.select("a", "b").distinct(), hot, ["a", "b"]), ["a", "b", "salt"])
    assert sorted(r.id for r in joined.collect()) == list(range(10))
    assert joined.where("a = 1.5").select("salt").distinct().count() > 1
