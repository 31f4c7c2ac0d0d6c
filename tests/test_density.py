"""Dense shop areas against a plain version that compares all pairs."""

import numpy as np
import pytest

from repairscope.functions.geo import EARTH_RADIUS_M
from repairscope.operators import density


def _plain_areas(shops, radius_m=500.0, min_shops=10):
    """(shop_id: (area_id, is_central, area_shops)) from the distances of all pairs."""
    shops = sorted(shops)
    ids = np.array([s[0] for s in shops])
    lat, lng = (np.radians(np.array([np.nan if s[i] is None else s[i] for s in shops], float)) for i in (1, 2))
    a = np.sin((lat - lat[:, None]) / 2) ** 2 + np.cos(lat) * np.cos(lat[:, None]) * np.sin((lng - lng[:, None]) / 2) ** 2
    dist = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))
    near = dist <= radius_m
    central = near.sum(1) >= min_shops
    area = np.full(len(ids), -1)
    for i in np.flatnonzero(central):
        todo = [i] if area[i] < 0 else []
        while todo:
            grown = near[todo.pop()] & central & (area < 0)
            area[grown] = ids[i]
            todo += np.flatnonzero(grown).tolist()
    joined = area.copy()
    for i in np.flatnonzero(~central & (near & central).any(1)):
        joined[i] = area[np.argmin(np.where(central & near[i], dist[i], np.inf))]
    return {int(s): (int(j), bool(c), int((joined == j).sum())) if j >= 0 else (None, False, None)
            for s, c, j in zip(ids, central, joined)}


def _areas(df):
    got = df.collect()
    assert len({r.shop_id for r in got}) == len(got)
    return {r.shop_id: (r.area_id, r.is_central, r.area_shops) for r in got}


@pytest.mark.parametrize("lat, lng, spread", [(37.5, 127.0, 0.03), (89.99, 0.0, 0.02), (10.0, 179.995, 0.03), (127.0, 37.5, 0.03)])
def test_scattered_points_anywhere(spark, lat, lng, spread):
    """Points near a pole, on both sides of the antimeridian and with swapped axes, with copies and missing positions."""
    rng = np.random.default_rng(5)
    points = [(lat + rng.normal() * spread, (lng + rng.normal() * spread + 180) % 360 - 180) for _ in range(500)]
    points += points[:40] + [(float("nan"), 1.0), (None, 2.0), (float("inf"), 3.0)]
    shops = [(i * 7 % 1009, a, b) for i, (a, b) in enumerate(points)]
    expected = _plain_areas([(i, a if a is not None and np.isfinite(a) else None, b) for i, a, b in shops], min_shops=5)
    df = spark.createDataFrame(shops, "shop_id long, latitude double, longitude double")
    assert _areas(density.dense_shop_areas(df, min_shops=5)) == expected
    assert len({v[0] for v in expected.values()}) > 1


def test_no_shops(spark):
    assert _areas(density.dense_shop_areas(spark.createDataFrame([], "shop_id long, latitude double, longitude double"))) == {}
