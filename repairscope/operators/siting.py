"""Where new shops would serve the most searches that find none today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.functions import geo
from repairscope.operators.spatial import range_join
from repairscope.session import materialize

FIRST_CANDIDATES = 1_000
SITE_SCHEMA = "step int, cell_lat long, cell_lng long, lat double, lng double, served_new long, served_total long"


def plan_new_shop_sites(gaps: DataFrame, sites: int = 20, cell_deg: float = 0.01, first_candidates: int = FIRST_CANDIDATES) -> DataFrame:
    """Up to ``sites`` places for new general repair shops, best first: each serves the
    most open requests that no earlier one serves.

    ``gaps`` are requests without a suitable shop in their radius (see
    ``request_coverage_gaps``).  Those with a radius above 0 and a real origin are open.
    Every grid cell with an open request is a candidate, at its centre.  It serves the
    requests whose radius reaches it.  Ties go to the lowest cell.

    Requests from one point with one radius are counted together.  A range join finds
    once what each candidate can serve.  What it adds can only fall while sites are
    chosen, so its first count is a bound for good: the search runs over the
    candidates with the highest bounds, and takes in more of them only when one
    left out could still win or tie.  The driver sees one row per step."""
    open_requests = gaps.where((F.col("radius_used") > 0) & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
    places = materialize(open_requests.groupBy("lat", "lng", "radius_used").agg(F.count(F.lit(1)).alias("requests")), "open-requests")
    cells = places.select(geo.cell_index(F.col("lat"), cell_deg).alias("site_lat"), geo.cell_index(F.col("lng"), cell_deg).alias("site_lng")).distinct()
    cells = cells.select("site_lat", "site_lng", F.xxhash64("site_lat", "site_lng").alias("shop_id"),
                         ((F.col("site_lat") + 0.5) * cell_deg).alias("latitude"), ((F.col("site_lng") + 0.5) * cell_deg).alias("longitude"))
    keys = places.select(F.col("lat").alias("k_lat"), F.col("lng").alias("k_lng"), F.col("radius_used").alias("radius"), "requests")
    reach = materialize(range_join(keys, cells).select("shop_id", "site_lat", "site_lng", "k_lat", "k_lng", "radius", "requests"), "site-reach")
    site = ["site_lat", "site_lng"]
    bounds = materialize(reach.groupBy(*site).agg(F.sum("requests").alias("bound")), "site-bounds")
    best_first = [F.desc("bound"), *site]

    chosen: list[tuple] = []
    considered, front, limit = first_candidates, None, 0
    while len(chosen) < sites:
        if front is None:
            top = bounds.orderBy(*best_first).limit(considered)
            # By the cells' hash, as a broadcast table with one long as its key is small.
            # A cell that shares it is one candidate more.
            front = materialize(reach.join(top.select(F.xxhash64(*site).alias("shop_id")), "shop_id", "left_semi"), "site-front")
            left_out = bounds.orderBy(*best_first).offset(considered).limit(1).collect()
            limit = left_out[0].bound if left_out else 0
        served = F.lit(False)
        for _, cell_lat, cell_lng, lat, lng, _, _ in chosen:
            served |= geo.haversine_m(F.col("k_lat"), F.col("k_lng"), F.lit(lat), F.lit(lng)) <= F.col("radius")
        found = front.where(~served).groupBy(*site).agg(F.sum("requests").alias("bound")).orderBy(*best_first).limit(1).collect()
        gain = found[0].bound if found else 0
        if limit and gain <= limit:
            considered, front = considered * 4, None
        elif not gain:
            break
        else:
            lat, lng = (found[0].site_lat + 0.5) * cell_deg, (found[0].site_lng + 0.5) * cell_deg
            chosen.append((len(chosen) + 1, found[0].site_lat, found[0].site_lng, lat, lng, gain, gain + (chosen[-1][-1] if chosen else 0)))
    return gaps.sparkSession.createDataFrame(chosen, SITE_SCHEMA)
