"""Plain versions of what several tests compare with."""

import pandas as pd

from repairscope.sources.store import table_path


def inside(lat, lng, corners):
    """Even-odd rule over all edges of a polygon."""
    odd = False
    for (lat1, lng1), (lat2, lng2) in zip(corners, corners[1:] + corners[:1]):
        if (lat1 > lat) != (lat2 > lat) and lng < (lng2 - lng1) * (lat - lat1) / (lat2 - lat1) + lng1:
            odd = not odd
    return odd


def districts_holding(store):
    """A function from a point to the region_ids of all districts that hold it."""
    areas = [(a.region_id, [(c["lat"], c["lng"]) for c in a.boundary])
             for a in pd.read_parquet(table_path(store, "district_area")).itertuples()]
    return lambda lat, lng: {region for region, corners in areas if inside(lat, lng, corners)}
