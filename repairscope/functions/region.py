"""Province and district from a landed file's base name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label for files whose names carry no region.
UNCLASSIFIED = "미분류"
# The word the map uses for "all provinces" or "all districts".
ALL_REGIONS = "전체"


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def is_csv_name(name: Column) -> Column:
    return name.endswith(".csv")
