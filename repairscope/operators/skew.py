"""Salting for join keys that hold a large share of rows.

A key is hot when more rows share it than a threshold: ``max_rows``, or a
``1 / MAX_HOT_KEYS`` share of all rows when that is larger.  At most
``MAX_HOT_KEYS`` keys can pass such a threshold, so the table of hot keys and
their salt counts has a fixed bound whatever the input size, and it is
broadcast.  The heavy side spreads a hot key's rows over ``n_salt`` buckets of
at most threshold rows each; the light side repeats its rows of that key once
per bucket.  Keys below the threshold keep a single bucket.

Keys are counted and looked up by one hash.  Should two keys share it, both sides
still agree on their buckets.  A broadcast table with a single long as its key takes
1 MB, one with other keys at least a memory page (up to 64 MB), even for a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_HOT_KEYS = 500_000


def hot_keys(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """(hash of the keys, n_salt) for keys holding more rows than the threshold.  The
    counts are partial aggregates, so a hot key never gathers in one task;
    the total row count is a scalar subquery, so nothing reaches the driver."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    threshold = F.greatest(F.lit(max_rows), F.ceil(total / F.lit(MAX_HOT_KEYS)))
    return counts.where(F.col("_rows") > threshold).select(
        "_key", F.ceil(F.col("_rows") / threshold).cast("int").alias("n_salt"))


def _with_n_salt(df: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumn("_key", F.xxhash64(*keys)).join(F.broadcast(hot), "_key", "left").drop("_key").withColumn(
        "n_salt", F.coalesce(F.col("n_salt"), F.lit(1)))


def spread(df: DataFrame, hot: DataFrame, keys: list[str], by: str, salt: str = "salt") -> DataFrame:
    """Heavy side: a salt in [0, n_salt) from a hash of the row's ``by`` column."""
    out = _with_n_salt(df, hot, keys)
    return out.withColumn(salt, F.pmod(F.xxhash64(F.col(by)), F.col("n_salt")).cast("int")).drop("n_salt")


def repeat(df: DataFrame, hot: DataFrame, keys: list[str], salt: str = "salt") -> DataFrame:
    """Light side: one copy of each row per salt bucket of its key."""
    out = _with_n_salt(df, hot, keys)
    return out.withColumn(salt, F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1))).drop("n_salt")
