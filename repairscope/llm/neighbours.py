"""Nearest vectors by a block matrix join with quantised products."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairscope.session import materialize

BLOCK_ROWS = 8_192


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, size) of the vectors that can be compared: not null, not
    zero, with finite components.  Of rows repeated under one id one counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    return good.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))


def _quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, norm of the coded rows, norm of the errors), by row.  The codes are int8."""
    scale = np.abs(rows).max(axis=1, keepdims=True) / 127
    codes = np.rint(rows / scale).astype(np.int8)
    coded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(coded, axis=1), np.linalg.norm(rows - coded, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """Per query its k best (-score, id) of the tile's rows, nearest first.

    The int8 codes' products give each score up to an error bound.  A pair whose
    upper bound is under the k-th highest lower bound can't be among the k best;
    all others are computed again in double precision."""
    a, a_scale, a_norm, a_error = _quantise(queries)
    b, b_scale, b_norm, b_error = _quantise(rows)
    best = []
    for start in range(0, len(a), 256):
        part = slice(start, start + 256)
        # Whole numbers below 2^24 are exact in single precision, which multiplies much faster than int8;
        # longer vectors take double precision.
        kind = np.float32 if a.shape[1] * 127 ** 2 < 2 ** 24 else np.float64
        product = (a[part].astype(kind) @ b.T.astype(kind)) * a_scale[part, None] * b_scale
        error = a_norm[part, None] * b_error + a_error[part, None] * (b_norm + b_error)
        error += 1e-9 * (a_norm[part, None] * b_norm)
        own = query_ids[part, None] == ids
        low = np.where(own, -np.inf, product - error)
        floor = np.partition(low, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
        left, right = np.nonzero((product + error >= floor) & ~own)
        scores = np.empty(len(left))
        for at in range(0, len(left), 100_000):
            pairs = slice(at, at + 100_000)
            scores[pairs] = (queries[start + left[pairs]] * rows[right[pairs]]).sum(axis=1)
        cuts = np.searchsorted(left, np.arange(len(a[part]) + 1))
        for i, j in zip(cuts[:-1], cuts[1:]):
            best.append(heapq.nsmallest(k, zip((-scores[i:j]).tolist(), ids[right[i:j]].tolist())))
    return best


def nearest_vectors(vectors: DataFrame, query_every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product
    to each query, nearest first, ties to the lower vec_id.

    Queries are the rows whose vec_id is divisible by ``query_every``, candidates
    all rows but the query itself.  Both are dealt into blocks of about 8,192 rows
    and each pair of blocks is one task's tile, so no side is ever gathered.
    Results are exact: see ``nearest_in_tile``.  The tiles' rows are ranked by a window,
    which can use the disk, as a query has k of them for every block.

    Vectors that are null, zero or hold null or non-finite components take no part,
    and vectors of different lengths aren't compared.  Fewer candidates than k are
    all returned."""
    good = materialize(usable_vectors(vectors), "vectors")
    queries = good.where(F.col("vec_id") % query_every == 0)
    blocks = -(-good.count() // BLOCK_ROWS) or 1
    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1

    def dealt(rows: DataFrame, mine: str, count: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return rows.withColumn(mine, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    tile = ["size", "query_block", "block"]
    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*tile)
    right = dealt(good, "block", blocks, "query_block", query_blocks).groupBy(*tile)

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = []
        if not a.empty and not b.empty:
            found = nearest_in_tile(a["vec_id"].to_numpy(), np.stack(a["embedding"]), b["vec_id"].to_numpy(), np.stack(b["embedding"]), k)
        return pd.DataFrame({"query_id": np.repeat(a["vec_id"].to_numpy("int64")[:len(found)], [len(rows) for rows in found]),
                             "vec_id": np.array([i for rows in found for _, i in rows], "int64"),
                             "score": np.array([-d for rows in found for d, _ in rows], "float64")})

    tiles = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return tiles.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
