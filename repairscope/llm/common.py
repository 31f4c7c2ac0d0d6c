"""Helpers shared by the corpus operators: batched column functions and stable word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = re.compile(r"\w+")
BYTES_AT_ONCE = 4_000_000


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about four million bytes, or of one row if that is longer."""
    if batch.nbytes <= BYTES_AT_ONCE or batch.num_rows < 2:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _slices(batch.slice(0, half))
        yield from _slices(batch.slice(half))


def map_partitions(df: DataFrame, function: Callable[[Iterator[dict[str, list]]], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to each partition, given as an iterator of batches.

    A batch is a dict of column name to list of Python values, of a few megabytes
    unless a single row is longer.  Values stay in their own types (nulls are None,
    long ids stay integers).  The function yields dicts of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        for batch in (part for whole in batches for part in _slices(whole)):
            yield {name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in function(columns(batches)):
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, function: Callable[[dict[str, list]], Iterable[dict]], schema: str) -> DataFrame:
    """``map_partitions`` for functions that need only one batch at a time."""
    return map_partitions(df, lambda batches: (out for batch in batches for out in function(batch)), schema)


# Sums that the first step of adding up leaves of each segment.  All of them travel once more.
ADDED_AT_ONCE = 4


def sum_tables(rows: DataFrame, kind: type, finish: Callable[[np.ndarray], np.ndarray] = lambda total: total,
               out: type | None = None, most: int | None = None, in_one_step: bool = False) -> np.ndarray:
    """The sum of dense tables of numbers, one or more for each task.

    ``rows`` has (segment, table): each table comes in segments of equal length over all
    tasks, as bytes of numbers of type ``kind``.  The segments are added up as a
    tree, in two steps of tasks that hold one sum and one table at a time.  Tables of many
    segments keep enough tasks busy ``in_one_step``, and no sums are shuffled again.  ``finish``
    may turn each segment's sum into a shorter table, of type ``out``.  Sums beyond
    ``most``, if given, count as that, so small types are enough for tables that travel."""

    wide = kind if most is None else np.int64

    def add(last: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = segment = None
            for batch in batches:
                for segment, table in zip(batch["segment"], batch["table"]):
                    table = np.frombuffer(table, kind)
                    total = table if total is None else np.add(total, table, dtype=wide)
            total = total if most is None else np.minimum(total, most).astype(kind)
            yield pd.DataFrame({"segment": [segment], "table": [(finish(total) if last else total).tobytes()]})

        return run

    schema = "segment int, table binary"
    if not in_one_step:
        rows = rows.withColumn("task", F.spark_partition_id() % ADDED_AT_ONCE).groupBy("segment", "task").applyInPandas(add(False), schema)
    added = rows.groupBy("segment").applyInPandas(add(True), schema).orderBy("segment").collect()
    return np.frombuffer(b"".join([row.table for row in added]), out or kind)


class WordHashes(dict):
    """Word to 64-bit hash, the same in every process.  Hashes are kept for
    reuse; a full table starts afresh, which only costs time."""

    def __init__(self, most: int = 1_000_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def window_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive 64-bit hash of every n consecutive codes."""
    out = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(out)]
        out ^= out >> np.uint64(29)
    return out


FILTER_BITS = 25


def filter_place(column: str) -> Column:
    """The bit of an id filter that a long column's value falls on."""
    return F.xxhash64(column).bitwiseAND((1 << FILTER_BITS) - 1)


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A table of bits in which those of all the column's values are set.

    It has 2^25 bits, or 4 MB, whatever the number of ids, so it can go to every
    task.  The more ids there are, the more others share their bits."""
    places = ids.select(filter_place(column).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)
