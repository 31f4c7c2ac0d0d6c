"""Dense positions in a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_positions(df: DataFrame, order_cols: list[Column | str], name: str,
                     start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the order of ``order_cols``.

    The rows are range-partitioned and sorted on the order columns, and each
    row is tagged with its partition and its index inside it.  The tagged rows
    are saved once as a table in the shared checkpoint folder: range bounds come from
    sampling and row order after a shuffle is not fixed, so two evaluations
    could cut the partitions differently, while one saved copy makes the
    per-partition counts and the rows agree (also after a lost executor).
    The count table has one row per partition, so it is broadcast; no step
    holds more than one partition of rows.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = shuffle_partitions(df)
    ordered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).drop("_mid"))
    ordered = materialize(ordered, "positions")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
