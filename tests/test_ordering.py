"""Dense positions over inputs whose row order is not fixed."""

from pyspark.sql import functions as F

from repairscope.operators.ordering import assign_positions


def test_positions_follow_order_after_shuffles(spark):
    n = 200_000
    # One key holds a third of the rows; round-robin shuffles leave the row
    # order inside partitions to chance.
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
        .alias("key"), ((F.col("id") * 7919) % n).alias("row_no"))
    df = df.repartition(13).repartition(7)
    out = assign_positions(df, ["key", "row_no"], "pos", start=F.lit(10))
    got = [(r.key, r.row_no, r.pos) for r in out.orderBy("pos").collect()]
    expected = sorted((k, r) for k, r, _ in got)
    assert [(k, r) for k, r, _ in got] == expected
    assert [p for _, _, p in got] == list(range(10, 10 + n))
