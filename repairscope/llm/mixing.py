"""Mixing document sources to target weights, under a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.session import materialize

BIN_BITS = 12
BIN_LEVELS = 2
_LEAF = "_leaf_"


def allocate(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Give each leaf (``levels``, capacity) its part of the budget, as column target.

    From the root down, a node's budget is split among its children by weight.
    A child never gets more than its leaves hold; what it can't take goes to its
    siblings by their weights.  Only what all siblings together can't take was
    left to the level above, whose own split knew their capacity."""
    parents = None
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        weight = F.lit(1.0)
        for name, value in weights.get(level, {}).items():
            if value <= 0:
                raise ValueError("weights must be positive")
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        nodes = leaves.groupBy(*here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        nodes = nodes.join(parents, above) if above else nodes.withColumn("target", F.lit(float(budget)))
        # Children that fill up come first in this order.  The level to which all
        # others are filled, per unit of weight, is the highest of these quotients.
        order = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), level)
        full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("fill", (F.col("target") - full) / rest)
        fill = F.max("fill").over(Window.partitionBy(*above))
        parents = nodes.withColumn("fill", fill).select(*here, F.least("capacity", F.col("weight") * F.col("fill")).alias("target"))
    return parents


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in its leaf's shuffled epoch, from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id")), 1)


def mixing_plan(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                share: float, epochs: int, seed: int) -> DataFrame:
    """Per leaf: how many whole epochs it gives, and up to which place of the
    next epoch's order (cut_order, cut_id) it goes on."""
    names = [f"{_LEAF}{level}" for level in levels]
    slim = materialize(docs.select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("tokens"),
        *[F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in zip(names, levels.values())]), "document-sizes")
    held = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = slim.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    targets = allocate(held.select(*names, (F.col("tokens") * epochs).cast("double").alias("capacity")), names,
                       {f"{_LEAF}{level}": named for level, named in weights.items()}, share * total)
    # Rounding must not cost a leaf that gives all it has its last document.
    target = F.col("target") + 1e-6 * F.col("tokens")
    whole = F.when(F.col("tokens") > 0, F.floor(target / F.col("tokens"))).otherwise(0)
    leaves = held.join(targets, names).withColumn("epochs", whole).withColumn(
        "rest", target - F.col("epochs") * F.col("tokens"))
    leaves = materialize(leaves, "leaf-targets")

    # Token sums of bins of the order find the bin of the cut, and sums of finer
    # bins find the place inside it.  Only the finest bin's documents are sorted.
    placed = slim.join(leaves.select(*names, "epochs", "rest"), names).withColumn("order", _order(seed, F.col("epochs")))
    inside = placed.withColumn("before", F.lit(0).cast("long"))
    for shift in range(63 - BIN_BITS, 62 - BIN_LEVELS * BIN_BITS, -BIN_BITS):
        bins = inside.groupBy(*names, "rest", "before", F.shiftright("order", shift).alias("bin")).agg(F.sum("tokens").alias("tokens"))
        earlier = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
        bins = bins.withColumn("before", F.col("before") + F.coalesce(earlier, F.lit(0)))
        # One row per leaf at most.
        cut_bin = materialize(bins.where("before <= rest and before + tokens > rest").select(*names, "bin", "before"), "cut-bins")
        inside = placed.withColumn("bin", F.shiftright("order", shift)).join(cut_bin, [*names, "bin"])
    # Rows repeated under one id have one place, so they are taken or left together.
    inside = inside.groupBy(*names, "rest", "before", "order", "doc_id").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("order", "doc_id")) - F.col("tokens") / 2
    last = inside.withColumn("running", running + F.col("before")).where(
        "running <= rest").groupBy(*names).agg(F.max(F.struct("order", "doc_id")).alias("last"))
    start = F.shiftleft("bin", 63 - BIN_LEVELS * BIN_BITS) - 1
    cuts = leaves.join(cut_bin, names, "left").join(last, names, "left")
    # Without a cut bin the next epoch is taken to its end: it has no tokens left to exceed the rest.
    return cuts.select(*names, "epochs", F.coalesce("last.order", start, F.lit(2**63 - 1)).alias("cut_order"),
                       F.coalesce("last.doc_id", F.lit(2**63 - 1)).alias("cut_id"))


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 0.5,
                epochs: int = 1, seed: int = 0) -> DataFrame:
    """Choose documents so that their tokens follow target weights; adds column epoch.

    ``levels`` names the tree's levels from the root down with the column that
    tells a document's node, such as domain, language and source.  ``weights``
    gives names of a level their weight among siblings; others weigh 1.  The
    budget is the share ``share`` of all tokens (white-space separated words).
    See ``allocate`` for how shortages move.

    Each leaf orders its documents anew for each epoch by a seeded hash and gives
    the prefix whose tokens come nearest its target, over ``epochs`` epochs at most; a
    document used in several epochs comes once for each.  Null names are one
    node, the empty name.  Null texts count no tokens.  Equal rows are chosen
    alike.  All columns are kept; a column named epoch would be replaced."""
    plan = mixing_plan(docs, levels, weights, share, epochs, seed)
    # Saved first, so that Spark knows how small it is when it plans the join.
    plan = materialize(plan.select(*[F.col(c).alias(f"_mix_{c}") for c in plan.columns]), "mixing-plan")
    on = [F.coalesce(column.cast("string"), F.lit("")) == F.col(f"_mix_{_LEAF}{level}") for level, column in levels.items()]
    chosen = docs.join(plan, on)
    order, key = _order(seed, F.col("_mix_epochs")), F.coalesce("doc_id", F.lit(-1))
    partly = (order < F.col("_mix_cut_order")) | (order == F.col("_mix_cut_order")) & (key <= F.col("_mix_cut_id"))
    uses = F.least(F.col("_mix_epochs") + partly.cast("int"), F.lit(epochs)).cast("int")
    last = F.when(uses > 0, F.sequence(F.lit(0), uses - 1))
    return chosen.withColumn("epoch", F.explode(last)).drop(*plan.columns)
