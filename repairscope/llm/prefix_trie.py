"""The trie of conversation prefixes, with subtree totals by parallel tree contraction."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repairscope.llm.common import map_partitions
from repairscope.operators import skew
from repairscope.operators.ordering import shuffle_partitions
from repairscope.session import materialize

ROOT = "named_struct('a', 0L, 'b', 0L)"
PIECE_IDS = 100_000
MAX_CHILDREN = 50_000
EMPTY_DIGEST = hashlib.sha256().hexdigest()
TOTALS = ["n_leaves", "saved"]


def _running(rows: DataFrame, totals: dict[str, Column], kind) -> DataFrame:
    """Running totals within each conversation, in the order of ``place``.

    Rows lie in parts of bounded size, ranged by conversation and place, so a
    conversation may run over several.  Each part is summed up by itself; then those
    that begin inside a conversation, one value each, get the total before them."""
    within = Window.partitionBy("conv_id", "part").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "part").agg(*[kind(value).alias(f"_{name}") for name, value in totals.items()])
    before = before.select("conv_id", "part", F.lag(F.lit(True)).over(Window.partitionBy("conv_id").orderBy("part")).alias("inside"),
                           *[kind(f"_{name}").over(earlier).alias(f"_{name}") for name in totals]).where("inside").drop("inside")
    summed = rows.withColumns({name: kind(value).over(within) for name, value in totals.items()})
    # At most one row for each part.
    joined = summed.join(F.broadcast(before), ["conv_id", "part"], "left")
    add = Column.bitwiseXOR if kind is F.bit_xor else Column.__add__
    return joined.withColumns({name: add(F.col(name), F.coalesce(f"_{name}", F.lit(0))) for name in totals}).drop(
        *[f"_{name}" for name in totals])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the node of the prefix that it ends and the node before.

    A prefix is known by two 64-bit hashes: the exclusive or of hashes of each
    turn's depth, role and text, which parts of a conversation can add up alone."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    light = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("second"), text, role).alias("h2"),
                         F.octet_length(text).cast("long").alias("n_bytes"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    ranged = light.repartitionByRange(shuffle_partitions(turns), *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), "turns")
    numbered = _running(ranged, {"depth": F.lit(1).cast("long")}, F.sum)
    own = {"own_a": F.xxhash64("depth", "h1", "h2"), "own_b": F.xxhash64("h2", "h1", "depth")}
    hashed = _running(numbered.withColumns(own), {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor)
    return hashed.select("conv_id", "depth", "n_bytes", F.struct("a", "b").alias("node"), F.struct(
        F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).alias("parent"), "own_a", "own_b")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends): SHA-256 of the decimal conv_ids that end at each node, ascending, joined by commas.

    A digest has to run over its ids in order.  They are ranged over tasks that
    write them out in pieces, so only pieces of a node's list pass through one task."""

    def pieces(batches):
        node, ids, number = None, [], 0

        def joined():
            return {"a": [node[0]], "b": [node[1]], "part": [part], "number": [number], "ids": [",".join(ids)]}

        for columns in batches:
            part = columns["part"][0]
            for key, conv in zip(zip(columns["a"], columns["b"]), columns["conv_id"]):
                if ids and (key != node or len(ids) == PIECE_IDS):
                    yield joined()
                    ids, number = [], number + 1
                node = key
                ids.append(str(conv))
        if ids:
            yield joined()

    def digest(batches):
        node, total = None, None
        for columns in batches:
            out = {"a": [], "b": [], "ends": []}
            for key, ids in zip(zip(columns["a"], columns["b"]), columns["ids"]):
                if key == node:
                    total.update(b"," + ids.encode())
                else:
                    if node:
                        for name, value in zip(out, (*node, total.hexdigest())):
                            out[name].append(value)
                    node, total = key, hashlib.sha256(ids.encode())
            yield out
        if node:
            yield {"a": [node[0]], "b": [node[1]], "ends": [total.hexdigest()]}

    n = shuffle_partitions(ends)
    ranged = ends.select("node.a", "node.b", "conv_id").repartitionByRange(n, "a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    written = map_partitions(ranged.withColumn("part", F.spark_partition_id()), pieces, "a long, b long, part int, number int, ids string")
    ordered = written.repartition(n, "a", "b").sortWithinPartitions("a", "b", "part", "number").drop("part", "number")
    return map_partitions(ordered, digest, "a long, b long, ends string").select(F.struct("a", "b").alias("node"), "ends")


def _chain_ends(chain: DataFrame) -> DataFrame:
    """For each node of a unary chain, the first node below that isn't one, and the chain's totals down to there.

    Each step lets every node that isn't done point to where its next node points, so a chain of n nodes takes log n steps."""
    done, left = [], chain.withColumn("ended", F.lit(False))
    while not left.isEmpty():
        ahead = reduce(DataFrame.unionByName, [*done, left]).select(
            F.col("node").alias("next"), F.col("next").alias("_next"), F.col("ended").alias("_ended"), *[F.col(c).alias(f"_{c}") for c in TOTALS])
        step = materialize(left.join(ahead, "next", "left").select(
            "node", "parent", "depth", F.coalesce("_next", "next").alias("next"), F.coalesce("_ended", F.lit(True)).alias("ended"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in TOTALS]), "chains")
        done.append(step.where("ended"))
        left = step.where("not ended")
    return reduce(DataFrame.unionByName, done) if done else left


def subtree_totals(tree: DataFrame) -> DataFrame:
    """(node, n_leaves, saved) with each node's values summed over its subtree, itself included.

    ``tree`` has (node, parent, depth, n_leaves, saved); roots have a null parent.
    Contraction alternates two steps until nothing is left.  Compress takes out all
    nodes with a single child and hangs the child under the node above the chain.
    Rake takes out the leaves, whose totals are then known, and adds them to their
    parents.  At least half of the nodes left go each time, so a tree of n nodes takes
    log n rounds whatever its shape.  Then the chains are put back, last round
    first: a node's total is its chain's and that of the node below the chain."""
    known, chains, active = [], [], tree
    while not active.isEmpty():
        below = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("n"), F.min("node").alias("next"))
        active = materialize(active.join(below, "node", "left"), "contraction")
        unary = (F.col("n") == 1) & F.col("parent").isNotNull()
        chain = _chain_ends(active.where(unary).select("node", "parent", "depth", "next", *TOTALS))
        chains.append(chain)
        # The highest node of each chain holds its whole totals and the parent above.
        tops = chain.groupBy(F.col("next").alias("node")).agg(F.min(F.struct("depth", "parent", *TOTALS)).alias("top"))
        rest = materialize(active.where(~F.coalesce(unary, F.lit(False))).join(tops, "node", "left").select(
            "node", F.coalesce("top.parent", "parent").alias("parent"), "depth", F.col("n").isNull().alias("leaf"), *TOTALS,
            *[F.coalesce(f"top.{c}", F.lit(0)).alias(f"chain_{c}") for c in TOTALS]), "contraction")
        known.append(rest.where("leaf").select("node", *TOTALS))
        raked = rest.groupBy(F.col("parent").alias("node")).agg(*[
            F.sum(F.col(f"chain_{c}") + F.when(F.col("leaf"), F.col(c)).otherwise(0)).alias(f"raked_{c}") for c in TOTALS])
        active = materialize(rest.where("not leaf").join(raked, "node", "left").select(
            "node", "parent", "depth", *[(F.col(c) + F.coalesce(f"raked_{c}", F.lit(0))).alias(c) for c in TOTALS]), "contraction")
    for chain in reversed(chains):
        ends = reduce(DataFrame.unionByName, known).select(F.col("node").alias("next"), *[F.col(c).alias(f"_{c}") for c in TOTALS])
        known.append(materialize(chain.join(ends, "next").select(
            "node", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in TOTALS]), "expansion"))
    return reduce(DataFrame.unionByName, known) if known else tree.select("node", *TOTALS)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefixes that conversations share, one row for each node of their trie:
    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends).

    A node of depth d is a distinct sequence of d turns (role and text) that some
    conversation starts with; the root, of depth 0, is the start of all.  A node goes
    by its lowest conv_id, and so does its parent.  ``n_leaves`` counts the childless
    nodes of its subtree.  ``saved_tokens`` is what sharing saves there: the bytes of
    each node's last text for every conversation but one.  ``ends`` is the SHA-256 of
    the conversations that end at the node.

    ``turns`` has (conv_id, turn, role, text).  Turns are in the order of ``turn``, null
    first, ties and repeated rows in an order that follows from their texts.  Null
    roles and texts count as empty.  ``conversations`` may add conv_ids without any
    turn, which end at the root.  Rows without a conv_id are left out, and without
    conversations there is no node.  Other columns are ignored.  A conversation or a
    list of conversations of any length is spread over tasks."""
    turns = turns.where(F.col("conv_id").isNotNull())
    prefixes = materialize(_prefixes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.struct(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).alias("node"))
    if conversations is not None:
        ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
        ends = ends.unionByName(ids.join(ends, "conv_id", "left_anti").select("conv_id", F.expr(ROOT).alias("node")))
    ends = materialize(ends, "conversation-ends")

    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
        F.lit(0).cast("long").alias("n_bytes"))
    nodes = nodes.unionByName(root)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    totals = subtree_totals(nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved")))
    out = nodes.join(totals, "node").join(_end_digests(ends), "node", "left")
    # A parent may have very many children.
    crowded = skew.hot_keys(nodes.select("parent"), ["parent"], MAX_CHILDREN)
    parents = skew.repeat(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), crowded, ["parent"])
    out = skew.spread(out, crowded, ["parent"], "node").join(parents, ["parent", "salt"], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                      F.coalesce("ends", F.lit(EMPTY_DIGEST)).alias("ends"))
