"""The prefix trie against plain prefixes, one by one."""

import hashlib
import random

from repairscope.llm import prefix_trie


def _plain(turns, ids):
    convs = {c: [] for c in ids if c is not None}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv, said in convs.items():
        ends.setdefault(tuple(said), []).append(conv)
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in subtree), sum(n not in parents for n in subtree),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n), digest))
    return sorted(rows, key=str)


def _check(spark, turns, ids=()):
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, depth int")
    convs = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    got = sorted(map(tuple, prefix_trie.conversation_prefixes(table.repartition(3), convs).collect()), key=str)
    assert got == _plain(turns, ids)


def test_equals_plain_prefixes(spark, monkeypatch):
    """Made-up conversations that branch, end early, run long, or say nothing."""
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 2)
    monkeypatch.setattr(prefix_trie, "MAX_CHILDREN", 3)
    rng = random.Random(4)
    turns = [(conv, turn, rng.choice(["user", None]), rng.choice(["é", "yes", "no", None]))
             for conv in range(40) for turn in range(rng.randrange(1, 7))]
    turns += [(conv, turn, "user", f"turn {turn if turn < 25 or conv == 50 else -turn}") for conv in (50, 51) for turn in range(40)]
    turns += [(conv, turn, "system", "same") for conv in range(60, 75) for turn in (None, 3, 9)] + [(None, 1, "user", "x")]
    _check(spark, turns, [*range(0, 45), 100, None])


def test_few_or_no_conversations(spark):
    _check(spark, [(7, 0, "user", "hi")])
    _check(spark, [(7, 2, "user", "again"), (7, 2, "user", "again"), (8, 1, "user", "again")])
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_prefixes(empty).collect() == []
    only = prefix_trie.conversation_prefixes(empty, spark.createDataFrame([(5,), (6,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only] == [(5, 0, 2, 1)]
