"""SimHash classes against all pairs of fingerprints."""

import random
import re

import pytest
import xxhash

from repairscope.llm import simhash
from repairscope.llm.components import connected_components


def _plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _lowest_reachable(ids, linked):
    """Component by component, from the lowest id up."""
    found = {}
    for start in sorted(ids):
        work = [] if start in found else [start]
        while work:
            at = work.pop()
            if at not in found:
                found[at] = start
                work += [other for other in ids if other not in found and linked(at, other)]
    return found


def _texts():
    """Made up for the test: long texts with a word or two changed, copies and odd rows."""
    rng = random.Random(3)
    rows = ["", None, " \n", "a", "A b", "a b c", "İstanbul Été x y z", "a  b\tc\x0b"]
    for base in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(8):
            rows.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
        rows.append(rows[-1].upper())
    return list(enumerate(rows))


def test_equals_all_pairs(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_classes(docs).collect()}
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    expected = _lowest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len({p for p in prints.values()}), "no near fingerprints in the test"


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "x y z"), (7, "a b c"), (None, "a b c"), (9, "a b c"), (9, "a b c")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.simhash_classes(docs).collect())
    assert got == [(5, 5), (5, 5), (7, 5), (9, 5), (9, 5)]
    assert simhash.simhash_classes(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        simhash.simhash_classes(docs, distance=3)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-50, 1000), 200)
    edges = [(ids[i], ids[i + 1]) for i in range(60)] + [(ids[80], ids[i]) for i in range(81, 130)]
    edges += [(ids[i], ids[130 + (i - 129) % 40]) for i in range(130, 170)] + [(3000, 3000)]
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    del near[3000]
    assert got == _lowest_reachable(near, lambda a, b: b in near[a])


def test_each_vertex_has_one_component(spark):
    # 5 hooks onto 4 while 4 hooks onto 2; only then does 4 meet 1.
    edges = spark.createDataFrame([(5, 4), (4, 2), (5, 7), (7, 1)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (4, 1), (5, 1), (7, 1)]
