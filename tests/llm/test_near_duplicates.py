"""The n-gram join against all pairs, with copies, short and empty texts."""

import re
from itertools import combinations

from repairscope.llm import near_duplicates as nd

BASE = [f"word{i}" for i in range(60)]


def _texts():
    """Made up for the test: a base text with 0 to 5 words changed, copies, odd rows."""
    rows = []
    for changed in range(6):
        words = list(BASE)
        for i in range(changed):
            words[10 * i] = f"other{changed}x{i}"
        rows.append(" ".join(words))
    rows += [BASE[0], BASE[0].upper() + "!", "a b", "", None, "  ", rows[0], rows[0], rows[2].replace(" ", ", ")]
    rows += [" ".join(f"far{i}x{j}" for j in range(30)) for i in range(5)]
    return list(enumerate(rows))


def _grams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _grams(t) for i, t in rows}
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (group[i], links[i]) for i in sets}


def test_matches_all_pairs(spark, monkeypatch):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, band string")
    for most in (nd.TILE_DOCUMENTS, 2):  # with two documents a block, buckets are cut into tiles
        monkeypatch.setattr(nd, "TILE_DOCUMENTS", most)
        got = {r.doc_id: (r.class_id, r.n_links) for r in nd.near_duplicates(docs).collect()}
        assert got == _expected(rows)


def test_one_of_each_group_stays(spark):
    rows = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(0, rows[0][1], "x"), (None, "a", "x")],
                                 "doc_id long, text string, key string")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(
        {group for group, _ in _expected(rows).values()} | {None}, key=str)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_one_id_are_judged_by_their_texts(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "ab"]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[0]), (2, texts[1])], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in nd.drop_near_duplicates(docs).collect()) == [(1, texts[0]), (2, texts[1])]


def test_banding_reaches_its_recall():
    bands, rows = nd.choose_bands(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999
