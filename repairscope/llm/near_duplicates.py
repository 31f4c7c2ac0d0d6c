"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.llm.common import WORD, WordHashes, filter_place, id_filter, map_columns, window_hashes
from repairscope.llm.components import connected_components
from repairscope.session import materialize

TILE_DOCUMENTS = 1_000
TILE_GRAMS = 500_000
COLUMN_CHUNK = 2_048


def choose_bands(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """(bands, rows): the most selective banding of at most ``most_hashes``
    minimum hashes that still brings a pair at the threshold together with
    probability ``recall``."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold ** rows)))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return best


def gram_hashes(text: str | None, n: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams of lower-cased words.  A
    text of fewer than n words has one n-gram, of all its words."""
    found = WORD.findall(text.lower()) if text else []
    if not found:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    return np.unique(window_hashes(codes, min(n, len(codes))))


def _sketches(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: hash of its n-gram set, number of n-grams, band hashes."""
    rng = np.random.default_rng(7)
    scale = rng.integers(0, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, (bands * rows, 1), np.uint64)
    weights = rng.integers(0, 2**63, (1, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(columns):
        words = WordHashes()
        set_ids, sizes, keys = [], [], []
        for text in columns["text"]:
            grams = gram_hashes(text, n, words)
            sizes.append(len(grams))
            if not len(grams):
                set_ids.append(None)
                keys.append([])
                continue
            set_ids.append(xxhash.xxh3_128_digest(grams.tobytes()))
            lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
            for i in range(0, len(grams), 512):
                np.minimum(lowest, (grams[i:i + 512] * scale + shift).min(axis=1), out=lowest)
            mixed = ((lowest.reshape(bands, rows) >> np.uint64(7)) * weights).sum(axis=1, dtype=np.uint64)
            keys.append(mixed.view(np.int64))
        yield {"doc_id": columns["doc_id"], "text_id": columns["text_id"], "set_id": set_ids, "n_grams": sizes, "bands": keys}

    return map_columns(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), sketch,
                       "doc_id long, text_id long, set_id binary, n_grams int, bands array<long>")


def _verify_tile(threshold: float):
    """Compare the documents of one tile on their whole n-gram sets.

    A tile is a bucket's block against itself or against another block.  A
    pair counts in the first band that it shares, so it counts once.  Per
    document the tile returns the copies it links to and the lowest document
    of its linked group, never the pairs."""

    def verify(tile: pd.DataFrame) -> pd.DataFrame:
        size = len(tile)
        band = int(tile["band"].iloc[0])
        sets = [np.frombuffer(g, np.uint64) for g in tile["grams"]]
        lengths = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(size), lengths)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen > 1
        place = np.cumsum(shared) - 1
        keep = shared[column]
        owner, column = owner[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((size, size), np.float32)  # exact for counts below 16 million
        for start in range(0, int(shared.sum()), COLUMN_CHUNK):
            lo, hi = np.searchsorted(column, [start, start + COLUMN_CHUNK])
            part = np.zeros((size, COLUMN_CHUNK), np.float32)
            part[owner[lo:hi], column[lo:hi] - start] = 1
            common += part @ part.T
        union = lengths[:, None] + lengths[None, :] - common
        linked = common >= threshold * union - 1e-9
        np.fill_diagonal(linked, False)
        block = tile["block"].to_numpy()
        if tile["tile_a"].iloc[0] != tile["tile_b"].iloc[0]:
            linked &= block[:, None] != block[None, :]
        keys = np.stack(tile["bands"].to_numpy())
        for earlier in range(band):
            linked &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
        ids = tile["rep"].to_numpy()
        root = ids.copy()
        while True:
            lowest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lowest == root).all():
                break
            root = lowest
        links = linked @ tile["copies"].to_numpy()
        found = links > 0
        return pd.DataFrame({"rep": ids[found], "root": root[found], "links": links[found]})

    return verify


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                    most_hashes: int = 256) -> DataFrame:
    """(doc_id, text_id, class_id, n_links) for every document: the lowest doc_id of its
    group of near duplicates, and how many other documents have an n-gram
    Jaccard similarity of at least ``threshold`` to it.

    Groups are the connected components of those links.  Documents with equal
    n-gram sets are copies; one of them stands for all while similar pairs are
    sought.  Buckets of the band hashes bring candidates together, a bucket of
    many or long documents is cut into tiles of two blocks, and each tile
    compares whole n-gram sets.  So no pair is written out and no task holds a
    whole large bucket.

    Texts that are null or hold no word have no n-grams: each is its own class
    with no links.  Repeated rows are copies of each other.  Rows without a
    doc_id are left out.  Columns other than doc_id and text are ignored."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    bands, rows = choose_bands(threshold, recall, most_hashes)
    sketches = materialize(_sketches(docs, n, bands, rows), "sketches")
    # The band hashes follow from the n-gram set, so any copy's will do.
    reps = materialize(sketches.where("n_grams > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")), "gram-sets")

    keys = reps.select("rep", "n_grams", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n_grams").alias("grams"), F.min("rep").alias("low"),
        F.bit_xor(F.xxhash64("rep")).alias("members")).where("size > 1")
    # Of buckets with the same members the first band's is enough.
    buckets = buckets.groupBy("size", "low", "members", "grams").agg(
        F.min(F.struct("band", "key")).alias("first")).select("first.band", "first.key", F.greatest(
            F.ceil(F.col("size") / TILE_DOCUMENTS), F.ceil(F.col("grams") / TILE_GRAMS)).cast("int").alias("blocks"))
    members = materialize(keys.drop("n_grams").join(buckets, ["band", "key"]), "bucket-members")

    # The texts stay where they are: a filter of fixed size picks those to cut into
    # n-grams again, and the join then drops the few that passed by chance.
    candidates = id_filter(members, "rep")

    def grams(columns):
        words = WordHashes()
        place = np.array(columns["place"], np.int64)
        picked = np.flatnonzero(candidates[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).tolist()
        for i in range(0, len(picked), 256):
            yield {"rep": [columns["doc_id"][j] for j in picked[i:i + 256]],
                   "grams": [gram_hashes(columns["text"][j], n, words).tobytes() for j in picked[i:i + 256]]}

    wanted = reps.join(members.select("rep").distinct(), "rep").select("rep", "copies", "bands")
    sets = map_columns(docs.withColumn("place", filter_place("doc_id")), grams, "rep long, grams binary")
    sets = materialize(sets.dropDuplicates(["rep"]).join(wanted, "rep"), "candidate-grams")

    block = F.pmod(F.xxhash64("rep", "band"), F.col("blocks")).cast("int")
    tiles = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("rep", "band", "key", "block", F.least("block", "other").alias("tile_a"),
                         F.greatest("block", "other").alias("tile_b"))
    found = materialize(tiles.join(sets, "rep").groupBy("band", "key", "tile_a", "tile_b").applyInPandas(
        _verify_tile(threshold), "rep long, root long, links long"), "links")

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    classes = reps.select("set_id", "rep", "copies").join(links, "rep", "left").join(
        components.withColumnRenamed("id", "rep"), "rep", "left")
    classes = materialize(classes.select(
        "set_id", F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    empty = sketches.where("n_grams = 0").select("doc_id", "text_id", F.col("doc_id").alias("class_id"),
                                                 F.lit(0).cast("long").alias("n_links"))
    return sketches.where("n_grams > 0").join(classes, "set_id").select("doc_id", "text_id", "class_id", "n_links").unionByName(empty)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the lowest doc_id, with all
    its columns.  Of rows with one doc_id and one text one stays.  Rows without a
    doc_id stay."""
    row = ["doc_id", "_text_id"]
    classes = materialize(near_duplicates(docs).withColumnRenamed("text_id", "_text_id"), "near-duplicates")
    surplus = classes.where("doc_id <> class_id").select(*row).distinct()
    repeated = materialize(classes.groupBy(*row).count().where("count > 1").select(*row), "repeated-rows")
    kept = docs.withColumn("_text_id", F.xxhash64("text")).join(surplus, row, "left_anti")
    again = kept.join(repeated, row, "left_semi").dropDuplicates(row)
    return kept.join(repeated, row, "left_anti").unionByName(again).select(docs.columns)
