"""SimHash near duplicates: fingerprints that differ in a few bits, found by hashing the balls around them."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.llm.common import map_columns
from repairscope.llm.components import connected_components
from repairscope.session import materialize

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, n: int = 3) -> int:
    """64-bit SimHash of a text in UTF-8.

    Letters A to Z are lowered and words are split at ASCII white space.  Each run
    of n words, joined by single spaces, votes with its XXH64; a bit is set if
    more than half of them have it.  A shorter text votes once, with all its
    words; a text without words is zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = min(n, len(words))
    spans = list(zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist()))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + SHINGLES_AT_ONCE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""

    def digest(columns):
        found = np.array([fingerprint(text, n) for text in columns["text"]], np.uint64)
        yield {"doc_id": columns["doc_id"], "fingerprint": found.view(np.int64)}

    return map_columns(docs.select("doc_id", F.col("text").cast("binary").alias("text")), digest, "doc_id long, fingerprint long")


def ball_masks(radius: int) -> list[int]:
    """What to flip for each variant of a fingerprint within ``radius`` bits, itself included."""
    flips = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(BITS), size)]
    return np.array(flips, np.uint64).view(np.int64).tolist()


def simhash_classes(docs: DataFrame, n: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document: its SimHash in hex and
    the lowest doc_id reached over fingerprints that differ in ``distance`` bits at most.

    Two fingerprints that far apart meet in the middle: some variant lies within
    half the distance of both.  So every distinct fingerprint is sent to all its
    variants within that radius.  Those that meet at one are all within the
    distance, so links to the lowest of them connect them all.  However many
    documents share a fingerprint, it is sent once, and no variant can gather more
    fingerprints than a ball holds (65 for a distance of 2).

    ``distance`` must be even.  Null and empty texts have fingerprint zero and link
    like any other.  Rows repeated under one doc_id are all returned.  Rows without
    a doc_id are left out.  Columns other than doc_id and text are ignored."""
    if distance % 2:
        raise ValueError("the distance must be even, as it is halved")
    prints = materialize(fingerprints(docs.where(F.col("doc_id").isNotNull()), n), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")

    flips = F.array(*[F.lit(mask).cast("long") for mask in ball_masks(distance // 2)])
    variants = distinct.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint")
    met = variants.groupBy("variant").agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    links = met.select(F.explode("all").alias("a"), F.array_min("all").alias("b"))
    links = links.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))

    components = connected_components(links).withColumnRenamed("id", "fingerprint")
    linked = distinct.join(components, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("low").alias("lowest"))
    linked = materialize(linked.join(lowest, "component").select("fingerprint", "lowest"), "linked-fingerprints")
    classes = materialize(distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "low").alias("component_id")), "fingerprint-classes")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
