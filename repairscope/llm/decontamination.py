"""Benchmark decontamination by templates, so that questions with other numbers or names are caught too."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repairscope.llm.common import map_columns
from repairscope.session import materialize

TOKEN = re.compile(r"\d+(?:[.,]\d+)*|\w+|[.!?\n]")
# Units that may follow a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hours hour minutes minute seconds second days day "
    "weeks week months month years year meters metres meter metre kilometers kilometres miles mile inches feet grams "
    "kilograms pounds liters litres dollars dollar euros euro cents cent usd eur percent degrees kmh mph w kw v hz".split())
LITERAL, NUMBER, UNIT, NAME = 0, 1, 2, 3
END = 0
SHORTEST = 4
FILTER_BITS = 22
MOST_CODES = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """Token to its word hash, with the token's kind in the two lowest bits.  A full table starts afresh."""

    def __missing__(self, token: str) -> int:
        if len(self) >= MOST_CODES:
            self.clear()
        if token in ".!?\n":
            code = END
        else:
            kind = NUMBER if token[0].isdigit() else UNIT if token in UNITS else NAME if token[0].isupper() else LITERAL
            code = xxhash.xxh3_64_intdigest(token.lower().encode("utf-8", "surrogatepass")) & ~3 | 4 | kind
        self[token] = code
        return code


@lru_cache(maxsize=1)
def _codes() -> _Codes:
    """Kept between the tasks that one Python worker runs."""
    return _Codes()


@dataclass
class _Templates:
    """The words of some texts, one after the other."""

    text: np.ndarray  # number of each word's text
    shape: np.ndarray  # typed placeholders, or the code of a literal word
    values: np.ndarray  # what stands behind a placeholder, 0 for literal words
    plain: np.ndarray  # the word in lower case

    def hashes(self, plain: bool, at: np.ndarray, n: int, after: np.ndarray | None = None) -> np.ndarray:
        """Hash of the n codes from each place on, going on from those of the first ``SHORTEST`` codes if given."""
        codes, start = self.plain if plain else self.shape, 0 if after is None else SHORTEST
        out = np.zeros(len(at), np.uint64) if after is None else after
        for i in range(start, n):
            out = out * FACTOR + codes[at + i]
            out ^= out >> np.uint64(29)
        return out

    def whole(self, at: np.ndarray, n: int) -> np.ndarray:
        """Those places from which n words lie in one text."""
        at = at[at + n <= len(self.text)]
        return at[self.text[at] == self.text[at + n - 1]]


def templates(texts: list[str | None], codes: _Codes) -> _Templates:
    """Numbers, units after a number, and capitalised words inside a sentence are
    placeholders.  Other words are compared in lower case."""
    # Each text begins like a sentence.
    found = [TOKEN.findall("\n" + text if text else "\n") for text in texts]
    lengths = [len(tokens) for tokens in found]
    packed = np.fromiter(map(codes.__getitem__, chain.from_iterable(found)), np.uint64, sum(lengths))
    text = np.repeat(np.arange(len(texts)), lengths)
    words = np.flatnonzero(packed != END)
    starts = packed[words - 1] == END
    packed, text = packed[words], text[words]
    kind, value = packed & np.uint64(3), packed >> np.uint64(2)
    after_number = np.r_[False, (kind[:-1] == NUMBER) & (text[:-1] == text[1:])][:len(kind)]
    slot = (kind == NUMBER) | (kind == UNIT) & after_number | (kind == NAME) & ~starts
    return _Templates(text, np.where(slot, kind, value), np.where(slot, value, np.uint64(0)), value)


def window_size(tokens: int, size: int) -> int:
    """Tokens in a window of an item.  One changed word leaves half of the windows
    whole if there are three windows' worth of tokens, so short items have shorter
    ones.  Items shorter than ``size`` are matched whole."""
    return tokens if tokens < size else min(size, max(SHORTEST, (tokens + 1) // 3))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Every window of every item: (item_id, plain, length, reach, item_pos, first, window, item_values).

    There are windows of the template, if at least half of their words are literal,
    and of the plain words, which find copies that are mostly numbers and names.
    ``first`` is the hash of a window's first four words.  ``reach`` is how far apart
    alignments of the item may be to count together."""

    def cut(columns):
        codes = _Codes()
        for item, text in zip(columns["item_id"], columns["text"]):
            words = templates([text], codes)
            tokens = len(words.text)
            n = window_size(tokens, size)
            if item is None or n < SHORTEST:
                continue
            slots = np.r_[0, np.cumsum(words.values != 0)]
            for plain in (False, True):
                at = np.arange(tokens - n + 1)
                at = at if plain else at[2 * (slots[at + n] - slots[at]) <= n]
                yield {"item_id": [item] * len(at), "plain": [plain] * len(at), "length": [n] * len(at),
                       "reach": [max(size, tokens // 2)] * len(at), "item_pos": at, "first": words.hashes(plain, at, SHORTEST).view(np.int64),
                       "window": words.hashes(plain, at, n).view(np.int64), "item_values": _behind(words, plain, at, n)}

    return map_columns(benchmark.select("item_id", "text").distinct(), cut, "item_id long, plain boolean, length int, reach int, "
                       "item_pos int, first long, window long, item_values array<long>")


def _behind(words: _Templates, plain: bool, at: np.ndarray, n: int) -> list[np.ndarray]:
    """The values behind the placeholders of each window; plain windows have none."""
    return [words.values[i:i + n][words.values[i:i + n] != 0].view(np.int64) for i in at.tolist()] if not plain else [[]] * len(at)


def _hash_filter(windows: DataFrame, column: str) -> np.ndarray:
    """A table of 4 million flags in which those of all the hashes are set."""
    place = F.shiftrightunsigned(column, 64 - FILTER_BITS).cast("int")
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[windows.select(place.alias("place")).distinct().toArrow().column("place").to_numpy()] = True
    return flags


def _passed(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return flags[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]


def _joined_alignments(columns: dict[str, list]) -> Iterator[dict]:
    """Coverage by neighbouring alignments together, the largest first; those that
    replace a value otherwise than the larger ones are left out."""
    shares, same = [], []
    for alignments, total in zip(columns["alignments"], columns["total"]):
        positions, replaced = set(), {}
        for part in sorted(alignments, key=lambda a: -len(a["positions"])):
            slots = {slot["item_values"]: slot["values"] for slot in part["slots"]}
            if all(replaced.get(old, new) == new for old, new in slots.items()):
                positions.update(part["positions"])
                replaced.update(slots)
        shares.append(len(positions) / total)
        same.append(all(old == new for old, new in replaced.items()))
    yield {"doc_id": columns["doc_id"], "item_id": columns["item_id"], "coverage": shares, "same": same}


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 8, coverage: float = 0.5) -> DataFrame:
    """(doc_id, item_id, coverage, reworded) for every document that holds a benchmark item.

    Texts become templates: numbers, units and names turn into typed
    placeholders.  A document holds an item if at least the share ``coverage`` of
    the item's windows of ``size`` tokens (fewer for short items) occur in it, and
    every value behind a placeholder is always replaced by the same value.  The
    windows may lie in several alignments near each other, as words put in or left
    out shift the rest.  ``reworded`` tells that values were replaced.  The same
    share of the item's plain words, numbers and names, in lower case, is enough
    too, so every exact copy is found.  Items shorter than a window are matched
    whole, down to four tokens; still shorter ones are no evidence.

    Each place of a document is tested once, by its next four words, against a table
    of flags made from the benchmark; only places that pass are hashed further.  A
    very large benchmark just makes the table less selective.  Which items to
    compare follows from their rarest windows: if m of n windows have to occur, one of
    the n - m + 1 rarest does.  So phrases that many items and documents share bring
    nothing together by themselves.

    Null texts, items and ids match nothing.  Repeated rows count once."""
    windows = materialize(benchmark_windows(benchmark, size), "benchmark-windows")
    lengths = [row.length for row in windows.select("length").distinct().collect()]  # ``size`` values at most
    context = docs.sparkSession.sparkContext
    flags = context.broadcast((_hash_filter(windows, "first"), _hash_filter(windows, "window")))

    def scan(columns):
        first, whole = flags.value
        words = templates(columns["text"], _codes())
        slots = np.r_[0, np.cumsum(words.values != 0)]
        for plain in (False, True):
            at = words.whole(np.arange(len(words.text)), SHORTEST)
            hashes = words.hashes(plain, at, SHORTEST)
            passed = _passed(first, hashes)
            at, hashes = at[passed], hashes[passed]
            for n in lengths:
                here = np.isin(at, words.whole(at, n), assume_unique=True)
                place = at[here]
                found = words.hashes(plain, place, n, hashes[here])
                hit = _passed(whole, found) & (plain | (2 * (slots[place + n] - slots[place]) <= n))
                place = place[hit]
                yield {"doc_id": [columns["doc_id"][i] for i in words.text[place].tolist()], "plain": [plain] * len(place),
                       "length": [n] * len(place), "pos": place - np.searchsorted(words.text, words.text[place]), "window": found[hit].view(np.int64), "values": _behind(words, plain, place, n)}

    key = ["window", "length", "plain"]
    hits = map_columns(docs.select("doc_id", "text").where("doc_id is not null"), scan,
                       "doc_id long, plain boolean, length int, pos long, window long, values array<long>")
    hits = materialize(hits.join(windows.select(*key).distinct(), key, "left_semi"), "benchmark-hits")

    uses = hits.groupBy(*key).agg(F.count(F.lit(1)).alias("uses"))
    item = Window.partitionBy("item_id", "plain")  # as many rows as the item has words
    rarest = windows.join(uses, key, "left").withColumns({
        "rank": F.row_number().over(item.orderBy(F.coalesce("uses", F.lit(0)), "item_pos")), "n": F.count(F.lit(1)).over(item),
        "places": F.size(F.collect_set("item_pos").over(item))})
    rarest = rarest.where(F.col("rank") <= F.col("n") - F.ceil(coverage * F.col("places")) + 1)
    pairs = hits.join(rarest.select(*key, "item_id"), key).select("doc_id", "item_id", "plain").distinct()
    aligned = pairs.join(windows, ["item_id", "plain"]).join(hits, ["doc_id", *key]).groupBy(
        "doc_id", "item_id", "plain", (F.col("pos") - F.col("item_pos")).alias("shift")).agg(
        F.max("reach").alias("reach"), F.collect_set("item_pos").alias("positions"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "values")))).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item_values")))
    # Alignments up to ``reach`` apart share one of two overlapping stretches.
    stretch = F.floor(F.col("shift") / F.col("reach"))
    near = aligned.where(consistent).withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).groupBy(
        "doc_id", "item_id", "plain", "stretch").agg(
        F.sum(F.size("positions")).alias("most"), F.collect_list(F.struct("positions", "slots")).alias("alignments"))
    totals = windows.groupBy("item_id", "plain").agg(F.countDistinct("item_pos").alias("total"))
    likely = near.join(totals, ["item_id", "plain"]).where(F.col("most") / F.col("total") >= coverage)
    held = map_columns(likely.select("doc_id", "item_id", "total", "alignments"), _joined_alignments,
                       "doc_id long, item_id long, coverage double, same boolean").where(F.col("coverage") >= coverage)
    best = held.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "same")).alias("best"))
    return best.select("doc_id", "item_id", "best.coverage", (~F.col("best.same")).alias("reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, coverage: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_contamination(docs, benchmark, size, coverage).select("doc_id").distinct()
    return docs.join(materialize(found, "contaminated"), "doc_id", "left_anti")
