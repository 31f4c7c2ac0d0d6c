"""Document scores by bit predictors over the running text, whose contexts are mixed."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.llm.common import map_partitions, sum_tables
from repairscope.llm.token_files import pack, unpack
from repairscope.session import materialize

# The 4 bytes before; the word so far, with its group of documents and with the word before.
ORDERS = 3
LEAST_SLOT_BITS, MOST_SLOT_BITS = 16, 22
SEGMENT = 1 << 18
BUCKETS = 24
TEXT_AT_ONCE = 1 << 18
LONGEST_WORD = 1 << 14
BLOCK = 1 << 14
CHUNK_TOKENS = 1_000_000
END = 255  # no byte of UTF-8
PAD = bytes([END]) * 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Counts of zeros and ones are kept as one of these steps each, in four bits.
STEPS = np.array([0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 512, 2048, 8192])


class ByteCode:
    """A prefix code of the 256 bytes, short for frequent ones, so that few bits have to be predicted.

    By level and byte: the bit, the inner node of the code tree that it leaves, and the
    place of that node among the fifteen of its four levels; by four levels and byte,
    the node that they start from."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, byte, byte) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        below = {byte: [byte] for byte in range(256)}
        for node in range(255):
            (n0, _, zero), (n1, _, one) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, child in enumerate((zero, one)):
                for byte in below[child]:
                    paths[byte].append((node, bit))
            below[256 + node] = below.pop(zero) + below.pop(one)
            heapq.heappush(heap, (n0 + n1, 256 + node, 256 + node))
        self.length = np.array([len(path) for path in paths])
        self.bit, self.node, self.place = (np.zeros((self.length.max(), 256), np.int64) for _ in range(3))
        for byte, path in enumerate(paths):
            for level, (node, bit) in enumerate(reversed(path)):
                self.bit[level, byte], self.node[level, byte] = bit, node
                above = self.place[level - 1, byte] << 1 | self.bit[level - 1, byte] if level % 4 else 1
                self.place[level, byte] = above


def _step_tables() -> tuple[np.ndarray, np.ndarray]:
    """Log-odds for a one, and whether anything is known, by pair of steps: with a
    zero taken out, with a one taken out, and as they are."""
    zeros, ones = np.repeat(STEPS, 16), np.tile(STEPS, 16)
    pairs = [(np.maximum(zeros - 1, 0), ones), (zeros, np.maximum(ones - 1, 0)), (zeros, ones)]
    return (np.concatenate([np.log((n1 + 0.4) / (n0 + 0.4)) for n0, n1 in pairs]).astype(np.float32),
            np.concatenate([n0 + n1 > 0 for n0, n1 in pairs]).astype(np.uint8))


ODDS, KNOWN = _step_tables()


@dataclass
class _Piece:
    """A text or a part of one, with what its first contexts reach back to."""

    text: int  # number of the text in its batch
    raw: bytes
    lead: int  # bytes of ``raw`` that belong to the part before
    last: bool


def _pieces(texts: list[bytes]) -> Iterator[list[_Piece]]:
    """The texts in portions of about 256 KB.  Longer texts are cut after white space;
    each part brings the word before along, so the cuts change no context (but in
    words of over 16 KB)."""
    portion, size = [], 0
    for i, text in enumerate(texts):
        at = lead = 0
        while True:
            end = len(text)
            if end - at > TEXT_AT_ONCE:
                end = at + TEXT_AT_ONCE
                gap = next((j for j in range(end, max(at, end - LONGEST_WORD), -1) if text[j - 1] <= 32), end)
                end = gap
            portion.append(_Piece(i, text[at - lead:end], lead, end == len(text)))
            size += end - at + 1
            if size >= TEXT_AT_ONCE:
                yield portion
                portion, size = [], 0
            if end == len(text):
                break
            start = next((j for j in range(end - 1, max(0, end - LONGEST_WORD), -1) if text[j - 1] <= 32), max(0, end - LONGEST_WORD))
            at, lead = end, end - max(0, min(start, end - len(PAD)))
    if portion:
        yield portion


def _contexts(pieces: list[_Piece], groups: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, context hashes by order, number of each byte's text).  Every text is
    followed by an end sign.  No context reaches into another text."""
    stream = np.frombuffer(PAD + b"".join([piece.raw + PAD for piece in pieces]), np.uint8)
    first = np.cumsum([len(PAD)] + [len(piece.raw) + len(PAD) for piece in pieces])[:-1]
    size = np.array([len(piece.raw) - piece.lead + piece.last for piece in pieces])
    text = np.repeat([piece.text for piece in pieces], size)
    at = np.arange(size.sum()) + np.repeat(first + [piece.lead for piece in pieces] - np.cumsum(size) + size, size)
    wide = stream.astype(np.uint64)
    before = np.zeros(len(stream), np.uint64)
    hashes = np.empty((ORDERS, len(at)), np.uint64)
    for back in range(1, 5):
        before[back:] |= wide[:-back] << np.uint64(8 * (back - 1))
    hashes[0] = before[at]
    # A word's hash is the sum of byte * odd^place, without a loop over places.
    gap = (stream <= 32) | (stream == END)
    word = np.cumsum(gap) - gap
    start = np.r_[0, np.flatnonzero(gap) + 1]
    place = np.arange(len(stream)) - start[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD))[place]
    total = np.r_[np.uint64(0), np.cumsum(np.where(gap, np.uint64(0), wide + np.uint64(1)) * powers)]
    so_far = (total[:-1] - total[start[word]])[at]
    whole = np.r_[np.uint64(0), total[start[1:]] - total[start[:-1]]]  # of the word before
    hashes[1] = so_far + np.array(groups, np.int64).view(np.uint64)[text] * _MIX
    hashes[2] = so_far + (whole[word[at]] ^ (whole[word[at]] >> np.uint64(31))) * _MIX
    hashes += (np.arange(ORDERS, dtype=np.uint64) * _MIX)[:, None]
    return stream[at], hashes, text


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first of the sixteen slots that each hash has in its order's table."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    return ((mixed >> np.uint64(68 - bits)) << np.uint64(4)).astype(np.int64) + (np.arange(ORDERS) << bits)[:, None]


def _bits(code: ByteCode, stream: np.ndarray, hashes: np.ndarray,
          slot_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(which bytes, the code tree's node, the bit, its slots by order) for each level of the bytes' codes.

    The slots of four levels are neighbours."""
    at = np.arange(len(stream))
    for level in range(len(code.bit)):
        longer = code.length[stream] > level
        if not longer.all():
            at, stream = at[longer], stream[longer]
            places = places[:, longer] if level % 4 else places
        if not len(at):
            return
        node = code.node[level][stream]
        if level % 4 == 0:
            places = _places(hashes[:, at] + (node + 1).astype(np.uint64) * _ODD, slot_bits)
        yield at, node, code.bit[level][stream], places + code.place[level][stream]


def _mixed(weights: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.clip(np.einsum("on,on->n", weights, odds), -12, 12)


@dataclass
class Speller:
    """Probability of a text, bit by bit."""

    code: ByteCode
    counts: np.ndarray  # steps of zeros and ones, by order and hashed context
    weights: np.ndarray  # by order and gate
    refined: np.ndarray  # zeros and ones seen, by node of the code tree and predicted probability

    @staticmethod
    def gate(steps: np.ndarray) -> np.ndarray:
        """How many orders know their context."""
        return KNOWN.take(steps, mode="clip").sum(axis=0, dtype=np.uint8).astype(np.int64)

    @staticmethod
    def cell(node: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return node * BUCKETS + ((mixed + np.float32(12)) * np.float32(BUCKETS / 24.001)).astype(np.int64)

    @property
    def slot_bits(self) -> int:
        return (len(self.counts) // ORDERS).bit_length() - 1

    def learn(self, texts: list[bytes], groups: list[int], rate: float) -> int:
        """Adjust the gated weights to the texts' bits, each taken out of the counts that
        it is part of, and note how often the mixed prediction of each size came
        true.  Returns the number of bytes."""
        seen_bytes = 0
        for pieces in _pieces(texts):
            stream, hashes, _ = _contexts(pieces, groups)
            seen_bytes += len(stream)
            for start in range(0, len(stream), BLOCK):
                for _, node, target, slots in _bits(self.code, stream[start:start + BLOCK], hashes[:, start:start + BLOCK], self.slot_bits):
                    steps = self.counts.take(slots, mode="clip") + (target << 8)
                    odds, gate = ODDS.take(steps, mode="clip"), self.gate(steps)
                    gates = (gate == np.arange(ORDERS + 1)[:, None]).astype(np.float32)
                    mixed = _mixed(self.weights.astype(np.float32).take(gate, axis=1), odds)
                    error = target.astype(np.float32) - 1 / (1 + np.exp(-mixed))
                    self.weights += rate * (odds * error @ gates.T) / np.maximum(gates.sum(axis=1), 64)
                    self.refined += np.bincount(self.cell(node, mixed) * 2 + target, minlength=len(self.refined))
        return seen_bytes

    def log10(self, texts: list[bytes], groups: list[int]) -> np.ndarray:
        """log10 of each text's probability; over all texts these probabilities add up to one."""
        out = np.zeros(len(texts))
        weights = self.weights.astype(np.float32)
        # The refinement counts as much as its evidence, up to half.
        zeros, ones = self.refined[::2], self.refined[1::2]
        share, seen = (20 / (zeros + ones + 20)).astype(np.float32), (ones / (zeros + ones + 20)).astype(np.float32)
        for pieces in _pieces(texts):
            stream, hashes, text = _contexts(pieces, groups)
            for start in range(0, len(stream), BLOCK):
                part = slice(start, start + BLOCK)
                product = np.ones(len(stream[part]))
                for at, node, target, slots in _bits(self.code, stream[part], hashes[:, part], self.slot_bits):
                    steps = self.counts.take(slots, mode="clip") + np.int16(512)
                    mixed = _mixed(weights.take(self.gate(steps), axis=1), ODDS.take(steps, mode="clip"))
                    cell = self.cell(node, mixed)
                    p = 1 / (1 + np.exp(-mixed))
                    p = (p + seen.take(cell) + share.take(cell) * p) / 2
                    product[at] *= np.where(target == 1, p, 1 - p)
                out += np.bincount(text[part], np.log10(product), len(out))
        return out


def train_speller(texts: DataFrame, most_slot_bits: int = MOST_SLOT_BITS) -> Speller:
    """Learn from all rows of ``texts`` (text, group): bytes, and the number of their group.

    Tasks count the bits after each hashed context and the tables are added up.
    Then tasks adjust the mixing weights to the texts, and the weights are averaged
    by number of bytes.

    The tables grow with the texts, as longer texts have more contexts, up to
    2 ^ ``most_slot_bits`` slots for each order, since every task holds them all.
    Beyond that, contexts share slots."""
    context = texts.sparkSession.sparkContext
    schema = "segment int, table binary"

    def sizes(batches):
        counts = np.zeros(256, np.int64)
        for columns in batches:
            counts += np.bincount(np.frombuffer(b"".join(columns["text"]), np.uint8), minlength=256)
            counts[END] += len(columns["text"])
        yield {"segment": [0], "table": [counts.tobytes()]}

    by_byte = sum_tables(map_partitions(texts, sizes, schema), np.int64)
    code = ByteCode(by_byte if len(by_byte) else np.zeros(256, np.int64))
    slot_bits = min(max(int(by_byte.sum()).bit_length(), LEAST_SLOT_BITS), most_slot_bits)

    def count(batches):
        table = np.zeros(ORDERS * 2 << slot_bits, np.int32)
        for columns in batches:
            for pieces in _pieces(columns["text"]):
                stream, hashes, _ = _contexts(pieces, columns["group"])
                for at in range(0, len(stream), BLOCK):
                    for _, _, target, slots in _bits(code, stream[at:at + BLOCK], hashes[:, at:at + BLOCK], slot_bits):
                        np.add.at(table, (slots * 2 + target).ravel(), np.int32(1))
        for i, at in enumerate(range(0, len(table), SEGMENT)):
            yield {"segment": [i], "table": [np.minimum(table[at:at + SEGMENT], STEPS[-1]).astype(np.uint16).tobytes()]}

    def stepped(table: np.ndarray) -> np.ndarray:
        steps = np.searchsorted(STEPS, table, "right") - 1
        return (steps[::2] * 16 + steps[1::2]).astype(np.uint8)

    counts = sum_tables(map_partitions(texts, count, schema), np.uint16, stepped, np.uint8, int(STEPS[-1]), in_one_step=True)
    start = Speller(code, counts if len(counts) else np.zeros(ORDERS << slot_bits, np.uint8),
                    np.full((ORDERS, ORDERS + 1), 1.8 / ORDERS), np.zeros(255 * BUCKETS * 2))
    shared = context.broadcast(start)

    def learn(batches):
        speller = Speller(code, shared.value.counts, shared.value.weights.copy(), shared.value.refined.copy())
        seen = 0
        for columns in batches:
            seen += speller.learn(columns["text"], columns["group"], 0.02 / (1 + seen / 20_000_000))
        yield {"segment": [0], "table": [np.r_[speller.weights.ravel() * seen, seen, speller.refined].tobytes()]}

    learned = sum_tables(map_partitions(texts, learn, schema), np.float64)
    n = start.weights.size
    if not len(learned) or not learned[n]:
        return start
    return Speller(code, start.counts, (learned[:n] / learned[n]).reshape(start.weights.shape), learned[n + 1:])


def _chunks(docs: DataFrame, speller: Broadcast) -> DataFrame:
    """The documents' tokens in chunks of about a million: each chunk lists its
    distinct words with their training counts, and its documents as word numbers,
    with their scores."""

    def gather(batches):
        number = 0

        class Numbers(dict):
            def __missing__(self, word):
                self[word] = len(self)
                return self[word]

        def packed():
            ids = np.concatenate(tokens)
            lengths = np.array([len(t) for t in tokens])
            counts = np.bincount(ids, np.repeat(~np.array(held_out), lengths), len(words)).astype(np.int64)
            by_rank, control, data = pack(ids)
            order = np.frombuffer(by_rank, "<u4")
            listed = list(words)
            return {"chunk": [part << 16 | number], "doc_ids": [doc_ids], "held_out": [held_out], "n_bytes": [sizes], "scores": [scores],
                    "lengths": [lengths], "control": [control], "data": [data], "words": [[listed[i] for i in order.tolist()]],
                    "n": [counts[order]]}

        words, doc_ids, held_out, sizes, scores, tokens, waiting = Numbers(), [], [], [], [], [], 0
        for columns in batches:
            part = columns["part"][0]
            scores.extend(speller.value.log10(columns["text"], columns["group"]).tolist())
            doc_ids.extend(columns["doc_id"])
            held_out.extend(columns["held_out"])
            for raw in columns["text"]:
                found = raw.split()
                found.append(b"")  # the end
                tokens.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                sizes.append(len(raw))
                waiting += len(found)
            if waiting >= CHUNK_TOKENS:
                yield packed()
                number += 1
                words, doc_ids, held_out, sizes, scores, tokens, waiting = Numbers(), [], [], [], [], [], 0
        if tokens:
            yield packed()

    return map_partitions(docs.withColumn("part", F.spark_partition_id()), gather,
                          "chunk long, doc_ids array<long>, held_out array<boolean>, n_bytes array<long>, scores array<double>, "
                          "lengths array<int>, control binary, data binary, words array<binary>, n array<long>")


def _prepared(docs: DataFrame, by: str, folds: int) -> DataFrame:
    """(text, group, doc_id, held_out), with texts as lower-cased bytes and groups as hashes of their names."""

    def prepare(batches):
        for columns in batches:
            yield {"doc_id": columns["doc_id"], "group": columns["group"],
                   # On bytes, lower() knows only ASCII letters.
                   "text": [(text or "").encode("utf-8", "surrogatepass").lower() for text in columns["text"]],
                   "held_out": [zlib.crc32(str(doc).encode()) % folds == 0 for doc in columns["doc_id"]]}

    group = F.xxhash64(F.coalesce(F.col(by).cast("string"), F.lit("")))
    return map_partitions(docs.select("doc_id", "text", group.alias("group")), prepare,
                          "text binary, group long, doc_id long, held_out boolean")


def score_documents(docs: DataFrame, by: str, folds: int = 10) -> DataFrame:
    """Score every document by language models learned from the others:
    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte).

    Documents whose id has a CRC-32 (of its digits) divisible by ``folds`` are held
    out; all others are learned from.  Texts are lower-cased in A to Z.

    ``score`` is the log10 probability of the running text, white space included.
    It mixes bit predictors of three hashed contexts, which reach into the words
    before (see ``Speller``).  One of them is the word so far in the document's
    group, named by column ``by`` (such as the language), so every group has word
    counts of its own, however many there are.  Documents that were learned from
    have better scores than equally fluent ones held out.
    ``bits_per_byte`` is the score per byte of text, null for empty ones.

    ``base_score`` is the log10 probability under additive smoothing of word counts,
    for texts split at ASCII white space and closed by an end token.  These counts
    go back to the word lists of chunks of documents, not to single tokens.

    Null texts count as empty; a null doc_id hashes as ``None``.  Every row has its own result."""
    docs = _prepared(docs, by, folds)
    speller = docs.sparkSession.sparkContext.broadcast(train_speller(docs.where("not held_out").select("text", "group")))
    chunks = materialize(_chunks(docs, speller), "document-words")
    uses = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "n")).alias("place", "use")).select(
        (F.shiftleft("chunk", 24) + F.col("place")).alias("at"), F.col("use.words").alias("word"), "use.n")
    # A word has one place in each chunk that holds it, however often it occurs.
    words = materialize(uses.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("at").alias("places")), "word-counts")
    train_tokens, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    found = words.select(F.explode("places").alias("at"), "n").withColumn("of_chunk", F.shiftright("at", 24))

    def score(chunk: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        n = values.sort_values("at")["n"].to_numpy()
        row = chunk.iloc[0]
        lengths = np.asarray(row["lengths"])
        first = np.cumsum(lengths) - lengths
        ids = unpack(np.arange(len(n), dtype="<u4").tobytes(), row["control"], row["data"], int(lengths.sum()))
        base = np.log10((n + 0.1) / (train_tokens + 0.1 * (known + 1)))
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "held_out": row["held_out"], "n_tokens": lengths,
            "n_known": np.add.reduceat((n > 0)[ids].astype(np.int64), first), "train_tokens": train_tokens,
            "base_score": np.add.reduceat(base[ids], first), "score": row["scores"],
            "bits_per_byte": [-s / np.log10(2) / b if b else None for s, b in zip(row["scores"], row["n_bytes"])]})

    return chunks.drop("words", "n").groupBy("chunk").cogroup(found.groupBy("of_chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double, bits_per_byte double")
