"""Token ids of documents in compact binary blocks, and back."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repairscope.llm.common import map_columns, map_partitions
from repairscope.operators.ordering import shuffle_partitions

BLOCK_TOKENS = 2_000_000
VOCABULARY = 1 << 22
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROLS = re.compile("[\x1c-\x1f]")
# Per control byte: the byte lengths of its four values, two bits each, lowest first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
BLOCK_SCHEMA = ("part int, block int, first_token long, n_tokens long, doc_ids array<long>, lengths array<int>, "
                "ids_by_rank binary, control binary, data binary")


# Letters of common scripts, as any version of Unicode has them, and at most one mark
# after them.  All that the tokenizer does to such a word before it joins characters is
# to lower them and to take the mark apart.
COMMON_WORD = re.compile("([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff\u0410-\u044f\u3041-\u3096\u4e00-\u9fa5\uac00-\ud7a3]+)([.,;:!?]?)")


def byte_characters() -> dict[int, str]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand
    for themselves, the others for the next characters from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


class WordEncoder(dict):
    """White-space separated word to the bytes of its token ids, by the tokenizer's own steps.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in turn."""

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = byte_characters()
        self.pieces: dict[str, bytes] = {}
        self.most = most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
            self.pieces.clear()
        pieces = self.pieces
        if common := COMMON_WORD.fullmatch(word):
            letters, mark = common[1].lower(), common[2]
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.characters)
            ids = pieces.get(letters) or self._piece(letters)
            if mark:
                ids += pieces.get(mark) or self._piece(mark)
        elif any(token in word for token in self.added):
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            normal = self.tokenizer.normalizer.normalize_str(word)
            ids = b"".join([pieces.get(piece) or self._piece(piece)
                            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(piece)
        ids = self.pieces[piece] = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        return ids


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of a block.

    Each id is written as its frequency rank in one to four bytes, lowest first,
    without leading zeros.  The lengths stand apart, four to a control byte."""
    if ids.max(initial=0) < VOCABULARY:  # counts by id spare sorting them
        by_id, place, count = None, ids, np.bincount(ids)
    else:
        by_id, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
    rank = np.zeros(len(count), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[place]
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    quads[:len(values)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return (order if by_id is None else by_id[order]).astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ids_by_rank: bytes, control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:size]
    source = np.frombuffer(data, np.uint8)
    start = np.cumsum(lengths, dtype=np.int64) - lengths
    values = source[start].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= source[start[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ids_by_rank, "<u4")[values]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """Kept between the tasks that one Python worker runs."""
    return WordEncoder(path)


def _words(text: str | None) -> list[str]:
    """The text's runs of characters without white space in the tokenizer's sense."""
    if not text:
        return []
    # str.split takes the four separator controls for white space; the tokenizer doesn't.
    return [w for w in SPACE.split(text) if w] if CONTROLS.search(text) else text.split()


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Tokenize every document and write its ids, in ascending doc_id order, as blocks under ``path``.

    The documents are ranged by doc_id over the tasks.  Each block is a row of a
    Parquet table with its own frequency ranking, so it can be read alone, and a
    lost task writes only its own blocks again.  ``tokenizer`` is the path of a
    tokenizers file that every executor can read and that splits texts at white
    space.  Each document ends with ``end_id``.  Null texts count as empty.  A
    null doc_id comes first.  Repeated rows are all written."""

    def encode(batches):
        encoder = _encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        part, block, first, waiting = 0, 0, 0, 0
        doc_ids, texts = [], []

        def packed():
            ids = np.frombuffer(b"".join(texts), "<u4")
            by_rank, control, data = pack(ids)
            return {"part": [part], "block": [block], "first_token": [first], "n_tokens": [len(ids)], "doc_ids": [doc_ids],
                    "lengths": [[len(t) // 4 for t in texts]], "ids_by_rank": [by_rank], "control": [control], "data": [data]}

        for columns in batches:
            part = columns["part"][0]
            for doc, text in zip(columns["doc_id"], columns["text"]):
                ids = b"".join(map(encoder.__getitem__, _words(text))) + end
                doc_ids.append(doc)
                texts.append(ids)
                waiting += len(ids) // 4
                if waiting >= BLOCK_TOKENS:
                    yield packed()
                    block, first, waiting = block + 1, first + waiting, 0
                    doc_ids, texts = [], []
        if texts:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    blocks = map_partitions(ordered.withColumn("part", F.spark_partition_id()), encode, BLOCK_SCHEMA)
    blocks.write.option("compression", "none").parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the blocks under ``path``: the
    number of ids before the document, and its ids as little-endian unsigned
    32-bit integers."""

    def decode(columns):
        for i, offset in enumerate(columns["offset"]):
            lengths = np.array(columns["lengths"][i])
            ids = unpack(columns["ids_by_rank"][i], columns["control"][i], columns["data"][i], columns["n_tokens"][i])
            stop = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            yield {"doc_id": columns["doc_ids"][i], "start": columns["first_token"][i] + offset + stop - lengths,
                   "ids": [bytes(raw[4 * (b - n):4 * b]) for b, n in zip(stop.tolist(), lengths.tolist())]}

    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so small enough to send to every task.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return map_columns(blocks.join(F.broadcast(parts), "part"), decode, "doc_id long, start long, ids binary")
