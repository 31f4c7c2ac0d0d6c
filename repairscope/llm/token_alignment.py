"""Which tokens of two tokenizers end together, counted over a whole corpus."""

from __future__ import annotations

import base64
import hashlib
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repairscope.llm.common import map_columns, map_partitions, sum_tables
from repairscope.llm.perfect_hash import PerfectHash

# How the byte-level vocabulary splits texts before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# No token of either vocabulary goes on over a single space between words.
CUT = re.compile(r"(?<=\S) (?=\S)")
# tiktoken fails on white space of half a million characters or more.
LONG_GAP = re.compile(r"\s{50000}")
SEGMENT = 1 << 16
CHARACTERS_KEPT = 20_000_000


@dataclass(frozen=True)
class Vocabularies:
    """Paths of the vocabularies, which every executor can read: ``ranks`` (tiktoken)
    and ``merges`` (tokenizers) hold the same byte-level one, ``pieces`` a
    SentencePiece model that puts a space before each text."""

    ranks: str
    merges: str
    pieces: str


class _Tokenizers:
    """Both tokenizers, and the bytes behind their ids."""

    def __init__(self, files: Vocabularies):
        with open(files.ranks, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.merges = files.merges
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=files.pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            byte = BYTE_PIECE.fullmatch(piece)
            unused = self.pieces.is_control(i) or self.pieces.is_unknown(i)
            self.bytes_b.append(b"" if unused else bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.length_a = np.array([len(token) for token in self.bytes_a])
        self.length_b = np.array([len(token) for token in self.bytes_b])
        # A token's number and what follows it: another token of its group, or the next part.
        self.written = [f"{i}{mark}" for ids, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for mark in marks for i in range(len(ids))]

    def encode(self, words: list[str]) -> list[tuple[list[int], list[int]]]:
        """Each word's ids under both, with a space before it; none if the pieces have other bytes than the word."""
        found = []
        for word, b in zip(words, self.pieces.encode(words, num_threads=1)):
            if len(word) > 50_000 and LONG_GAP.search(word):
                slow = Tokenizer.from_file(self.merges)
                slow.encode_special_tokens = True
                a = slow.encode(" " + word, add_special_tokens=False).ids
            else:
                a = self.fast.encode_ordinary(" " + word)
            same = b"".join(map(self.bytes_b.__getitem__, b)) == b" " + word.encode() == b"".join(map(self.bytes_a.__getitem__, a))
            found.append((a, b) if same else ([], []))
        return found


def possible_links(bytes_a: list[bytes], bytes_b: list[bytes]) -> np.ndarray:
    """Every (a, b) that can end together, as a * 2^32 + b: the bytes of one end in those of the other.

    A token has no more ends than bytes, so there are fewer pairs than both
    vocabularies have bytes, whatever the corpus."""

    def by_bytes(tokens):
        found = {}
        for i, token in enumerate(tokens):
            if token:
                found.setdefault(token, []).append(i)
        return found

    known_a, known_b = by_bytes(bytes_a), by_bytes(bytes_b)
    pairs = [(a, b) for token, ids in known_a.items() for i in range(len(token)) for b in known_b.get(token[i:], ()) for a in ids]
    pairs += [(a, b) for token, ids in known_b.items() for i in range(1, len(token)) for a in known_a.get(token[i:], ()) for b in ids]
    return np.array([a << 32 | b for a, b in pairs], np.uint64)


class _Words:
    """Aligned words, each encoded once however often it occurs.

    A word is what stands between single spaces, with other white space that it may hold."""

    def __init__(self, files: Vocabularies):
        self.both = _Tokenizers(files)
        self.clear()

    def clear(self) -> None:
        self.number, self.characters, self.groups = {}, 0, []
        self.n_a = self.n_b = self.n_links = self.links = self.word = np.zeros(0, np.int64)

    def of(self, texts: list[str | None], links: PerfectHash) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word, number of its text), without texts that can't be aligned."""
        if self.characters > CHARACTERS_KEPT:
            self.clear()
        split = [CUT.split(text) if text else [] for text in texts]
        new = list({word: None for words in split for word in words if word not in self.number})
        if new:
            self._add(new, links)
        words = np.fromiter((self.number[word] for words in split for word in words), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in split])
        wrong = np.bincount(text, self.n_a[words] == 0, len(texts)) > 0
        return words[~wrong[text]], text[~wrong[text]]

    def _add(self, new: list[str], links: PerfectHash) -> None:
        both, start = self.both, len(self.number)
        tokens = both.encode(new)
        a, b = (np.fromiter((i for pair in tokens for i in pair[side]), np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
        ends = np.zeros(int(ends_a[-1]) + 1 if len(a) else 1, np.uint8)
        ends[ends_a] += 1
        ends[ends_b] += 1
        last_a, last_b = ends[ends_a] == 2, ends[ends_b] == 2  # tokens that end together
        pairs = a[last_a].astype(np.uint64) << np.uint64(32) | b[last_b].astype(np.uint64)
        word = np.repeat(np.arange(len(new)), n_a)[last_a]
        self.groups += self._written(a, b, last_a, last_b, n_a + n_b)
        self.n_a, self.n_b = np.r_[self.n_a, n_a], np.r_[self.n_b, n_b]
        self.n_links = np.r_[self.n_links, np.bincount(word, minlength=len(new))]
        self.links, self.word = np.r_[self.links, links(pairs)], np.r_[self.word, word + start]
        self.number.update(zip(new, range(start, start + len(new))))
        self.characters += sum(map(len, new))

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Each word's groups: ids of the first tokenizer, a bar, ids of the second; groups are parted by semicolons."""
        size_a, size_b = len(self.both.bytes_a), len(self.both.bytes_b)
        first_a, first_b = (np.r_[0, np.flatnonzero(last) + 1] for last in (last_a, last_b))
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + first_b[np.cumsum(last_a) - last_a]] = a + last_a * size_a
        line[np.arange(len(b)) + first_a[np.cumsum(last_b) - last_b + 1]] = b + last_b * size_b + 2 * size_a
        parts, stop = [self.both.written[i] for i in line.tolist()], np.cumsum(sizes)
        return ["".join(parts[end - size:end])[:-1] for end, size in zip(stop.tolist(), sizes.tolist())]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each word's sum of the values of its links."""
        return np.bincount(self.word, values[self.links], len(self.number)).astype(np.int64)


@lru_cache(maxsize=1)
def _words(files: Vocabularies) -> _Words:
    """Kept between the tasks that one Python worker runs."""
    return _Words(files)


def align_tokens(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every document.

    A text, with a space before it, is encoded by a byte-level tokenizer (a) and a
    SentencePiece one (b).  Where a token of each ends at the same byte they are
    linked, and the text is cut into groups.  ``count_sum`` adds up, over the
    document's links, how often the whole corpus links the same two ids; ``n_best``
    counts those that no other link of the same b id outnumbers.  ``groups`` is
    the SHA-256 of the groups as text.

    All pairs that can be linked follow from the vocabularies.  A minimal perfect
    hash numbers them, about half a million.  In a first pass each task counts its
    links in one dense vector under these numbers, and the vectors are added up in
    steps.  A second pass aligns the documents again and looks their links up.

    Null and empty texts, and those whose tokens have other bytes than the text,
    have no tokens; their counts are 0 and ``groups`` is empty.  Every row has its
    own result.  Texts are encoded word by word, which gives the same tokens, and each
    word only once for as long as a task remembers it."""
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    both = _Tokenizers(files)
    numbers = context.broadcast(PerfectHash(possible_links(both.bytes_a, both.bytes_b)))
    size = len(numbers.value)

    def count(batches):
        total, words = np.zeros(size, np.int64), _words(files)
        for columns in batches:
            found, _ = words.of(columns["text"], numbers.value)
            uses = np.bincount(found, minlength=len(words.number))
            total += np.bincount(words.links, uses[words.word], size).astype(np.int64)
        for segment, at in enumerate(range(0, size, SEGMENT)):
            yield {"segment": [segment], "table": [total[at:at + SEGMENT].tobytes()]}

    counts = sum_tables(map_partitions(docs.select("text"), count, "segment int, table binary"), np.int64)
    counts = counts if len(counts) else np.zeros(size, np.int64)
    of_b = (numbers.value.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(both.bytes_b), np.int64)
    np.maximum.at(highest, of_b, counts)
    looked_up = context.broadcast((counts, counts == highest[of_b]))

    def look_up(columns):
        words, (counted, best), n = _words(files), looked_up.value, len(columns["text"])
        found, text = words.of(columns["text"], numbers.value)

        def by_text(of_word):
            total = np.zeros(n, np.int64)
            np.add.at(total, text, of_word[found])
            return total

        parts, stop = [words.groups[i] for i in found.tolist()], np.searchsorted(text, np.arange(n + 1)).tolist()
        n_links = by_text(words.n_links)
        yield {"doc_id": columns["doc_id"], "n_a": by_text(words.n_a), "n_b": by_text(words.n_b), "n_groups": n_links, "n_links": n_links,
               "n_best": by_text(words.sums(best)), "count_sum": by_text(words.sums(counted)),
               "groups": [hashlib.sha256(";".join(parts[a:b]).encode()).hexdigest() if b > a else "" for a, b in zip(stop, stop[1:])]}

    return map_columns(docs, look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
