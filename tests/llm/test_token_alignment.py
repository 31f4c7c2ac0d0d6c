"""Token alignment against a plain version, token by token."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from repairscope.llm import common, token_alignment
from repairscope.llm.jobs import byte_and_piece_vocabularies
from repairscope.llm.perfect_hash import PerfectHash


def _byte_characters():
    """The characters that byte-level vocabularies write bytes with."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = _byte_characters()

    def bytes_a(i):
        return bytes(characters[c] for c in a.id_to_token(i))

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for doc, text in rows:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        raw = (" " + (text or "")).encode()
        if b"".join(map(bytes_a, ids_a)) != raw or b"".join(map(bytes_b, ids_b)) != raw:
            ids_a = ids_b = []
        groups, links, end_a, end_b, j = [], [], 0, 0, 0
        part_a, part_b = [], []
        for i in ids_a:
            part_a.append(i)
            end_a += len(bytes_a(i))
            while j < len(ids_b) and end_b + len(bytes_b(ids_b[j])) <= end_a:
                part_b.append(ids_b[j])
                end_b += len(bytes_b(ids_b[j]))
                j += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, part_a))}|{','.join(map(str, part_b))}")
                links.append((i, part_b[-1]))
                part_a, part_b = [], []
        counts.update(links)
        aligned.append((doc, len(ids_a), len(ids_b), links, groups))
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(best.get(b_id, 0), n)
    return [(doc, n_a, n_b, len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc, n_a, n_b, links, groups in aligned]


def _odd_texts():
    """Made up for the test."""
    rng = random.Random(1)
    kinds = ["ab cd", "é", "日本", "\U0001f600", " ", "  ", "\n", "\t", "▁", "'s", "<|endoftext|>", "</s>", "<0x0A>", "12", "\0", " "]
    return [None, "", " ", "a", "</s> <|endoftext|>"] + ["".join(rng.choices(kinds, k=rng.randrange(1, 12))) for _ in range(300)]


def test_equals_plain_version(spark, sf0001):
    texts = pq.read_table(os.path.join(sf0001, "documents.parquet")).column("text").to_pylist() + _odd_texts()
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_a string").repartition(3)
    files = byte_and_piece_vocabularies()
    expected = _plain(rows)
    assert sorted(map(tuple, token_alignment.align_tokens(docs, files).collect())) == expected
    assert sum(row[1] > 0 for row in expected) > 300 and any(row[1] == 0 and texts[row[0]] for row in expected)
    assert token_alignment.align_tokens(docs.limit(0), files).collect() == []


def test_forgotten_words_change_nothing(spark, monkeypatch):
    texts = [(i, " ".join(f"word{j} x  y\n z" for j in range(i % 7 * 30))) for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    monkeypatch.setattr(common, "BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(token_alignment, "CHARACTERS_KEPT", 500)
    assert sorted(map(tuple, token_alignment.align_tokens(docs, byte_and_piece_vocabularies()).collect())) == _plain(texts)


def test_very_long_words_and_gaps():
    both = token_alignment._Tokenizers(byte_and_piece_vocabularies())
    for text in ("x" * 1_000_000, "\n" * 1_000_000, "\ty" * 500_000):
        [(a, b)] = both.encode([text])
        assert both.length_a[a].sum() == both.length_b[b].sum() == len(text) + 1


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(2).integers(0, 2**63, 50_000, np.uint64)
    numbers = PerfectHash(keys)
    assert sorted(numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbers(np.array([12345], np.uint64))
    assert len(PerfectHash(keys[:0])(keys[:0])) == 0
