"""Token counts, token files, secrets, URL rules and neighbours against plain versions, with odd rows."""

import base64
import bz2
import gzip
import lzma
import os
import resource
import time
import urllib.parse
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from repairscope.llm import neighbours, secrets, token_counts, token_files
from repairscope.llm.common import sum_tables
from repairscope.llm.url_filter import Rule, judge_urls

ODD_TEXTS = ["Plain words, 123 of them.", "", None, "  \n ", "Ünïcode éé ÉCOLE 北京 😀", "a\x1cb \x1fc",
             "don't <|endoftext|>stop<|startoftext|>", "x" * 3000, "tab\tnewline wide", "Plain words, 123 of them."]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i * 7 % 10, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, part int")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_give_back_the_tokenizers_ids(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = str(tmp_path / "ids")
    token_files.write_token_blocks(odd_docs, path, _tokenizer("word_bpe_49k.json"))
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_blocks(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(_tokenizer("word_bpe_49k.json")), 0
    for row in odd_docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert got[row.doc_id] == (start, ids)
        start += len(ids)


def test_packing_keeps_ids_of_every_length():
    ids = np.r_[np.arange(70_000), np.arange(300), [2**32 - 1]].astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        assert (token_files.unpack(*token_files.pack(part), len(part)) == part).all()


def test_token_counts_match_a_unigram_tokenizer(odd_docs):
    vocabulary = token_counts.load_vocabulary(_tokenizer("piece_bpe_32k.model"))
    plain = Tokenizer(Unigram([("<unk>", 0.0), *vocabulary.items(), *[(f"<0x{i:02X}>", -100.0) for i in range(256)]], 0, True))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd_docs, vocabulary).collect()}
    for row in odd_docs.collect():
        assert got[row.doc_id] == sum(len(plain.encode("▁" + word).tokens) for word in (row.text or "").split())


def test_secrets_in_nested_layers(spark):
    # Credentials made up for the test.
    hidden = "password=hunter22222"
    packed = base64.b64encode(gzip.compress(hidden.encode())).decode()
    twice = urllib.parse.quote(base64.b64encode(f"x {packed}".encode()).decode())
    texts = {"open": hidden, "short": "token=token:abcdef secret=abc", "percent": "a token%3D%22abcdef123456%22 b",
             "escaped": "\\u0074oken=abcdefgh", "packed": f"é {packed} z", "twice": twice, "none": "plain words only", "empty": ""}
    found = {name: secrets.all_spans(text) for name, text in texts.items()}
    assert found["open"] == ([(0, 0, 20)], [(0, 0, 20)])
    assert found["short"] == ([], []) == found["none"] == found["empty"]
    assert found["percent"] == ([], [(2, 0, 25)])
    assert found["escaped"][1][-1] == (0, 0, len(texts["escaped"]))
    assert (2, 0, 2 + len(packed)) in found["packed"][1]
    assert found["twice"][1] and not found["twice"][0]
    docs = spark.createDataFrame([(1, hidden), (1, hidden), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_assign, r.spans) for r in secrets.find_secrets(docs).collect()) == [
        (1, 1, "assign:0:20"), (1, 1, "assign:0:20"), (2, 0, "")]


def test_secrets_in_wrapped_and_shifted_base64():
    # Credentials made up for the test.
    hidden = "password=hunter22222"
    wrapped = base64.encodebytes(f"{'some words ' * 4}and {hidden} and more {'words ' * 9}".encode()).decode().strip()
    packed = base64.encodebytes(gzip.compress(bytes(range(256)) + hidden.encode())).decode().strip()
    assert wrapped.count("\n") >= 1 and packed.count("\n") >= 3
    for text in (wrapped, packed, packed.replace("\n", "\r\n")):
        assert secrets.all_spans(f"x {text}\nplain words")[1] == [(2, 0, 2 + len(text))]
    for path in ("r/", "ab/", "abc-", "abcd_"):
        link = f"https://x.com/{path}{base64.urlsafe_b64encode(hidden.encode()).decode()}"
        assert [kind for _, kind, _ in secrets.all_spans(link)[1]] == [0]


def test_secrets_in_compressed_bytes_of_any_encoding():
    # Credentials made up for the test.
    hidden = b"password=hunter22222"
    for compress in (gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.compress):
        packed = compress(b"first part, ") + compress(b"\0\xff " + hidden)
        for text in (urllib.parse.quote(packed), "".join(f"\\x{b:02x}" for b in packed), repr(packed), base64.b64encode(packed).decode()):
            assert {kind for _, kind, _ in secrets.all_spans(f"a {text} b")[1]} == {0}


@pytest.mark.parametrize("filling", ["%" + "25" * 500_000 + "41 ", "\\" + "u005c" * 200_000 + " ", "\\" + "x5C" * 300_000 + " ", "x^2 + 3x^3 = y; " * 60_000])
def test_secrets_behind_long_nested_signs_and_formulas(filling):
    # A credential made up for the test.
    hidden = "token%253Dabcdef123456"
    began = time.monotonic()
    _, found = secrets.all_spans(filling + hidden)
    assert (len(filling), 0, len(filling) + len(hidden)) in found
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("compressor", [lambda: zlib.compressobj(9), bz2.BZ2Compressor, lzma.LZMACompressor, lambda: zstandard.ZstdCompressor().compressobj()])
def test_secret_at_the_end_of_data_that_unpacks_to_hundreds_of_megabytes(compressor):
    # A credential made up for the test.
    packer, zeros = compressor(), bytes(1_000_000)
    packed = b"".join(packer.compress(zeros) for _ in range(300)) + packer.compress(b" password=hunter22222") + packer.flush()
    text = base64.b64encode(packed).decode()
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert secrets.all_spans(text)[1] == [(0, 0, len(text))]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 250_000


def test_sums_of_many_segments_are_shuffled_once(spark, monkeypatch):
    rows = spark.range(0, 40, 1, 8).selectExpr("cast(id % 5 as int) as segment", "unhex('01000200') as table")
    plans = []
    collect = type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or collect(df))
    for in_one_step in (False, True):
        assert sum_tables(rows, np.uint16, most=15, in_one_step=in_one_step).tolist() == [8, 15] * 5
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 1]


def test_longest_rule_wins_and_few_rules_are_checked(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/en/1", "block"), Rule("*", "/ads/", "block")]
    cases = {"http://A.Example.ORG/en/12?x": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
             "http://example.org": (None, "allow"), "http://notexample.org/en/1": ("org/", "allow"), "example.org/en/1": (None, "allow"),
             "http://x.com/ads/1": (None, "block"), "http://x.org:80/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, url, "t") for i, url in enumerate(cases)], "page_id long, url string, site string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules[:2], rules[2:]).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages, [], []).where("verdict = 'allow' and rule is null").count() == len(cases)


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 8)).round(1)
    rows[50:90] = rows[0]  # ties
    data = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [None] + [1.0] * 7), (1060, [float("nan")] * 8), (1080, [1.0, 2.0])]
    vectors = spark.createDataFrame(data + data[:5] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 300, 20):
        scores = (rows * rows[query]).sum(axis=1)
        assert got.pop(query) == [i for _, i in sorted((-s, i) for i, s in enumerate(scores) if i != query)[:20]]
    assert not got


def test_no_documents_make_no_tokens(spark, odd_docs, tmp_path):
    token_files.write_token_blocks(odd_docs.limit(0), str(tmp_path / "none"), _tokenizer("word_bpe_49k.json"))
    assert token_files.read_token_blocks(spark, str(tmp_path / "none")).count() == 0


def test_rows_of_many_blocks_are_not_gathered_by_query(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(40)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors)
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("query_id = 0").count() == 20
