"""Named jobs over a store of corpus tables, each ``(spark, store) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repairscope.llm import decontamination, language_model, mixing, neighbours, secrets, simhash, token_alignment, token_counts
from repairscope.llm import token_files, toxicity
from repairscope.llm import near_duplicates as duplicates
from repairscope.llm.url_filter import Rule, judge_urls
from repairscope.session import scratch_path
from repairscope.sources.store import table_path

LANGUAGE_WEIGHTS = {"lang": {"en": 3.0}}

URL_RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
             Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]
# Where no rule speaks for a site, paths that hold no articles are blocked.
PATH_RULES = [Rule("*", path, "block") for path in (
    "/ads/", "/adserver/", "/banner/", "/cart/", "/casino/", "/checkout/", "/login/", "/porn/", "/search/", "/signup/", "/wp-login.")]


def source_tree() -> dict[str, Column]:
    """The documents' mixing tree.  Sources named alike but for a number are of one domain."""
    return {"domain": F.regexp_extract("source", "^[^0-9]*", 0), "lang": F.col("lang"), "source": F.col("source")}


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(store, name))


def near_duplicate_classes(spark: SparkSession, store: str) -> DataFrame:
    """Every document's group of near duplicates and its number of similar documents."""
    return duplicates.near_duplicates(_table(spark, store, "documents")).drop("text_id")


def toxicity_chain(spark: SparkSession, store: str, docs: DataFrame) -> list[toxicity.Link]:
    """The classifier chain learned from the store's labels: low quality, then toxic."""
    labels = _table(spark, store, "labels").select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")
    return toxicity.train_chain(docs, labels, ["low_quality", "toxic"])


def toxicity_scores(spark: SparkSession, store: str) -> DataFrame:
    """Every document's toxicity probabilities and whether it is rejected."""
    docs = _table(spark, store, "documents")
    return toxicity.score_toxicity(docs, toxicity_chain(spark, store, docs))


def contaminated_documents(spark: SparkSession, store: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return decontamination.find_contamination(_table(spark, store, "documents"), _table(spark, store, "benchmark"))


def mixed_sources(spark: SparkSession, store: str) -> DataFrame:
    """Half of all tokens, English three times as much as any other language, the
    sources of a language equally, short ones for up to two epochs."""
    mixed = mixing.mix_sources(_table(spark, store, "documents"), source_tree(), LANGUAGE_WEIGHTS, share=0.5, epochs=2)
    return mixed.select("doc_id", "lang", "source", "epoch")


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' token ids as files, read these back, and return each
    document's place, number of ids and their checksum."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_blocks(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, store: str) -> DataFrame:
    """Token files of all documents, as read back."""
    return token_digests(spark, _table(spark, store, "documents"))


def nearest_embeddings(spark: SparkSession, store: str) -> DataFrame:
    """The 20 nearest rows to every twentieth embedding."""
    return neighbours.nearest_vectors(_table(spark, store, "embeddings"))


def document_secrets(spark: SparkSession, store: str) -> DataFrame:
    """Secrets in every document, with a digest of those that stand openly in the text."""
    found = secrets.find_secrets(_table(spark, store, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def judged_pages(spark: SparkSession, store: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(_table(spark, store, "pages"), URL_RULES, PATH_RULES)


def document_token_counts(spark: SparkSession, store: str) -> DataFrame:
    """Words and tokens of every document under a public vocabulary of 32,000 pieces."""
    vocabulary = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, store, "documents"), vocabulary)


def document_scores(spark: SparkSession, store: str) -> DataFrame:
    """Language-model scores of every document."""
    return language_model.score_documents(_table(spark, store, "documents"), by="lang")


def similar_fingerprints(spark: SparkSession, store: str) -> DataFrame:
    """Every document's SimHash, and its group of documents whose hashes differ in two bits at most."""
    return simhash.simhash_classes(_table(spark, store, "documents"))


def byte_and_piece_vocabularies() -> token_alignment.Vocabularies:
    """The byte-level and the SentencePiece vocabulary in the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Vocabularies(*(os.path.join(folder, name) for name in (
        "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")))


def aligned_tokens(spark: SparkSession, store: str) -> DataFrame:
    """How every document's tokens line up under two public tokenizers."""
    found = token_alignment.align_tokens(_table(spark, store, "documents"), byte_and_piece_vocabularies())
    return found.withColumnRenamed("groups", "groups_sha256")
