"""From raw documents to token files: the steps that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repairscope.llm import jobs
from repairscope.llm.decontamination import drop_contaminated
from repairscope.llm.mixing import mix_sources
from repairscope.llm.near_duplicates import drop_near_duplicates
from repairscope.llm.toxicity import drop_toxic
from repairscope.session import materialize
from repairscope.sources.store import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity chain rejects."""
    return drop_toxic(docs, jobs.toxicity_chain(spark, sf_dir, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose half of the tokens by language and source, each document once at most."""
    return mix_sources(docs, jobs.source_tree(), jobs.LANGUAGE_WEIGHTS, share=0.5, epochs=1).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids and return where each document's are."""
    return jobs.token_digests(spark, docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the store's documents.  Each stage's result is saved in
    the shared checkpoint folder and read again by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
