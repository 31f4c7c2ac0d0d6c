"""Decontamination, toxicity, source mixing, language models and the pipeline."""

import math
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repairscope.llm import common, decontamination, jobs, language_model, mixing, toxicity

ITEM = "So Anna has 12 apples and gives 5 kg of them away. How many apples does the sister of Anna still have after that day?"


def test_reworded_questions_are_found(spark):
    # Texts made up for the test.
    reworded = ITEM.replace("Anna", "Berta").replace("12", "31").replace("5", "7")
    torn = reworded.replace("sister of Berta", "sister of Carla")
    texts = [ITEM, f"Before that. {reworded} And after.", torn, "So Anna has 12 apples.", "", None, ITEM, "word " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, window string")
    bench = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "too short"), (None, ITEM)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.reworded) for r in decontamination.find_contamination(docs, bench).collect()}
    assert found == {0: (1, False), 1: (1, True), 6: (1, False)}
    kept = decontamination.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 7]
    assert decontamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_questions_with_a_word_put_in_left_out_or_changed_are_found(spark):
    # Texts made up for the test.
    short = "we want to know how many people came here by train and how many of them left again"
    texts = [ITEM.replace("How many", "How very many"), ITEM.replace("of them ", "them "), short.replace("by train", "by bus"),
             "we want to know how many people there are and who left again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, ITEM), (2, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, bench).collect()}
    assert found == {(0, 1), (1, 1), (2, 2)}


def test_copies_of_numbers_and_names_are_found(spark):
    # Texts made up for the test.
    items = ["In 1912 Anna Berg, Carla Dorn and Emil Falk 12 34 56 78", "Where does the river end"]
    docs = spark.createDataFrame([(0, f"Before. {items[0]}"), (1, f"Question: {items[1]}?"), (2, "In 1913 Otto Berg 12 34")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.reworded) for r in decontamination.find_contamination(docs, bench).collect())
    assert found == [(0, 0, False), (1, 1, False)]


def test_a_phrase_that_many_items_and_documents_share_finds_nothing(spark):
    # Texts made up for the test.
    phrase = "which of the following statements about it is most likely true given that"
    docs = spark.createDataFrame([(i, f"{phrase} " + " ".join(f"d{i}x{j}" for j in range(20))) for i in range(600)]
                                 + [(1000, f"and {phrase} " + " ".join(f"b7x{j}" for j in range(20)))], "doc_id long, text string")
    bench = spark.createDataFrame([(i, f"{phrase} " + " ".join(f"b{i}x{j}" for j in range(20))) for i in range(600)], "item_id long, text string")
    found = decontamination.find_contamination(docs, bench).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.reworded) for r in found] == [(1000, 7, 1.0, False)]


def test_toxicity_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    known = labels.where("doc_id % 4 > 0")
    chain = toxicity.train_chain(docs, known.withColumn("low", 1 - F.col("quality")), ["low", "toxic"])
    assert len(chain[1].earlier) == 1
    held = toxicity.score_toxicity(docs, chain).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r.rejected for r in held if not r.toxic) <= 0.02 * len(held)
    assert sum(r.rejected for r in held if r.toxic) >= 0.6 * sum(r.toxic for r in held)


def test_toxicity_without_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "x"), (2, "", None)], "doc_id long, text string, tokens string")
    chain = toxicity.train_chain(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"), ["toxic"])
    assert toxicity.drop_toxic(docs, chain).count() == 3


def test_allocation_moves_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "z", 1000.0)], "top string, low string, capacity double")

    def targets(budget, weights):
        return {r.low: round(r.target, 6) for r in mixing.allocate(leaves, ["top", "low"], weights, budget).collect()}

    assert targets(200, {}) == {"x": 10, "y": 90, "z": 100}
    assert targets(200, {"top": {"b": 3.0}}) == {"x": 10, "y": 40, "z": 150}
    assert targets(2005, {}) == {"x": 10, "y": 995, "z": 1000} or sum(targets(2005, {}).values()) == 2005
    assert targets(9999, {}) == {"x": 10, "y": 1000, "z": 1000}


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else "small", "x") for i in range(2000)] + [(None, None, None, "x"), (5000, "", "small", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    levels = {"source": F.col("source")}
    once = mixing.mix_sources(docs, levels, {}, share=0.2)
    counts = {r.source: r["count"] for r in once.where("text like 'w%'").groupBy("source").count().collect()}
    assert abs(counts["big"] - 200) <= 1 and abs(counts["small"] - 200) <= 1
    again = mixing.mix_sources(docs, levels, {}, share=0.5, epochs=3)
    epochs = {(r.source, r.epoch): r["count"] for r in again.where("text like 'w%'").groupBy("source", "epoch").count().collect()}
    assert epochs[("small", 0)] == epochs[("small", 1)] == 200 and abs(epochs[("small", 2)] - 100) <= 1
    assert mixing.mix_sources(docs.limit(0), levels, {}).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    odd = spark.createDataFrame([(10_001, None, None), (10_002, "", "en"), (None, "a", "xx")], "doc_id long, text string, lang string")
    docs = docs.select("doc_id", "text", "lang").unionByName(odd)
    rows = language_model.score_documents(docs, by="lang").collect()
    counts, words = Counter(), []
    for r in docs.collect():
        words.append((r.doc_id, (r.text or "").encode().lower().split() + [b""]))
        if zlib.crc32(str(r.doc_id).encode()) % 10:
            counts.update(words[-1][1])
    total, known = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in ws) for i, ws in words}
    assert {r.doc_id for r in rows} == base.keys()
    assert all(abs(r.base_score - base[r.doc_id]) < 1e-6 and r.train_tokens == total for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_tells_fluent_from_shuffled_texts(spark):
    # Sentences made up for the test.
    parts = [("the old man", "a young girl", "my big dog"), ("walks slowly", "looks often", "runs quickly"), ("to the", "round a", "past my"),
             ("green house", "long river", "small garden")]
    fluent = [" ".join(p[(i // 3**k + i // 81 * k) % 3] for k, p in enumerate(parts)) for i in range(600)]
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 10 == 0]
    spare = (j for j in range(1000, 9000) if zlib.crc32(str(j).encode()) % 10 == 0)
    twins = dict(zip(spare, held))
    shuffled = [(j, " ".join(sorted(fluent[i].split(), key=lambda w: zlib.crc32(w.encode()))), "en") for j, i in twins.items()]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(fluent)] + shuffled, "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, by="lang").collect()}
    assert len(twins) == len(held) > 30
    assert all(rows[i].held_out and rows[j].held_out and abs(rows[i].base_score - rows[j].base_score) < 1e-6 for j, i in twins.items())
    assert all(rows[i].score > rows[j].score + 3 for j, i in twins.items())


def test_spelling_probabilities_add_up_to_one_at_most(spark):
    words = spark.createDataFrame([(w,) for w in (b"a", b"ab", b"ba", b"bb", b"")], "text binary").withColumn("group", F.lit(7).cast("long"))
    speller = language_model.train_speller(words)
    letters = [bytes([i]) for i in range(256) if i != 32]
    total = sum((10 ** speller.log10(part, [7] * len(part))).sum() for part in ([b""], letters, [a + b for a in letters for b in letters]))
    assert 0.3 < total < 1


def test_spelling_counts_are_the_same_over_any_partitions(spark, monkeypatch):
    monkeypatch.setattr(common, "ADDED_AT_ONCE", 3)
    words = spark.range(200).select(F.col("id").cast("string").cast("binary").alias("text"), F.lit(1).cast("long").alias("group"))
    spread, single = (language_model.train_speller(words.repartition(n)) for n in (8, 1))
    assert (spread.counts == single.counts).all()
    assert spread.counts.sum() > 0
    assert spread.refined.sum() == single.refined.sum()


def test_pipeline_keeps_columns_and_returns_token_places(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    out = corpus_pipeline.run(spark, sf001)
    assert 0 < out.count() == out.select("doc_id").distinct().count() < docs.count()
    first = out.orderBy("start").collect()
    assert all(b.start == a.start + a.n_tokens and b.doc_id > a.doc_id for a, b in zip(first, first[1:]))


@pytest.mark.parametrize("job", [jobs.document_token_counts, jobs.nearest_embeddings, jobs.near_duplicate_classes, jobs.document_secrets,
                                 jobs.mixed_sources, jobs.judged_pages, jobs.toxicity_scores, jobs.document_token_files,
                                 jobs.contaminated_documents, jobs.document_scores])
def test_jobs_run_on_tables_with_nulls_and_repeats(spark, odd_dir, job):
    assert job(spark, odd_dir).count() >= 0


def test_long_texts_have_the_same_score_however_they_are_cut(spark, monkeypatch):
    text = b" ".join(b"%d  words\n and more %d" % (i, i * i) for i in range(3000)) + b" x"
    words = spark.createDataFrame([(text,), (b"and more words",)], "text binary").withColumn("group", F.lit(1).cast("long"))
    speller = language_model.train_speller(words)
    whole = speller.log10([text, b"", text[:50]], [1, 1, 1])
    for size in (7_001, 1_000, 64):
        monkeypatch.setattr(language_model, "TEXT_AT_ONCE", size)
        assert abs(speller.log10([text, b"", text[:50]], [1, 1, 1]) - whole).max() < 1e-6


def test_mixing_weights_are_learned_from_every_text(spark):
    texts = [f"text number {i} of the test" for i in range(40)]
    rows = spark.createDataFrame([(text.encode(), 0) for text in texts], "text binary, group long")
    speller = language_model.train_speller(rows)
    stream = b"".join(text.encode() + bytes([language_model.END]) for text in texts)
    assert speller.refined.sum() == sum(speller.code.length[byte] for byte in stream)
