"""The steps that turn documents into training data, on odd rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from ecopulse.llm import mixing, similar_texts

# Columns with names that the steps use themselves.
SCHEMA = "doc_id bigint, text string, source string, of_id bigint, digest string, doc string, last int, key string, of_source string"


def rows_of(texts):
    return [(i, text, source, 1, "d", "e", 2, "k", "s") for i, text, source in texts]


def test_equal_rows_are_taken_only_as_often_as_fits(spark):
    rng = random.Random(4)
    many = [(1, "one two three four five " * 20, "a")] * 40
    others = [(i, " ".join(rng.choices("abcdefgh", k=10)), "b") for i in range(10, 60)] + [(None, None, None), (None, "x y", None), (3, "", "a")]
    docs = spark.createDataFrame(rows_of(many + others), SCHEMA)
    mixed = mixing.mixed_corpus(docs, weights=(1, 5))
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    targets = {r.source: r.target for r in mixing.sample_to_targets(mixing.measured(docs), weights=(1, 5)).collect()}
    assert words["a"] == pytest.approx(targets["a"], abs=50)
    assert words["b"] == pytest.approx(targets["b"], abs=5)


def test_one_of_each_with_clashing_columns(spark):
    texts = [(1, "a b c d e f g h", "x"), (2, "A b c d e f g h", "x"), (2, "A b c d e f g h", "x"), (5, "other words stand here now", "x"),
             (5, "other words stand here now", "x"), (6, None, "x"), (7, "", "x")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    kept = similar_texts.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 7]


def test_empty_table_passes_all_steps_but_the_learned_one(spark):
    docs = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([(1, "what is the name of the largest river in the world today")], "item_id bigint, text string")
    kept = mixing.mixed_corpus(corpus_pipeline.decontamination.without_benchmark(similar_texts.one_of_each(docs), benchmark))
    assert kept.count() == 0
    assert corpus_pipeline.assign_shards(spark, kept, "").count() == 0


def test_common_question_phrases_are_no_copies(spark):
    rng = random.Random(6)
    phrases = ["what is the name of the", "how many of the", "in which year did the", "is it in the"]
    rare = [a + b for a in ("zor", "mik", "pelt", "qua", "dru") for b in ("an", "ile", "osk", "ume", "ett", "yra")]
    filler = [" ".join(f"{rng.choice(phrases)} {rng.choice(rare)}" for _ in range(30)) for _ in range(60)]
    questions = ["What is the name of the largest river in Europe?", "In which year did the first railway of Bavaria open?", "How many of the old bridges in Prague are closed?"]
    clean = ["He had forgotten what is the name of the street", "Nobody knew in which year did the others of his family move", "She asked how many of the people in the room stay"]
    copies = ["Quiz: what is the name of the largest river in all Europe?", "in which year did the first railway of Bavaria start?"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(clean + copies + filler)), "doc_id bigint, text string")
    found = corpus_pipeline.decontamination.contaminated(docs, benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(3, 0), (4, 1)]
