import random

import numpy as np

from kurate.llm import toxicity


def test_finds_marked_texts_it_has_not_seen(spark, documents):
    draw = random.Random(3)
    words = ["river", "stone", "market", "yellow", "window", "travel", "paper", "music", "garden", "letter"]
    # "vexgrub" stands for an insult; the texts are made up.
    texts = [" ".join(draw.choice(words) for _ in range(30)) + (" vexgrub" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    kept = toxicity.drop_toxic(docs, model, 0.3)
    assert kept.columns == docs.columns and {r.doc_id % 4 for r in kept.collect()} == {1, 2, 3}


def test_odd_rows_get_scores(spark, documents, empty_documents):
    model = toxicity.fit(documents(["a b", None]), spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.score(documents([None, "", "x" * 200_000]), model).collect()]
    assert np.allclose(scores, 2 / 3)
    assert toxicity.score(empty_documents, model).count() == 0


def test_no_significant_part_is_left_out(spark, documents):
    # Thirty made-up insults; each must count, however many there are.
    insults = [f"{a}{b}ox{a}z{b}ug" for a in "bcdfgk" for b in "aeiou"]
    texts = [f"the river runs past {i % 7} old houses" + (f" {insults[i % 60]}" if i % 60 < 30 else "") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 60 < 30)) for i in range(3000)], "doc_id long, toxic int")
    model = toxicity.fit(documents(texts), labels)
    found = toxicity.score(documents([f"a boat {w}" for w in insults] + ["a boat"]), model).orderBy("doc_id").collect()
    assert all(r.score >= 0.5 for r in found[:-1]) and found[-1].score < 0.5
