import random

from kurate.llm import quality_model


def test_learns_from_few_labels(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        good = i % 3 > 0
        words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(40)]
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), "en", "blog" if good else "farm"))
        if i < 120:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = quality_model.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = quality_model.score(docs, model).where("doc_id >= 120").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found) > 0.97 * len(found)
    assert sum((r.metadata_score >= 0.5) == (r.doc_id % 3 > 0) for r in found) > 0.9 * len(found)


def test_odd_rows(spark, documents, empty_documents):
    docs = documents([None, "", "x " * 50_000])
    model = quality_model.fit(docs, spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int"))
    assert [round(r.score, 6) for r in quality_model.score(docs, model).collect()] == [round(2 / 3, 6)] * 3
    assert quality_model.score(empty_documents, model).count() == 0
