import random
import re
from collections import Counter, defaultdict

import pytest

from kurate.llm import collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows, least, first):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            longer[i : i + n]
            for longer, a in candidates.items()
            for n in range(2, len(longer))
            for i in range(len(longer) - n + 1)
            if a >= f[longer[i : i + n]]
        }
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                cuts = [(1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:first], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def made_up():
    """Random words with frequent neighbours, marks, odd characters and one very common pair."""
    draw = random.Random(5)
    words = ["the", "The", "É", "é", "a", "b", "c\x01", "d ", "𝒳", "ﬀ", "x" * 40, "\xa0"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("one", None), ("... !", "en")]
    for i in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", "\n", "."]) for _ in range(draw.randrange(60)))
        rows.append((text + " New York" * draw.randrange(20), draw.choice(["en", "en", None, "de"])))
    return rows + rows[:20]


@pytest.mark.parametrize("span", [10**9, 300])
def test_phrases_match_plain_counting_however_the_counts_are_cut(spark, made_up, monkeypatch, span):
    monkeypatch.setattr(collocations, "SPAN", span)
    monkeypatch.setattr(collocations, "BLOCK", 4 * span)
    docs = spark.createDataFrame([(t, g, 1) for t, g in made_up], "text string, lang string, f int").repartition(3)
    found = collocations.collocations(docs, least=5, first=200)
    assert sorted(map(tuple, found.collect())) == brute_force(made_up, 5, 200)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    frequent = [("x", "a b", 2, 3 * 10**9), ("x", "a", 1, 3 * 10**9 + 1), ("x", "b", 1, 7 * 10**9)]
    frames = (
        spark.createDataFrame(frequent, "lang string, phrase string, words int, f long"),
        spark.createDataFrame([("x", 10**13 + 7)], "lang string, n long"),
    )
    monkeypatch.setattr(collocations, "phrase_frequencies", lambda docs, least: frames)
    row = collocations.collocations(None).first()
    assert row.score == 1000 * 3 * 10**9 * (10**13 + 7) // ((3 * 10**9 + 1) * 7 * 10**9)


def test_an_empty_table_has_no_phrases(spark, empty_documents):
    assert collocations.collocations(empty_documents).count() == 0
