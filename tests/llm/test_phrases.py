"""Collocations against a count of every phrase in plain Python.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from shopshift.llm import phrases

SCHEMA = "doc_id long, text string, lang string, score string"


def texts():
    rng = random.Random(5)
    common = ["the", "of", "And", "new york", "ice cream cone", "über", "a.b", "x"]
    rows = []
    for k in range(400):
        words = [rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(60)}" for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]) for w in words)
        rows.append((k, text, rng.choice(["en", "en", "de", None]), "x"))
    rows += [(1000 + k, "one fixed passage in many copies THE END", "fr", None) for k in range(25)]
    rows += [(2000, "again and again " * 300, "en", None), (2001, None, "en", None), (2002, "", None, None), (2003, " ... ", "xx", None),
             (None, "new york new york new york", "en", None)]
    return rows + rows[:3]


def expected(rows, least, top):
    counts = {}
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(w)
            for size in range(1, 6):
                found.update(tuple(w[k:k + size]) for k in range(len(w) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if (i, j) != (0, len(p)) and candidates[p[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, n, p.decode(), -a, left, right, f[()], -score)
                   for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("parts", [2, 1000])  # with the second sample nothing is proposed, so every length takes a pass of its own
def test_collocations_equal_a_full_count(spark, parts):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = phrases.collocations(docs, min_count=12, top=60, sample_parts=parts, filter_bits=16)
    assert sorted(map(tuple, found.collect())) == expected(rows, 12, 60)


def test_a_saturated_filter_changes_nothing(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = phrases.collocations(docs, min_count=5, top=500, sample_parts=3, filter_bits=7)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 500)


def test_no_documents_and_no_frequent_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, "a b c", "en", None)], SCHEMA)).collect() == []
