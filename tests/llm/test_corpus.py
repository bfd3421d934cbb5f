"""Corpus operators against brute force, exact expectations and held-out rows.  All texts are made up for the tests."""

import hashlib
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopshift.llm import (decontamination, language, licenses, mixing, near_duplicates, quality, repeated_passages, secrets, sequence_model,
                           toxicity)
from shopshift.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACED = r"[^\x20\x09-\x0D]+"
SYLLABLES = {"en": ["the", "th", "ing", "er", "wh", "ou", "and"], "de": ["sch", "ung", "ein", "ver", "keit", "tz", "und"],
             "es": ["cion", "ado", "ar", "os", "que", "la", "mente"]}


def sentence(rng, n, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts in three languages, copies and near copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    texts = [(sentence(rng, rng.randint(30, 150), lang), lang) for lang in SYLLABLES for _ in range(30)]
    base = texts[0][0].split()
    for k in range(40):
        copy = base[:]
        copy[rng.randrange(len(copy))] = f"changed{k % 20}"
        texts.append((" ".join(copy), "en"))
    passage = sentence(rng, 60)
    texts += [(f"{sentence(rng, 40)} {passage}\n{sentence(rng, 10)}", "en") for _ in range(5)]
    texts += [("same same " * 60, "en"), (None, None), ("", "en"), (" \n\t", None), ("One", "en"), ("12 %% 34", None), (sentence(rng, 20_000), "en")]
    found = [(k, text, lang, f"src{k % 3}" if k % 7 else None, len(text or "")) for k, (text, lang) in enumerate(texts)]
    return found + [found[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # An extra column whose name the operators use themselves.
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x")).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern=SPACED):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101), (101, 100)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(lower(text))
        sets[doc_id] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {(k, len(s), root[k], root[k] == k) for k, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(k for k in root if root[k] == k)


def test_links_among_thousands_of_texts_with_one_template(spark):
    """Texts are 0.79 similar through their template; every tenth also shares words with the next, and is 0.87 similar to it."""
    rng = random.Random(12)
    template, made, expected = sentence(rng, 200), [], {}
    for k in range(3000):
        partner = k % 10 == 1
        common = " ".join(made[-1][1].split()[200:210]) if partner else sentence(rng, 10)
        made.append((k, f"{template} {common} {' '.join(f'own{k}x{n}' for n in range(16))}"))
        expected[k] = k - 1 if partner else k
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string").repartition(6))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_pipeline_drops_copies_with_new_endings(spark):
    rng = random.Random(8)
    text = sentence(rng, 200)
    made = [(1, text), (2, f"{text} {sentence(rng, 40)}")]  # 0.83 similar by runs of five words
    docs = spark.createDataFrame(made, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()} == {1}


def test_super_min_hash_estimates_similarity():
    import numpy as np

    values = np.random.default_rng(1).integers(1, 2**63, 1200, dtype=np.uint64)
    one, other = (near_duplicates.super_min_hash(x, 125) for x in (values[:1000], values[200:]))
    assert abs((one == other).mean() - 800 / 1200) < 0.15
    few = near_duplicates.super_min_hash(values[:2], 125)
    assert few.max() < 125


def test_decontamination(spark, docs, rows, empty):
    text = rows[3][1].split()
    items = [("b", " ".join(text[5:25]).upper()), ("a", " ".join(text[8:18])), ("short", "ONE"), ("none", " "), ("null", None), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, content in items:
        w = words(lower(content), pattern)
        for k in range(max(len(w) - 9, 1) if w and item else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(item)
    want = set()
    for doc_id, content, *_ in rows:
        w, hit, met = words(lower(content), pattern), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    met |= windows[tuple(w[k:k + size])]
        want.add((doc_id, len(w), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)))
    assert {tuple(r) for r in decontamination.contamination(docs, benchmark).collect()} == want
    many = decontamination.find_passages(docs, benchmark, pass_bytes=40)  # several passes give the same
    once = decontamination.find_passages(docs, benchmark)
    assert sorted(map(str, many.collect())) == sorted(map(str, once.collect()))
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeated_passages(docs, rows, empty, crowd):
    windows = Counter(tuple(w[k:k + 35]) for _, text, *_ in rows for w in [words(text)] for k in range(len(w) - 34))
    want = set()
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = {j for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want.add((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = repeated_passages.remove_repeated(docs, crowd=crowd).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == want
    assert repeated_passages.remove_repeated(empty).count() == 0


def test_quality(docs, rows, empty):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        n = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {j for k in range(len(w) - 7) if n[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        got = found[doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert got.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (got.kept and got.base_failed)
    assert quality.judge(empty).count() == 0


def test_language(docs, rows, empty):
    train, held_out = docs.where("doc_id % 3 <> 0"), docs.where("doc_id % 3 = 0 and n_chars > 20 and lang is not null")
    dictionaries = language.train_dictionaries(train)
    right = language.identify(held_out, dictionaries, keep=["lang"]).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    blank = [k for k, text, *_ in rows if not re.search("[a-z]", lower(text))]
    found = language.identify(docs, dictionaries).where("lang_pred = 'und'")
    assert sorted(r.doc_id for r in found.collect()) == blank
    assert language.identify(empty, language.train_dictionaries(empty)).count() == 0


def test_language_of_very_long_texts(spark, docs):
    dictionaries = language.train_dictionaries(docs)
    long = sentence(random.Random(9), 100_000)
    texts = spark.createDataFrame([(1, long[:30_000]), (2, long)], "doc_id long, text string")
    margins = {r.doc_id: r.margin for r in language.identify(texts, dictionaries).where("lang_pred = 'en'").collect()}
    assert margins[2] > margins[1] / 2


def test_language_samples_are_picked_by_hash(spark):
    texts = spark.createDataFrame([(f"{chr(97 + k)} sample", "en") for k in range(20)], "text string, lang string")
    first = texts.orderBy(F.xxhash64("text")).first().text
    assert language.train_dictionaries(texts, sample_docs=1) == {"en": language.letters(first)}


def test_sequence_model(docs, rows, empty):
    found = sequence_model.score(docs, F.col("doc_id") % 5 != 0).where("n_tokens > 20").collect()
    counts = Counter(t for k, text, *_ in rows if k % 5 for t in [*words(lower(text)), None])
    for r in found:
        assert r.train_tokens == sum(counts.values())
        assert r.n_known == sum(counts[t] > 0 for t in [*words(lower(dict((x[0], x[1]) for x in rows)[r.doc_id])), None])
    held_out = [r for r in found if r.held_out]
    assert held_out and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert sequence_model.score(empty, F.col("doc_id") > 0).count() == 0


def test_sequence_model_learns_from_few_texts(spark):
    import numpy as np

    # Two kinds of texts that share no class: states must come to prefer one of them.
    texts = [(np.array([k % 2 * 2, k % 2 * 2 + 1] * 200, np.int16).tobytes(),) for k in range(2)]
    encoded = spark.createDataFrame(texts, "classes binary")
    assert np.ptp(sequence_model.train(encoded, np.full(4, 0.25)).emits, axis=1).max() > 0.1
    assert np.ptp(sequence_model.train(encoded.limit(0), np.full(4, 0.25)).emits, axis=1).max() > 0.1


def test_scaled_recursion_is_exact():
    import numpy as np

    rng = np.random.default_rng(2)
    model = sequence_model.Model(*(x / x.sum(axis=axis, keepdims=True) for x, axis in ((rng.random(3), 0), (rng.random((3, 3)), 1), (rng.random((5, 3)), 0))))
    sequences = [rng.integers(0, 5, n).astype(np.int16) for n in (1, 7, 4)]
    for got, sequence in zip(sequence_model.likelihoods(sequences, model), sequences):
        now = model.start * model.emits[sequence[0]]
        for c in sequence[1:]:
            now = (now @ model.moves) * model.emits[c]
        assert abs(got - np.log10(now.sum())) < 1e-9


def test_toxicity(spark, empty):
    rng = random.Random(5)
    rude = ["blockhead", "nitwit"]
    made = [(k, f"{sentence(rng, 80)} {rng.choice(rude).title()}, {sentence(rng, 20)}" if k % 4 == 0 else sentence(rng, 100), int(k % 4 == 0), int(k % 8 == 0))
            for k in range(400)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, toxic int, severe int")
    texts, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic", "severe").where("doc_id < 300")
    assert toxicity.labelled_texts(texts, labels, 50).count() == 50
    chain = toxicity.train(toxicity.labelled_texts(texts, labels), ["toxic", "severe"])
    found = toxicity.classify(labelled.where("doc_id >= 300"), chain).collect()
    assert all((r.p_toxic > toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in found)
    assert toxicity.classify(empty, chain).count() == 0
    assert toxicity.classify(labelled, toxicity.train(labelled.limit(0), ["toxic"])).count() == 400


def test_secrets(spark, empty):
    rng = random.Random(6)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))  # made up, no real credentials
    made = [(k, f'{sentence(rng, 20)} token = "{key()}" {sentence(rng, 5)}' if k % 2 else f"{sentence(rng, 20)} {10**15 + k} {sentence(rng, 5)}", "a/b.txt")
            for k in range(60)] + [(99, None, None), (98, "", "x")]
    files = spark.createDataFrame(made, "doc_id long, text string, path string")
    found = secrets.scan(files)
    assert {r.doc_id for r in found.where("is_secret").collect()} == {k for k in range(60) if k % 2}
    clean = {r.doc_id: r.text for r in secrets.redact(files, found).collect()}
    assert len(clean) == len(made) and clean[99] is None
    for doc_id, text, _ in made[:60]:
        assert clean[doc_id] == re.sub('"[0-9a-f]{40}"', '"[secret]"', text)
    assert secrets.scan(empty.withColumn("path", F.col("source"))).count() == 0


@pytest.mark.parametrize("form", ["token={}", "API_TOKEN={}", "AWS_SECRET_ACCESS_KEY={}", "password={}", 'password = "{}"', '{{"apiKey": "{}"}}',
                                  "Authorization: Bearer {}", "https://example.com/?token={}&page=2"])
@pytest.mark.parametrize("size", [12, 40])
def test_secrets_by_form(spark, form, size):
    rng = random.Random(size)
    # Made up for the test, no real credentials.
    keys = ["".join(rng.choices("0123456789abcdefABCDEFGHIJKLMNOPQRSTUVWXYZ", k=size - 2)) + "7x" for _ in range(30)]
    made = [(k, f"{sentence(rng, 20)} {form.format(key)} {sentence(rng, 5)}") for k, key in enumerate(keys)]
    made += [(100 + k, f"{sentence(rng, 20)} {10**15 + k} author: the token: {sentence(rng, 5)}") for k in range(30)]
    files = spark.createDataFrame(made, "doc_id long, text string").withColumn("path", F.lit("a/b.txt"))
    found = secrets.scan(files)
    assert {(r.doc_id, r.secret) for r in found.where("is_secret and doc_id < 100").collect()} == set(enumerate(keys))
    assert {r.text for r in secrets.redact(files, found).where("doc_id < 100").collect()} == {
        text.replace(key, "[secret]") for (_, text), key in zip(made, keys)}


def test_dictionary_comes_from_all_texts(spark):
    texts = [f"common word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]
    made = [(text,) for text in texts + [f"{text} again" for text in texts]] + [(f"copied {k % 2 or 'only'}",) for k in range(0, 6000, 2)]
    known = {r.word for r in secrets.dictionary(spark.createDataFrame(made, "text string")).collect()}
    assert known == {"common", "again"} | {text.split()[1] for text in texts}


def test_licenses(spark, empty):
    files = spark.createDataFrame([
        ("a/LICENSE", licenses.NOTICES[3][1]), ("a/x.py", "print()"), ("a/b/c/y.py", None), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0."),
        ("a/z.py", "one\nLicensed under the Apache License, Version 2.0.\ntwo"), ("d/w.py", "a license to print money"), (None, "x"), ("top.py", "")],
        "path string, text string")
    found = {(r.path, r.license, r.origin) for r in licenses.scan(files).collect()}
    assert found == {("a/LICENSE", "MIT", "own"), ("a/x.py", "MIT", "inherited"), ("a/b/c/y.py", "CC-BY-NC-4.0", "inherited"),
                     ("a/b/LICENSE.txt", "CC-BY-NC-4.0", "own"), ("a/z.py", "Apache-2.0", "own"), ("d/w.py", None, "none"), (None, None, "none"),
                     ("top.py", None, "none")}
    assert licenses.scan(files.limit(0)).count() == 0


@pytest.mark.parametrize("width", [40, 72])
def test_wrapped_license_headers(spark, width):
    headers = {
        "GPL-3.0": licenses.NOTICES[5][1] + " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
        "BSD-3-Clause": dict(reversed(licenses.NOTICES))["BSD-3-Clause"].replace("met.", "met:") + " 1. Redistributions of source code must retain the above copyright notice.",
        "MPL-2.0": dict(licenses.NOTICES)["MPL-2.0"] + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."}
    made = [(f"{name}.py", "\n".join(["# Copyright of the authors", "#", *(f"# {line}" for line in textwrap.wrap(text, width)), "", "print()"]))
            for name, text in headers.items()]
    found = licenses.scan(spark.createDataFrame(made, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {f"{name}.py": name for name in headers}


def test_mixing(spark, docs, empty):
    cells = spark.createDataFrame([("a", "x", 80), ("a", "y", 10), ("b", "x", 5), ("b", "y", 5)], "source string, lang string, tokens long")
    target = lambda *shares: spark.createDataFrame(list(shares), "value string, share double")
    raked = mixing.rake(cells, {"source": target(("a", 0.5), ("b", 0.5)), "lang": target(("x", 0.4), ("y", 0.6))}).collect()
    share = lambda column, value: sum(r.weight for r in raked if r[column] == value)
    assert abs(share("source", "a") - 0.5) < 0.002 and abs(share("lang", "x") - 0.4) < 0.002
    for tiny in (0, 1):  # one small cell changes little
        uneven = spark.createDataFrame([(8000, 0.5), (1000, 0.3), (20, 0.2)] + [(1, 0.1)] * tiny, "tokens long, weight double")
        rates = {r.tokens: r.probability for r in mixing.sampling_rates(uneven, 0.5).collect()}
        assert rates[20] == 1 and rates[1000] == 1 and abs(sum(n * p for n, p in rates.items()) - (9020 + tiny) / 2) < 1e-6
    sampled = mixing.mix(docs.drop("score"))
    assert 0 < sampled.count() <= docs.count() and sampled.where("probability <= 0 or probability > 1").count() == 0
    assert mixing.mix(empty).count() == 0


def test_texts_without_letters_have_no_language(spark, docs):
    rows = spark.createDataFrame([(1, "½ ² 5"), (2, "٣ Ⅷ ①"), (3, "the thing and the thing")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(rows, language.train_dictionaries(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "en"}


def test_dropping_keeps_columns_with_clashing_names(spark, docs):
    """Extra columns named like those that the operators add come back as they were."""
    named = docs.withColumns({c: F.lit(c) for c in ("items", "spans", "score", "margin", "rejected", "lang_pred")})
    benchmark = spark.createDataFrame([("b", "nowhere to be found in any text")], "item_id string, text string")
    for kept in (decontamination.drop_contaminated(named, benchmark), language.drop_unidentified(named)):
        assert kept.columns == named.columns
        row = kept.first()
        assert all(row[c] == c for c in ("items", "spans", "margin", "rejected", "lang_pred"))
