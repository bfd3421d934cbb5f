"""Aligned tokenizers against a plain count over spans of bytes.  All texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopshift.llm import token_alignment
from shopshift.llm.vocabularies import BYTE_VOCABULARY, PIECE_MODEL

SCHEMA = "doc_id long, text string, pairs string"


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def encoded(folder, text):
    """Tokens of both sides as (id, bytes), by the libraries that the files belong to."""
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    tokens = token_alignment.byte_tokenizer(os.path.join(folder, BYTE_VOCABULARY)).tokens
    a = [(n, tokens[n]) for n in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(n, bytes([int(p[3:5], 16)]) if right.is_byte(n) else p.replace("▁", " ").encode())
         for n, p in ((n, right.id_to_piece(n)) for n in right.encode(text))]
    return a, b


def expected(folder, rows):
    documents = []
    for doc_id, text, _ in rows:
        a, b = encoded(folder, text) if text else ([], [])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a, b = [], []
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups, cuts = defaultdict(lambda: ([], [])), sorted(ends[0] & ends[1])
        for side, tokens in enumerate((a, b)):
            at = 0
            for n, content in tokens:
                at += len(content)
                groups[next(c for c in cuts if c >= at)][side].append(n)
        groups = [groups[c] for c in cuts]
        documents.append((doc_id, len(a), len(b), groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    count = Counter(pair for *_, links in documents for pair in links)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    shown = lambda groups: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
    return sorted((str(doc_id), n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[0]]),
                   sum(n * count[p] for p, n in links.items()), hashlib.sha256(shown(groups).encode()).hexdigest() if groups else "")
                  for doc_id, n_a, n_b, groups, links in documents)


def texts():
    rng = random.Random(4)
    parts = ["the", "Straße", "日本語", "🙂🏽", "  ", "\n\n", "12345678", "isn't", "<|endoftext|>", "<s>", "½²", "…", "underestimation", "\t", "=====", "a"]
    rows = [(k, " ".join(rng.choices(parts, k=rng.randint(1, 30))), "x") for k in range(60)]
    rows += [(100, None, None), (101, "", None), (102, "▁ is a space for one side", None), (103, " ", None), (104, "nul \x00 byte", None),
             (105, "a" * 3000, None), (106, " " * 3000, None), (None, "no id", None)]
    return rows + rows[:2]


@pytest.mark.parametrize("block", [7, 8_000_000])  # the first takes many passes over the pair counts
def test_alignment_equals_a_plain_count(spark, folder, block):
    rows = texts() if block > 7 else [(1, "the cat", None), (2, "the 12345 cat", None), (3, "Straße", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = token_alignment.align(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL), block_pairs=block)
    assert sorted((str(r[0]), *r[1:5], r.n_best, r.count_sum, r.groups_sha256) for r in found.collect()) == expected(folder, rows)


def test_wide_groups_are_linked_as_narrow_ones(monkeypatch):
    a, b = np.array([5, 5, 6, 9]), np.array([1, 2, 1])
    stops = np.array([3, 4]), np.array([2, 3])
    usual = token_alignment.links(a, b, *stops)
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 3)
    assert [x.tolist() for x in token_alignment.links(a, b, *stops)] == [x.tolist() for x in usual]


def test_no_documents(spark, folder):
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), os.path.join(folder, BYTE_VOCABULARY),
                                 os.path.join(folder, PIECE_MODEL)).collect() == []
