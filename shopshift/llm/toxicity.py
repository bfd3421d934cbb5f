"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model sees the probabilities of the
categories before it, since they tend to occur together.  In training, those probabilities
come from models that have not seen the document (out of fold); otherwise later models
would trust earlier ones more than they deserve.

Features are words whose presence goes with a category far more often than chance allows.
Few words pass, so a long clean text does not collect suspicion by its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.tables import read, written

SAMPLE_ROWS = 20_000  # labelled documents to learn from
MAX_WORDS = 300  # features per category
LEAST_GAIN = 30.0  # likelihood ratio statistic that a feature must reach
FOLDS = 3
THRESHOLD = 0.4


class Chain(NamedTuple):
    categories: tuple[str, ...]
    prints: np.ndarray  # sorted fingerprints of the feature words
    weights: tuple[np.ndarray, ...]  # per category: words, earlier categories, constant


def _present(text: np.ndarray) -> np.ndarray:
    starts, ends = words.word_spans(text, words.ALPHANUMERIC)
    return np.unique(words.word_prints(text, starts, ends, words.LOWER_VALUES))


def _presence(batches: Iterator[pa.RecordBatch], n_categories: int) -> Iterator[pa.RecordBatch]:
    """Per word: how many texts have it, and how many of each category do."""
    for batch in batches:
        found = [_present(x) for x in words.texts(batch.column("text"))]
        if found:
            prints, at = np.unique(np.concatenate(found), return_inverse=True)
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            flags = np.array(batch.column("flags").to_pylist(), float).reshape(-1, n_categories)
            hits = np.stack([np.bincount(at, flags[row, k], len(prints)) for k in range(n_categories)], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(np.bincount(at, minlength=len(prints))),
                                              *(pa.array(h) for h in hits.T)], names=["word", "n", *(f"n{k}" for k in range(n_categories))])


def _features(batches: Iterator[pa.RecordBatch], prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.flatnonzero(np.isin(prints, _present(x), assume_unique=True)).astype(np.int32) for x in words.texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("flags"), pa.array(found, pa.list_(pa.int32()))], names=["flags", "words"])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, turns: int = 25) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, by Newton's method; the constant comes last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = predict_logistic(x[:, :-1], weights)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def predict_logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_chain(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """One model per column of ``y``; later ones also see out-of-fold probabilities of earlier columns."""
    fold, weights = np.arange(len(x)) % FOLDS, []
    for k in range(y.shape[1]):
        weights.append(fit_logistic(x, y[:, k]))
        unseen = np.zeros(len(x))
        for part in range(FOLDS):
            unseen[fold == part] = predict_logistic(x[fold == part], fit_logistic(x[fold != part], y[fold != part, k]))
        x = np.hstack([x, unseen[:, None]])
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with their ``labels`` (doc_id and label columns).

    Up to ``sample_rows`` labels are picked by hash before the join, so the texts stay where
    they are and only the picked labels travel.
    """
    picked = written(labels.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), *labels.columns).limit(sample_rows), "picked-labels")
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def train(labelled: DataFrame, categories: Sequence[str], sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Learn a chain from ``labelled`` (text and a 0/1 column per category, in the order of the chain).

    Up to ``sample_rows`` rows are used, picked by hash.  A null label counts as 0.
    """
    n = len(categories)
    flags = F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in categories))
    sample = written(labelled.select("text", flags.alias("flags")).where("text is not null")
                     .orderBy(F.xxhash64("text"), "flags").limit(sample_rows), "labelled-sample")
    total, *positive = sample.agg(F.count("*"), *(F.coalesce(F.sum(F.col("flags")[k]), F.lit(0.0)) for k in range(n))).first()
    counts = sample.mapInArrow(partial(_presence, n_categories=n), "word long, n long, " + ", ".join(f"n{k} double" for k in range(n)))
    counts = written(counts.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(f"n{k}").alias(f"n{k}") for k in range(n))), "word-presence")
    chosen: set[int] = set()
    for k in range(n):
        if 0 < positive[k] < total:
            chosen.update(r.word for r in counts.withColumn("gain", F.expr(_gain(k, positive[k] / total))).where(f"gain >= {LEAST_GAIN}")
                          .orderBy(F.desc("gain"), "word").limit(MAX_WORDS).select("word").collect())
    prints = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))
    rows = sample.mapInArrow(partial(_features, prints=prints), "flags array<double>, words array<int>").collect()
    x, y = np.zeros((len(rows), len(prints))), np.array([r.flags for r in rows], float).reshape(-1, n)
    for k, r in enumerate(rows):
        x[k, r.words] = 1
    return Chain(tuple(categories), prints, tuple(fit_chain(x, y)))


def _gain(k: int, share: float) -> str:
    """Likelihood ratio statistic of a word's share of category ``k`` against the usual ``share``."""
    part = "if({0} > 0, 2 * {0} * ln({0} / (n * {1})), 0)"
    return part.format(f"n{k}", max(share, 1e-9)) + " + " + part.format(f"(n - n{k})", max(1 - share, 1e-9))


def _predict(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.zeros((batch.num_rows, len(chain.prints)))
        for k, text in enumerate(words.texts(batch.column("text"))):
            x[k] = np.isin(chain.prints, _present(text), assume_unique=True)
        for weights in chain.weights:
            x = np.hstack([x, predict_logistic(x, weights)[:, None]])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in x[:, len(chain.prints):].T)],
                                         names=["doc_id", *(f"p_{c}" for c in chain.categories)])


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probabilities ``p_<category>`` for every whole text of ``docs`` (doc_id, text), one row per row.

    A null or empty text has no words and gets the categories' basic probabilities.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_predict, chain=chain), f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"p_{c} double" for c in chain.categories))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Low quality, then toxicity, of the whole ``documents`` table, learned from ``labels``."""
    docs = read(spark, base, "documents")
    labels = read(spark, base, "labels").select("doc_id", "toxic", (1 - F.col("quality")).alias("low_quality"))
    found = classify(docs, train(labelled_texts(docs, labels), ["low_quality", "toxic"]))
    return found.select("doc_id", (F.col("p_toxic") >= THRESHOLD).alias("toxic"), "p_toxic", "p_low_quality")
