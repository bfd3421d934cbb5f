"""Language-model scores from a hidden Markov model trained on the corpus itself.

Latent states take turns along a text, each with word preferences of its own, so the model
learns which words keep company: languages, registers, boilerplate.  Words map to a bounded
number of classes.  The most frequent words are classes of their own; the others share one
with the words that end alike, and the corpus counts say how likely a word is in its class.

* Word counts come from all training texts.  The counts of the ``KNOWN_WORDS`` most frequent
  words go to every task; those of all other words reach their texts by a join.
* Baum-Welch: tasks run scaled forward and backward recursions and sum expected counts,
  which are added up across partitions after each pass.
* The score of a text is exact: one forward recursion over all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.tables import in_training, read, written

STATES = 8
OWN_CLASS = 4000  # most frequent tokens
ENDINGS = 1024  # classes by the last two bytes
KNOWN_WORDS = 1 << 20
ALPHA = 0.1
PASSES = 10  # of Baum-Welch, each over all training texts
SEGMENT, LANES = 128, 2048
TOGETHER = 1 << 17  # tokens looked up at a time
END = np.uint64(0x5EED0FE0D)
# The class by ending, for each last byte times 256 plus the byte before it.
ENDING_CLASSES = words.mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(ENDINGS)


class Vocabulary(NamedTuple):
    """Frequent tokens, sorted by fingerprint, and what classes need."""

    prints: np.ndarray
    logs: np.ndarray  # log10 of the counts, smoothed
    own: np.ndarray  # sorted fingerprints of tokens with a class of their own; the class is the position
    inside: np.ndarray  # per class: log10 of what the counts of its words are divided by; nought for own classes
    shares: np.ndarray  # per class: its share of all tokens


class Model(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state


def tokens(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words, A-Z in lower case, and the end; and the class that each word's ending gives."""
    starts, ends = words.word_spans(text)
    last = words.LOWER[text[ends - 1]].astype(np.uint16)
    before = words.LOWER[text[np.maximum(ends - 2, 0)]] * (ends - starts > 1)
    endings = ENDING_CLASSES[last * np.uint16(256) + before]
    return np.append(words.word_prints(text, starts, ends, words.LOWER_VALUES), END), np.append(endings, np.uint64(0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(x) for x in words.texts(batch.column("text"))]
        if found:
            prints, first, n = np.unique(np.concatenate([p for p, _ in found]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in found])[first]
            yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)],
                                             names=["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of ``texts`` (text): word (fingerprint), ending, n."""
    found = texts.select("text").mapInArrow(_count, "word long, ending int, n long")
    return written(found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the bounded part of the counts: frequent words, and sums per ending over all others."""
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    prints, n, endings = (top.column(c).to_numpy() for c in ("word", "n", "ending"))
    order = np.lexsort((prints, -n))
    own = order[:OWN_CLASS]
    totals, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending, total, size in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        totals[ending], distinct[ending] = total, size
    np.subtract.at(totals, endings[own], n[own])
    np.subtract.at(distinct, endings[own], 1)
    own = own[np.argsort(prints.view(np.uint64)[own])]
    order = np.argsort(prints.view(np.uint64))
    sizes = np.concatenate([n[own], np.zeros(OWN_CLASS - len(own)), totals]) + ALPHA
    return Vocabulary(prints.view(np.uint64)[order], np.log10(n[order] + ALPHA), prints.view(np.uint64)[own],
                      np.concatenate([np.zeros(OWN_CLASS), np.log10(totals + ALPHA * (distinct + 1))]), sizes / sizes.sum())


def _find(sorted_prints: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``prints`` in ``sorted_prints``, and whether they are there."""
    if not len(sorted_prints):
        return np.zeros(len(prints), np.intp), np.zeros(len(prints), bool)
    at = np.minimum(np.searchsorted(sorted_prints, prints), len(sorted_prints) - 1)
    return at, sorted_prints[at] == prints


def _token_groups(texts: Iterator[np.ndarray]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The ``tokens`` of each text, in lists of some ``TOGETHER`` tokens."""
    group, size = [], 0
    for text in texts:
        group.append(tokens(text))
        size += len(group[-1][0])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Classes of each text's tokens; the logs of counts as far as they are at hand; the words whose counts are not."""
    own_logs = vocabulary.logs[_find(vocabulary.prints, vocabulary.own)[0]] if len(vocabulary.own) else np.zeros(1)
    for batch in batches:
        columns: dict[str, list] = {c: [] for c in ("n_tokens", "n_known", "counted", "within", "rare", "classes")}
        for group in _token_groups(words.texts(batch.column("text"))):
            prints, endings = (np.concatenate(x) for x in zip(*group))
            at, own = _find(vocabulary.own, prints)
            classes = np.where(own, at, endings.astype(np.int64) + OWN_CLASS)
            # Most tokens have a class of their own.  The others are searched in order, which keeps to the same part of memory.
            known, logs = own.copy(), own_logs[at]
            others = np.flatnonzero(~own)
            others = others[np.argsort(prints[others])]
            at, there = _find(vocabulary.prints, prints[others])
            known[others] = there
            logs[others[there]] = vocabulary.logs[at[there]]
            inside, short = vocabulary.inside[classes], classes.astype(np.int16)
            first = 0
            for found, _ in group:
                part = slice(first, first + len(found))
                first = part.stop
                counted = logs[part][known[part]]
                columns["n_tokens"].append(len(found))
                columns["n_known"].append(len(counted))
                columns["counted"].append(float(counted.sum()))
                # Words with a class of their own are certain within it.
                columns["within"].append(float(counted[~own[part][known[part]]].sum() - inside[part].sum()))
                columns["rare"].append(found[~known[part]].view(np.int64))
                columns["classes"].append(short[part].tobytes())
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                          *(pa.array(x, t) for x, t in zip(columns.values(), types))],
                                         names=["doc_id", "held_out", *columns])


def _expected(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Baum-Welch counts of a partition: rows (kind, place, state, n)."""
    n_states, n_classes = len(model.start), len(model.emits)
    starts, moves, emits = np.zeros(n_states), np.zeros((n_states, n_states)), np.zeros((n_classes, n_states))
    # One row per state and one column per lane, so that each step runs along whole rows.
    chances, onward = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    usual = np.full(n_states, 1 / n_states)
    for _ in range(50):  # the states' usual shares, with which a later segment of a text begins
        usual = usual @ model.moves
    for batch in batches:
        segments, opens = [], []
        for content in batch.column("classes").to_pylist():
            own = np.frombuffer(content, np.int16)
            segments.extend(own[k:k + SEGMENT] for k in range(0, len(own), SEGMENT))
            opens.extend(k == 0 for k in range(0, len(own), SEGMENT))
        order = sorted(range(len(segments)), key=lambda k: -len(segments[k]))
        for first in range(0, len(order), LANES):
            lanes = [segments[k] for k in order[first:first + LANES]]
            opening = np.array([opens[k] for k in order[first:first + LANES]])
            length = np.array([len(x) for x in lanes])
            classes = np.zeros((length[0], len(lanes)), np.intp)
            for k, x in enumerate(lanes):
                classes[:len(x), k] = x
            active = [int(np.searchsorted(-length, -t, "left")) for t in range(length[0] + 1)]  # lanes longer than t
            ahead = np.zeros((n_states, length[0], len(lanes)))
            scale = np.ones((length[0], len(lanes)))
            now = np.where(opening, model.start[:, None], usual[:, None])
            for t in range(length[0]):
                n = active[t]
                now = (onward @ now[:, :n] if t else now) * chances.take(classes[t, :n], axis=1, mode="clip")
                scale[t, :n] = now.sum(axis=0)
                now /= scale[t, :n]
                ahead[:, t, :n] = now
            back = np.ones((n_states, len(lanes)))
            for t in range(length[0] - 1, -1, -1):
                n = active[t]
                if t + 1 < length[0] and active[t + 1]:
                    m = active[t + 1]
                    seen = chances.take(classes[t + 1, :m], axis=1, mode="clip")
                    seen *= back[:, :m]
                    seen /= scale[t + 1, :m]
                    moves += model.moves * (ahead[:, t, :m] @ seen.T)
                    back[:, :m] = model.moves @ seen
                ahead[:, t, :n] *= back[:, :n]
            starts += ahead[:, 0, opening].sum(axis=1)
            flat = classes.ravel()
            for state in range(n_states):
                emits[:, state] += np.bincount(flat, ahead[state].ravel(), n_classes)
    for kind, found in enumerate((starts[None, :], moves, emits)):
        place, state = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), kind, np.int32)), pa.array(place.astype(np.int32)),
                                          pa.array(state.astype(np.int32)), pa.array(found[place, state])],
                                         names=["kind", "place", "state", "n"])


def train(encoded: DataFrame, shares: np.ndarray, states: int = STATES) -> Model:
    """Baum-Welch over ``encoded`` texts.  The expected counts gathered have a fixed size: states times classes."""
    n_classes = len(shares)
    noise = np.random.default_rng(11).gamma(2.0, 0.5, (n_classes, states))
    emits = shares[:, None] * noise
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))
    for _ in range(PASSES):
        found = [np.full((1, states), 1.0), np.full((states, states), 1.0), shares[:, None] * np.full(states, 50.0)]
        rows = (encoded.select("classes").mapInArrow(partial(_expected, model=model), "kind int, place int, state int, n double")
                .groupBy("kind", "place", "state").agg(F.sum("n").alias("n")).toArrow())
        if not len(rows):  # nothing to learn from: the states keep their differences
            break
        kind, place, state, n = (rows.column(c).to_numpy() for c in ("kind", "place", "state", "n"))
        for k, into in enumerate(found):
            into[place[kind == k], state[kind == k]] += n[kind == k]
        model = Model(found[0][0] / found[0].sum(), found[1] / found[1].sum(axis=1, keepdims=True), found[2] / found[2].sum(axis=0))
    return model


def likelihoods(sequences: list[np.ndarray], model: Model) -> np.ndarray:
    """Log10 likelihood of each sequence of classes, by the scaled forward recursion over its whole length."""
    order = np.argsort([-len(x) for x in sequences], kind="stable")
    lengths = np.array([len(sequences[k]) for k in order])
    offsets = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    flat = np.concatenate([sequences[k] for k in order]) if len(order) else np.empty(0, np.int16)
    total, now = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    n = len(order)
    for t in range(lengths[0] if len(order) else 0):
        while lengths[n - 1] <= t:
            n -= 1
        now = (now[:n] @ model.moves if t else now[:n]) * model.emits[flat[offsets[:n] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(order))
    result[order] = total
    return result


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = likelihoods([np.frombuffer(x, np.int16) for x in batch.column("classes").to_pylist()], model)
        kept = {c: batch.column(c) for c in batch.schema.names if c != "classes"}
        yield pa.RecordBatch.from_pydict(kept | {"likelihood": pa.array(found, pa.float64())})


def score(docs: DataFrame, training) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows for which ``training`` is true.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that occur in training texts), train_tokens, base_score (log10, single
    tokens) and score (log10, the sequence model).  A null text counts as empty: only an end.
    """
    docs = docs.select("doc_id", "text", F.coalesce(~training, F.lit(False)).alias("held_out"))
    id_type = dict(docs.dtypes)["doc_id"]
    counts = count_words(docs.where("not held_out"))
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts)
    encoded = docs.mapInArrow(partial(_encode, vocabulary=vocabulary),
                              f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, counted double, within double,"
                              " rare array<long>, classes binary")
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = train(encoded.where("not held_out"), vocabulary.shares)
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + ALPHA)).alias("rare_counted")))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "counted", "within", "classes").mapInArrow(
        partial(_score, model=model), f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, counted double,"
                                      " within double, likelihood double")
    nought = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", nought)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.coalesce("rare_counted", nought)
         - F.col("n_tokens") * F.lit(float(np.log10(n_tokens + ALPHA * (n_distinct + 1))))).alias("base_score"),
        (F.col("likelihood") + F.col("within") + F.coalesce("rare_counted", nought)).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the whole ``documents`` table, a tenth of it held out from training."""
    return score(read(spark, base, "documents"), in_training("doc_id", 10, 0))
