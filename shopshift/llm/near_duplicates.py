"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

1. Each text becomes its set of distinct word shingles and a SuperMinHash signature.
2. Documents with one and the same set form a class; from here on one document
   stands for the class, so thousands of exact copies cost as much as one.
3. Bands of the signature bring similar classes next to each other.  Neighbours become
   candidate pairs if they share enough of the signature values that travel with the band.
4. Full sets confirm each candidate, and confirmed links are grouped by union-find.

The first ``WINDOW`` classes of a bucket give all of their pairs.  In a larger one, sorted by
the rest of the signature, each later class is compared with the ``REACH`` classes before it
and paired with the ``NEAREST`` most similar, in every band anew, so the number of pairs stays
in proportion to the rows.  Links that this misses could only join groups that are still apart.
They are found exactly: two similar sets share one of their rarest shingles, so classes of
crowded buckets are joined on those, across groups only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.components import connected_components
from shopshift.llm.tables import read, written

SHINGLE = 3
SIMILARITY = 85  # per cent of the union
BANDS, ROWS = 25, 5
WINDOW = 32
REACH = 64
NEAREST = 2
# Values of the signature that travel with a band, and how many of them neighbours must share to become a pair.
REST, LEAST_SHARED = 15, 10
# Shingles are counted in this many cells (a power of two), which orders them by rarity in bounded memory.
CELL_BITS = 22


def shingle_set(text: np.ndarray, size: int) -> np.ndarray:
    """Sorted fingerprints of the distinct runs of ``size`` words, A-Z in lower case.

    A text of fewer words has one run, the whole; a text without words has none.
    """
    starts, ends = words.word_spans(text)
    prints = words.word_prints(text, starts, ends, words.LOWER_VALUES)
    return np.unique(words.window_prints(prints, min(size, len(prints)))) if len(prints) else prints


def super_min_hash(elements: np.ndarray, length: int) -> np.ndarray:
    """SuperMinHash signature of a set of 64-bit fingerprints.

    Every element visits the signature's places in an order of its own.  On visit j it
    offers j plus a random fraction, so ranks of one element depend on each other and
    no two of its offers can be equally low.  Once every place holds less than j + 1,
    later visits cannot lower any, and the search stops.
    """
    lowest = np.full(length, length + 1.0)
    order: np.ndarray | None = None
    rows, before = np.arange(len(elements)), None
    state = elements
    for visit in range(length):
        state = words.mix(state + np.uint64(0x9E3779B97F4A7C15))
        offer = visit + (state >> np.uint64(32)).astype(np.float64) * 2.0**-32
        place = visit + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(length - visit) >> np.uint64(32)).astype(np.intp)
        if visit:
            if order is None:
                order = np.tile(np.arange(length, dtype=np.int16), (len(elements), 1))
                order[rows, before], order[:, 0] = 0, before
            chosen = order[rows, place]
            order[rows, place] = order[:, visit]
            order[:, visit] = chosen
            place = chosen
        else:
            before = place
        np.minimum.at(lowest, place, offer)
        if lowest.max() < visit + 1:
            break
    return lowest


def _signatures(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    odd = np.random.default_rng(104729).integers(1, 2**62, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        size, low, high, keys, brief = [], [], [], [], []
        for text in words.texts(batch.column("text")):
            found = shingle_set(text, shingle)
            size.append(len(found))
            low.append(int(found.sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
            high.append(int(words.mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0)
            if len(found):
                signature = super_min_hash(found, bands * rows).view(np.uint64)
                keys.append(words.mix((signature.reshape(bands, rows) * odd).sum(axis=1)).view(np.int64))
                brief.append((words.mix(signature) & np.uint64(0xFF)).astype(np.uint8).tobytes())
            else:
                keys.append([])
                brief.append(b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(brief, pa.binary())],
            names=["doc_id", "n_shingles", "low", "high", "bands", "signature"])


def _neighbours(batches: Iterator[pa.RecordBatch], window: int, reach: int, nearest: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of rows (band, doc_id, rest) that arrive sorted by band, then by the rest of the signature."""
    band, ids, rank = (np.empty(0, np.int64) for _ in range(3))
    rest = np.empty((0, REST), np.uint8)
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(band)  # rows of earlier batches that later ones may still meet
        band = np.concatenate([band, batch.column("band").to_numpy()])
        ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
        rest = np.concatenate([rest, np.frombuffer(b"".join(batch.column("rest").to_pylist()), np.uint8).reshape(-1, REST)])
        starts = np.flatnonzero(np.concatenate([[True], band[1:] != band[:-1]]))
        lengths = np.diff(np.append(starts, len(band)))
        ranks = np.arange(len(band)) - np.repeat(starts, lengths)
        if old:  # the first bucket may have begun before the rows at hand
            ranks[:lengths[0]] += rank[0]
        rank = ranks
        left, lags, shared = [], [], []
        row = np.arange(old, len(band))
        for lag in range(1, reach + 1):
            row = row[rank[row] >= lag]
            row = row[row >= lag]
            same = (rest[row] == rest[row - lag]).sum(axis=1)
            near = same >= LEAST_SHARED
            left.append(row[near])
            lags.append(np.full(near.sum(), lag))
            shared.append(same[near])
        left, lags, shared = map(np.concatenate, (left, lags, shared))
        # Per row, the most similar first and the closer one on a tie.
        order = np.lexsort([lags, -shared, left])
        left, right = left[order], (left - lags)[order]
        nth = np.arange(len(left)) - np.searchsorted(left, left)
        chosen = (rank[left] < window) | (nth < nearest)
        left, right = ids[left[chosen]], ids[right[chosen]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(left, right)), pa.array(np.maximum(left, right))],
                                         names=["a", "b"])
        band, ids, rank, rest = (x[-reach:] for x in (band, ids, rank, rest))


def _confirmed(batches: Iterator[pa.RecordBatch], shingle: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough."""
    last, own = None, np.empty(0, np.uint64)
    for batch in batches:
        keep = []
        for a, text, other in zip(batch.column("a").to_pylist(), words.texts(batch.column("a_text")),
                                  words.texts(batch.column("b_text"))):
            if a != last:
                last, own = a, shingle_set(text, shingle)
            theirs = shingle_set(other, shingle)
            both = np.concatenate([own, theirs])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= similarity * (len(both) - shared) and shared > 0)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _cells(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - CELL_BITS)).astype(np.int32)


def _cell_counts(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_cells(shingle_set(text, shingle)) for text in words.texts(batch.column("text"))]
        if found:
            cells, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts, pa.int64())], names=["cell", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], shingle: int, similarity: int, counts: Broadcast) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, as many as a similar set cannot avoid.

    A partner at least as large shares so much that one of the first few (``narrow``) is common to both, a
    smaller one at least one of all those given.  ``widest`` is the largest partner that can be similar if this is the first
    shingle in common.  Shingles that no other set has are left out.
    """
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for doc, group, text in zip(batch.column("doc_id").to_pylist(), batch.column("component").to_pylist(), words.texts(batch.column("text"))):
            found = shingle_set(text, shingle)
            size, often = len(found), counts.value[_cells(found)]
            order = np.lexsort([found, often])[:size + 1 + -size * similarity // 100 if size else 0]
            narrow = size + 1 + -2 * size * similarity // (100 + similarity)
            nth = np.arange(len(order))
            shared = often[order] > 1
            order, nth = order[shared], nth[shared]
            for column, values in zip(columns, (found[order].view(np.int64), np.full(len(nth), doc), np.full(len(nth), group), np.full(len(nth), size),
                                                (size - nth) * (100 + similarity) // similarity - size, nth < narrow)):
                column.append(values)
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                             names=["shingle", "doc_id", "component", "size", "widest", "narrow"])


def _links(docs: DataFrame, pairs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """The ``pairs`` (a, b) of ``docs`` whose full sets are similar enough."""
    texts = docs.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    return written(pairs.join(texts.toDF("b", "b_text"), "b").join(texts.toDF("a", "a_text"), "a")
                   .mapInArrow(partial(_confirmed, shingle=shingle, similarity=similarity), "a long, b long").distinct(), "links")


def _links_between_groups(docs: DataFrame, crowded: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """All links between classes of ``crowded`` (doc_id, component) whose components differ."""
    texts = written(docs.join(crowded.hint("merge"), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "component", "text"), "crowded")
    cells = (texts.select("text").mapInArrow(partial(_cell_counts, shingle=shingle), "cell int, n long")
             .groupBy("cell").agg(F.least(F.sum("n"), F.lit(65535)).cast("int").alias("n")).toArrow())
    counts = np.zeros(1 << CELL_BITS, np.uint16)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    rare = written(texts.mapInArrow(partial(_rarest, shingle=shingle, similarity=similarity, counts=docs.sparkSession.sparkContext.broadcast(counts)),
                                    "shingle long, doc_id long, component long, size long, widest long, narrow boolean"), "rarest")
    # Shingles found in one group only have nothing to add.
    between = rare.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("shingle")
    rare = rare.join(between.hint("merge"), "shingle", "left_semi")
    pairs = rare.where("narrow").alias("x").join(rare.alias("y").hint("merge"), F.expr(f"""
        x.shingle = y.shingle and x.component <> y.component and (x.size < y.size or x.size = y.size and x.doc_id < y.doc_id)
        and 100 * x.size >= {similarity} * y.size and x.widest >= y.size and y.widest >= x.size"""))
    pairs = written(pairs.select(F.expr("least(x.doc_id, y.doc_id)").alias("a"), F.expr("greatest(x.doc_id, y.doc_id)").alias("b")).distinct(), "candidates")
    return _links(docs, pairs, shingle, similarity)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets share ``similarity`` per cent of their union.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links), kept (doc_id = component_id).  Null, empty and blank texts have no
    shingles and are linked with nothing; rows with a null doc_id are left out, since
    nothing could refer to them.  Repeated rows are returned as often as they come.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = written(docs.mapInArrow(partial(_signatures, shingle=shingle, bands=BANDS, rows=ROWS),
                                     "doc_id long, n_shingles long, low long, high long, bands array<long>, signature binary"),
                     "signatures")
    classes = written(signed.where("n_shingles > 0").groupBy("n_shingles", "low", "high")
                      .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"),
                           F.first("signature").alias("signature")), "classes")

    # Range partitions, so that a bucket with a large part of all rows spreads over many tasks.
    # Within a bucket the signature's next values decide, so that the most similar stand side by side.
    members = classes.select(F.col("class_id").alias("doc_id"), "signature", F.posexplode("bands").alias("nth", "band"))
    buckets = (members.select("doc_id", "band", F.expr(f"substring(concat(signature, signature), {ROWS} * (nth + 1) + 1, {REST})").alias("rest"))
               .repartitionByRange("band", "rest").sortWithinPartitions("band", "rest", "doc_id"))
    pairs = written(buckets.mapInArrow(partial(_neighbours, window=WINDOW, reach=REACH, nearest=NEAREST), "a long, b long")
                    .where("a <> b").distinct(), "candidates")
    groups = written(connected_components(_links(docs, pairs, shingle, similarity)), "groups")

    large = members.groupBy("band").count().where(f"count > {WINDOW}").select("band")
    crowded = (members.select("doc_id", "band").join(large, "band", "left_semi").select("doc_id").distinct()
               .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("doc_id", F.coalesce("component", "doc_id").alias("component")))
    missed = _links_between_groups(docs, crowded, shingle, similarity)
    joined = connected_components(missed.join(groups.alias("of_a"), F.col("a") == F.col("of_a.node"), "left")
                                  .join(groups.alias("of_b"), F.col("b") == F.col("of_b.node"), "left")
                                  .select(F.coalesce("of_a.component", "a").alias("a"), F.coalesce("of_b.component", "b").alias("b")))
    return _grouped(signed, classes, groups, joined)


def _grouped(signed: DataFrame, classes: DataFrame, groups: DataFrame, joined: DataFrame) -> DataFrame:
    """Every document with its group; ``joined`` (node, component) says which ``groups`` belong together."""
    found = (classes.select("n_shingles", "low", "high", "class_id").join(groups.toDF("class_id", "first"), "class_id", "left")
             .withColumn("first", F.coalesce("first", "class_id")).join(joined.toDF("first", "component"), "first", "left")
             .select("n_shingles", "low", "high", F.coalesce("component", "first").alias("component")))
    return (signed.select("doc_id", "n_shingles", "low", "high").join(found, ["n_shingles", "low", "high"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.expr("doc_id = coalesce(component, doc_id)").alias("kept")))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, base, "documents"))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    A repeated doc_id is kept once; rows with a null doc_id go.
    """
    surplus = near_duplicates(docs, shingle, similarity).where("not kept").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(surplus.hint("merge"), "doc_id", "left_anti")
            .dropDuplicates(["doc_id"]).select(*docs.columns))
