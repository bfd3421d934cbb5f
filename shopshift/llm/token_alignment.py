"""Alignment of two tokenizers over the same texts, and which of their ids belong together.

Both tokenizers cut the same bytes, so a place where tokens of both end cuts a text into
groups that neither vocabulary crosses.  Each tokenizer's cumulative ends go into a
dictionary from end to token index.  The keys that both dictionaries hold, in order, slice
the two id lists into groups, and each slice is expanded into links between its tokens.

How many documents link a pair of ids is counted over all of them.  The counts go back to
the documents in blocks of a fixed number of id pairs, so a task's memory depends neither
on the vocabularies nor on the number of documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm.tables import read, written
from shopshift.llm.vocabularies import BYTE_VOCABULARY, PIECE_MODEL, byte_tokenizer, piece_tokenizer

# Id pairs whose counts a task holds at a time, at 12 bytes each.
BLOCK_PAIRS = 8_000_000
# Groups with more links than this are linked by distinct ids and their numbers.
WIDE_GROUP = 4096
# Texts encoded together, in characters.
BATCH_CHARS = 1 << 20


@cache
def _digits(size: int) -> np.ndarray:
    """Decimal digits of each id below ``size``, nought where there is none, and a free last column."""
    width = len(str(size - 1))
    shown = np.zeros((size, width + 1), np.uint8)
    shown[:, :width] = np.char.zfill(np.arange(size).astype(f"S{width}"), width).view(np.uint8).reshape(size, width)
    for k in range(1, width):
        shown[:10 ** k, width - 1 - k] = 0
    return shown


def common_ends(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slice two id lists at the ends they share: where each group stops in ``a`` and in ``b``.

    Ends are small whole numbers, so each dictionary from end to index is a table with a place
    for every end that may occur, and nought where none does.
    """
    ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
    index_a, index_b = np.zeros(ends_a[-1] + 1, np.int32), np.zeros(ends_a[-1] + 1, np.int32)
    index_a[ends_a] = np.arange(1, len(a) + 1)
    index_b[ends_b] = np.arange(1, len(b) + 1)
    shared = np.flatnonzero((index_a > 0) & (index_b > 0))
    return index_a[shared].astype(np.int64), index_b[shared].astype(np.int64)


def links(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Id pairs linked by the groups (id of ``a`` times 2**32 plus id of ``b``), and how often each is."""
    wide_a, wide_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
    size = wide_a * wide_b
    few = size <= WIDE_GROUP
    # Every token of a group meets each token of the other side.
    total = np.where(few, size, 0)
    group = np.repeat(np.arange(len(size)), total)
    within = np.arange(len(group)) - np.repeat(np.cumsum(total) - total, total)
    left = a[(stops_a - wide_a)[group] + within // wide_b[group]]
    right = b[(stops_b - wide_b)[group] + within % wide_b[group]]
    pairs, times = np.unique((left << 32) | right, return_counts=True)
    if few.all():
        return pairs, times
    pairs, times = [pairs], [times]
    for g in np.flatnonzero(~few):
        ids_a, n_a = np.unique(a[stops_a[g] - wide_a[g]:stops_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[stops_b[g] - wide_b[g]:stops_b[g]], return_counts=True)
        pairs.append(((ids_a << 32)[:, None] | ids_b).ravel())
        times.append(np.outer(n_a, n_b).ravel())
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    summed = np.zeros(len(pairs), np.int64)
    np.add.at(summed, place, np.concatenate(times))
    return pairs, summed


def shown_groups(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray, digits: np.ndarray) -> bytes:
    """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
    before_b = np.repeat(np.concatenate([[0], stops_b[:-1]]), np.diff(stops_a, prepend=0))
    before_a = np.repeat(stops_a, np.diff(stops_b, prepend=0))
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + before_b] = a
    ids[np.arange(len(b)) + before_a] = b
    shown = digits[ids]
    shown[:, -1] = ord(",")
    shown[stops_a + np.concatenate([[0], stops_b[:-1]]) - 1, -1] = ord("|")
    shown[stops_a + stops_b - 1, -1] = ord(";")
    flat = shown.ravel()
    return flat[flat != 0].tobytes()[:-1]


ALIGNED = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def _align(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    left, right = byte_tokenizer(byte_path), piece_tokenizer(piece_path)
    sizes_a, sizes_b = (np.array([*map(len, side.tokens)]) for side in (left, right))
    digits = _digits(max(len(sizes_a), len(sizes_b)))

    def one(text: str, a: list[int], b: list[int]) -> tuple:
        content = b" " + text.encode()
        if (not text or b"".join(map(left.tokens.__getitem__, a)) != content
                or b"".join(map(right.tokens.__getitem__, b)) != content):
            return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        stops_a, stops_b = common_ends(ids_a, ids_b, sizes_a, sizes_b)
        pairs, times = links(ids_a, ids_b, stops_a, stops_b)
        shown = shown_groups(ids_a, ids_b, stops_a, stops_b, digits)
        return len(a), len(b), len(stops_a), int(times.sum()), hashlib.sha256(shown).hexdigest(), pairs, times

    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size + len(texts[last]) <= BATCH_CHARS):
                size += len(texts[last])
                last += 1
            part = texts[first:last]
            rows = [one(*row) for row in zip(part, left.encode([" " + t for t in part]), right.encode(part))]
            *counts, digests, pairs, times = zip(*rows)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, last - first), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests),
                 *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            first = last


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each id pair linked (pair, n), and whether that is the highest of its first id (best)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = written(counts, "pairs").withColumn("id", F.shiftright("pair", 32))
    highest = counts.groupBy("id").agg(F.max("n").alias("highest"))
    return counts.join(highest, "id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _add_counts(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add what a block of pair counts says about each document's links."""
    for batch in batches:
        own, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(own.value_lengths().to_numpy())])
        marks = own.flatten().to_numpy()
        place = np.minimum(np.searchsorted(pairs, marks), len(pairs) - 1)
        known = pairs[place] == marks
        found = {"n_best": times * (known & best[place]), "count_sum": times * np.where(known, counts[place], 0)}
        for name, values in found.items():
            sums = np.concatenate([[0], np.cumsum(values)])[ends]
            found[name] = pa.array(batch.column(name).to_numpy() + np.diff(sums), pa.int64())
        yield pa.RecordBatch.from_pydict({c: found.get(c, batch.column(c)) for c in batch.schema.names})


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Align a byte-level vocabulary (a) with a piece model (b) on the texts of ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best (links to
    the id that most documents link with the same first id, ties included), count_sum (over
    links, the number of documents that hold the pair) and groups_sha256.  Texts that are null
    or empty, or that a tokenizer does not give back byte for byte, have no tokens: zeros and
    an empty digest.  Repeated rows count as documents of their own.  Other columns are ignored.

    ``block_pairs`` bounds the pair counts held by the driver and a task.  More pairs than
    that take several passes over the aligned documents, each written before the next.
    """
    docs = docs.select("doc_id", "text")
    schema = ALIGNED.format(id=dict(docs.dtypes)["doc_id"])
    aligned = written(docs.mapInArrow(partial(_align, byte_path=byte_vocabulary, piece_path=piece_model), schema), "aligned")
    counts = written(pair_counts(aligned), "pair-counts")
    passes = -(-counts.count() // block_pairs)
    zero = F.lit(0).cast("long")
    found = aligned.withColumns({"n_best": zero, "count_sum": zero})
    for k in range(passes):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).toArrow().sort_by("pair")
        if not block.num_rows:
            continue
        pairs, n, best = (block.column(c).to_numpy() for c in ("pair", "n", "best"))
        found = found.mapInArrow(partial(_add_counts, pairs=pairs, counts=n, best=best), found.schema)
        if k < passes - 1:
            found = written(found, "counted")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment over the whole ``documents`` table; ``tokenizers`` is a folder, by default the one TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(read(spark, base, "documents"), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL))
