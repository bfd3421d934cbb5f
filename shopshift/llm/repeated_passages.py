"""Exact removal of word windows that occur more than once, by super-k-mer partitioning.

A window is a run of ``WINDOW`` consecutive words.  Its minimiser is the run of
``MINIMISER`` words inside it with the lowest fingerprint.  Neighbouring windows mostly
share their minimiser, so they travel together, as one packed string of words, to the
minimiser's bucket.  All occurrences of a window have the same minimiser and meet in
one bucket, where sorting counts them.

Two steps keep the load low and even:

* A window can only repeat if its minimiser does.  Minimisers are counted first, which
  costs a few bytes for each packed string, and strings under a minimiser that occurs
  once are never sent.
* Equal packed strings are counted before they are unpacked, so a passage that stands in
  a large part of all documents is unpacked once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.tables import read, written

WINDOW = 35
MINIMISER = 8


def super_kmers(prints: np.ndarray, window: int, minimiser: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share a minimiser: first window, number of windows, minimiser."""
    marks = words.window_prints(prints, minimiser)
    count = len(prints) - window + 1
    if count < 1:
        return np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.uint64)
    # Lowest mark of each window: minima over spans of doubling length.
    span, low, reach = window - minimiser + 1, marks, 1
    while reach * 2 <= span:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    low = np.minimum(low[:count], low[span - reach:span - reach + count])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return first, np.diff(np.append(first, count)), low[first]


def _digest(content: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(content)).hexdigest()


def _minimisers(batches: Iterator[pa.RecordBatch], window: int, minimiser: int) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words, the digest of all of them, and how often each of its minimisers occurs in it."""
    for batch in batches:
        count, digests, marks, places = [], [], [], []
        for text in words.texts(batch.column("text")):
            starts, ends = words.word_spans(text)
            prints = words.word_prints(text, starts, ends)
            own = np.unique(super_kmers(prints, window, minimiser)[2])
            every = np.sort(words.window_prints(prints, minimiser)) if len(own) else own
            count.append(len(prints))
            digests.append(_digest(text.tobytes().split()))
            marks.append(own.view(np.int64))
            places.append(np.searchsorted(every, own, "right") - np.searchsorted(every, own, "left"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(count, pa.int64()), pa.array(digests),
             pa.array(marks, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_words", "sha256", "marks", "places"])


def _pack(batches: Iterator[pa.RecordBatch], window: int, minimiser: int) -> Iterator[pa.RecordBatch]:
    """Pack the windows under repeated minimisers; those under crowded ones go singly, as fingerprints."""
    for batch in batches:
        source, first, bucket, packed = [], [], [], []
        for row, (text, marks, crowded) in enumerate(zip(words.texts(batch.column("text")), batch.column("marks").to_pylist(),
                                                         batch.column("crowded").to_pylist())):
            starts, ends = words.word_spans(text)
            prints = words.word_prints(text, starts, ends)
            content = text.tobytes().split()
            marks = np.array(marks, np.int64).view(np.uint64)
            hot = marks[np.array(crowded, bool)]
            at, length, low = super_kmers(prints, window, minimiser)
            shared, single = np.isin(low, marks), np.isin(low, hot)
            for a, n, mark in zip(*(x[shared & ~single].tolist() for x in (at, length, low.view(np.int64)))):
                source.append(row)
                first.append(a)
                bucket.append(mark)
                packed.append(b" ".join(content[a:a + n + window - 1]) + b" ")
            if single.any():
                alone = np.concatenate([np.arange(a, a + n) for a, n in zip(at[single], length[single])])
                one, other = words.window_prints(prints, window)[alone], words.window_prints(words.mix(prints), window)[alone]
                source.extend([row] * len(alone))
                first.extend(alone.tolist())
                bucket.extend(one.view(np.int64).tolist())
                packed.extend(x.tobytes() for x in other)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(source, pa.int64())), batch.column("text_key").take(pa.array(source, pa.int64())),
             pa.array(first, pa.int64()), pa.array(bucket, pa.int64()), pa.array(packed, pa.binary())],
            names=["doc_id", "text_key", "first", "bucket", "packed"])


def _repeated_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Words of each packed string that repeated windows cover; rows arrive sorted by bucket."""
    held: list[pa.RecordBatch] = []  # the last bucket may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        done = int(np.searchsorted(bucket, bucket[-1]))
        if done or held and held[-1].column("bucket")[0].as_py() != bucket[-1]:
            yield _count_windows(pa.Table.from_batches([*held, batch.slice(0, done)]), window)
            held = []
        held.append(batch.slice(done))
    if held:
        yield _count_windows(pa.Table.from_batches(held), window)


def _count_windows(table: pa.Table, window: int) -> pa.RecordBatch:
    table = table.combine_chunks()
    packed = [x.as_py() for x in table.column("packed")]
    places = table.column("n_places").to_numpy()
    plain = np.array([x[-1:] == b" " and len(x) >= 2 * window for x in packed], bool)
    text = np.frombuffer(b"".join(x for x, p in zip(packed, plain) if p), np.uint8)
    starts, ends = words.word_spans(text)
    prints = words.word_prints(text, starts, ends)
    sizes = np.array([len(x) for x, p in zip(packed, plain) if p], np.int64)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))  # first word of each string
    owner = np.repeat(np.arange(len(sizes)), np.diff(bounds))
    marks = words.window_prints(prints, window)
    inside = np.flatnonzero(owner[:len(marks)] == owner[window - 1:]) if len(marks) else np.empty(0, np.intp)
    order = inside[np.argsort(marks[inside], kind="stable")]
    begin = np.flatnonzero(np.concatenate([[True], marks[order][1:] != marks[order][:-1]])) if len(order) else order
    times = np.add.reduceat(places[plain][owner[order]], begin) if len(order) else order
    repeated = order[np.repeat(times > 1, np.diff(np.append(begin, len(order))))]
    # Covered words, string by string: no window reaches over a string's end.
    hit = words.covered(repeated, window, len(prints))
    spans: list[list[dict]] = [[{"start": 0, "end": window}] if n > 1 else [] for n in places]
    for k, row in enumerate(np.flatnonzero(plain)):
        edges = np.flatnonzero(np.diff(hit[bounds[k]:bounds[k + 1]], prepend=False, append=False))
        spans[row] = [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
    return pa.RecordBatch.from_arrays(
        [table.column("bucket").combine_chunks(), table.column("string_key").combine_chunks(),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        names=["bucket", "string_key", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave the covered words out."""
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(words.texts(batch.column("text")), batch.column("spans").to_pylist()):
            content = text.tobytes().split()
            keep = np.ones(len(content), bool)
            for span in spans:
                keep[span["start"]:span["end"]] = False
            removed.append(int((~keep).sum()))
            digests.append(_digest([content[k] for k in np.flatnonzero(keep)]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()),
                                          pa.array(digests)], names=["doc_id", "text_key", "n_removed", "kept_sha256"])


def remove_repeated(docs: DataFrame, window: int = WINDOW, crowd: int = 10_000) -> DataFrame:
    """Find the words of ``docs`` (doc_id, text) that lie in a window whose words also start elsewhere.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, kept_sha256 (of the
    words that stay, joined by one space).  Windows are judged on the input, so of equal
    passages none stays.  Null, empty and short texts lose nothing.  A repeated row
    repeats all of its windows.  ``crowd`` is the number of places from which the windows
    of a minimiser travel singly, so that no bucket grows beyond it.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = dict(docs.dtypes)["doc_id"]
    key = f"doc_id {id_type}, text_key long"
    marked = written(docs.mapInArrow(partial(_minimisers, window=window, minimiser=MINIMISER),
                                     f"{key}, n_words long, sha256 string, marks array<long>, places array<long>"), "minimisers")
    each = marked.select("doc_id", "text_key", F.explode(F.arrays_zip("marks", "places")).alias("m"))
    each = each.select("doc_id", "text_key", F.col("m.marks").alias("mark"), F.col("m.places").alias("places"))
    shared = each.groupBy("mark").agg(F.sum("places").alias("places")).where("places > 1")
    wanted = (each.select("doc_id", "text_key", "mark").join(shared, "mark").groupBy("doc_id", "text_key")
              .agg(F.collect_list("mark").alias("marks"), F.collect_list(F.col("places") > crowd).alias("crowded")))
    suspects = written(docs.join(wanted, ["doc_id", "text_key"]), "suspects")

    runs = suspects.mapInArrow(partial(_pack, window=window, minimiser=MINIMISER),
                               f"{key}, first long, bucket long, packed binary")
    runs = written(runs.withColumn("string_key", F.xxhash64("packed")), "packed")
    strings = (runs.groupBy("bucket", "string_key").agg(F.first("packed").alias("packed"), F.count("*").alias("n_places"))
               .repartition("bucket").sortWithinPartitions("bucket"))
    repeated = strings.mapInArrow(partial(_repeated_windows, window=window),
                                  "bucket long, string_key long, spans array<struct<start:long,end:long>>")
    spans = (runs.select("doc_id", "text_key", "first", "bucket", "string_key")
             .join(repeated.where("size(spans) > 0"), ["bucket", "string_key"])
             .select("doc_id", "text_key", F.expr("transform(spans, s -> struct(s.start + first as start, s.end + first as end))").alias("spans"))
             .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("spans")).alias("spans")))
    cut = (suspects.select("doc_id", "text_key", "text").join(spans, ["doc_id", "text_key"])
           .mapInArrow(_cut, f"{key}, n_removed long, kept_sha256 string").dropDuplicates(["doc_id", "text_key"]))
    return (marked.select("doc_id", "text_key", "n_words", "sha256").join(cut, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return remove_repeated(read(spark, base, "documents"))
