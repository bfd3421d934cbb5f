"""Benchmark decontamination: Wu-Manber search of every document for windows of benchmark words.

A pattern is a run of words of a benchmark item.  The search looks at a block of
two words at a time.  A shift table, indexed by the block's hash, says how far the
search may jump because no pattern has that block any nearer; in ordinary text
nearly every look jumps over a whole pattern.  Where the shift is nought, patterns
that end in the block are picked from a bucket by their fingerprint, and their words
are compared one by one with the text's.

Here many searches advance at once: a document is cut into strides, each with a
position of its own, so that every step is one array operation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopshift.llm import words
from shopshift.llm.tables import read, set_apart

WINDOW = 10
TABLE_BITS = 18
STRIDE = 64
# Benchmark text searched for in one pass.  A larger benchmark takes several passes.
PASS_BYTES = 32 << 20


class Patterns(NamedTuple):
    """Patterns of one length, ready to be searched for."""

    size: int
    shifts: np.ndarray  # by hash of a block
    prints: np.ndarray  # sorted fingerprints of the patterns
    buckets: dict[int, dict[bytes, set[str]]]  # by fingerprint: words joined by spaces, and the items that hold them


def item_words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case, the spans of its words, and their fingerprints."""
    starts, ends = words.word_spans(text, words.ALPHANUMERIC)
    return words.LOWER[text], starts, ends, words.word_prints(text, starts, ends, words.LOWER_VALUES)


def _blocks(prints: np.ndarray, width: int) -> np.ndarray:
    """Table index of the block of ``width`` words that starts at each word."""
    return (words.window_prints(prints, width) >> np.uint64(64 - TABLE_BITS)).astype(np.intp)


def build_patterns(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Tables for the windows of ``items`` (id, text), one set per pattern length.

    An item of fewer than ``window`` words is one pattern; one without words is none.
    """
    by_size: dict[int, Patterns] = {}
    for item_id, content in items:
        text, starts, ends, prints = item_words(np.frombuffer((content or "").encode(), np.uint8))
        size = min(window, len(prints))
        if not size:
            continue
        width = min(2, size)
        if size not in by_size:
            by_size[size] = Patterns(size, np.full(1 << TABLE_BITS, size - width + 1, np.int32), np.empty(0), {})
        table = by_size[size]
        blocks = _blocks(prints, width)
        for k in range(size - width + 1):  # the nearer to the pattern's end, the shorter the jump
            here = blocks[k:k + len(prints) - size + 1]
            table.shifts[here] = np.minimum(table.shifts[here], size - width - k)
        for k, mark in enumerate(words.window_prints(prints, size).tolist()):
            key = _joined(text, starts[k:k + size], ends[k:k + size])
            table.buckets.setdefault(mark, {}).setdefault(key, set()).add(item_id)
    return [t._replace(prints=np.array(sorted(t.buckets), np.uint64)) for _, t in sorted(by_size.items())]


def _joined(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(text[a:b].tobytes() for a, b in zip(starts, ends))


def search(prints: np.ndarray, table: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Where a text's words have a pattern's fingerprint, and that fingerprint."""
    if len(prints) < table.size:
        return np.empty(0, np.intp), np.empty(0, np.uint64)
    width = min(2, table.size)
    blocks = _blocks(prints, width)
    at = np.arange(table.size - width, len(blocks), STRIDE)
    stop = np.append(at[1:], len(blocks))
    ends = []
    while len(at):
        jump = table.shifts[blocks[at]]
        ends.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    starts = np.concatenate(ends) - (table.size - width)
    marks = words.window_prints(prints, table.size)[starts] if len(starts) else np.empty(0, np.uint64)
    known = table.prints[np.minimum(np.searchsorted(table.prints, marks), len(table.prints) - 1)] == marks
    return starts[known], marks[known]


def occurrences(content: np.ndarray, tables: list[Patterns]) -> tuple[np.ndarray, set[str]]:
    """Which words of a text benchmark windows cover, and the items whose windows occur."""
    text, starts, ends, prints = item_words(content)
    hit, met = np.zeros(len(prints), bool), set()
    for table in tables:
        found = []
        for at, mark in zip(*(x.tolist() for x in search(prints, table))):
            key = _joined(text, starts[at:at + table.size], ends[at:at + table.size])
            if key in table.buckets[mark]:
                found.append(at)
                met |= table.buckets[mark][key]
        if found:
            hit |= words.covered(np.array(found), table.size, len(prints))
    return hit, met


RESULT = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def _scan(batches: Iterator[pa.RecordBatch], tables: list[Patterns], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Add what ``tables`` find to what earlier passes found."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        count, spans, items = [], [], []
        for text, old, before in zip(words.texts(batch.column("text")), batch.column("spans").to_pylist(),
                                     batch.column("items").to_pylist()):
            hit, met = occurrences(text, tables)
            for span in old:
                hit[span["start"]:span["end"]] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)) if hit.any() else np.empty(0, np.intp)
            count.append(len(hit))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
            items.append(sorted(met.union(before)))
        found = {"n_words": pa.array(count, pa.int64()), "spans": pa.array(spans, spans_type),
                 "items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_pydict({c: found[c] if c in found else batch.column(c) for c in columns})


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES,
                  keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Search the whole texts of ``docs`` for windows of ``benchmark`` (item_id, text).

    Returns one row per row of ``docs``: the columns of ``keep``, n_words, spans (merged runs
    of covered words, by word number) and items (sorted ids whose windows occur).  A null
    text has no words.  Items without words, or with a null id, are never found.

    The driver and the tasks hold the patterns of one pass at a time.  A benchmark of more
    than ``pass_bytes`` is dealt over several passes, each adding to the spans of the last.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
             .where("item_id is not null and text is not null"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    found = docs.select(*keep, *({"text"} - set(keep)), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    result = T.StructType(docs.select(*keep).schema.fields + T.StructType.fromDDL(RESULT).fields)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        last = k == passes - 1
        found = found.mapInArrow(partial(_scan, tables=build_patterns(part, window), columns=result.names if last else found.columns),
                                 result if last else found.schema)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (covered words), n_items, a digest of the item ids, and contaminated."""
    return find_passages(docs, benchmark, window).select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contamination(read(spark, base, "documents"), read(spark, base, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose texts hold no benchmark window."""
    rows = set_apart(docs, ("doc_id", "text"))
    return find_passages(rows, benchmark, window, keep=rows.columns).where("size(spans) = 0").select(*rows.columns).toDF(*docs.columns)
