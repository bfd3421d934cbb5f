"""Phrases whose words stand together more often than chance, by Toivonen's sampling.

A phrase can only be frequent if the two phrases that it has without its last and without
its first word are.  So frequent phrases are found in three steps:

1. A sample proposes phrases, with a lower bar, so that few frequent ones are missed.
2. One pass over all texts counts the proposed phrases and their negative border exactly.
   The border is every phrase that was not proposed although both its parts were.
3. A frequent phrase on the border is a failure: longer phrases that hold it were not
   counted.  A further pass counts those, and at once all that they in turn could make
   frequent, up to the longest.  That closes the search, so the result is exact whatever
   the sample holds.

Texts travel as 64-bit fingerprints.  The phrases to extend reach the tasks as one bit each,
in a filter of fixed size.  A wrong bit lets some rare phrases be counted in vain, and
changes no result.  Two phrases with one fingerprint would be counted together; among a
million frequent phrases and ten thousand million others that happens once in 2,000 runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.tables import read, written

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
UNKNOWN = "und"
# One document in so many is in the sample.
SAMPLE_PARTS = 16
# The filter has 2**FILTER_BITS bits (16 MB).
FILTER_BITS = 27
# Texts of one language are handled together, up to so many bytes.
BLOCK_BYTES = 3 << 19

# Words are what stands between blanks and tabs inside a piece: [^\x20\x09]+ between [.,;:!?\x0A-\x0D]
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~PIECE_ENDS
INSIDE[[0x20, 0x09]] = False


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of a batch, language by language, joined by line ends."""
    lang = batch.column("lang").fill_null(UNKNOWN)
    for name in lang.unique().to_pylist():
        held, size = [], 0
        for text in words.texts(batch.column("text").filter(pc.equal(lang, name))):
            if size and size + len(text) > BLOCK_BYTES:
                yield name, np.concatenate(held)
                held, size = [], 0
            held += [text, np.array([0x0A], np.uint8)]
            size += len(text)
        if held:
            yield name, np.concatenate(held)


class Filter:
    """One bit for each mark put in; others share the bit of one of them now and then."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __getstate__(self) -> bytes:  # mostly noughts, so it travels packed
        return zlib.compress(self.bits.tobytes(), 1)

    def __setstate__(self, packed: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint64)

    def __or__(self, other: Filter) -> Filter:
        return Filter(self.bits | other.bits)

    def __eq__(self, other: Filter) -> bool:
        return np.array_equal(self.bits, other.bits)

    def has(self, marks: np.ndarray) -> np.ndarray:
        slot = (marks >> np.uint64(64 - (len(self.bits) - 1).bit_length())).astype(np.intp)
        return (self.bits[slot] >> ((marks >> np.uint64(3)) & np.uint64(63)) & np.uint64(1)).astype(bool)


class Phrases:
    """All phrases of a block of texts, by the word that they start with.

    A mark is the fingerprint of language and words, with the size in its last three bits.
    """

    def __init__(self, lang: str, text: np.ndarray):
        self.text = words.LOWER[text]
        self.starts, self.ends = words.word_spans(text, INSIDE)
        self._prints = words.word_prints(text, self.starts, self.ends, words.LOWER_VALUES)
        self._piece = np.cumsum(PIECE_ENDS[text], dtype=np.int32)[self.starts]
        name = np.frombuffer(lang.encode() + b" ", np.uint8)
        self._own = words.word_prints(name, np.array([0]), np.array([len(name)]))[0]
        self.whole = self._own & ~np.uint64(7)  # the empty phrase, which every word counts for
        self._marks: dict[int, np.ndarray] = {}

    def marks(self, size: int) -> np.ndarray:
        """A mark for each phrase of ``size`` words."""
        if size not in self._marks:
            prints = words.window_prints(self._prints, size) ^ self._own
            self._marks[size] = (prints & ~np.uint64(7)) | np.uint64(size)
        return self._marks[size]

    def inside(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each on are in one piece."""
        count = max(0, len(self._piece) - size + 1)
        return self._piece[:count] == self._piece[size - 1:]

    def extending(self, known: Filter, size: int, more: np.ndarray | bool = False) -> np.ndarray:
        """Whether both parts of each phrase of ``size`` words are in the filter, or among ``more``."""
        part = known.has(self.marks(size - 1)) & self.inside(size - 1) | more
        return part[:-1] & part[1:] & self.inside(size)

    def spelled(self, at: int, size: int) -> bytes:
        return b" ".join(self.text[a:b].tobytes() for a, b in zip(self.starts[at:at + size], self.ends[at:at + size]))


def _count(batches: Iterator[pa.RecordBatch], extend: Filter | None) -> Iterator[pa.RecordBatch]:
    """Count words and the phrases whose parts are in ``extend``, or all phrases."""
    for batch in batches:
        for lang, text in _blocks(batch):
            found = Phrases(lang, text)
            picked = [found.marks(1)]
            for size in range(2, LONGEST + 1):
                if len(found.starts) < size:
                    break
                picked.append(found.marks(size)[found.inside(size) if extend is None else found.extending(extend, size)])
            marks, times = np.unique(np.concatenate(picked), return_counts=True)
            marks, times = np.append(marks, found.whole), np.append(times, len(found.starts))
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(times, pa.int64())], names=["mark", "n"])


SPELLED = "mark long, lang string, phrase string, n long"


def _spell(batches: Iterator[pa.RecordBatch], wanted: Filter, extend: Filter | None = None, counted: Filter | None = None) -> Iterator[pa.RecordBatch]:
    """Count the phrases in ``wanted``, and give their words.

    With ``extend``, do so too for all phrases whose parts are in it or are themselves picked
    here, but for those whose parts are both in ``counted``.
    """
    for batch in batches:
        for lang, text in _blocks(batch):
            found = Phrases(lang, text)
            rows, new = [(found.whole, b"", len(found.starts))], False
            for size in range(1, min(LONGEST, len(found.starts)) + 1):
                if extend is not None and size > 1:
                    new = found.extending(extend, size, new) & ~found.extending(counted, size)
                at = np.flatnonzero(found.inside(size) & wanted.has(found.marks(size)) | new)
                marks, first, times = np.unique(found.marks(size)[at], return_index=True, return_counts=True)
                rows += [(mark, found.spelled(k, size), n) for mark, k, n in zip(marks, at[first].tolist(), times)]
            marks, shown, times = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(marks, np.uint64).view(np.int64)), pa.array([lang] * len(rows)), pa.array(shown, pa.binary()).cast(pa.string()),
                 pa.array(times, pa.int64())], names=["mark", "lang", "phrase", "n"])


def _filter(marks: DataFrame, bits: int) -> Filter:
    """A filter of ``2**bits`` bits that holds every mark."""
    slots = (marks.select(F.shiftrightunsigned("mark", 70 - bits).alias("slot"),
                          F.expr("shiftleft(1L, cast(shiftrightunsigned(mark, 3) & 63 as int))").alias("bit"))
             .groupBy("slot").agg(F.bit_or("bit").alias("word"))).toArrow()
    found = np.zeros(1 << (bits - 6), np.int64)
    found[slots.column("slot").to_numpy()] = slots.column("word").to_numpy()
    return Filter(found.view(np.uint64))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample_parts: int = SAMPLE_PARTS,
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every phrase of one to five words that occurs ``min_count`` times or more in a language.

    ``docs`` has doc_id, text and lang.  Returns lang, phrase (its words, A-Z in lower case,
    joined by spaces), size (number of words) and n (occurrences, overlapping ones included).
    Row of size 0: all words of the language.  A null lang is ``und``, a null text is empty.
    The sample only decides how much is left to the last pass.
    """
    docs = docs.select("doc_id", "text", "lang")
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample_parts)) == 0)

    def counts(rows: DataFrame, extend: Filter | None = None) -> DataFrame:
        return rows.mapInArrow(partial(_count, extend=extend), "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))

    def spelled(rows: DataFrame, **filters: Filter) -> DataFrame:
        return (rows.mapInArrow(partial(_spell, **filters), SPELLED).groupBy("mark")
                .agg(F.min(F.struct("lang", "phrase")).alias("shown"), F.sum("n").alias("n")))

    # Half of what a phrase of just min_count should have in the sample.
    bar = max(2, min_count // sample_parts // 2)
    extendable = F.col("mark").bitwiseAND(7) < LONGEST
    proposed = _filter(counts(sample).where((F.col("n") >= bar) & extendable), filter_bits)
    found = written(counts(docs, proposed).where(F.col("n") >= min_count), "frequent")
    # Most frequent phrases stand in the sample too, which is the cheaper place to read their words.
    known = written(found.join(spelled(sample, wanted=_filter(found, filter_bits)).drop("n"), "mark"), "spelled")
    rest = _filter(found.join(known, "mark", "left_anti"), filter_bits)
    wider = proposed | _filter(found.where(extendable), filter_bits)
    if wider != proposed or rest.bits.any():
        more = spelled(docs, wanted=rest, extend=wider, counted=proposed).where(F.col("n") >= min_count)
        known = known.unionByName(written(more.join(known, "mark", "left_anti"), "spelled"))
    return known.select("shown.lang", "shown.phrase", F.col("mark").bitwiseAND(7).cast("int").alias("size"), "n")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, **sampling) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much more often than chance they occur.

    A phrase that occurs a times, cut in two parts that occur l and r times among n words,
    scores floor(1000 * a * n / (l * r)); its lowest-scoring cut counts, the first of equal
    ones.  A phrase that stands only inside one longer phrase is left out.  Equal scores go
    by a, then by the phrase's bytes.  Returns lang, rank, phrase, a, l, r, n and score.
    An empty table, or one without frequent phrases, gives no rows.
    """
    known = written(frequent_phrases(docs, min_count, **sampling), "phrases")
    parts = known.where("size > 0").select("lang", "phrase", "n")
    long = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    total = known.where("size = 0").select("lang", "n")
    wide = lambda c: f"cast({c} as decimal(38, 0))"
    scored = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
              .join(total, "lang").withColumn("score", F.expr(f"({wide('1000')} * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # Every shorter phrase inside each phrase, with the highest count around it.
    around = (long.where("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
              .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)))
              .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("m")), " ").alias("phrase")).agg(F.max("a").alias("around")))
    kept = best.join(around, ["lang", "phrase"], "left").where("around is null or around < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read(spark, base, "documents"))
