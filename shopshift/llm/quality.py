"""Quality rules whose thresholds follow the corpus.

Fixed cut-offs misjudge languages and sources that differ from the one they were made for.
Here each language and source has thresholds of its own, read from quantile sketches of its
documents' measures.  The sketches merge: those of sources add up to their language's, so
small sources borrow the thresholds of their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm import words
from shopshift.llm.tables import read, written

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Shares of a document, and how far above the usual range each may lie at least before a threshold applies.
MEASURES = {
    "chars_per_word": ("word_chars / n_words", 5.0),
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "repeated_lines": ("n_dup_lines / n_words", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.25),
}
# A threshold lies this many times the distance from median to upper quartile above the upper quartile.
REACH = 6.0
LEAST_DOCS = 200


def text_counts(text: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    starts, ends = words.word_spans(text)
    if not len(starts):
        return 0, 0, int(SYMBOLS[text].sum()), 0, 0
    prints = words.word_prints(text, starts, ends)
    chars = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])  # continuation bytes belong to the character before
    lines = [x for x in text.tobytes().split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
    repeated = 0
    windows = words.window_prints(prints, REPEAT_WINDOW)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        if same.any():
            twice = np.zeros(len(windows), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            repeated = int(words.covered(np.flatnonzero(twice), REPEAT_WINDOW, len(prints)).sum())
    return len(starts), int((chars[ends] - chars[starts]).sum()), int(SYMBOLS[text].sum()), len(lines) - len(set(lines)), repeated


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(x) for x in words.texts(batch.column("text"))], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(x) for x in counts.T)],
                                         names=["doc_id", "lang", "source", *COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """The counts of every whole text of ``docs`` (doc_id, text, lang, source); a null text has none."""
    types = dict(docs.dtypes)
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        _count, f"doc_id {types['doc_id']}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def _limit(sketch: str, least: float) -> Column:
    """Upper threshold from a sketch: the upper quartile and a multiple of its distance from the median."""
    quantile = lambda at: F.kll_sketch_get_quantile_double(sketch, F.lit(at))
    return quantile(0.75) + F.greatest((quantile(0.75) - quantile(0.5)) * REACH, F.lit(least))


def thresholds(measured: DataFrame) -> DataFrame:
    """Upper thresholds per language and source: lang, source, n_docs and a ``max_`` column per measure.

    A source with fewer than ``LEAST_DOCS`` documents in a language takes the language's
    thresholds, from the merged sketches of all its sources.
    """
    shares = measured.where("n_words > 0").select("lang", "source", *(F.expr(x).cast("double").alias(c) for c, (x, _) in MEASURES.items()))
    by_source = shares.groupBy("lang", "source").agg(F.count("*").alias("n_docs"), *(F.kll_sketch_agg_double(c).alias(c) for c in MEASURES))
    by_source = written(by_source, "sketches")
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(c) for c in MEASURES))
    limits = lambda df, prefix, *keys: df.select(*keys, *(_limit(c, least).alias(prefix + c) for c, (_, least) in MEASURES.items()))
    wide = limits(by_lang, "lang_", F.col("lang").alias("of_lang"))
    return (limits(by_source, "own_", "lang", "source", "n_docs").join(wide, F.col("lang").eqNullSafe(F.col("of_lang")))
            .select("lang", "source", "n_docs", *(F.when(F.col("n_docs") < LEAST_DOCS, F.col(f"lang_{c}")).otherwise(F.col(f"own_{c}")).alias(f"max_{c}")
                                                  for c in MEASURES)))


def judge(docs: DataFrame) -> DataFrame:
    """Keep or drop every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the counts, base_failed (fewer than 20 words, or over 30 per cent of them
    in repeated windows), failed (names of the measures over their threshold) and kept.  Null
    languages and sources are groups of their own.
    """
    measured = written(measure(docs), "measures")
    limits = thresholds(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    over = F.filter(F.array(*(F.when(F.expr(x) > F.col(f"max_{c}"), F.lit(c)) for c, (x, _) in MEASURES.items())), lambda c: c.isNotNull())
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words"))
            .withColumn("failed", F.when(F.col("n_words") > 0, over).otherwise(F.expr("cast(array() as array<string>)")))
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table."""
    return judge(read(spark, base, "documents"))
