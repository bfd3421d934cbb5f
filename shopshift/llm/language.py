"""Language identification by compression.

Each language gets a raw-content zstandard dictionary of its own sample text.  A text is
encoded with every dictionary, and the language whose dictionary makes it smallest wins:
words and endings that the dictionary holds cost a short reference, others cost literals.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopshift.llm import words
from shopshift.llm.tables import in_training, read, set_apart

# Sample per language: so many documents, and so many characters of each, fit one dictionary.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 280
DICTIONARY_BYTES = 112 << 10
LEVEL = 6
# Short texts get the slowest search, which also finds matches of three bytes.
SHORT_BYTES = 600
SHORT_LEVEL = 19
PADDING = b" " * 256
# A dictionary helps near the start only, so long texts are encoded in blocks that each begin with it.
BLOCK_BYTES = 1 << 13
# Relative saving over the runner-up below which the answer is too uncertain to use.
MARGIN = 0.002
UNKNOWN = "und"

NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words, without digits, signs and line breaks, which say little about the language."""
    return NO_LETTERS.sub(" ", f" {text.lower()} ").encode()


def train_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each language of ``labelled`` (doc_id, text, lang).

    A sample has up to ``sample_docs`` excerpts of ``sample_chars`` characters.  Texts and the
    places in them are picked by hash: bounded, from all parts of texts, and the same on every run.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    excerpts = (labelled.where("lang is not null and text rlike '\\\\p{L}'")
                .select("lang", F.substring("text", place, F.lit(sample_chars)).alias("text"))
                .select("lang", F.struct(F.xxhash64("text").alias("hash"), "text").alias("excerpt")))
    # One excerpt for each remainder of the hash: partial aggregation leaves few rows to gather.
    rows = (excerpts.groupBy("lang", F.pmod("excerpt.hash", F.lit(sample_docs)).alias("part"))
            .agg(F.min("excerpt")["text"].alias("text"), F.count("*").alias("n")).collect())
    samples: dict[str, list[tuple[int, str]]] = {}
    sizes: Counter[str] = Counter()
    for lang, part, text, n in rows:
        samples.setdefault(lang, []).append((part, text))
        sizes[lang] += n
    # Frequent languages come first, so that they win ties.
    return {lang: b"".join(letters(text) for _, text in sorted(samples[lang]))[-DICTIONARY_BYTES:]
            for lang in sorted(sizes, key=lambda lang: (-sizes[lang], lang))}


def _encoder(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)


def _classify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], level: int, keep: list[str]) -> Iterator[pa.RecordBatch]:
    names = [*dictionaries, UNKNOWN]
    quick, thorough = ([_encoder(x, at) for x in dictionaries.values()] for at in (level, SHORT_LEVEL))
    for batch in batches:
        found, scores, margins = [], [], []
        for text in words.texts(batch.column("text")):
            shown = text.tobytes().decode("utf-8", "replace")
            content = letters(shown)
            best, score, margin = len(dictionaries), 0.0, 0.0
            if quick and any(map(str.isalpha, shown)):
                # Blanks at the end keep the encoder from storing a short text as it is.
                blocks = [content[k:k + BLOCK_BYTES] + PADDING for k in range(0, len(content), BLOCK_BYTES)]
                sizes = np.array([sum(len(x.compress(block)) for block in blocks) for x in (quick if len(content) > SHORT_BYTES else thorough)], float)
                best = int(sizes.argmin())
                # Sizes are code lengths, so differences between them are log odds.
                score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -50)).sum()
                margin = 1 - sizes[best] / np.delete(sizes, best).min() if len(sizes) > 1 else 1.0
            found.append(names[best])
            scores.append(float(score))
            margins.append(float(margin))
        result = {"lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64()), "margin": pa.array(margins, pa.float64())}
        yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in keep} | result)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN, level: int = LEVEL,
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text of ``docs``.

    Returns one row per row of ``docs``: the columns of ``keep``, lang_pred (``und`` for a null
    text or one without letters), score (0 to 1, the winner's share of the odds), margin
    (relative saving over the runner-up) and rejected (no language, or a margin below ``margin``).
    """
    schema = T.StructType(docs.select(*keep).schema.fields + T.StructType.fromDDL("lang_pred string, score double, margin double").fields)
    return (docs.select(*keep, *({"text"} - set(keep)))
            .mapInArrow(partial(_classify, dictionaries=dictionaries, level=level, keep=list(keep)), schema)
            .withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("margin") < margin)))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose language is clear, learned from their own labels; a missing label is filled in."""
    rows = set_apart(docs, ("doc_id", "text", "lang"))
    found = identify(rows, train_dictionaries(rows), keep=rows.columns).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*rows.columns).toDF(*docs.columns)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from three quarters of its labelled rows."""
    docs = read(spark, base, "documents")
    found = identify(docs, train_dictionaries(docs.where(in_training("doc_id", 4, 2))))
    return found.select("doc_id", (~in_training("doc_id", 4, 2)).alias("held_out"), "lang_pred", "score", "margin", "rejected")
