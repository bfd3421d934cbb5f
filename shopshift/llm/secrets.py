"""Secret scans: credential-like strings, sorted from false alarms by a random forest.

Broad patterns find candidates: long mixed strings anywhere, and whatever is assigned to a
credential's name.  The forest judges each by its length, how often letters,
digits and cases change, how much of it dictionary words cover, the path it stands in and
the words before it.  All of it runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.llm.tables import read, written

# At least 16 characters as keys and tokens have them, a digit among them.  "=" only pads the end, so NAME=value gives the value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# Six characters or more that are assigned to a credential's name: all between quotes, or else up to a blank or closing sign.
ASSIGNED = (r"(?i)(?:secrets?|tokens?|passw[a-z]*|pwd|(?:api|private|access).?keys?|auth(?!ors?\b)|authori[sz]ation|credentials?)"
            r"(?-i:[A-Z0-9_.-][A-Za-z0-9_.-]*)?[\"']?\s*+(?::=|=>|[=:])\s*+[\"']?+(?:(?:bearer|basic)\s++)?+"
            r"((?<=\")[^\"\s]{6,}(?=\")|(?<=')[^'\s]{6,}(?=')|[^\s\"'`,;&|<>(){}\[\]]{5,}[^\s\"'`,;&|<>(){}\[\].:!?])")
BEFORE = 40  # characters in front of a candidate that count as its neighbourhood
CREDENTIAL_WORDS = r"(?i)(secret|token|passw|api.?key|private.?key|auth|credential|bearer)"
TRIAL_PATHS = r"(?i)(test|example|sample|fixture|mock|doc)"

LABELLED_ROWS = 20_000  # labelled findings to learn from
TREES, DEPTH = 20, 6
THRESHOLD = 0.5
REPLACEMENT = "[secret]"

FEATURES = ("size", "changes", "case_changes", "variety", "covered", "trial_path", "credential_word", "assigned")


def dictionary(docs: DataFrame) -> DataFrame:
    """Words of three letters or more that occur in at least two different texts of ``docs``, outside of candidates."""
    prose = F.regexp_replace(F.regexp_replace("text", F.lit(ASSIGNED), F.lit(" ")), F.lit(CANDIDATE), F.lit(" "))
    found = docs.where("text is not null").select(
        F.xxhash64("text").alias("of"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower(prose), F.lit(r"\b([a-z]{3,})\b"), 1))).alias("word"))
    # Copies have equal hashes, so two different ones mean two different texts.
    return found.groupBy("word").agg(F.min("of").alias("least"), F.max("of").alias("most")).where("least < most").select("word")


def find_candidates(docs: DataFrame, known_words: DataFrame) -> DataFrame:
    """Candidates of the whole texts of ``docs`` (doc_id, text, path) with their features.

    Returns one row per document and distinct candidate: doc_id, path, secret, place (first
    position) and the columns of ``FEATURES``.
    """
    found = docs.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), "text", F.regexp_extract_all("text", F.lit(ASSIGNED), 1).alias("named"),
                        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("others")).where("size(named) + size(others) > 0")
    found = found.select("doc_id", "path", "text", "named", F.explode(F.array_union("named", "others")).alias("secret"))
    found = found.withColumn("place", F.expr("instr(text, secret)"))
    found = found.select("doc_id", "path", "secret", "place", F.array_contains("named", F.col("secret")).alias("named"),
                         F.expr(f"substring(text, greatest(place - {BEFORE}, 1), least({BEFORE}, place - 1))").alias("before"))
    found = written(found.distinct(), "candidates")
    # Letters of each distinct candidate that dictionary words make up.
    parts = found.select("secret").distinct().select("secret", F.explode(F.regexp_extract_all("secret", F.lit("[A-Za-z]{3,}"), 0)).alias("part"))
    covered = (parts.withColumn("word", F.lower("part")).join(known_words, "word")
               .groupBy(F.col("secret").alias("_secret")).agg(F.sum(F.length("part")).alias("letters")))
    size = F.length("secret")
    flag = lambda condition: condition.cast("double")
    return (found.join(covered, F.col("secret") == F.col("_secret"), "left").select(
        "doc_id", "path", "secret", "place",
        size.cast("double").alias("size"),
        (F.regexp_count("secret", F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) / size).alias("changes"),
        (F.regexp_count("secret", F.lit("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / size).alias("case_changes"),
        (F.size(F.array_distinct(F.split("secret", ""))) / F.least(size, F.lit(32))).alias("variety"),
        (F.coalesce("letters", F.lit(0)) / size).alias("covered"),
        flag(F.col("path").rlike(TRIAL_PATHS)).alias("trial_path"),
        flag(F.col("named") | F.col("before").rlike(CREDENTIAL_WORDS)).alias("credential_word"),
        flag(F.col("named") | F.col("before").rlike("[=:]\\s*[\"']?$")).alias("assigned")))


def presumed_labels(candidates: DataFrame) -> DataFrame:
    """Labels for clear cases, where no reviewed findings are at hand.

    A mixed string that is assigned to a credential's name is a secret; plain numbers and
    strings made up of words are not.  Everything between is left for the forest to judge.
    """
    label = (F.when((F.col("covered") > 0.5) | ~F.col("secret").rlike("[A-Za-z]"), 0.0)
             .when((F.col("credential_word") + F.col("assigned") == 2) & (F.col("changes") > 0.1), 1.0)
             .when((F.col("credential_word") + F.col("assigned") == 0) & (F.col("changes") < 0.1), 0.0))
    return candidates.withColumn("label", label).where("label is not null")


def train(findings: DataFrame, labelled_rows: int = LABELLED_ROWS) -> RandomForestClassificationModel | None:
    """Fit the forest to up to ``labelled_rows`` labelled ``findings``; None if one of the two labels is missing."""
    rows = findings.select("label", array_to_vector(F.array(*FEATURES)).alias("features"), F.xxhash64("secret", "doc_id").alias("order"))
    sample = written(rows.orderBy("order").limit(labelled_rows).select("label", F.expr("features")), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=5).fit(sample)


def judge(candidates: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add probability and is_secret.  Without a model, a candidate assigned to a credential's name counts as a secret, unless words make it up."""
    if model is None:
        return candidates.withColumn("probability", F.when(F.col("covered") > 0.5, 0.0).otherwise(F.least("credential_word", "assigned"))).withColumn("is_secret", F.col("probability") >= THRESHOLD)
    judged = model.transform(candidates.withColumn("features", array_to_vector(F.array(*FEATURES))))
    return (judged.withColumn("probability", vector_to_array("probability")[1]).withColumn("is_secret", F.col("probability") >= THRESHOLD)
            .drop("features", "rawPrediction", "prediction"))


def scan(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Judged candidates of ``docs`` (doc_id, text, path): doc_id, secret, place, features, probability, is_secret.

    ``findings`` are reviewed candidates with a label (0 or 1); without them, clear cases
    serve as labels.  Null and empty texts have no candidates.  Documents that share a
    doc_id share their findings.
    """
    candidates = written(find_candidates(docs, dictionary(docs)), "features")
    return judge(candidates, train(presumed_labels(candidates) if findings is None else findings))


def redact(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced; all rows and columns stay."""
    secrets = (judged.where("is_secret").groupBy(F.col("doc_id").alias("_doc_id"))
               .agg(F.reverse(F.array_sort(F.collect_set(F.struct(F.length("secret"), "secret")))).alias("_secrets")))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        F.aggregate("_secrets", F.col("text"), lambda t, s: F.replace(t, s["secret"], F.lit(REPLACEMENT))))
    return docs.join(secrets, F.col("doc_id") == F.col("_doc_id"), "left").withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in the whole ``documents`` table; a document's source stands for its path."""
    found = scan(read(spark, base, "documents").withColumn("path", F.col("source")))
    return found.select("doc_id", "place", F.sha2("secret", 256).alias("secret_sha256"), *FEATURES, "probability", "is_secret")
