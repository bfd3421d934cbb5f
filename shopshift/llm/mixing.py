"""Mixing sources to target weights by iterative proportional fitting.

Token counts per cell (source, language, topic) are raked: scaled to the target shares of
one margin after the other until all hold at once.  What a cell ends up with, against what
it has, is the probability with which its documents are sampled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.llm.tables import read, written

TURNS = 6  # passes over all margins between two looks at the error
MAX_LOOKS = 8
TOLERANCE = 1e-3
# Targets are the natural shares to this power: below 1, small groups gain.
EVENNESS = 0.7
# Share of all tokens that a mixture keeps.
BUDGET = 0.5

WORDS = r"[^\x20\x09-\x0D]+"


def topic() -> Column:
    """Kind of content, from signs that take the place of prose."""
    density = lambda signs: F.regexp_count("text", F.lit(signs)) * 100 / F.greatest(F.length("text"), F.lit(1))
    return (F.when(density(r"\|") > 2, "table").when(density(r"[#*$%&<>]") > 2, "markup")
            .when(density(r"[A-Z]") > 30, "capitals").otherwise("prose"))


def even_targets(cells: DataFrame, margin: str, evenness: float = EVENNESS) -> DataFrame:
    """Target shares (value, share) of a margin: its natural shares, made more even."""
    sizes = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(evenness)).alias("size"))
    return sizes.crossJoin(sizes.agg(F.sum("size").alias("total"))).select("value", (F.col("size") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Scale ``cells`` (one row per combination of margins, with tokens > 0) to the ``targets`` of every margin.

    A target is a table (value, share); nulls are values like others.  Values without a
    target keep their natural share.  Adds ``weight``, the cell's share of the mixture.  Where
    no mixture meets all targets, the last margin holds and the others come close.
    """
    fitted = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy()))
    for margin, target in targets.items():
        natural = F.sum("weight").over(Window.partitionBy(margin))
        target = target.select(F.col("value").alias("_value"), F.col("share").alias("_share"))
        fitted = (fitted.join(target, F.col(margin).eqNullSafe(F.col("_value")), "left")
                  .withColumn(f"_{margin}", F.coalesce("_share", natural)).drop("_value", "_share"))
    fitted = written(fitted, "cells")
    for _ in range(MAX_LOOKS):
        for _ in range(TURNS):
            for margin in targets:
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"_{margin}") / F.sum("weight").over(Window.partitionBy(margin)))
        fitted = written(fitted, "cells")
        worst = max(fitted.groupBy(margin).agg(F.abs(F.sum("weight") - F.first(f"_{margin}")).alias("error"))
                    .agg(F.coalesce(F.max("error"), F.lit(0.0))).first()[0] for margin in targets)
        if worst < TOLERANCE:
            break
    return fitted.drop(*(f"_{margin}" for margin in targets))


def sampling_rates(raked: DataFrame, budget: float = BUDGET) -> DataFrame:
    """Add to ``raked`` cells (tokens, weight) the probability with which their documents are sampled.

    Together the cells give ``budget`` of all tokens.  Cells that would need more than they
    have are taken whole, and the others share the remainder by weight.
    """
    rated = raked.withColumn("rate", F.col("weight") / F.col("tokens"))
    everything, order = Window.partitionBy(), Window.orderBy(F.desc("rate"), "tokens")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    # Tokens of the mixture in which this cell is just used up: those before it are whole, those after it follow their weights.
    used_up = F.coalesce(F.sum("tokens").over(before), F.lit(0)) + F.try_divide(F.sum("weight").over(onwards), F.col("rate"))
    wanted = F.sum("tokens").over(everything) * budget
    rated = rated.withColumn("_wanted", wanted).withColumn("_whole", F.coalesce(used_up <= F.col("_wanted"), F.lit(False)))
    left = F.col("_wanted") - F.coalesce(F.sum(F.when(F.col("_whole"), F.col("tokens"))).over(everything), F.lit(0))
    rest = F.sum(F.when(~F.col("_whole"), F.col("weight"))).over(everything)
    share = F.coalesce(F.try_divide(F.col("rate") * left, rest), F.lit(0.0))
    return rated.withColumn("probability", F.when(F.col("_whole"), 1.0).otherwise(F.least(share, F.lit(1.0)))).drop("rate", "_wanted", "_whole")


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, budget: float = BUDGET, seed: int = 17) -> DataFrame:
    """Sample ``docs`` (doc_id, text, source, lang) so that tokens follow the target shares.

    ``targets`` maps source, lang and topic to tables (value, share); a margin without one
    gets its natural shares made more even.  ``budget`` is the wanted share of all tokens.
    No document is repeated, so groups too small for their target come whole.  Returns the sampled
    rows with their columns, and tokens, topic, probability and sampled_weight (1 /
    probability).  Whether a row is sampled depends on its doc_id and text alone.  Rows
    without words are never sampled.
    """
    margins = ["source", "lang", "topic"]
    sized = docs.withColumns({"tokens": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)), "topic": topic()}).where("tokens > 0")
    cells = written(sized.groupBy(*margins).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = {m: (targets or {}).get(m) or even_targets(cells, m) for m in margins}
    rates = sampling_rates(rake(cells, targets), budget).select(*(F.col(m).alias(f"_{m}") for m in margins), "probability")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in margins]
    return (sized.withColumn("_chance", chance).join(rates, same).where("_chance < probability")
            .drop("_chance", *(f"_{m}" for m in margins)).withColumn("sampled_weight", 1 / F.col("probability")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """A sample of the whole ``documents`` table with more even sources, languages and topics."""
    return mix(read(spark, base, "documents")).select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled_weight")
