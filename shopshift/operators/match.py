"""Matching source rows to rows already on the target.

Every lookup side is first reduced to one row per key (deterministically the
smallest target id), so each match join is many-to-one: a join can never
multiply rows, even when a key is shared by many target rows.  Spark picks
the physical join; with AQE a small side becomes a broadcast at run time and a
hot key on the large side is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopshift.operators.stats import union_all


def unique_lookup(df: DataFrame, key: Column | str, value: Column | str,
                  key_name: str = "key", value_name: str = "value") -> DataFrame:
    """``key -> smallest value`` for rows with a non-null key."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(k.alias(key_name), v.alias(value_name))
            .filter(F.col(key_name).isNotNull())
            .groupBy(key_name).agg(F.min(value_name).alias(value_name)))


def find_listed(rows: DataFrame, key: str, listed: Column, lookup: DataFrame, lookup_key: str, value: str) -> DataFrame:
    """``key, found``: for each of ``rows`` a map from the ids in its array
    ``listed`` to the ``value`` that ``lookup`` has for them as text.  Ids that
    ``lookup`` lacks are not in the map; a row without any known id is left out.

    Only keys and ids meet the lookup, so an id that a large part of all rows
    names does not bring those rows together in one task."""
    ids = rows.select(key, F.explode(F.array_distinct(listed)).alias("_id"))
    return (ids.join(lookup.select(F.col(lookup_key).alias("_key"), F.col(value).alias("_value")), as_text("_id") == F.col("_key"))
            .groupBy(key).agg(F.map_from_entries(F.collect_set(F.struct("_id", "_value"))).alias("found")))


def first_of(lookups: list[DataFrame], key: str) -> DataFrame:
    """One lookup out of several with the same columns; for a key in more
    than one of them, the earliest lookup holds."""
    values = [c for c in lookups[0].columns if c != key]
    ranked = union_all([t.select(key, F.lit(n).alias("_rank"), *values) for n, t in enumerate(lookups)])
    return (ranked.groupBy(key).agg(F.min_by(F.struct(*values), "_rank").alias("_found"))
            .select(key, *[F.col(f"_found.{c}").alias(c) for c in values]))


def id_map_by_metadata(target: DataFrame, meta_key: str, key_name: str = "source_key",
                       value_name: str = "target_id") -> DataFrame:
    """Target rows indexed by a metadata entry (e.g. ``source_id``):
    ``text key -> smallest target id``."""
    return unique_lookup(target, F.col("metadata").getItem(meta_key), "id", key_name, value_name)


def keyset_by_metadata(target: DataFrame, meta_key: str, key_name: str = "source_key") -> DataFrame:
    """Distinct non-null values of one metadata entry."""
    return (target.select(F.col("metadata").getItem(meta_key).alias(key_name))
            .filter(F.col(key_name).isNotNull()).distinct())


def as_text(c: Column | str) -> Column:
    """Id rendered as text, the way target metadata stores source ids."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def text_map(entries: dict[str, Column]) -> Column:
    """The entries that are not null, as a map of texts."""
    every = F.create_map(*[c for k, v in entries.items() for c in (F.lit(k), v.cast("string"))])
    return F.map_filter(every, lambda _, v: v.isNotNull())
