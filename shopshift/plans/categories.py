"""Category jobs: tree shape, traversal, handles, SEO text, validation and
the category plan.

The category table is a small dimension (about a thousand rows, independent
of the data volume), so the planner broadcasts its lookups by itself.  Tree
walks are recursive queries that end on cycles too (``descendants``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.functions.mapping import Field, Spec, if_empty, map_fields
from shopshift.functions.text import (html_to_flat_text, html_to_lines, is_blank, slugify, squeeze_ws, strip,
                                     truncate_words)
from shopshift.operators import ids
from shopshift.operators.match import as_text, unique_lookup
from shopshift.operators.ordering import with_position
from shopshift.plans.orders import _WS_SQL, strip_sql
from shopshift.sources import tables

# The source tree's technical roots: 1 (no parent) and 2 (the catalog root).
ROOT_IDS = (1, 2)
CATALOG_ROOT = 2
# Default node of the descendant listing and the level scan.
DEFAULT_ROOT = 2
# Name of categories without a usable name in the tree view.
UNNAMED = "Unnamed Category"
# Longest meta description.
META_MAX = 160


def _categories(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return tables.categories(spark, base, cols)


def _position(c: Column | None = None) -> Column:
    return F.coalesce(F.col("position") if c is None else c, F.lit(0))


def category_tree(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with their parent, cleaned name and sorted child list; missing
    and self parents make a node a root."""
    c = _categories(spark, base, ["parent_id", "name", "position"])
    known = c.select(F.col("id").alias("pid"))
    with_parent = c.join(known, (c.parent_id == known.pid) & (c.parent_id != c.id), "left").select(
        "id", "name", "position", F.col("pid").alias("parent"))
    kids = (with_parent.filter(F.col("parent").isNotNull())
            .groupBy("parent").agg(F.array_sort(F.collect_list(F.struct(_position().alias("p"), F.col("id").alias("i"))))
                                   .alias("kids")))
    j = with_parent.join(kids.withColumnRenamed("parent", "node"), F.col("id") == F.col("node"), "left")
    name = F.when(is_blank(F.col("name")), F.lit(UNNAMED)).otherwise(strip(F.col("name")))
    children = F.coalesce(F.array_join(F.transform("kids", lambda k: k["i"].cast("string")), ","), F.lit(""))
    return j.select(F.col("id").alias("category_id"), "parent", name.alias("name"), children.alias("children"),
                    F.col("parent").isNull().alias("is_root"))


CATEGORY_TREE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM catalog_categories),
p AS (SELECT c.id, c.name, c.position, k.id AS parent FROM c LEFT JOIN c k ON c.parent_id = k.id AND c.parent_id <> c.id),
ch AS (SELECT parent, string_agg(CAST(id AS VARCHAR), ',' ORDER BY COALESCE(position, 0), id) AS children
       FROM p WHERE parent IS NOT NULL GROUP BY parent)
SELECT p.id AS category_id, p.parent,
  CASE WHEN p.name IS NULL OR {strip_sql('p.name')} = '' THEN '{UNNAMED}' ELSE {strip_sql('p.name')} END AS name,
  COALESCE(ch.children, '') AS children, p.parent IS NULL AS is_root
FROM p LEFT JOIN ch ON ch.parent = p.id
"""


def descendants(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes reachable from ``roots`` (``id``) along ``edges`` (``id``,
    ``parent_id``, one parent per id), each once at its smallest depth
    (roots at depth 0).

    Runs as one recursive CTE, so the whole walk is a single plan (a
    ``UnionLoop``) instead of one driver-side job per level.  Edges leading
    into a root are dropped first: with one parent per node, a cycle that a
    root can reach must pass through that root, so the walk ends by itself
    on any input, however deep the tree is.
    """
    start = roots.select("id").distinct()
    walk = edges.select("id", "parent_id").join(start, "id", "left_anti")
    reached = edges.sparkSession.sql(
        """
        WITH RECURSIVE r(id, depth) MAX RECURSION LEVEL 1000000 AS (
          SELECT id, 0 FROM {start}
          UNION ALL
          SELECT e.id, r.depth + 1 FROM r JOIN {walk} e ON e.parent_id = r.id
        )
        SELECT id, min(depth) AS depth FROM r GROUP BY id
        """,
        start=start, walk=walk)
    return reached


def category_descendants(spark: SparkSession, base: str, root: int = DEFAULT_ROOT) -> DataFrame:
    """A category and all its descendants, deepest first, as a cascade
    delete order."""
    c = _categories(spark, base, ["parent_id"])
    start = c.filter(F.col("id") == root).select("id")
    return delete_order(descendants(c, start).withColumnRenamed("id", "category_id"))


def delete_order(nodes: DataFrame) -> DataFrame:
    """``category_id, depth, delete_rank``: deepest first, then by id, so
    children are always deleted before their parents."""
    ranked = with_position(nodes.withColumn("_height", -F.col("depth")), "_height", "delete_rank",
                           tiebreak=["category_id"])
    return ranked.select("category_id", F.col("depth").cast("int"), F.col("delete_rank").cast("bigint"))


CATEGORY_DESCENDANTS_SQL = f"""
WITH RECURSIVE c AS (SELECT DISTINCT ON (id) id, parent_id FROM catalog_categories),
r(id, depth) AS (
  SELECT id, 0 FROM c WHERE id = {DEFAULT_ROOT}
  UNION ALL SELECT c.id, r.depth + 1 FROM r JOIN c ON c.parent_id = r.id WHERE c.id <> r.id AND r.depth < 64
),
m AS (SELECT id, min(depth) AS depth FROM r GROUP BY id)
SELECT id AS category_id, CAST(depth AS INTEGER) AS depth, row_number() OVER (ORDER BY depth DESC, id) AS delete_rank FROM m
"""


def target_category_map(spark: SparkSession, base: str) -> DataFrame:
    """Source category id text -> target category id (metadata source_id)."""
    t = tables.target(spark, base, "dest_categories", ["id", "metadata"])
    return unique_lookup(t, F.col("metadata").getItem("source_id"), "id", "source_key", "target_id")


def _parent_target(c: DataFrame, tmap: DataFrame) -> DataFrame:
    pm = tmap.select(F.col("source_key").alias("pkey"), F.col("target_id").alias("parent_target_id"))
    j = c.join(pm, as_text(c.parent_id) == pm.pkey, "left").drop("pkey")
    return j.withColumn("parent_target_id", F.when(
        F.col("parent_id").isNotNull() & ~F.col("parent_id").isin(*ROOT_IDS), F.col("parent_target_id")))


def category_parent_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Each category's parent resolved to its target category id."""
    c = _categories(spark, base, ["parent_id"]).filter(~F.col("id").isin(*ROOT_IDS))
    j = _parent_target(c, target_category_map(spark, base))
    return j.select(F.col("id").alias("category_id"), "parent_target_id",
                    F.col("parent_target_id").isNotNull().alias("parent_mapped"))


_TARGET_CATEGORY_MAP_SQL = """
tm AS (SELECT metadata['source_id'] AS k, min(id) AS tid FROM dest_categories
       WHERE metadata['source_id'] IS NOT NULL GROUP BY 1)"""

CATEGORY_PARENT_RESOLUTION_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM catalog_categories), {_TARGET_CATEGORY_MAP_SQL}
SELECT c.id AS category_id, CASE WHEN c.parent_id IN (1, 2) THEN NULL ELSE tm.tid END AS parent_target_id,
  (CASE WHEN c.parent_id IN (1, 2) THEN NULL ELSE tm.tid END) IS NOT NULL AS parent_mapped
FROM c LEFT JOIN tm ON CAST(c.parent_id AS VARCHAR) = tm.k WHERE c.id NOT IN (1, 2)
"""


def handle_source(url_key: Column, name: Column) -> Column:
    return F.when(is_blank(url_key), name).otherwise(url_key)


def category_handles(spark: SparkSession, base: str) -> DataFrame:
    """URL handle of every category, from its URL key or else its name."""
    c = _categories(spark, base, ["url_key", "name"])
    return c.select(F.col("id").alias("category_id"), slugify(handle_source(F.col("url_key"), F.col("name")))
                    .alias("handle"))


def slugify_sql(e: str) -> str:
    from shopshift.plans.orders import _WS_SQL
    s = f"lower({e})"
    s = strip_sql(s)
    s = f"regexp_replace({s}, '(?:{_WS_SQL}|_)+', '-', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9-]', '', 'g')"
    s = f"regexp_replace({s}, '-+', '-', 'g')"
    s = f"regexp_replace({s}, '^-+|-+$', '', 'g')"
    return f"NULLIF({s}, '')"


CATEGORY_HANDLES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM catalog_categories)
SELECT id AS category_id,
  {slugify_sql(f"CASE WHEN url_key IS NULL OR {strip_sql('url_key')} = '' THEN name ELSE url_key END")} AS handle
FROM c
"""


def category_seo_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text description and a meta description of at most 160
    characters for each category."""
    c = _categories(spark, base, ["description", "meta_description"])
    text = html_to_flat_text(F.col("description"))
    meta_src = F.when(is_blank(F.col("meta_description")), text).otherwise(F.col("meta_description"))
    return c.select(F.col("id").alias("category_id"), text.alias("text"),
                    truncate_words(meta_src, META_MAX).alias("meta"))


def category_level_scan(spark: SparkSession, base: str, parent: int = DEFAULT_ROOT, level: int | None = None) -> DataFrame:
    """Children of one category, or all categories of a tree ``level``, ranked
    as siblings are shown."""
    wanted = F.col("parent_id") == parent if level is None else F.col("level") == level
    c = _categories(spark, base, ["parent_id", "position", "level"]).filter(wanted)
    w = Window.partitionBy("parent_id").orderBy(_position(), F.col("id"))
    return c.select(F.col("id").alias("category_id"), F.row_number().over(w).cast("bigint").alias("rank"))


CATEGORY_LEVEL_SCAN_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM catalog_categories)
SELECT id AS category_id, row_number() OVER (ORDER BY COALESCE(position, 0), id) AS rank FROM c
WHERE parent_id = {DEFAULT_ROOT}
"""


def category_outcome() -> Column:
    return (F.when(F.col("id").isin(*ROOT_IDS), F.lit("root"))
            .when(is_blank(F.col("name")), F.lit("invalid"))
            .when(~F.col("is_active"), F.lit("inactive")).otherwise(F.lit("valid")))


def category_validation(spark: SparkSession, base: str) -> DataFrame:
    """Categories split into roots, invalid, inactive and valid ones."""
    c = _categories(spark, base, ["name", "is_active"])
    return c.select(F.col("id").alias("category_id"), category_outcome().alias("outcome"))


CATEGORY_VALIDATION_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM catalog_categories)
SELECT id AS category_id,
  CASE WHEN id IN (1, 2) THEN 'root' WHEN name IS NULL OR {strip_sql('name')} = '' THEN 'invalid'
       WHEN NOT is_active THEN 'inactive' ELSE 'valid' END AS outcome
FROM c
"""


def category_plan(spark: SparkSession, base: str) -> DataFrame:
    """Category plan over the tree below the catalog root: failed (no name),
    update (matched by id map, name + parent, name, or handle) or create."""
    c = _categories(spark, base, ["parent_id", "name", "url_key", "description", "is_active", "include_in_menu",
                                  "position", "meta_title", "meta_description", "meta_keywords"])
    reached = descendants(c, c.filter(F.col("id") == CATALOG_ROOT).select("id")).filter(
        ~F.col("id").isin(*ROOT_IDS))
    src = c.join(reached, "id")
    tmap = target_category_map(spark, base)
    src = _parent_target(src, tmap).withColumn(
        "handle", slugify(handle_source(F.col("url_key"), F.col("name"))))

    t = tables.target(spark, base, "dest_categories", ["id", "name", "handle", "parent_category_id", "metadata"])
    by_id = tmap.withColumnRenamed("target_id", "m1")
    by_name_parent = t.groupBy(F.col("name").alias("n2"), F.col("parent_category_id").alias("p2")).agg(F.min("id").alias("m2"))
    by_name = unique_lookup(t, "name", "id", "n3", "m3")
    by_handle = unique_lookup(t, "handle", "id", "h4", "m4")
    j = (src.join(by_id, as_text(src.id) == by_id.source_key, "left")
         .join(by_name_parent, (src.name == by_name_parent.n2)
               & src.parent_target_id.eqNullSafe(by_name_parent.p2), "left")
         .join(by_name, src.name == by_name.n3, "left")
         .join(by_handle, src.handle == by_handle.h4, "left"))
    match = F.coalesce("m1", "m2", "m3", "m4")
    action = (F.when(is_blank(F.col("name")), F.lit("failed"))
              .when(match.isNotNull(), F.lit("update")).otherwise(F.lit("create")))
    return j.select(
        F.col("id").alias("source_id"), F.col("depth").cast("int"), "handle", action.alias("action"),
        F.when(action == "update", match).alias("target_id"),
        "parent_id", "parent_target_id", "name", "description", "is_active", "include_in_menu", "position",
    )


CATEGORY_SYNC_SQL = f"""
WITH RECURSIVE c AS (SELECT DISTINCT ON (id) * FROM catalog_categories),
r(id, depth) AS (
  SELECT id, 1 FROM c WHERE parent_id = 2 AND id NOT IN (1, 2)
  UNION ALL SELECT c.id, r.depth + 1 FROM r JOIN c ON c.parent_id = r.id WHERE r.depth < 64
),
{_TARGET_CATEGORY_MAP_SQL},
s AS (
  SELECT c.*, r.depth, CASE WHEN c.parent_id IN (1, 2) THEN NULL ELSE pm.tid END AS ptid,
    {slugify_sql(f"CASE WHEN c.url_key IS NULL OR {strip_sql('c.url_key')} = '' THEN c.name ELSE c.url_key END")} AS handle
  FROM (SELECT id, min(depth) AS depth FROM r GROUP BY id) r JOIN c ON c.id = r.id
  LEFT JOIN tm pm ON CAST(c.parent_id AS VARCHAR) = pm.k
),
m AS (
  SELECT s.id,
    COALESCE(tm.tid,
      (SELECT min(d.id) FROM dest_categories d WHERE d.name = s.name AND d.parent_category_id IS NOT DISTINCT FROM s.ptid),
      (SELECT min(d.id) FROM dest_categories d WHERE d.name = s.name),
      (SELECT min(d.id) FROM dest_categories d WHERE d.handle = s.handle)) AS tid
  FROM s LEFT JOIN tm ON CAST(s.id AS VARCHAR) = tm.k
)
SELECT s.id AS source_id, CAST(s.depth AS INTEGER) AS depth, s.handle,
  CASE WHEN s.name IS NULL OR {strip_sql('s.name')} = '' THEN 'failed' WHEN m.tid IS NOT NULL THEN 'update' ELSE 'create' END AS action,
  CASE WHEN s.name IS NULL OR {strip_sql('s.name')} = '' THEN NULL ELSE m.tid END AS target_id
FROM s JOIN m ON m.id = s.id
"""


# ---------------------------------------------------------------- target tree deletes


# Target category names deleted by default by the cascade delete plan.
DEFAULT_DELETE_NAMES = ("Office", "Clearance", "No Such Category")


def target_depths(t: DataFrame) -> DataFrame:
    """``id, depth`` of every target category reachable from a root (no
    parent, or a parent that is not in the table)."""
    edges = t.select("id", F.col("parent_category_id").alias("parent_id"))
    known = t.select(F.col("id").alias("known"))
    roots = (edges.join(known, edges.parent_id == known.known, "left")
             .filter(F.col("parent_id").isNull() | F.col("known").isNull()).select("id"))
    return descendants(edges, roots)


def target_category_delete(spark: SparkSession, base: str, names=DEFAULT_DELETE_NAMES) -> DataFrame:
    """Cascade delete plan on the target tree: every target category whose
    name is one of ``names``, with all its descendants, deepest first by
    depth in the whole target tree (a category caught in a parent cycle
    counts as depth 0)."""
    t = tables.target(spark, base, "dest_categories", ["id", "name", "parent_category_id"])
    start = t.filter(F.col("name").isin(*names)).select("id")
    caught = descendants(t.select("id", F.col("parent_category_id").alias("parent_id")), start).select("id")
    depth = target_depths(t).withColumnRenamed("depth", "tree_depth")
    nodes = (caught.join(depth, "id", "left").join(t.select("id", "name"), "id")
             .select(F.col("id").alias("category_id"), "name",
                     F.coalesce(F.col("tree_depth"), F.lit(0)).alias("depth")))
    ranked = delete_order(nodes).join(nodes.select("category_id", "name"), "category_id")
    return ranked.select("category_id", "name", "depth", "delete_rank", F.lit("delete").alias("action"))


TARGET_CATEGORY_DELETE_SQL = f"""
WITH RECURSIVE t AS (SELECT id, name, parent_category_id AS p FROM dest_categories),
roots AS (SELECT id FROM t WHERE p IS NULL OR p NOT IN (SELECT id FROM t)),
lv(id, depth) AS (
  SELECT id, 0 FROM roots
  UNION ALL SELECT t.id, lv.depth + 1 FROM lv JOIN t ON t.p = lv.id WHERE t.id NOT IN (SELECT id FROM roots)
),
st AS (SELECT id FROM t WHERE name IN ({", ".join(repr(n) for n in DEFAULT_DELETE_NAMES)})),
del(id) AS (
  SELECT id FROM st
  UNION SELECT t.id FROM del JOIN t ON t.p = del.id WHERE t.id NOT IN (SELECT id FROM st)
),
n AS (
  SELECT d.id, t.name, CAST(COALESCE((SELECT min(depth) FROM lv WHERE lv.id = d.id), 0) AS INTEGER) AS depth
  FROM (SELECT DISTINCT id FROM del) d JOIN t ON t.id = d.id
)
SELECT id AS category_id, name, depth, row_number() OVER (ORDER BY depth DESC, id) AS delete_rank, 'delete' AS action
FROM n
"""


# ---------------------------------------------------------------- name conflicts

_WS_RUN_SQL = _WS_SQL + "+"


def name_key(name: Column) -> Column:
    """Name compared up to case and white space: lower-cased, runs of white
    space squeezed to one space, trimmed."""
    return F.lower(squeeze_ws(name))


def category_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Sibling source categories (same parent) whose names are equal up to
    case and white space: one row per clash with the count and the ids.
    Such siblings would be created with the same handle under one parent."""
    c = _categories(spark, base, ["parent_id", "name"]).filter(~is_blank(F.col("name")))
    keyed = c.select("id", "parent_id", name_key(F.col("name")).alias("name_key"))
    return (keyed.groupBy("parent_id", "name_key")
            .agg(F.count(F.lit(1)).alias("categories"),
                 F.array_join(F.array_sort(F.collect_list(F.col("id").cast("string"))), ",").alias("ids"))
            .filter(F.col("categories") > 1))


CATEGORY_NAME_CONFLICTS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) id, parent_id, name FROM catalog_categories),
k AS (
  SELECT id, parent_id,
    lower({strip_sql(f"regexp_replace(name, '{_WS_RUN_SQL}', ' ', 'g')")}) AS name_key
  FROM c WHERE name IS NOT NULL AND {strip_sql('name')} <> ''
)
SELECT parent_id, name_key, count(*) AS categories, string_agg(CAST(id AS VARCHAR), ',' ORDER BY CAST(id AS VARCHAR)) AS ids
FROM k GROUP BY parent_id, name_key HAVING count(*) > 1
"""


# ---------------------------------------------------------------- documents

# Source system recorded on target rows.
SOURCE_SYSTEM = "legacy"
# Name and description lengths the target accepts.
NAME_MAX_LEN, DESCRIPTION_MAX_LEN = 100, 1000


def category_documents(spark: SparkSession, base: str) -> DataFrame:
    """Target category documents for the categories the plan creates or
    updates: trimmed name, handle, plain-text description, active flag
    (default true), internal flag (not shown in the menu), resolved parent
    and metadata (position, SEO fields, source id and system).  Created
    rows get their deterministic id, updated rows keep the matched one; one
    document per target id."""
    c = _categories(spark, base, ["meta_title", "meta_description", "meta_keywords"])
    return build_category_documents(category_plan(spark, base), c)


def build_category_documents(plan: DataFrame, seo: DataFrame) -> DataFrame:
    """Documents for the create / update rows of a category plan; ``seo``
    holds ``id, meta_title, meta_description, meta_keywords``."""
    plan = plan.filter(F.col("action").isin("create", "update"))
    # A parent that the plan itself creates is on the target under its planned id.
    parents = plan.select(F.col("source_id").alias("_parent"),
                          F.coalesce("target_id", ids.target_id("category", F.col("source_id"))).alias("_planned"))
    plan = (plan.join(parents, F.col("parent_id") == F.col("_parent"), "left")
            .withColumn("parent_target_id", F.coalesce("parent_target_id", "_planned")).drop("_parent", "_planned"))
    j = plan.join(seo, plan.source_id == seo.id).drop("id")
    entries = F.array(
        F.struct(F.lit("position").alias("k"), F.col("position").cast("string").alias("v")),
        F.struct(F.lit("meta_title").alias("k"), F.col("meta_title").alias("v")),
        F.struct(F.lit("meta_description").alias("k"), F.col("meta_description").alias("v")),
        F.struct(F.lit("keywords").alias("k"), F.col("meta_keywords").alias("v")),
        F.struct(F.lit("source_id").alias("k"), F.col("source_id").cast("string").alias("v")),
        F.struct(F.lit("source_system").alias("k"), F.lit(SOURCE_SYSTEM).alias("v")),
    )
    meta = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    docs = j.select(
        F.coalesce(F.col("target_id"), ids.target_id("category", F.col("source_id"))).alias("id"),
        "source_id", "action",
        strip(F.col("name")).alias("name"),
        "handle",
        html_to_lines(F.col("description")).alias("description"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        (~F.coalesce(F.col("include_in_menu"), F.lit(False))).alias("is_internal"),
        F.col("parent_target_id").alias("parent_category_id"),
        "depth",
        meta.alias("metadata"),
    )
    # Several source categories can match one target category (same name or
    # handle); the target row then takes the one with the largest source id.
    cols = [c for c in docs.columns if c != "id"]
    return (docs.groupBy("id").agg(F.max_by(F.struct(*cols), "source_id").alias("d"))
            .select("id", *[F.col(f"d.{c}").alias(c) for c in cols]))


# ---------------------------------------------------------------- mapping spec

# Source category field -> target category field.
CATEGORY_SPEC: Spec = {
    "name": Field("name", transform="strip"),
    "description": Field("description", transform="html_to_text"),
    "is_active": Field("is_active", default=True),
    "include_in_menu": Field("is_internal", transform="invert_boolean"),
    "parent_id": Field("metadata.source_parent_id"),
    "level": Field(None),
    "position": Field("metadata.position"),
    "meta_title": Field("metadata.meta_title"),
    "meta_description": Field("metadata.meta_description"),
    "meta_keywords": Field("metadata.keywords"),
    "url_key": Field("handle", transform="slugify"),
}


def categories_by_spec(spark: SparkSession, base: str) -> DataFrame:
    """Source categories mapped by ``CATEGORY_SPEC`` in one projection; an
    empty handle falls back to the slug of the name."""
    c = _categories(spark, base, ["parent_id", "name", "description", "is_active", "include_in_menu", "level",
                                  "position", "meta_title", "meta_description", "meta_keywords", "url_key"])
    mapped = map_fields(c, CATEGORY_SPEC, keep=[F.col("id").alias("source_id")])
    return mapped.withColumn("handle", if_empty(F.col("handle"), slugify(F.col("name"))))
