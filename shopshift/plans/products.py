"""Product jobs: EAV attributes, options, variants, images, prices, text,
categories, SKU handling, validation, the product plan and the full target
document.

Per-product work (attribute pivots, option lists, image ordering, prices,
HTML to text) runs inside the row with higher-order functions, so it needs
no shuffle.  Only relations between rows shuffle: configurable parents with
their children, SKU de-duplication and matching against target SKUs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopshift.functions import money
from shopshift.functions.text import (capitalize, clean_sku, html_to_flat_text, html_to_lines, is_blank, once,
                                      remove_sales_phrases, slugify, strip)
from shopshift.operators.match import as_text, id_map_by_metadata, text_map, unique_lookup
from shopshift.plans.categories import target_category_map
from shopshift.plans.orders import strip_sql
from shopshift.session import run_folder
from shopshift.sources import tables

# Attribute codes that become plain option / metadata keys.
OPTION_CODES = ("color", "size", "material", "brand")
# Attribute codes that carry text handled elsewhere and are not metadata.
TEXT_CODES = ("description", "short_description", "meta_title", "meta_keywords", "meta_description")
# Default metadata key prefix: the source system name followed by '_'.
DEFAULT_META_PREFIX = "source_"
# Attribute codes whose option values have display labels.
LABELLED_CODES = ("color", "size")
# Media path prepended to relative image files.
MEDIA_PREFIX = "/media/catalog/product"
# Product types migrated as simple products.
SIMPLE_TYPES = ("simple", "virtual", "downloadable")
# Price bounds of a valid product.
PRICE_MIN, PRICE_MAX = 0, 1_000_000
# SKU and name limits.
SKU_MAX_LEN, NAME_MAX_LEN = 64, 255
# SKUs whose holders the delete plan targets by default.
DEFAULT_DELETE_SKUS = ("GC-0050", "DUS-TOTE-00000002", "NO-SUCH-SKU")

LATEST_PRODUCTS_SQL = """
lp AS (SELECT * FROM catalog_products QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"""


def _products(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return tables.products(spark, base, cols)


def last_attribute(attrs: Column, code: str) -> Column:
    """Value of the last attribute with ``code`` and a non-null value."""
    hits = F.filter(attrs, lambda a: (a["attribute_code"] == code) & a["value"].isNotNull())
    return F.try_element_at(hits, F.lit(-1))["value"]


# ---------------------------------------------------------------- parents and children


def child_links(p: DataFrame) -> DataFrame:
    """``parent_id, child_id`` for configurable products' links to products
    that exist."""
    links = (p.filter(F.col("type_id") == "configurable")
             .select(F.col("id").alias("parent_id"),
                     F.explode(F.array_distinct("extension_attributes.configurable_product_links")).alias("child_id")))
    ids = p.select(F.col("id").alias("child_id"))
    return links.join(ids, "child_id", "left_semi")


def product_kinds(p: DataFrame) -> DataFrame:
    """Kind of every product, whether it needs review, and its number of
    existing children."""
    links = child_links(p)
    children = links.select("child_id").distinct().withColumn("is_child", F.lit(True))
    counts = links.groupBy("parent_id").agg(F.count(F.lit(1)).alias("children"))
    j = (p.join(children, p.id == children.child_id, "left")
         .join(counts, p.id == counts.parent_id, "left"))
    t = F.col("type_id")
    kind = (F.when(F.col("is_child").isNotNull(), F.lit("child"))
            .when(t == "configurable", F.lit("configurable"))
            .when(t == "bundle", F.lit("bundle")).when(t == "grouped", F.lit("grouped"))
            .when(t.isin(*SIMPLE_TYPES), F.lit("simple")).otherwise(F.lit("other")))
    n = F.coalesce(F.col("children"), F.lit(0))
    return j.select(p["*"], kind.alias("kind"), kind.isin("bundle", "grouped").alias("needs_review"),
                    ((t == "configurable") & (n > 0)).alias("has_variants"), n.alias("children"))


def product_type_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """How each product is migrated: configurable parent, variant child,
    simple, or flagged bundle / grouped."""
    p = _products(spark, base, ["type_id", "extension_attributes"])
    return product_kinds(p).select(F.col("id").alias("product_id"), "kind", "needs_review", "has_variants")


_KINDS_SQL = f"""
{LATEST_PRODUCTS_SQL},
links AS (
  SELECT DISTINCT l.id AS parent_id, l.child_id FROM
    (SELECT id, unnest(extension_attributes.configurable_product_links) AS child_id FROM lp WHERE type_id = 'configurable') l
  WHERE l.child_id IN (SELECT id FROM lp)
),
kinds AS (
  SELECT lp.*,
    CASE WHEN lp.id IN (SELECT child_id FROM links) THEN 'child' WHEN type_id = 'configurable' THEN 'configurable'
         WHEN type_id = 'bundle' THEN 'bundle' WHEN type_id = 'grouped' THEN 'grouped'
         WHEN type_id IN ({", ".join(repr(t) for t in SIMPLE_TYPES)}) THEN 'simple' ELSE 'other' END AS kind,
    COALESCE((SELECT count(*) FROM links WHERE links.parent_id = lp.id), 0) AS children
  FROM lp
)"""

PRODUCT_TYPE_DISPATCH_SQL = f"""
WITH {_KINDS_SQL}
SELECT id AS product_id, kind, kind IN ('bundle', 'grouped') AS needs_review,
  (type_id = 'configurable' AND children > 0) AS has_variants
FROM kinds
"""


# ---------------------------------------------------------------- attributes


def metadata_entries(attrs: Column, prefix: str) -> Column:
    """Attribute list -> array of (meta_key, value): null codes / values and
    text codes dropped, option codes kept plain, others prefixed; the last
    entry of a repeated code wins."""
    kept = F.filter(attrs, lambda a: a["attribute_code"].isNotNull() & a["value"].isNotNull()
                    & ~a["attribute_code"].isin(*TEXT_CODES))
    last = once(F.reverse(kept), lambda backwards: once(backwards["attribute_code"], lambda codes: F.reverse(F.filter(
        backwards, lambda a, i: F.array_position(codes, a["attribute_code"]) == i + 1))))

    def key(a: Column) -> Column:
        return F.when(a["attribute_code"].isin(*OPTION_CODES), a["attribute_code"]).otherwise(
            F.concat(F.lit(prefix), a["attribute_code"]))

    return F.transform(last, lambda a: F.struct(key(a).alias("meta_key"), a["value"].alias("value")))


def product_eav_metadata(spark: SparkSession, base: str, prefix: str = DEFAULT_META_PREFIX) -> DataFrame:
    """Each product's custom attribute list as target metadata entries."""
    p = _products(spark, base, ["custom_attributes"])
    return (p.select(F.col("id").alias("product_id"),
                     F.explode(metadata_entries(F.col("custom_attributes"), prefix)).alias("m"))
            .select("product_id", "m.meta_key", "m.value"))


PRODUCT_EAV_METADATA_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
a AS (SELECT id, unnest(custom_attributes) AS a, generate_subscripts(custom_attributes, 1) AS i FROM lp),
k AS (SELECT id, a.attribute_code AS code, a.value AS value, i FROM a
      WHERE a.attribute_code IS NOT NULL AND a.value IS NOT NULL
        AND a.attribute_code NOT IN ({", ".join(repr(c) for c in TEXT_CODES)}))
SELECT id AS product_id,
  CASE WHEN code IN ({", ".join(repr(c) for c in OPTION_CODES)}) THEN code ELSE '{DEFAULT_META_PREFIX}' || code END AS meta_key,
  arg_max(value, i) AS value
FROM k GROUP BY id, code
"""


def option_lists(attrs: Column) -> Column:
    """Array of (title, values) for option codes having a non-null value;
    values distinct in first-seen order."""
    def values_of(code: str) -> Column:
        hits = F.filter(attrs, lambda a: (a["attribute_code"] == code) & a["value"].isNotNull())
        return F.array_distinct(F.transform(hits, lambda a: a["value"]))

    opts = [F.struct(F.lit(code).alias("code"), capitalize(F.lit(code)).alias("title"),
                     values_of(code).alias("values")) for code in OPTION_CODES]
    return F.filter(F.array(*opts), lambda o: F.size(o["values"]) > 0)


def product_options(spark: SparkSession, base: str) -> DataFrame:
    """Option titles and value lists from color, size, material and brand."""
    p = _products(spark, base, ["custom_attributes"])
    return (p.select(F.col("id").alias("product_id"), F.explode(option_lists(F.col("custom_attributes"))).alias("o"))
            .select("product_id", F.col("o.title").alias("title"),
                    F.array_join("o.values", "|").alias("option_values")))


PRODUCT_OPTIONS_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
a AS (SELECT id, unnest(custom_attributes) AS a, generate_subscripts(custom_attributes, 1) AS i FROM lp),
f AS (SELECT id, a.attribute_code AS code, a.value AS value, min(i) AS first_i FROM a
      WHERE a.attribute_code IN ({", ".join(repr(c) for c in OPTION_CODES)}) AND a.value IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT id AS product_id, upper(code[1]) || lower(code[2:]) AS title, string_agg(value, '|' ORDER BY first_i) AS option_values
FROM f GROUP BY id, code
"""


def option_labels(spark: SparkSession, base: str) -> DataFrame:
    """``(code, value) -> label`` with a non-blank label preferred; ``label``
    is null when the option exists but has no usable label."""
    o = tables.read_table(spark, base, "attribute_options", ["attribute_code", "value", "label"])
    lab = strip(F.col("label"))
    return (o.groupBy(F.lower("attribute_code").alias("o_code"), F.col("value").alias("o_value"))
            .agg(F.max(F.when(lab != "", lab)).alias("o_label")))


def resolve_label(value: Column, label: Column, exists: Column) -> Column:
    """Option label, 'Option <value>' for a blank label, else the value."""
    return (F.when(~exists, value).when(label.isNull(), F.concat(F.lit("Option "), value)).otherwise(label))


def attribute_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display labels of the color and size values used by products."""
    p = _products(spark, base, ["custom_attributes"])
    used = (p.select(F.explode("custom_attributes").alias("a"))
            .select(F.col("a.attribute_code").alias("attribute_code"), F.col("a.value").alias("value"))
            .filter(F.col("attribute_code").isin(*LABELLED_CODES) & F.col("value").isNotNull()).distinct())
    labels = option_labels(spark, base)
    j = used.join(labels, (F.lower(used.attribute_code) == labels.o_code) & (used.value == labels.o_value), "left")
    return j.select("attribute_code", "value",
                    resolve_label(F.col("value"), F.col("o_label"), F.col("o_code").isNotNull()).alias("label"))


_LABELS_SQL = f"""
ol AS (SELECT lower(attribute_code) AS code, value, max(CASE WHEN {strip_sql('label')} <> '' THEN {strip_sql('label')} END) AS label
       FROM attribute_options GROUP BY 1, 2)"""

ATTRIBUTE_LABELS_SQL = f"""
WITH {LATEST_PRODUCTS_SQL}, {_LABELS_SQL},
u AS (SELECT DISTINCT a.attribute_code AS attribute_code, a.value AS value
      FROM (SELECT unnest(custom_attributes) AS a FROM lp)
      WHERE a.attribute_code IN ({", ".join(repr(c) for c in LABELLED_CODES)}) AND a.value IS NOT NULL)
SELECT u.attribute_code, u.value,
  CASE WHEN ol.code IS NULL THEN u.value WHEN ol.label IS NULL THEN 'Option ' || u.value ELSE ol.label END AS label
FROM u LEFT JOIN ol ON ol.code = lower(u.attribute_code) AND ol.value = u.value
"""


def variants(spark: SparkSession, base: str, p: DataFrame | None = None) -> DataFrame:
    """One row per kept variant: ``parent_id, child_id, sku, options``
    (array of code / label sorted by code), candidates missing a parent
    option dropped."""
    if p is None:
        p = _products(spark, base, ["sku", "type_id", "custom_attributes", "extension_attributes", "price",
                                    "currency", "weight", "name"])
    links = child_links(p)
    parents = p.select(F.col("id").alias("parent_id"),
                       F.array_distinct(F.transform("extension_attributes.configurable_product_options",
                                                    lambda o: o["attribute_code"])).alias("codes"))
    kids = p.select(F.col("id").alias("child_id"), F.col("sku").alias("child_sku"),
                    F.col("custom_attributes").alias("attrs"))
    cand = links.join(parents, "parent_id").join(kids, "child_id")
    picked = cand.select("parent_id", "child_id", "child_sku", F.size(F.coalesce("codes", F.array())).alias("n_codes"),
                         F.explode_outer("codes").alias("code"), "attrs")
    picked = picked.withColumn("value", F.try_element_at(F.filter(
        "attrs", lambda a: F.lower(a["attribute_code"]) == F.lower(F.col("code"))), F.lit(-1))["value"])
    labels = option_labels(spark, base)
    lab = picked.join(labels, (F.lower(picked.code) == labels.o_code) & (picked.value == labels.o_value), "left")
    lab = lab.withColumn("label", resolve_label(F.col("value"), F.col("o_label"), F.col("o_code").isNotNull()))
    grouped = lab.groupBy("parent_id", "child_id", "child_sku", "n_codes").agg(
        F.count_if(F.col("code").isNotNull() & F.col("value").isNotNull()).alias("found"),
        F.array_sort(F.collect_list(F.when(F.col("code").isNotNull(),
                                           F.struct(F.col("code"), F.col("label"))))).alias("options"))
    return (grouped.filter(F.col("found") == F.col("n_codes"))
            .select("parent_id", "child_id", strip(F.col("child_sku")).alias("sku"), "options"))


def product_variants(spark: SparkSession, base: str) -> DataFrame:
    """One target variant per existing child of each configurable product."""
    v = variants(spark, base)
    text = F.array_join(F.transform("options", lambda o: F.concat(o["code"], F.lit("="), o["label"])), ";")
    return v.select("parent_id", "child_id", "sku", text.alias("option_text"))


PRODUCT_VARIANTS_SQL = f"""
WITH {_KINDS_SQL}, {_LABELS_SQL},
pc AS (SELECT id AS parent_id, list_distinct(list_transform(extension_attributes.configurable_product_options,
          lambda o: o.attribute_code)) AS codes FROM lp),
cand AS (SELECT l.parent_id, l.child_id, c.sku, c.custom_attributes AS attrs, COALESCE(pc.codes, []) AS codes
         FROM links l JOIN pc ON pc.parent_id = l.parent_id JOIN lp c ON c.id = l.child_id),
opt AS (SELECT parent_id, child_id, unnest(codes) AS code, attrs FROM cand),
val AS (SELECT parent_id, child_id, code,
          list_filter(attrs, lambda a: lower(a.attribute_code) = lower(code))[-1].value AS value FROM opt),
lab AS (SELECT v.*, CASE WHEN ol.code IS NULL THEN v.value WHEN ol.label IS NULL THEN 'Option ' || v.value ELSE ol.label END AS label
        FROM val v LEFT JOIN ol ON ol.code = lower(v.code) AND ol.value = v.value),
agg AS (SELECT parent_id, child_id, count(*) FILTER (WHERE value IS NOT NULL) AS found,
          string_agg(code || '=' || label, ';' ORDER BY code, label) AS option_text FROM lab GROUP BY 1, 2)
SELECT c.parent_id, c.child_id, {strip_sql('c.sku')} AS sku, COALESCE(a.option_text, '') AS option_text
FROM cand c LEFT JOIN agg a ON a.parent_id = c.parent_id AND a.child_id = c.child_id
WHERE COALESCE(a.found, 0) = len(c.codes)
"""


# ---------------------------------------------------------------- options of configurable products


def choices(p: DataFrame, kept: DataFrame, labels: DataFrame) -> DataFrame:
    """``product_id, code, title, values``: what a shopper chooses from on each
    configurable product.  The values are those that the option lists and those
    that the product's variants (``kept``) show, as labels, so that every
    variant can be chosen."""
    listed = (p.filter(F.col("type_id") == "configurable")
              .select(F.col("id").alias("product_id"), F.explode("extension_attributes.configurable_product_options").alias("o"))
              .filter(F.col("o.attribute_code").isNotNull())
              .select("product_id", F.lower("o.attribute_code").alias("code"), F.coalesce("o.label", "o.attribute_code").alias("title"),
                      F.explode_outer("o.values").alias("v")).withColumn("value", F.col("v.value_index").cast("string")))
    shown = listed.join(labels, (listed.code == labels.o_code) & (listed.value == labels.o_value), "left").select(
        "product_id", "code", "title", F.when(F.col("value").isNotNull(), resolve_label(
            F.col("value"), F.col("o_label"), F.col("o_code").isNotNull())).alias("label"))
    of_variants = kept.select(F.col("parent_id").alias("product_id"), F.explode("options").alias("o")).select(
        "product_id", F.lower("o.code").alias("code"), F.lit(None).cast("string").alias("title"), F.col("o.label").alias("label"))
    return (shown.unionByName(of_variants).groupBy("product_id", "code")
            .agg(F.max("title").alias("title"), F.array_sort(F.collect_set("label")).alias("values"))
            .filter(F.size("values") > 0))


def configurable_options(spark: SparkSession, base: str) -> DataFrame:
    """The options of each configurable product, with readable values that cover its variants."""
    p = _products(spark, base, ["sku", "type_id", "custom_attributes", "extension_attributes"])
    return choices(p, variants(spark, base, p), option_labels(spark, base)).select(
        "product_id", F.col("code").alias("attribute_code"), "title", F.array_join("values", "|").alias("option_values"))


CONFIGURABLE_OPTIONS_SQL = f"""
WITH {LATEST_PRODUCTS_SQL}, {_LABELS_SQL},
o AS (SELECT id, unnest(extension_attributes.configurable_product_options) AS o FROM lp WHERE type_id = 'configurable'),
listed AS (SELECT id, lower(o.attribute_code) AS code, CAST(unnest(o.values).value_index AS VARCHAR) AS value FROM o),
shown AS (
  SELECT id, l.code, CASE WHEN ol.code IS NULL THEN l.value WHEN ol.label IS NULL THEN 'Option ' || l.value ELSE ol.label END AS label
  FROM listed l LEFT JOIN ol ON ol.code = l.code AND ol.value = l.value WHERE l.value IS NOT NULL
  UNION ALL
  SELECT parent_id, lower(split_part(x, '=', 1)), substr(x, instr(x, '=') + 1)
  FROM (SELECT parent_id, unnest(string_split(option_text, ';')) AS x FROM ({PRODUCT_VARIANTS_SQL}) WHERE option_text <> '')
)
SELECT s.id AS product_id, s.code AS attribute_code, t.title, string_agg(DISTINCT s.label, '|' ORDER BY s.label) AS option_values
FROM shown s JOIN (SELECT id, lower(o.attribute_code) AS code, max(COALESCE(o.label, o.attribute_code)) AS title FROM o GROUP BY 1, 2) t
  ON t.id = s.id AND t.code = s.code
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- images, prices, text


def image_list(entries: Column) -> Column:
    """Kept gallery entries ordered by position (ties in list order), as
    structs (rank, url, alt, position)."""
    tagged = F.transform(entries, lambda e, i: F.struct(
        F.coalesce(e["position"], F.lit(0)).alias("position"), i.alias("i"), e["file"].alias("file"),
        e["label"].alias("label")))
    kept = F.array_sort(F.filter(tagged, lambda e: e["file"].isNotNull() & (e["file"] != "")))

    def url(f: Column) -> Column:
        return F.when(f.startswith("http://") | f.startswith("https://") | f.startswith("/"), f).otherwise(
            F.concat(F.lit(MEDIA_PREFIX), f))

    return F.transform(kept, lambda e, i: F.struct(
        (i + 1).alias("rank"), url(e["file"]).alias("url"), F.coalesce(e["label"], F.lit("")).alias("alt"),
        e["position"].alias("position")))


def product_images(spark: SparkSession, base: str) -> DataFrame:
    """Gallery entries as target image URLs in display order."""
    p = _products(spark, base, ["media_gallery_entries"])
    return (p.select(F.col("id").alias("product_id"), F.explode(image_list(F.col("media_gallery_entries"))).alias("m"))
            .select("product_id", F.col("m.rank").cast("int").alias("rank"), "m.url", "m.alt",
                    F.col("m.position").cast("int").alias("position"),
                    (F.col("m.rank") == 1).alias("is_thumbnail")))


PRODUCT_IMAGES_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
e AS (SELECT id, unnest(media_gallery_entries) AS e, generate_subscripts(media_gallery_entries, 1) AS i FROM lp),
k AS (SELECT id, e.file AS file, COALESCE(e.label, '') AS alt, COALESCE(e.position, 0) AS position, i FROM e
      WHERE e.file IS NOT NULL AND e.file <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY position, i) AS rank FROM k)
SELECT id AS product_id, CAST(rank AS INTEGER) AS rank,
  CASE WHEN starts_with(file, 'http://') OR starts_with(file, 'https://') OR starts_with(file, '/') THEN file
       ELSE '{MEDIA_PREFIX}' || file END AS url,
  alt, CAST(position AS INTEGER) AS position, rank = 1 AS is_thumbnail
FROM r
"""


def currency_code(c: Column) -> Column:
    return F.coalesce(F.lower(c), F.lit("usd"))


def product_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each product price in minor units with a lower-case currency."""
    p = _products(spark, base, ["price", "currency"])
    cc = currency_code(F.col("currency"))
    return p.select(F.col("id").alias("product_id"), cc.alias("currency_code"),
                    money.price_to_minor_units(F.col("price"), cc).alias("amount"),
                    F.coalesce(F.col("price").between(PRICE_MIN, PRICE_MAX), F.lit(False)).alias("price_valid"))


PRODUCT_PRICES_SQL = f"""
WITH {LATEST_PRODUCTS_SQL}
SELECT id AS product_id, COALESCE(lower(currency), 'usd') AS currency_code,
  COALESCE(CAST(trunc(CASE WHEN COALESCE(lower(currency), 'usd') = 'usd' THEN CAST(price AS DECIMAL(38,4)) * 100
                           ELSE price END) AS BIGINT), 0) AS amount,
  COALESCE(price BETWEEN {PRICE_MIN} AND {PRICE_MAX}, false) AS price_valid
FROM lp
"""


def description_sources(attrs: Column) -> tuple[Column, Column]:
    desc = F.coalesce(last_attribute(attrs, "description"), F.col("description"))
    short = F.coalesce(last_attribute(attrs, "short_description"), F.col("short_description"))
    return desc, short


def product_description_text(spark: SparkSession, base: str) -> DataFrame:
    """Plain-text description and subtitle from HTML, preferring the
    attribute copies."""
    p = _products(spark, base, ["custom_attributes", "description", "short_description"])
    desc, short = description_sources(F.col("custom_attributes"))
    return p.select(F.col("id").alias("product_id"), html_to_lines(desc).alias("description"),
                    html_to_lines(short).alias("subtitle"))


def product_clean_description(spark: SparkSession, base: str) -> DataFrame:
    """Product descriptions as one line of text without sales phrases."""
    p = _products(spark, base, ["description"]).filter(F.col("description").isNotNull())
    flat = html_to_flat_text(F.col("description"), ["script", "style"])
    return p.select(F.col("id").alias("product_id"), remove_sales_phrases(flat).alias("clean"))


# ---------------------------------------------------------------- categories and SKUs


def source_category_ids() -> Column:
    links = F.transform("extension_attributes.category_links", lambda link: link["category_id"])
    return F.coalesce(F.col("category_ids"), links)


def product_category_ids(spark: SparkSession, base: str, p: DataFrame, category_map: DataFrame | None = None) -> DataFrame:
    """``product_id, target_category_id`` for mapped category references."""
    tmap = target_category_map(spark, base) if category_map is None else category_map
    refs = p.select(F.col("id").alias("product_id"), F.explode(source_category_ids()).alias("cid"))
    return (refs.join(tmap, as_text(refs.cid) == tmap.source_key)
            .select("product_id", F.col("target_id").alias("target_category_id")).distinct())


def product_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each product's category references resolved to target categories."""
    return product_category_ids(spark, base, _products(spark, base, ["category_ids", "extension_attributes"]))


PRODUCT_CATEGORIES_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
tm AS (SELECT metadata['source_id'] AS k, min(id) AS tid FROM dest_categories WHERE metadata['source_id'] IS NOT NULL GROUP BY 1),
r AS (SELECT id, unnest(COALESCE(category_ids, list_transform(extension_attributes.category_links, lambda l: l.category_id))) AS cid FROM lp)
SELECT DISTINCT r.id AS product_id, tm.tid AS target_category_id FROM r JOIN tm ON CAST(r.cid AS VARCHAR) = tm.k
"""


def sku_index_of(target_products: DataFrame) -> DataFrame:
    """Every non-empty variant SKU on the target -> holding product."""
    v = (target_products.select("id", F.explode("variants.sku").alias("sku"))
         .filter(F.col("sku").isNotNull() & (F.col("sku") != "")))
    return v.groupBy("sku").agg(F.min("id").alias("product_id"), F.count_distinct("id").alias("holders"))


def sku_index(spark: SparkSession, base: str) -> DataFrame:
    """Every SKU present on the target, indexed to the product holding it."""
    return sku_index_of(tables.target(spark, base, "dest_products", ["id", "variants"]))


SKU_INDEX_SQL = """
WITH v AS (SELECT id, unnest(variants).sku AS sku FROM dest_products)
SELECT sku, min(id) AS product_id, count(DISTINCT id) AS holders FROM v WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku
"""


def sku_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Every product SKU restricted to the target's allowed characters."""
    p = _products(spark, base, ["sku"])
    c = clean_sku(F.col("sku"))
    return p.select(F.col("id").alias("product_id"), c.alias("clean_sku"),
                    F.coalesce(c != F.col("sku"), F.lit(False)).alias("changed"))


SKU_CLEANING_SQL = f"""
WITH {LATEST_PRODUCTS_SQL}
SELECT id AS product_id, regexp_replace(sku, '[^A-Za-z0-9_-]', '', 'g') AS clean_sku,
  COALESCE(regexp_replace(sku, '[^A-Za-z0-9_-]', '', 'g') <> sku, false) AS changed
FROM lp
"""


def sku_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Clean SKUs used by more than one source product."""
    p = _products(spark, base, ["sku"])
    c = p.select("id", clean_sku(F.col("sku")).alias("sku")).filter(F.col("sku").isNotNull() & (F.col("sku") != ""))
    return (c.groupBy("sku").agg(F.count_distinct("id").alias("products"), F.min("id").alias("first_id"))
            .filter(F.col("products") >= 2))


SKU_UNIQUENESS_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
c AS (SELECT id, regexp_replace(sku, '[^A-Za-z0-9_-]', '', 'g') AS sku FROM lp)
SELECT sku, count(DISTINCT id) AS products, min(id) AS first_id FROM c WHERE sku IS NOT NULL AND sku <> ''
GROUP BY sku HAVING count(DISTINCT id) >= 2
"""


def product_check_list() -> Column:
    sku = strip(F.col("sku"))
    bad_sku = (sku.isNull() | (sku == "") | (F.char_length(sku) > SKU_MAX_LEN) | sku.rlike(r"[^A-Za-z0-9_.-]"))
    price = F.col("price")
    return F.array_compact(F.array(
        F.when(bad_sku, F.lit("invalid_sku")),
        F.when(price.isNull() | (price < PRICE_MIN) | (price > PRICE_MAX), F.lit("invalid_price")),
        F.when(is_blank(F.col("name")), F.lit("missing_title")),
        F.when(F.char_length("name") > NAME_MAX_LEN, F.lit("name_too_long")),
    ))


def product_validation(spark: SparkSession, base: str) -> DataFrame:
    """One row per product and failed check."""
    p = _products(spark, base, ["sku", "price", "name"])
    return p.select(F.col("id").alias("product_id"), F.explode(product_check_list()).alias("check"))


PRODUCT_VALIDATION_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
s AS (SELECT id, {strip_sql('sku')} AS sku, price, name FROM lp)
SELECT id AS product_id, 'invalid_sku' AS "check" FROM s
  WHERE sku IS NULL OR sku = '' OR length(sku) > {SKU_MAX_LEN} OR regexp_matches(sku, '[^A-Za-z0-9_.-]')
UNION ALL SELECT id, 'invalid_price' FROM s WHERE price IS NULL OR price < {PRICE_MIN} OR price > {PRICE_MAX}
UNION ALL SELECT id, 'missing_title' FROM s WHERE name IS NULL OR {strip_sql('name')} = ''
UNION ALL SELECT id, 'name_too_long' FROM s WHERE length(name) > {NAME_MAX_LEN}
"""


# ---------------------------------------------------------------- lookup by SKU

# SKUs looked up by default.
DEFAULT_LOOKUP_SKUS = (" GC-0050 ", "DUS-TOTE-00000002", "NO-SUCH-SKU", "GC-0050", "", None)
# Distinct SKUs expected in one file of the lookup tables; sizes their Bloom filters.
SKUS_PER_FILE = 1_000_000


def write_sku_tables(spark: SparkSession, base: str, out: str) -> None:
    """Write which products hold each trimmed SKU, in the source and on the target, with Bloom
    filters, so that a lookup skips the parts of the tables without the SKUs it wants."""
    source = _products(spark, base, ["sku", "type_id"]).select(strip("sku").alias("sku"), F.col("id").alias("source_id"), "type_id")
    held = tables.target(spark, base, "dest_products", ["id", "variants"]).select("id", F.explode("variants.sku").alias("sku"))
    for name, rows in (("source", source), ("target", unique_lookup(held, strip("sku"), "id", "sku", "target_id"))):
        (rows.write.mode("errorifexists").option("parquet.bloom.filter.enabled#sku", "true")
         .option("parquet.bloom.filter.expected.ndv#sku", str(SKUS_PER_FILE)).parquet(f"{out}/{name}"))


def product_lookup(spark: SparkSession, base: str, skus=DEFAULT_LOOKUP_SKUS, sku_tables: str | None = None) -> DataFrame:
    """The source products with each of ``skus`` and a target product that holds it.

    SKUs are compared trimmed; null and blank ones are ignored.  A SKU without a source product
    has one row.  ``sku_tables`` is a folder that ``write_sku_tables`` wrote; without one it is
    written first.
    """
    if sku_tables is None:
        sku_tables = run_folder(spark, "sku-tables")
        write_sku_tables(spark, base, sku_tables)
    given = spark.createDataFrame([(s,) for s in skus], "given string").select(strip("given").alias("sku")).filter("sku <> ''").distinct()
    wanted = [s.strip() for s in skus if s and s.strip()]
    source, held = (spark.read.parquet(f"{sku_tables}/{name}").filter(F.col("sku").isin(wanted)) for name in ("source", "target"))
    return given.join(source, "sku", "left").join(held, "sku", "left").select("sku", "source_id", "type_id", "target_id")


PRODUCT_LOOKUP_SQL = f"""
WITH {LATEST_PRODUCTS_SQL},
g AS (SELECT unnest({[s.strip() for s in dict.fromkeys(DEFAULT_LOOKUP_SKUS[:3])]}) AS sku),
t AS (SELECT {strip_sql('sku')} AS sku, min(id) AS id FROM (SELECT id, unnest(variants).sku AS sku FROM dest_products) GROUP BY 1)
SELECT g.sku, lp.id AS source_id, lp.type_id, t.id AS target_id
FROM g LEFT JOIN lp ON {strip_sql('lp.sku')} = g.sku LEFT JOIN t ON t.sku = g.sku
"""


# ---------------------------------------------------------------- plan


def product_plan(spark: SparkSession, base: str) -> DataFrame:
    """Product plan: children become variants of their parent; one row per
    other product with its clean SKU; repeated SKUs after the first id are
    'duplicate', empty SKUs 'failed'.  A product is on the target where its
    source id is recorded, else where its SKU is a variant's, and gets
    'update'; the rest get 'create'."""
    p = _products(spark, base, ["sku", "name", "type_id", "status", "price", "currency", "weight",
                                "extension_attributes", "custom_attributes", "url_key", "created_at"])
    k = product_kinds(p).filter(F.col("kind") != "child").withColumn("clean_sku", clean_sku(F.col("sku")))
    firsts = (k.filter(F.col("clean_sku") != "").groupBy(F.col("clean_sku").alias("f_sku"))
              .agg(F.min("id").alias("first_id")))
    target = tables.target(spark, base, "dest_products", ["id", "variants", "metadata"])
    idx = sku_index_of(target).select(F.col("sku").alias("t_sku"), F.col("product_id").alias("by_sku"))
    known = id_map_by_metadata(target, "source_id", "t_source", "by_id")
    j = (k.join(firsts, k.clean_sku == firsts.f_sku, "left")
         .join(known, as_text(k.id) == known.t_source, "left")
         .join(idx, k.clean_sku == idx.t_sku, "left").withColumn("t_product", F.coalesce("by_id", "by_sku")))
    empty = F.col("clean_sku").isNull() | (F.col("clean_sku") == "")
    action = (F.when(empty, F.lit("failed")).when(F.col("id") != F.col("first_id"), F.lit("duplicate"))
              .when(F.col("t_product").isNotNull(), F.lit("update")).otherwise(F.lit("create")))
    vc = F.when(F.col("type_id") == "configurable", F.col("children")).otherwise(F.lit(1)).cast("int")
    return j.select(F.col("id").alias("source_id"), F.col("clean_sku").alias("sku"), "type_id",
                    vc.alias("variant_count"), action.alias("action"),
                    F.when(action == "update", F.col("t_product")).alias("target_id"), "kind", "name", "status",
                    "url_key", "created_at", "updated_at")


def plan_stats(plan: DataFrame) -> DataFrame:
    """Planned products per kind and action, with the variants that they bring."""
    return plan.groupBy("kind", "action").agg(F.count(F.lit(1)).alias("products"), F.sum("variant_count").alias("variants"))


PRODUCT_SYNC_SQL = f"""
WITH {_KINDS_SQL},
k AS (SELECT *, regexp_replace(sku, '[^A-Za-z0-9_-]', '', 'g') AS csku FROM kinds WHERE kind <> 'child'),
f AS (SELECT csku, min(id) AS fid FROM k WHERE csku <> '' GROUP BY csku),
idx AS (SELECT sku, min(id) AS pid FROM (SELECT id, unnest(variants).sku AS sku FROM dest_products)
        WHERE sku IS NOT NULL AND sku <> '' GROUP BY sku),
known AS (SELECT metadata['source_id'] AS sid, min(id) AS pid FROM dest_products WHERE metadata['source_id'] IS NOT NULL GROUP BY 1)
SELECT k.id AS source_id, k.csku AS sku, k.type_id,
  CAST(CASE WHEN k.type_id = 'configurable' THEN k.children ELSE 1 END AS INTEGER) AS variant_count,
  CASE WHEN k.csku IS NULL OR k.csku = '' THEN 'failed' WHEN k.id <> f.fid THEN 'duplicate'
       WHEN COALESCE(known.pid, idx.pid) IS NOT NULL THEN 'update' ELSE 'create' END AS action,
  CASE WHEN k.csku IS NULL OR k.csku = '' OR k.id <> f.fid THEN NULL ELSE COALESCE(known.pid, idx.pid) END AS target_id
FROM k LEFT JOIN f ON f.csku = k.csku LEFT JOIN idx ON idx.sku = k.csku LEFT JOIN known ON known.sid = CAST(k.id AS VARCHAR)
"""


def product_stats(spark: SparkSession, base: str) -> DataFrame:
    """Products per kind and the variants the migration would create."""
    p = _products(spark, base, ["sku", "type_id", "custom_attributes", "extension_attributes"])
    kinds = product_kinds(p)
    per_parent = variants(spark, base, p).groupBy("parent_id").agg(F.count(F.lit(1)).alias("nv"))
    j = kinds.join(per_parent, kinds.id == per_parent.parent_id, "left")
    v = (F.when(F.col("kind") == "configurable", F.coalesce(F.col("nv"), F.lit(0)))
         .when(F.col("kind") == "child", F.lit(0)).otherwise(F.lit(1)))
    return j.groupBy("kind").agg(F.count(F.lit(1)).alias("products"), F.sum(v).cast("bigint").alias("variants"))


PRODUCT_STATS_SQL = f"""
WITH {_KINDS_SQL},
v AS (SELECT parent_id, count(*) AS n FROM ({PRODUCT_VARIANTS_SQL}) GROUP BY parent_id)
SELECT kind, count(*) AS products,
  CAST(sum(CASE WHEN kind = 'configurable' THEN COALESCE(v.n, 0) WHEN kind = 'child' THEN 0 ELSE 1 END) AS BIGINT)
    AS variants
FROM kinds LEFT JOIN v ON v.parent_id = kinds.id
GROUP BY kind
"""


def delete_by_sku(spark: SparkSession, base: str, skus=DEFAULT_DELETE_SKUS) -> DataFrame:
    """Delete plan for target products holding any of the given SKUs."""
    t = tables.target(spark, base, "dest_products", ["id", "variants"])
    wanted = F.array(*[F.lit(s) for s in skus])
    return (t.filter(F.exists("variants", lambda v: F.array_contains(wanted, v["sku"])))
            .select(F.col("id").alias("product_id"), F.lit("delete").alias("action")))


DELETE_BY_SKU_SQL = f"""
SELECT id AS product_id, 'delete' AS action FROM dest_products
WHERE len(list_filter(variants, lambda v: v.sku IN ({", ".join(repr(s) for s in DEFAULT_DELETE_SKUS)}))) > 0
"""


# ---------------------------------------------------------------- full document


def options_by_title(options: Column, choices: Column) -> Column:
    """Variant options (code, label) as a map from the title that the product
    gives the option to the label; the first of equal titles holds."""
    titled = F.transform(options, lambda o: F.struct(
        F.get(F.filter(choices, lambda c: c["code"] == F.lower(o["code"])), 0)["title"].alias("title"), o["label"].alias("label")))
    return F.map_from_entries(once(titled, lambda every: F.filter(every, lambda o, i: ~F.exists(
        F.slice(every, F.lit(1), i), lambda before: before["title"] == o["title"]))))


def product_documents(spark: SparkSession, base: str, prefix: str = DEFAULT_META_PREFIX,
                      category_map: DataFrame | None = None, run_time: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Complete nested target product documents: title, handle, status,
    text, images and thumbnail, categories, options, variants with prices,
    and metadata.  Configurable parents carry one variant per kept child and
    the options of ``configurable_options``; other products, and parents
    without a usable child, carry one default variant.  ``category_map`` says where
    categories are on the target (default: as the target has them now).
    ``run_time`` and ``batch_id`` are recorded in the metadata."""
    p = _products(spark, base, ["sku", "name", "type_id", "status", "price", "currency", "weight", "url_key",
                                "description", "short_description", "custom_attributes", "media_gallery_entries",
                                "category_ids", "extension_attributes", "created_at", "updated_at"])
    kinds = product_kinds(p).filter(F.col("kind") != "child")
    prices = p.select(F.col("id").alias("pid"), F.array(F.struct(
        currency_code(F.col("currency")).alias("currency_code"),
        money.price_to_minor_units(F.col("price"), currency_code(F.col("currency"))).alias("amount"))).alias("prices"),
        "weight", F.coalesce(strip("name"), F.lit("Variant")).alias("variant_title"))
    kept = variants(spark, base, p)
    chosen = choices(p, kept, option_labels(spark, base)).groupBy(F.col("product_id").alias("chooser")).agg(
        F.array_sort(F.collect_list(F.struct("code", "title", "values"))).alias("choices"))
    v = kept.join(prices, F.col("child_id") == F.col("pid"))
    child_variants = v.groupBy("parent_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("child_id").alias("source_id"), F.col("variant_title").alias("title"), F.col("sku").alias("sku"), F.col("prices"),
        F.col("weight"), "options")),
        lambda a, b: F.when(a["source_id"] < b["source_id"], -1).when(a["source_id"] > b["source_id"], 1).otherwise(0))
        .alias("child_variants"))
    cats = product_category_ids(spark, base, p, category_map).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("target_category_id").alias("id")))).alias("categories"))
    desc, short = description_sources(F.col("custom_attributes"))
    images, options = F.col("image_list"), F.col("own_options")
    default_variant = F.array(F.struct(
        F.col("id").alias("source_id"), F.coalesce(strip("name"), F.lit("Default Variant")).alias("title"),
        clean_sku(F.col("sku")).alias("sku"),
        F.array(F.struct(currency_code(F.col("currency")).alias("currency_code"),
                         money.price_to_minor_units(F.col("price"), currency_code(F.col("currency"))).alias("amount")))
        .alias("prices"),
        F.col("weight"),
        F.map_from_entries(F.transform(options, lambda o: F.struct(o["title"], F.get(o["values"], 0)))).alias("options")))
    j = (kinds.join(child_variants, kinds.id == child_variants.parent_id, "left")
         .join(cats, kinds.id == cats.product_id, "left").join(chosen, kinds.id == chosen.chooser, "left")
         .withColumns({"image_list": image_list(F.col("media_gallery_entries")), "own_options": option_lists(F.col("custom_attributes"))}))
    none = F.array().cast(chosen.schema["choices"].dataType)
    own_variants = F.transform("child_variants", lambda v: v.withField("options", options_by_title(v["options"], F.coalesce("choices", none))))
    own = text_map({f"{prefix}{k}": c for k, c in {
        "id": F.col("id"), "type": F.col("type_id"), "created_at": F.col("created_at"), "updated_at": F.col("updated_at")}.items()}
        | {"migrated_at": F.lit(run_time), "migration_batch_id": F.lit(batch_id)})
    attributes = F.map_from_entries(metadata_entries(F.col("custom_attributes"), prefix))
    # The product's own id, type and times take the place of attributes with those codes.
    meta = once(own, lambda o: F.map_concat(F.map_filter(attributes, lambda k, _: ~F.map_contains_key(o, k)), o))
    return j.select(
        F.col("id").alias("source_id"),
        F.col("name").alias("title"),
        slugify(F.when(is_blank(F.col("url_key")), F.col("name")).otherwise(F.col("url_key"))).alias("handle"),
        F.when(F.col("status") == 1, F.lit("published")).otherwise(F.lit("draft")).alias("status"),
        html_to_lines(desc).alias("description"),
        html_to_lines(short).alias("subtitle"),
        F.get(images, 0)["url"].alias("thumbnail"),
        F.transform(images, lambda i: F.struct(i["url"], i["alt"], i["position"])).alias("images"),
        F.coalesce("categories", F.array()).alias("categories"),
        F.when(F.col("child_variants").isNotNull(), F.transform(F.coalesce("choices", none), lambda c: F.struct(c["title"], c["values"])))
        .otherwise(F.transform(options, lambda o: F.struct(o["title"], o["values"])))
        .alias("options"),
        F.coalesce(own_variants, default_variant).alias("variants"),
        F.col("kind").isin("bundle", "grouped").alias("needs_review"),
        meta.alias("metadata"),
    )


def with_option_fallback(docs: DataFrame, fallback=(), enabled: bool = True) -> DataFrame:
    """Give documents without options the fallback option list (one
    'Default' option when the list is empty; 'Default' for an option without
    values) and set every variant's options to the first values."""
    if not enabled:
        return docs
    options = [(title, tuple(values) or ("Default",)) for title, values in (fallback or (("Default", ()),))]
    listed = F.array(*[F.struct(F.lit(t).alias("title"), F.array(*[F.lit(v) for v in vals]).alias("values"))
                       for t, vals in options])
    firsts = F.create_map(*[x for t, vals in options for x in (F.lit(t), F.lit(vals[0]))])
    none = F.coalesce(F.size("options"), F.lit(0)) <= 0
    return (docs.withColumn("variants", F.when(none, F.transform("variants", lambda v: v.withField("options", firsts)))
                            .otherwise(F.col("variants")))
            .withColumn("options", F.when(none, listed).otherwise(F.col("options"))))


def product_full_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Each source product as its complete nested target document, with
    fallback options for products that have none."""
    return with_option_fallback(product_documents(spark, base))
