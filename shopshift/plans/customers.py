"""Customer and address jobs: mapping, validation, routing, matching by
e-mail, the customer / address plans and applying the customer plan.

Customers are matched to target customers by cleaned e-mail; addresses are
matched within the target customer by the stored source address id, else by
a normalised street / city / post code / country key.  All matches are
many-to-one equi-joins against lookup sides reduced to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.functions import contact
from shopshift.functions.mapping import Field, Spec, map_fields
from shopshift.functions.text import is_blank, strip, title_case, to_boolean
from shopshift.operators import ids
from shopshift.operators.match import as_text, first_of, unique_lookup
from shopshift.operators.ordering import with_position
from shopshift.operators.quarantine import errors_from_checks, read_quarantine, to_quarantine
from shopshift.plans.orders import strip_sql
from shopshift.session import run_folder
from shopshift.sources import sinks, tables

# Domain selected by default by the domain filter.
DEFAULT_DOMAIN = "example.com"
# Page shown by default by the paging export.
DEFAULT_PAGE, DEFAULT_PAGE_SIZE = 2, 100
# Substrings of e-mail addresses that look like test accounts.
TEST_EMAIL_MARKERS = ("test.com", "example.com", "fake.com")
# Customer group of business accounts, which need company and tax number.
BUSINESS_GROUP = 2
# Customer checks that send a customer to quarantine.
BLOCKING_CHECKS = ("missing_email", "missing_firstname", "missing_lastname", "invalid_email")

CUSTOMER_COLUMNS = ["email", "firstname", "lastname", "company", "telephone", "phone", "group_id", "taxvat"]


def _customers(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return tables.customers(spark, base, CUSTOMER_COLUMNS if cols is None else cols)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def source_phone(telephone: Column, phone: Column) -> Column:
    """telephone, else phone (an empty telephone counts as missing)."""
    return F.coalesce(F.when(telephone != "", telephone), phone)


# ---------------------------------------------------------------- mapping


def map_customers(c: DataFrame) -> DataFrame:
    return c.select(
        F.col("id").alias("source_id"),
        contact.clean_email(F.col("email")).alias("email"),
        strip(F.col("firstname")).alias("first_name"),
        strip(F.col("lastname")).alias("last_name"),
        F.col("company").alias("company_name"),
        contact.clean_phone(source_phone(F.col("telephone"), F.col("phone"))).alias("phone"),
        F.col("group_id").cast("int").alias("group_id"),
    )


def customer_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Source customers mapped to target customer fields."""
    return map_customers(_customers(spark, base))


CUSTOMER_MAPPING_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM shop_customers),
p AS (SELECT *, regexp_replace(CASE WHEN telephone <> '' THEN telephone ELSE phone END, '[^\\p{{Nd}}+]', '', 'g') AS kept FROM c),
q AS (SELECT *, regexp_replace(kept, '^0+', '') AS bare FROM p),
r AS (SELECT *, CASE WHEN starts_with(kept, '+') THEN kept
                     WHEN length(bare) = 10 THEN '+1' || bare
                     WHEN length(bare) = 11 AND starts_with(bare, '1') THEN '+' || bare
                     ELSE bare END AS ph FROM q)
SELECT id AS source_id, lower({strip_sql('email')}) AS email, {strip_sql('firstname')} AS first_name,
  {strip_sql('lastname')} AS last_name, company AS company_name, CASE WHEN ph <> '' THEN ph END AS phone,
  CAST(group_id AS INTEGER) AS group_id
FROM r
"""


def name_title_case(spark: SparkSession, base: str) -> DataFrame:
    """Customer names trimmed and put in title case."""
    c = _customers(spark, base, ["firstname", "lastname"])
    return c.select(F.col("id").alias("source_id"),
                    title_case(strip(F.col("firstname"))).alias("first_name"),
                    title_case(strip(F.col("lastname"))).alias("last_name"))


def boolean_flags(spark: SparkSession, base: str) -> DataFrame:
    """The free-text newsletter flag of each customer read as a boolean."""
    c = _customers(spark, base, ["custom_attributes"])
    flags = F.filter(F.col("custom_attributes"), lambda a: a["attribute_code"] == "newsletter")
    return (c.select(F.col("id").alias("source_id"), flags.alias("f")).filter(F.size("f") > 0)
            .select("source_id", to_boolean(F.try_element_at(F.col("f"), F.lit(-1))["value"]).alias("value")))


BOOLEAN_FLAGS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM shop_customers),
f AS (SELECT id, list_filter(custom_attributes, lambda a: a.attribute_code = 'newsletter') AS f FROM c),
v AS (SELECT id, lower({strip_sql('f[len(f)].value')}) AS v FROM f WHERE len(f) > 0)
SELECT id AS source_id, COALESCE(v IN ('true', 'yes', '1', 'y', 'on') OR TRY_CAST(v AS DOUBLE) <> 0, false) AS value FROM v
"""


def deterministic_target_ids(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The id each source customer gets on the target, the same on every run,
    written as an id map to ``out/id_maps``."""
    c = tables.read_table(spark, base, "shop_customers", [F.col("id").alias("source_id")]).distinct()
    id_map = c.select(F.lit("customer").alias("entity"), "source_id", ids.target_id("customer", F.col("source_id")).alias("target_id"))
    return sinks.write_parquet(id_map, f"{out or run_folder(spark, 'customer-ids')}/id_maps").select("source_id", "target_id")


DETERMINISTIC_TARGET_IDS_SQL = """
SELECT DISTINCT id AS source_id, 'cus_' || sha256('customer:' || CAST(id AS VARCHAR)) AS target_id FROM shop_customers
"""


def domain_filter(spark: SparkSession, base: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Customers whose cleaned e-mail belongs to ``domain``."""
    c = _customers(spark, base, ["email"])
    email = contact.clean_email(F.col("email"))
    return (c.select(F.col("id").alias("source_id"), email.alias("email"))
            .filter((F.instr("email", "@") > 0) & (F.substring_index("email", "@", -1) == domain.lower())))


DOMAIN_FILTER_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) id, lower({strip_sql('email')}) AS email FROM shop_customers)
SELECT id AS source_id, email FROM c
WHERE contains(email, '@') AND reverse(split_part(reverse(email), '@', 1)) = '{DEFAULT_DOMAIN}'
"""


def page_slice(spark: SparkSession, base: str, page: int = DEFAULT_PAGE, size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` customers in id order."""
    c = tables.read_table(spark, base, "shop_customers", ["id"]).distinct()
    lo, hi = (page - 1) * size + 1, page * size
    return (with_position(c, "id").filter(F.col("position").between(lo, hi))
            .select(F.col("id").alias("source_id"), F.col("position").cast("bigint")))


PAGE_SLICE_SQL = f"""
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) AS position FROM (SELECT DISTINCT id FROM shop_customers))
SELECT id AS source_id, position FROM p
WHERE position BETWEEN {(DEFAULT_PAGE - 1) * DEFAULT_PAGE_SIZE + 1} AND {DEFAULT_PAGE * DEFAULT_PAGE_SIZE}
"""


# ---------------------------------------------------------------- validation


def customer_check_list(c: DataFrame) -> Column:
    """Names of the failed customer checks of one row."""
    email, ph = F.col("email"), source_phone(F.col("telephone"), F.col("phone"))
    digits = contact.phone_digit_count(ph)
    business = (F.col("group_id") == BUSINESS_GROUP) & (~_nonempty(F.col("company")) | ~_nonempty(F.col("taxvat")))
    return F.array_compact(F.array(
        F.when(is_blank(email), F.lit("missing_email")),
        F.when(is_blank(F.col("firstname")), F.lit("missing_firstname")),
        F.when(is_blank(F.col("lastname")), F.lit("missing_lastname")),
        F.when(_nonempty(email) & ~contact.email_valid(email), F.lit("invalid_email")),
        F.when(_nonempty(ph) & ((digits < 10) | (digits > 15)), F.lit("invalid_phone")),
        F.when(business, F.lit("business_rule")),
    ))


def customer_checks(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer and failed check."""
    c = _customers(spark, base)
    return c.select(F.col("id").alias("source_id"), F.explode(customer_check_list(c)).alias("check"))


def quarantine_by_checks(rows: DataFrame, entity: str, checks: Column, out: str) -> DataFrame:
    """Append the rows that fail a check to ``out/quarantine`` with their
    failed checks, and return those quarantined rows."""
    failed = rows.withColumn("_checks", checks).filter(F.size("_checks") > 0)
    held = to_quarantine(failed, entity, errors_from_checks(F.col("_checks")), out.rsplit("/", 1)[-1], operation="validate",
                         record_cols=rows.columns)
    sinks.append_parquet(held, f"{out}/quarantine", ["entity_type"])
    return read_quarantine(rows.sparkSession, f"{out}/quarantine")


def failed_checks(held: DataFrame, key: str, name: str) -> DataFrame:
    """One row per quarantined record and failed check."""
    return held.select(F.get_json_object("source_data", f"$.{key}").cast("bigint").alias(name), F.explode("errors.field").alias("check"))


def customer_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine the customers with a failed check, and return one row per
    customer and failed check."""
    c = _customers(spark, base)
    held = quarantine_by_checks(c, "customer", customer_check_list(c), out or run_folder(spark, "customer-validation"))
    return failed_checks(held, "id", "source_id")


_CUSTOMER_CHECKS_SQL = f"""
c AS (SELECT DISTINCT ON (id) * FROM shop_customers),
ph AS (SELECT *, CASE WHEN telephone <> '' THEN telephone ELSE phone END AS p FROM c),
checks AS (
  SELECT id, 'missing_email' AS "check" FROM c WHERE email IS NULL OR {strip_sql('email')} = ''
  UNION ALL SELECT id, 'missing_firstname' FROM c WHERE firstname IS NULL OR {strip_sql('firstname')} = ''
  UNION ALL SELECT id, 'missing_lastname' FROM c WHERE lastname IS NULL OR {strip_sql('lastname')} = ''
  UNION ALL SELECT id, 'invalid_email' FROM c
    WHERE email IS NOT NULL AND email <> '' AND NOT regexp_full_match(email, '{contact.EMAIL_PATTERN[1:-1]}')
  UNION ALL SELECT id, 'invalid_phone' FROM ph
    WHERE p IS NOT NULL AND p <> '' AND (length(regexp_replace(p, '[^\\p{{Nd}}]', '', 'g')) < 10
                                        OR length(regexp_replace(p, '[^\\p{{Nd}}]', '', 'g')) > 15)
  UNION ALL SELECT id, 'business_rule' FROM c
    WHERE group_id = {BUSINESS_GROUP} AND (company IS NULL OR company = '' OR taxvat IS NULL OR taxvat = '')
)"""

CUSTOMER_VALIDATION_SQL = f"""
WITH {_CUSTOMER_CHECKS_SQL}
SELECT id AS source_id, "check" FROM checks
"""


def customer_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Warnings only: test-looking e-mail domains and business accounts
    lacking company data."""
    c = _customers(spark, base, ["email", "group_id", "company", "taxvat"])
    low = F.lower(F.col("email"))
    test = F.lit(False)
    for marker in TEST_EMAIL_MARKERS:
        test = test | F.coalesce(low.contains(marker), F.lit(False))
    business = (F.col("group_id") == BUSINESS_GROUP) & (~_nonempty(F.col("company")) | ~_nonempty(F.col("taxvat")))
    return c.select(F.col("id").alias("source_id"), test.alias("test_email"),
                    F.coalesce(business, F.lit(False)).alias("business_incomplete"))


CUSTOMER_WARNINGS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (id) * FROM shop_customers)
SELECT id AS source_id,
  COALESCE({" OR ".join(f"contains(lower(email), '{m}')" for m in TEST_EMAIL_MARKERS)}, false) AS test_email,
  COALESCE(group_id = {BUSINESS_GROUP} AND (company IS NULL OR company = '' OR taxvat IS NULL OR taxvat = ''), false)
    AS business_incomplete
FROM c
"""


def split_customers(c: DataFrame) -> DataFrame:
    """Route every customer: skipped (no usable e-mail), quarantine (a
    blocking check failed) or valid, with the sorted failed check names."""
    checks = customer_check_list(c)
    blocking = F.exists(checks, lambda x: x.isin(*BLOCKING_CHECKS))
    route = (F.when(~contact.has_usable_email(F.col("email")), F.lit("skipped"))
             .when(blocking, F.lit("quarantine")).otherwise(F.lit("valid")))
    return c.withColumn("route", route).withColumn("errors", F.array_join(F.array_sort(checks), ","))


def customer_split(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each customer either on to mapping or to quarantine, with reasons;
    both parts are written (``write_customer_split``)."""
    out = out or run_folder(spark, "customer-split")
    return write_customer_split(spark, base, out, out.rsplit("/", 1)[-1]).select(F.col("id").alias("source_id"), "route", "errors")


def write_customer_split(spark: SparkSession, base: str, out: str, batch_id: str) -> DataFrame:
    """Write the valid customers, mapped, onward to ``out/customers/valid``,
    and append the quarantined ones, with their failed checks, entity type,
    batch id and time, to ``out/quarantine``.  The routed rows are written
    once and both outputs read from them.  Returns the routed rows."""
    routed = sinks.write_parquet(split_customers(_customers(spark, base)), f"{out}/customers/routed", ["route"])
    sinks.write_parquet(map_customers(routed.filter(F.col("route") == "valid")), f"{out}/customers/valid")
    held = routed.filter(F.col("route") == "quarantine")
    errors = errors_from_checks(F.split(F.col("errors"), ","))
    record = [c for c in held.columns if c not in ("route", "errors")]
    sinks.append_parquet(to_quarantine(held, "customer", errors, batch_id, operation="validate",
                                       record_cols=record), f"{out}/quarantine", ["entity_type"])
    return routed


CUSTOMER_SPLIT_SQL = f"""
WITH {_CUSTOMER_CHECKS_SQL},
e AS (SELECT id, list_sort(list("check")) AS l FROM checks GROUP BY id)
SELECT c.id AS source_id,
  CASE WHEN c.email IS NULL OR c.email = '' OR NOT contains(c.email, '@') THEN 'skipped'
       WHEN len(list_filter(COALESCE(e.l, []), lambda x: x IN ({", ".join(repr(b) for b in BLOCKING_CHECKS)}))) > 0
       THEN 'quarantine' ELSE 'valid' END AS route,
  COALESCE(array_to_string(e.l, ','), '') AS errors
FROM c LEFT JOIN e ON c.id = e.id
"""


def email_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned e-mails held by more than one source customer."""
    c = tables.read_table(spark, base, "shop_customers", ["id", "email"])
    e = c.select("id", contact.clean_email(F.col("email")).alias("email")).filter(_nonempty(F.col("email")))
    return (e.groupBy("email").agg(F.count_distinct("id").alias("customers"), F.max("id").alias("kept_id"))
            .filter(F.col("customers") >= 2))


EMAIL_UNIQUENESS_SQL = f"""
WITH e AS (SELECT DISTINCT id, lower({strip_sql('email')}) AS email FROM shop_customers)
SELECT email, count(*) AS customers, max(id) AS kept_id FROM e WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- plan


def target_customers_by_email(spark: SparkSession, base: str) -> DataFrame:
    t = tables.target(spark, base, "dest_customers", ["id", "email"])
    return unique_lookup(t, contact.clean_email(F.col("email")), "id", "match_email", "target_id")


def customers_by_email_after(spark: SparkSession, base: str, plan: DataFrame) -> DataFrame:
    """``target_customers_by_email`` as it is once the customer plan is applied."""
    created = plan.filter(F.col("action") == "create").select("email", ids.target_id("customer", F.col("source_id")).alias("id"))
    return first_of([target_customers_by_email(spark, base), unique_lookup(created, "email", "id", "match_email", "target_id")],
                    "match_email")


def plan_customers(c: DataFrame, by_email: DataFrame) -> DataFrame:
    """Customer plan: skipped, failed, update (e-mail known on the target) or
    create; mapped fields ride along for the load."""
    mapped = map_customers(c)
    valid_email = contact.email_valid(F.col("email"))
    j = mapped.join(by_email, mapped.email == by_email.match_email, "left")
    action = (F.when(~contact.has_usable_email(F.col("email")), F.lit("skipped"))
              .when(is_blank(F.col("first_name")) | is_blank(F.col("last_name")) | ~valid_email, F.lit("failed"))
              .when(F.col("target_id").isNotNull(), F.lit("update")).otherwise(F.lit("create")))
    return j.withColumn("action", action).withColumn(
        "target_id", F.when(F.col("action") == "update", F.col("target_id"))).drop("match_email")


def customer_plan(spark: SparkSession, base: str) -> DataFrame:
    return plan_customers(_customers(spark, base), target_customers_by_email(spark, base))


def customer_subset_sync(spark: SparkSession, base: str, customer_ids: list[int]) -> DataFrame:
    """The customer plan for the given source customer ids only; the id
    filter reaches the scan, so only those customers are read."""
    c = _customers(spark, base).filter(F.col("id").isin(*customer_ids))
    return plan_customers(c, target_customers_by_email(spark, base)).select(
        "source_id", "email", "action", "target_id")


CUSTOMER_PLAN_SQL = f"""
c AS (SELECT DISTINCT ON (id) id, lower({strip_sql('email')}) AS email, {strip_sql('firstname')} AS fn,
        {strip_sql('lastname')} AS ln FROM shop_customers),
t AS (SELECT lower({strip_sql('email')}) AS k, min(id) AS tid FROM dest_customers WHERE email IS NOT NULL GROUP BY 1),
plan AS (
  SELECT c.id AS source_id, c.email,
    CASE WHEN c.email IS NULL OR c.email = '' OR NOT contains(c.email, '@') THEN 'skipped'
         WHEN c.fn IS NULL OR c.fn = '' OR c.ln IS NULL OR c.ln = ''
              OR NOT regexp_full_match(c.email, '{contact.EMAIL_PATTERN[1:-1]}') THEN 'failed'
         WHEN t.tid IS NOT NULL THEN 'update' ELSE 'create' END AS action,
    t.tid
  FROM c LEFT JOIN t ON c.email = t.k
)"""

CUSTOMER_SYNC_SQL = f"""
WITH {CUSTOMER_PLAN_SQL}
SELECT source_id, email, action, CASE WHEN action = 'update' THEN tid END AS target_id FROM plan
"""


# Fields an update may change on an existing target customer.
UPDATE_FIELDS = ("first_name", "last_name", "company_name", "phone")


def apply_customer_plan(plan: DataFrame, target: DataFrame) -> DataFrame:
    """Target customers after applying the plan: untouched rows stay as they
    are, updated rows keep id and e-mail and take non-null mapped fields,
    created rows get their deterministic id.  When several source customers
    update one target, the one with the largest source id wins.  All columns
    of ``target`` stay; created rows record their source id in the metadata."""
    upd = (plan.filter(F.col("action") == "update")
           .groupBy("target_id").agg(F.max_by(F.struct(*UPDATE_FIELDS), F.col("source_id")).alias("u")))
    j = target.join(upd, target.id == upd.target_id, "left")
    updated = j.withColumns({f: F.coalesce(F.col(f"u.{f}"), F.col(f)) for f in UPDATE_FIELDS}).select(*target.columns)
    created = plan.filter(F.col("action") == "create").select(
        ids.target_id("customer", F.col("source_id")).alias("id"), "email", *UPDATE_FIELDS,
        *([F.create_map(F.lit("source_id"), F.col("source_id").cast("string")).alias("metadata")]
          if "metadata" in target.columns else []))
    return updated.unionByName(created, allowMissingColumns=True)


def customer_upsert_apply(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the target customers as they are after the customer plan to a new
    table, and return them."""
    after = apply_customer_plan(customer_plan(spark, base), tables.target(spark, base, "dest_customers"))
    path = tables.table_path(out or run_folder(spark, "customers"), "dest_customers")
    return sinks.write_parquet(after, path).select("id", "email", "first_name", "last_name", "phone")


CUSTOMER_UPSERT_APPLY_SQL = f"""
WITH {CUSTOMER_PLAN_SQL},
mapped AS (SELECT * FROM ({CUSTOMER_MAPPING_SQL})),
upd AS (
  SELECT p.tid, arg_max({{'first_name': m.first_name, 'last_name': m.last_name, 'phone': m.phone}}, p.source_id) AS u
  FROM plan p JOIN mapped m ON m.source_id = p.source_id WHERE p.action = 'update' GROUP BY p.tid
)
SELECT d.id, d.email, COALESCE(upd.u.first_name, d.first_name) AS first_name,
  COALESCE(upd.u.last_name, d.last_name) AS last_name, COALESCE(upd.u.phone, d.phone) AS phone
FROM dest_customers d LEFT JOIN upd ON upd.tid = d.id
UNION ALL
SELECT 'cus_' || sha256('customer:' || CAST(p.source_id AS VARCHAR)), m.email, m.first_name, m.last_name, m.phone
FROM plan p JOIN mapped m ON m.source_id = p.source_id WHERE p.action = 'create'
"""


# ---------------------------------------------------------------- allow list


def allowlist_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Allow-list entries: the first comma-separated field of each line,
    trimmed and lower-cased, kept when it holds '@', each once."""
    e = lines.select(F.lower(strip(F.split(F.col(line_col), ",", 2)[0])).alias("email"))
    return e.filter(F.instr("email", "@") > 0).distinct()


def email_allowlist_sync(spark: SparkSession, base: str, lines: DataFrame) -> DataFrame:
    """The customer plan restricted to e-mails on the allow list; entries
    without a source customer are reported as not found."""
    entries = allowlist_entries(lines)
    plan = customer_plan(spark, base).select("source_id", F.col("email").alias("p_email"), "action")
    first = plan.groupBy("p_email").agg(F.min_by("action", "source_id").alias("action"))
    j = entries.join(first, entries.email == first.p_email, "left")
    return j.select("email", F.col("p_email").isNotNull().alias("found"), "action")


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an allow-list text file."""
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- addresses


def addresses(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct address id in the addresses of the distinct
    source customers, with the customer holding it as owner; an address id
    found under several customers is kept once, under the smallest owner id
    (a map-side limit keeps one row per id and task before the shuffle)."""
    c = _customers(spark, base, ["email", "addresses"])
    a = c.select(F.col("id").alias("owner_id"), F.col("email").alias("owner_email"),
                 F.explode("addresses").alias("a"))
    a = a.withColumn("address_id", F.col("a.id"))
    first = F.row_number().over(Window.partitionBy("address_id").orderBy("owner_id"))
    return a.withColumn("_first", first).filter(F.col("_first") == 1).drop("_first")


def street_lines(street: Column) -> Column:
    """Street lines, each split further at newlines."""
    return F.flatten(F.transform(F.array_compact(F.coalesce(street, F.array().cast("array<string>"))),
                                 lambda line: F.split(line, "\n", -1)))


def map_addresses(a: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Source addresses (``addresses``) with target fields, and the columns of ``keep``."""
    def flag(name: str) -> Column:
        return F.coalesce(F.col(f"a.{name}"), F.lit(False))

    shipping = flag("is_default_shipping") | flag("default_shipping")
    billing = flag("is_default_billing") | flag("default_billing")
    primary = flag("is_default_shipping") | flag("is_default_billing") | flag("default_shipping") | flag("default_billing")
    atype = (F.when(shipping & billing, F.lit("both")).when(shipping, F.lit("shipping"))
             .when(billing, F.lit("billing")).otherwise(F.lit("general")))
    base_name = (F.when(primary & (atype == "both"), F.lit("Default Address"))
                 .when(primary & (atype == "shipping"), F.lit("Default Shipping Address"))
                 .when(primary & (atype == "billing"), F.lit("Default Billing Address"))
                 .when(primary, F.lit("Primary Address"))
                 .when(atype == "shipping", F.lit("Shipping Address"))
                 .when(atype == "billing", F.lit("Billing Address"))
                 .otherwise(F.lit("Address")))
    city = F.col("a.city")
    name = F.when(city.isNotNull() & (city != ""), F.concat(base_name, F.lit(" - "), city)).otherwise(base_name)
    lines = street_lines(F.col("a.street"))
    country = F.lower(F.col("a.country_id"))
    region_code = F.col("a.region.region_code")
    return a.select(
        "address_id", "owner_id",
        atype.alias("address_type"),
        primary.alias("is_primary"),
        name.alias("address_name"),
        F.coalesce(F.get(lines, 0), F.lit("")).alias("address_1"),
        F.coalesce(F.get(lines, 1), F.lit("")).alias("address_2"),
        country.alias("country_code"),
        contact.province_code(F.when(region_code != "", region_code), F.col("a.region.region"), country)
        .alias("province"),
        F.col("a.city").alias("city"), F.col("a.postcode").alias("postcode"),
        strip(F.col("a.firstname")).alias("first_name"), strip(F.col("a.lastname")).alias("last_name"),
        *keep,
    )


def address_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Each source address mapped to target address fields."""
    return map_addresses(addresses(spark, base)).select(
        "address_id", "address_type", "is_primary", "address_name", "address_1", "address_2", "country_code",
        "province")


ADDRESS_MAPPING_SQL = f"""
WITH cu AS (SELECT DISTINCT ON (id) * FROM shop_customers),
a AS (SELECT DISTINCT ON (a.id) a FROM (SELECT id AS owner_id, unnest(addresses) AS a FROM cu) ORDER BY a.id, owner_id),
f AS (
  SELECT a.id AS address_id,
    COALESCE(a.is_default_shipping, false) OR COALESCE(a.default_shipping, false) AS sh,
    COALESCE(a.is_default_billing, false) OR COALESCE(a.default_billing, false) AS bi,
    a.city AS city,
    flatten(list_transform(list_filter(COALESCE(a.street, []), lambda l: l IS NOT NULL), lambda l: string_split(l, chr(10)))) AS lines,
    lower(a.country_id) AS cc,
    COALESCE(CASE WHEN a.region.region_code <> '' THEN a.region.region_code END, a.region.region) AS src
  FROM a
),
t AS (
  SELECT *, CASE WHEN sh AND bi THEN 'both' WHEN sh THEN 'shipping' WHEN bi THEN 'billing' ELSE 'general' END AS ty,
    sh OR bi AS pr,
    trim(regexp_replace(regexp_replace(lower(list_last(string_split(src, '-'))), '[^a-z0-9-]', '', 'g'), '-+', '-', 'g'),
         '-') AS part
  FROM f
),
n AS (
  SELECT *, CASE WHEN pr AND ty = 'both' THEN 'Default Address' WHEN pr AND ty = 'shipping' THEN 'Default Shipping Address'
                 WHEN pr AND ty = 'billing' THEN 'Default Billing Address' WHEN pr THEN 'Primary Address'
                 WHEN ty = 'shipping' THEN 'Shipping Address' WHEN ty = 'billing' THEN 'Billing Address'
                 ELSE 'Address' END AS base_name
  FROM t
)
SELECT address_id, ty AS address_type, pr AS is_primary,
  CASE WHEN city IS NOT NULL AND city <> '' THEN base_name || ' - ' || city ELSE base_name END AS address_name,
  COALESCE(lines[1], '') AS address_1, COALESCE(lines[2], '') AS address_2, cc AS country_code,
  CASE WHEN src IS NULL THEN NULL
       ELSE concat_ws('-', cc, CASE WHEN part = '' THEN 'unknown' ELSE part END) END AS province
FROM n
"""


def address_check_list() -> Column:
    street = F.col("a.street")
    has_street = F.coalesce(F.exists(street, lambda line: ~is_blank(line)), F.lit(False))
    country, postcode = F.col("a.country_id"), F.col("a.postcode")
    cu = F.upper(country)
    both = ~is_blank(country) & ~is_blank(postcode)
    return F.array_compact(F.array(
        F.when(~has_street, F.lit("missing_street")),
        F.when(is_blank(F.col("a.city")), F.lit("missing_city")),
        F.when(is_blank(country), F.lit("missing_country")),
        F.when(is_blank(postcode), F.lit("missing_postcode")),
        F.when(_nonempty(country) & ~contact.is_iso_country(cu), F.lit("invalid_country")),
        F.when(both & ~contact.postcode_matches(postcode, cu), F.lit("invalid_postcode")),
        F.when(cu.isin(*contact.PROVINCE_COUNTRIES)
               & F.coalesce(F.col("a.region.region_code"), F.col("a.region.region")).isNull(),
               F.lit("missing_province")),
    ))


def address_checks(spark: SparkSession, base: str) -> DataFrame:
    """One row per address and failed check."""
    return addresses(spark, base).select("address_id", F.explode(address_check_list()).alias("check"))


def address_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quarantine the addresses with a failed check, and return one row per
    address and failed check."""
    held = quarantine_by_checks(addresses(spark, base), "address", address_check_list(), out or run_folder(spark, "address-validation"))
    return failed_checks(held, "address_id", "address_id")


def _postcode_case_sql(pc: str, cu: str) -> str:
    whens = " ".join(f"WHEN {cu} = '{k}' THEN regexp_full_match({pc}, '{v[1:-1]}')"
                     for k, v in contact.POSTCODE_PATTERNS.items())
    return f"CASE {whens} ELSE {strip_sql(pc)} <> '' END"


_ADDRESSES_SQL = f"""
cu AS (SELECT DISTINCT ON (id) * FROM shop_customers),
a AS (SELECT DISTINCT ON (a.id) * FROM (SELECT id AS owner_id, email AS owner_email, unnest(addresses) AS a FROM cu)
       ORDER BY a.id, owner_id),
av AS (SELECT a.id AS address_id, owner_id, owner_email, a, upper(a.country_id) AS cc FROM a),
achecks AS (
  SELECT address_id, 'missing_street' AS "check" FROM av
    WHERE len(list_filter(COALESCE(a.street, []), lambda l: l IS NOT NULL AND {strip_sql('l')} <> '')) = 0
  UNION ALL SELECT address_id, 'missing_city' FROM av WHERE a.city IS NULL OR {strip_sql('a.city')} = ''
  UNION ALL SELECT address_id, 'missing_country' FROM av WHERE a.country_id IS NULL OR {strip_sql('a.country_id')} = ''
  UNION ALL SELECT address_id, 'missing_postcode' FROM av WHERE a.postcode IS NULL OR {strip_sql('a.postcode')} = ''
  UNION ALL SELECT address_id, 'invalid_country' FROM av
    WHERE a.country_id IS NOT NULL AND a.country_id <> '' AND cc NOT IN ({", ".join(repr(x) for x in contact.ISO_COUNTRIES)})
  UNION ALL SELECT address_id, 'invalid_postcode' FROM av
    WHERE a.country_id IS NOT NULL AND {strip_sql('a.country_id')} <> '' AND a.postcode IS NOT NULL
      AND {strip_sql('a.postcode')} <> '' AND NOT ({_postcode_case_sql('a.postcode', 'cc')})
  UNION ALL SELECT address_id, 'missing_province' FROM av
    WHERE cc IN ({", ".join(repr(x) for x in contact.PROVINCE_COUNTRIES)})
      AND COALESCE(a.region.region_code, a.region.region) IS NULL
)"""

ADDRESS_VALIDATION_SQL = f"""
WITH {_ADDRESSES_SQL}
SELECT address_id, "check" FROM achecks
"""


def address_plan(spark: SparkSession, base: str, by_email: DataFrame | None = None) -> DataFrame:
    """Address plan: failed, no_customer (owner not on the target), update
    (address found on the owner's target customer) or create.  ``by_email``
    says who is on the target (default: the target's customers)."""
    return plan_addresses(addresses(spark, base), target_customers_by_email(spark, base) if by_email is None else by_email,
                          tables.target(spark, base, "dest_customers", ["id", "addresses"]))


def plan_addresses(a: DataFrame, by_email: DataFrame, t: DataFrame) -> DataFrame:
    """The address plan of the source addresses ``a`` against target
    customers found by e-mail (``by_email``) and their addresses (``t``:
    ``id, addresses``)."""
    hard_fail = F.exists(address_check_list(), lambda x: x.isin(
        "missing_street", "missing_city", "missing_country", "missing_postcode", "invalid_country"))
    mapped = map_addresses(a, keep=[F.col("owner_email"), hard_fail.alias("_fail")])
    by_email = by_email.withColumnRenamed("target_id", "target_customer_id")
    m = mapped.join(by_email, contact.clean_email(F.col("owner_email")) == by_email.match_email, "left")

    ta = t.select(F.col("id").alias("t_cust"), F.explode("addresses").alias("ta"))
    by_src = (ta.select("t_cust", F.col("ta.metadata").getItem("source_address_id").alias("src_key"),
                        F.col("ta.id").alias("t_addr"))
              .filter(F.col("src_key").isNotNull())
              .groupBy("t_cust", "src_key").agg(F.min("t_addr").alias("by_src")))

    def norm(c: Column) -> Column:
        return F.lower(strip(c))

    by_key = (ta.select("t_cust", norm(F.col("ta.address_1")).alias("k1"), norm(F.col("ta.city")).alias("k2"),
                        norm(F.col("ta.postal_code")).alias("k3"), norm(F.col("ta.country_code")).alias("k4"),
                        F.col("ta.id").alias("t_addr"))
              .groupBy("t_cust", "k1", "k2", "k3", "k4").agg(F.min("t_addr").alias("by_key")))
    m = m.join(by_src, (m.target_customer_id == by_src.t_cust) & (as_text(m.address_id) == by_src.src_key), "left")
    m = m.drop("t_cust", "src_key")
    m = (m.withColumn("k1", norm(F.col("address_1"))).withColumn("k2", norm(F.col("city")))
         .withColumn("k3", norm(F.col("postcode"))).withColumn("k4", norm(F.col("country_code"))))
    m = m.join(by_key, (m.target_customer_id == by_key.t_cust) & (m.k1 == by_key.k1) & (m.k2 == by_key.k2)
               & (m.k3 == by_key.k3) & (m.k4 == by_key.k4), "left").drop(by_key.t_cust).drop(
        by_key.k1).drop(by_key.k2).drop(by_key.k3).drop(by_key.k4)
    match = F.coalesce(F.col("by_src"), F.col("by_key"))
    action = (F.when(F.col("_fail"), F.lit("failed"))
              .when(F.col("target_customer_id").isNull(), F.lit("no_customer"))
              .when(match.isNotNull(), F.lit("update")).otherwise(F.lit("create")))
    return m.withColumn("action", action).withColumn(
        "target_id", F.when(F.col("action") == "update", match))


ADDRESS_FIELDS = ("first_name", "last_name", "address_1", "address_2", "city", "postal_code", "country_code")


def apply_address_plan(plan: DataFrame, t: DataFrame) -> DataFrame:
    """Target customers after applying the address plan, every other
    column unchanged.  Updated addresses keep their id and take the non-null
    mapped fields (when several source addresses update one target address,
    the largest source address id wins); created addresses are appended to
    their customer's list with their deterministic id.  Both record the
    source address id in their metadata, so a rerun finds them."""
    src = (plan.withColumnRenamed("postcode", "postal_code")
           .withColumn("src", F.col("address_id").cast("string")))
    upd = (src.filter(F.col("action") == "update").groupBy("target_id")
           .agg(F.max_by(F.struct(*ADDRESS_FIELDS, "src"), "address_id").alias("u")))
    ta = t.select(F.col("id").alias("customer_id"), F.posexplode("addresses").alias("pos", "ta"))
    j = ta.join(upd, F.col("ta.id") == upd.target_id, "left")
    meta = F.when(F.col("u").isNull(), F.col("ta.metadata")).otherwise(F.map_concat(
        F.map_filter(F.coalesce(F.col("ta.metadata"), F.create_map().cast("map<string,string>")),
                     lambda k, v: k != "source_address_id"),
        F.create_map(F.lit("source_address_id"), F.col("u.src"))))
    kept = j.select("customer_id", F.col("pos").cast("bigint").alias("pos"), F.struct(
        F.col("ta.id").alias("id"),
        *[F.coalesce(F.col(f"u.{f}"), F.col(f"ta.{f}")).alias(f) for f in ADDRESS_FIELDS],
        meta.alias("metadata")).alias("addr"))
    created = src.filter(F.col("action") == "create").select(
        F.col("target_customer_id").alias("customer_id"),
        (F.lit(1 << 40) + F.col("address_id")).alias("pos"),
        F.struct(ids.target_id("address", F.col("address_id")).alias("id"),
                 *[F.col(f).cast("string").alias(f) for f in ADDRESS_FIELDS],
                 F.create_map(F.lit("source_address_id"), F.col("src")).alias("metadata")).alias("addr"))
    folded = (kept.unionByName(created).groupBy("customer_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "addr")),
                                lambda x, y: F.signum(x["pos"] - y["pos"]).cast("int")).alias("_a"))
              .select("customer_id", F.transform("_a", lambda x: x["addr"]).alias("_new")))
    out = t.join(folded, t.id == folded.customer_id, "left")
    empty = F.array().cast(t.schema["addresses"].dataType)
    return out.withColumn("addresses", F.coalesce(F.col("_new"), empty)).drop("customer_id", "_new")


def address_upsert_apply(spark: SparkSession, base: str) -> DataFrame:
    """Every target address after applying the address plan, one row per
    address with its customer."""
    t = tables.target(spark, base, "dest_customers")
    after = apply_address_plan(address_plan(spark, base), t)
    return after.select(F.col("id").alias("customer_id"), F.explode("addresses").alias("a")).select(
        "customer_id", F.col("a.id").alias("address_id"), "a.address_1", "a.city", "a.postal_code",
        "a.country_code", F.col("a.metadata").getItem("source_address_id").alias("source_address_id"))


TARGET_EMAILS_SQL = f"""
tc AS (SELECT lower({strip_sql('email')}) AS k, min(id) AS tid FROM dest_customers WHERE email IS NOT NULL GROUP BY 1),"""

ADDRESS_PLAN_SQL = f"""
{_ADDRESSES_SQL},{TARGET_EMAILS_SQL}
ta AS (SELECT id AS tcid, unnest(addresses) AS ta FROM dest_customers),
bysrc AS (SELECT tcid, ta.metadata['source_address_id'] AS k, min(ta.id) AS aid FROM ta
          WHERE ta.metadata['source_address_id'] IS NOT NULL GROUP BY 1, 2),
bykey AS (SELECT tcid, lower({strip_sql('ta.address_1')}) AS k1, lower({strip_sql('ta.city')}) AS k2,
            lower({strip_sql('ta.postal_code')}) AS k3, lower({strip_sql('ta.country_code')}) AS k4, min(ta.id) AS aid
          FROM ta GROUP BY 1, 2, 3, 4, 5),
fails AS (SELECT DISTINCT address_id FROM achecks
          WHERE "check" IN ('missing_street', 'missing_city', 'missing_country', 'missing_postcode', 'invalid_country')),
src AS (
  SELECT av.*, tc.tid,
    COALESCE(string_split(COALESCE(list_transform(a.street, lambda l: replace(l, chr(10), chr(0)))[1], ''), chr(0))[1], '') AS a1
  FROM av LEFT JOIN tc ON lower({strip_sql('av.owner_email')}) = tc.k
),
aplan AS (
  SELECT s.address_id, s.owner_id,
    CASE WHEN s.address_id IN (SELECT address_id FROM fails) THEN 'failed'
         WHEN s.tid IS NULL THEN 'no_customer'
         WHEN COALESCE(bs.aid, bk.aid) IS NOT NULL THEN 'update' ELSE 'create' END AS action,
    COALESCE(bs.aid, bk.aid) AS match
  FROM src s
  LEFT JOIN bysrc bs ON bs.tcid = s.tid AND bs.k = CAST(s.address_id AS VARCHAR)
  LEFT JOIN bykey bk ON bk.tcid = s.tid AND bk.k1 = lower({strip_sql('s.a1')}) AND bk.k2 = lower({strip_sql('s.a.city')})
    AND bk.k3 = lower({strip_sql('s.a.postcode')}) AND bk.k4 = lower({strip_sql('s.a.country_id')})
)"""

ADDRESS_SYNC_SQL = f"""
WITH {ADDRESS_PLAN_SQL}
SELECT address_id, owner_id, action, CASE WHEN action = 'update' THEN match END AS target_id FROM aplan
"""


def address_stats(spark: SparkSession, base: str) -> DataFrame:
    """Planned address actions per owner plus a total row (owner null)."""
    return address_counts(address_plan(spark, base))


def address_counts(plan: DataFrame) -> DataFrame:
    """Address plan actions per owner, and a total row (owner null)."""
    return plan.rollup("owner_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("action") == "create").alias("created"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "failed").alias("failed"),
    )


ADDRESS_STATS_SQL = f"""
WITH {ADDRESS_PLAN_SQL}
SELECT owner_id, count(*) AS total, count(*) FILTER (WHERE action = 'create') AS created,
  count(*) FILTER (WHERE action = 'update') AS updated, count(*) FILTER (WHERE action = 'failed') AS failed
FROM aplan GROUP BY ROLLUP (owner_id)
"""


# ---------------------------------------------------------------- custom attributes

# Customer attribute codes with a fixed target: code -> (target column, metadata key).
KNOWN_ATTRIBUTES = {
    "gender": (None, "gender"),
    "dob": ("date_of_birth", None),
    "taxvat": ("tax_number", None),
    "newsletter": (None, "subscribed_to_newsletter"),
    "created_at": (None, "source_created_at"),
    "updated_at": (None, "source_updated_at"),
}
# Metadata key prefix of the other attribute codes.
CUSTOM_PREFIX = "custom_"


def last_attributes(attrs: Column) -> Column:
    """Attribute entries with a code and a value, the last entry of a
    repeated code only."""
    kept = F.filter(F.coalesce(attrs, F.array().cast("array<struct<attribute_code:string,value:string>>")),
                    lambda a: a["attribute_code"].isNotNull() & (a["attribute_code"] != "") & a["value"].isNotNull())
    return F.filter(kept, lambda a, i: ~F.exists(F.slice(kept, i + 2, F.greatest(F.size(kept) - i - 1, F.lit(0))),
                                                 lambda b: b["attribute_code"] == a["attribute_code"]))


def customer_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's custom attributes pivoted to target fields: date of
    birth and tax number as columns, gender, newsletter and the source
    timestamps as named metadata entries, every other code as
    ``custom_<code>`` metadata."""
    c = _customers(spark, base, ["custom_attributes"])
    attrs = last_attributes(F.col("custom_attributes"))

    def value_of(code: str) -> Column:
        return F.get(F.filter(attrs, lambda a: a["attribute_code"] == code), 0)["value"]

    def meta_key(a: Column) -> Column:
        key = F.lit(None).cast("string")
        for code, (_, meta) in KNOWN_ATTRIBUTES.items():
            if meta is not None:
                key = F.when(a["attribute_code"] == code, F.lit(meta)).otherwise(key)
        columns = [code for code, (col, _) in KNOWN_ATTRIBUTES.items() if col is not None]
        return F.when(a["attribute_code"].isin(*columns), F.lit(None)).otherwise(
            F.coalesce(key, F.concat(F.lit(CUSTOM_PREFIX), a["attribute_code"])))

    entries = F.filter(F.transform(attrs, lambda a: F.struct(meta_key(a).alias("k"), a["value"].alias("v"))),
                       lambda e: e["k"].isNotNull())
    return c.select(F.col("id").alias("source_id"),
                    value_of("dob").alias("date_of_birth"),
                    value_of("taxvat").alias("tax_number"),
                    F.map_from_entries(entries).alias("metadata"))


# ---------------------------------------------------------------- mapping specs

# Source customer field -> target customer field.
CUSTOMER_SPEC: Spec = {
    "id": Field("metadata.source_id"),
    "email": Field("email", transform="clean_email"),
    "firstname": Field("first_name", transform="strip"),
    "lastname": Field("last_name", transform="strip"),
    "company": Field("company_name", transform="strip"),
    "telephone": Field("phone", source=("telephone", "phone"), transform="clean_phone"),
    "group_id": Field("metadata.customer_group"),
    "store_id": Field("metadata.store_id"),
    "website_id": Field("metadata.website_id"),
    "gender": Field("metadata.gender"),
    "taxvat": Field("metadata.tax_number"),
    "created_at": Field("metadata.created_at"),
    "updated_at": Field("metadata.updated_at"),
}

# Source address field -> target address field.
ADDRESS_SPEC: Spec = {
    "firstname": Field("first_name", transform="strip"),
    "lastname": Field("last_name", transform="strip"),
    "company": Field("company", transform="strip"),
    "street": Field(("address_1", "address_2"), transform="split_street"),
    "city": Field("city", transform="strip"),
    "postcode": Field("postal_code", transform="strip"),
    "country_id": Field("country_code", transform="map_country_code"),
    "telephone": Field("phone", transform="clean_phone"),
    "id": Field("metadata.source_address_id"),
    "customer_id": Field("metadata.source_customer_id"),
}


def customers_by_spec(spark: SparkSession, base: str) -> DataFrame:
    """Source customers mapped by ``CUSTOMER_SPEC``, one projection."""
    return map_fields(tables.customers(spark, base), CUSTOMER_SPEC, keep=[F.col("id").alias("source_id")])


def addresses_by_spec(spark: SparkSession, base: str) -> DataFrame:
    """Source addresses mapped by ``ADDRESS_SPEC``, one projection after the
    explode."""
    a = addresses(spark, base).select("address_id", "owner_id", "a.*")
    return map_fields(a, ADDRESS_SPEC, keep=["address_id", "owner_id"])
