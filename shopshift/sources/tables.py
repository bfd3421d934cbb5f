"""Readers for the migration extracts.

Every extract is one Parquet dataset named after the table under a base
folder.  Readers never pull rows to the driver; they select the columns a job
needs so that Parquet column pruning and filter pushdown reach the scan.

Extract semantics that matter for correctness:

* ``shop_orders`` may deliver an order several times: exact repeats and later
  versions.  The version with the latest ``extracted_at`` is the order.
* ``catalog_products`` may hold later versions of a product; the row with the
  latest ``updated_at`` is the product.
* ``catalog_categories``, ``shop_customers`` and ``shop_invoices`` hold exact
  repeats only, so any row per id is the row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SOURCE_TABLES = (
    "catalog_categories", "attribute_options", "catalog_products", "shop_customers",
    "shop_orders", "shop_invoices", "shop_payments",
)
TARGET_TABLES = ("dest_categories", "dest_products", "dest_customers", "dest_orders")
QUARANTINE_TABLE = "dead_letters"


# Columns of the target tables, for a target that holds nothing yet.
TARGET_SCHEMAS = {
    "dest_categories": "id string, name string, handle string, description string, is_active boolean, is_internal boolean, "
                       "parent_category_id string, metadata map<string,string>",
    "dest_products": "id string, title string, handle string, status string, "
                     "variants array<struct<id:string,title:string,sku:string>>, metadata map<string,string>",
    "dest_customers": "id string, email string, first_name string, last_name string, company_name string, phone string, "
                      "metadata map<string,string>, addresses array<struct<id:string,first_name:string,last_name:string,"
                      "address_1:string,address_2:string,city:string,postal_code:string,country_code:string,"
                      "metadata:map<string,string>>>",
    "dest_orders": "id string, status string, customer_id string, email string, total decimal(18,2), created_at timestamp, "
                   "metadata map<string,string>, invoices array<struct<id:string,invoice_number:string,status:string,"
                   "amount:decimal(18,2),metadata:map<string,string>>>, "
                   "payments array<struct<id:string,provider_id:string,amount:decimal(18,2),transaction_id:string>>",
}


class Shops(str):
    """A base folder whose target tables lie in another folder: ``Shops(source, target)``
    goes wherever a job takes a base folder."""

    target: str

    def __new__(cls, source: str, target: str) -> Shops:
        both = super().__new__(cls, source)
        both.target = target
        return both


def table_path(base: str, name: str) -> str:
    folder = base.target if isinstance(base, Shops) and name in TARGET_TABLES else base
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_empty_target(spark: SparkSession, base: str, folder: str) -> Shops:
    """The source tables of ``base`` next to a target without rows, which is
    written to the new folder ``folder``."""
    for name, schema in TARGET_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(folder, name))
    return Shops(base, folder)


# Schema of each extract read in this process, by path: a job reads the same
# extracts many times, and a known schema spares a footer read (or a schema
# job over many files) on every read.
_SCHEMAS: dict[str, StructType] = {}


def forget_schemas() -> None:
    """Drop the remembered schemas (after an extract was replaced by one
    with a different schema)."""
    _SCHEMAS.clear()


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str | Column] | None = None) -> DataFrame:
    """Read one extract; ``columns`` prunes the scan to what the job uses."""
    path = table_path(base, name)
    if path in _SCHEMAS:
        df = spark.read.schema(_SCHEMAS[path]).parquet(path)
    else:
        df = spark.read.parquet(path)
        _SCHEMAS[path] = df.schema
    if columns is not None:
        df = df.select(*columns)
    return df


def latest_version(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Expressed as ``row_number() == 1`` so that Spark plans a partial
    window-group limit before the shuffle: repeated deliveries are dropped on
    the map side and only one row per key and partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key for tables whose rows equal in the key are copies."""
    return df.dropDuplicates(keys)


def orders(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every source order (by ``extracted_at``)."""
    cols = None if columns is None else _with(columns, "entity_id", "extracted_at")
    return latest_version(read_table(spark, base, "shop_orders", cols), ["entity_id"], "extracted_at")


def products(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every source product (by ``updated_at``)."""
    cols = None if columns is None else _with(columns, "id", "updated_at")
    return latest_version(read_table(spark, base, "catalog_products", cols), ["id"], "updated_at")


def customers(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """One row per source customer id."""
    cols = None if columns is None else _with(columns, "id")
    return distinct_by(read_table(spark, base, "shop_customers", cols), ["id"])


def categories(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """One row per source category id."""
    cols = None if columns is None else _with(columns, "id")
    return distinct_by(read_table(spark, base, "catalog_categories", cols), ["id"])


def invoices(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """One row per source invoice id."""
    cols = None if columns is None else _with(columns, "entity_id")
    return distinct_by(read_table(spark, base, "shop_invoices", cols), ["entity_id"])


def payments(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Source payments; ids are unique."""
    return read_table(spark, base, "shop_payments", columns)


def target(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A table already loaded into the target shop (``dest_*``)."""
    return read_table(spark, base, name, columns)


def _with(columns: list[str], *required: str) -> list[str]:
    out = list(columns)
    for c in required:
        if c not in out:
            out.append(c)
    return out
