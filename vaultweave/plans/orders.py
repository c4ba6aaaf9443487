"""Vault jobs over an order-processing schema: orders, lineitem, customer, part.

Each job takes the folder holding the source tables and returns a DataFrame.
Hubs, links and satellites follow one model per job; all keys are MD5 hashes
of business keys rendered by :mod:`vaultweave.functions.render`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultweave.functions.audit import utc
from vaultweave.functions.hashing import escaped_hash_columns, hash_columns, hash_row
from vaultweave.model import Field, Model, Table
from vaultweave.operators.delta import hub_delta, link_delta
from vaultweave.operators.staging import stage, target_rows
from vaultweave.plans.common import new_vault, stamp
from vaultweave.plans.load import load_batch, stored_rows
from vaultweave.session import prepare
from vaultweave.sinks.vault import preview
from vaultweave.sources.tables import read_table

AUDIT_COLS = ["LDTS", "RSRC", "META_IS_DELETED", "META_JOB_INSTANCE_ID"]
SPLIT_DAY = "1996-01-01"


def _before(col: str, day: str = SPLIT_DAY):
    return F.col(col) < F.lit(day).cast("timestamp_ntz")


def _not_before(col: str, day: str = SPLIT_DAY):
    return ~F.coalesce(_before(col, day), F.lit(False))


# Orders model: customer and order hubs, their link, and an order satellite.
ORDERS_MODEL = Model(
    record_source="orders",
    fields=(
        Field("o_orderkey", "INTEGER", ("order_hub",)),
        Field("o_custkey", "INTEGER", ("customer_hub",)),
        Field("o_orderstatus", "STRING", ("order_sat",)),
        Field("o_totalprice", "FLOAT", ("order_sat",)),
        Field("o_orderdate", "TIMESTAMP", ("order_sat",)),
        Field("o_orderpriority", "STRING", ("order_sat",)),
    ),
    tables=(
        Table("customer_hub", "hub", "hk_customer", hkey=("o_custkey",)),
        Table("order_hub", "hub", "hk_order", hkey=("o_orderkey",)),
        Table("order_customer_link", "link", "lk_order_customer", link_objects=("order_hub", "customer_hub")),
        Table("order_sat", "sat", "hk_order", parent="order_hub"),
    ),
)

CUSTOMER_HUB_MODEL = Model(
    record_source="orders",
    fields=(Field("o_custkey", "INTEGER", ("customer_hub",)),),
    tables=(Table("customer_hub", "hub", "hk_customer", hkey=("o_custkey",)),),
)

CUSTOMER_MODEL = Model(
    record_source="customer",
    fields=(
        Field("c_custkey", "INTEGER", ()),
        Field("c_name", "STRING", ("customer_sat",)),
        Field("c_nationkey", "INTEGER", ("customer_sat",)),
        Field("c_acctbal", "FLOAT", ("customer_sat",)),
        Field("c_mktsegment", "STRING", ("customer_sat",)),
    ),
    tables=(
        Table("customer_hub", "hub", "hk_customer", hkey=("c_custkey",)),
        Table("customer_sat", "sat", "hk_customer", parent="customer_hub"),
    ),
)

BRAND_TYPE_MODEL = Model(
    record_source="part",
    fields=(Field("p_brand", "STRING", ("brand_type_hub",)), Field("p_type", "STRING", ("brand_type_hub",))),
    tables=(Table("brand_type_hub", "hub", "hk_brand_type", hkey=("p_brand", "p_type")),),
)

PART_SUPPLIER_MODEL = Model(
    record_source="lineitem",
    fields=(Field("l_partkey", "INTEGER", ()), Field("l_suppkey", "INTEGER", ())),
    tables=(
        Table("part_hub", "hub", "hk_part", hkey=("l_partkey",)),
        Table("supplier_hub", "hub", "hk_supplier", hkey=("l_suppkey",)),
        Table("part_supplier_link", "link", "lk_part_supplier", link_objects=("part_hub", "supplier_hub")),
    ),
)

LINE_ATTRIBUTES = ("l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
                   "l_linestatus", "l_shipdate")

LINEITEM_MODEL = Model(
    record_source="lineitem",
    fields=(
        Field("l_orderkey", "INTEGER", ()),
        Field("l_partkey", "INTEGER", ()),
        Field("l_suppkey", "INTEGER", ()),
        Field("l_linenumber", "INTEGER", ("lineitem_sat",)),
        *[Field(a, "FLOAT", ("lineitem_sat",)) for a in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")],
        Field("l_returnflag", "STRING", ("lineitem_sat",)),
        Field("l_linestatus", "STRING", ("lineitem_sat",)),
        Field("l_shipdate", "TIMESTAMP", ("lineitem_sat",)),
    ),
    tables=(
        Table("order_hub", "hub", "hk_order", hkey=("l_orderkey",)),
        Table("part_hub", "hub", "hk_part", hkey=("l_partkey",)),
        Table("supplier_hub", "hub", "hk_supplier", hkey=("l_suppkey",)),
        Table("order_part_supplier_link", "link", "lk_order_part_supplier",
              link_objects=("order_hub", "part_hub", "supplier_hub")),
        Table("lineitem_sat", "sat", "lk_order_part_supplier", parent="order_part_supplier_link"),
    ),
)


# --------------------------------------------------------------- hash columns
def hash_lineitem_columns(spark: SparkSession, folder: str) -> DataFrame:
    """MD5 key over six lineitem columns of mixed types, one row per input row."""
    prepare(spark)
    li = read_table(spark, folder, "lineitem")
    cols = ["l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_returnflag", "l_shipdate"]
    return hash_columns(li, "hk", cols).select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "hk")


def customer_row_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every customer row over all its columns, in table order."""
    prepare(spark)
    c = read_table(spark, folder, "customer")
    return hash_row(c, "row_hash").select("c_custkey", "row_hash")


def escaped_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Injective MD5 keys over free-text document columns (source, lang, text)."""
    prepare(spark)
    d = read_table(spark, folder, "documents")
    return escaped_hash_columns(d, "hk", ["source", "lang", "text"]).select("doc_id", "hk")


# ---------------------------------------------------------------------- hubs
def customer_hub_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hub: one row per distinct non-null o_custkey with key and audit columns."""
    prepare(spark)
    staged = stage(read_table(spark, folder, "orders").select("o_custkey"), CUSTOMER_HUB_MODEL, stamp("orders"))
    return target_rows(staged, CUSTOMER_HUB_MODEL, "customer_hub")


def preview_customer_hub(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` customer hub rows in key order; nothing is stored."""
    return preview(customer_hub_from_orders(spark, folder), "hk_customer", n)


def brand_type_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Hub on the composite business key (p_brand, p_type)."""
    prepare(spark)
    staged = stage(read_table(spark, folder, "part").select("p_brand", "p_type"), BRAND_TYPE_MODEL, stamp("part"))
    return target_rows(staged, BRAND_TYPE_MODEL, "brand_type_hub")


# --------------------------------------------------------------------- links
def _part_supplier_rows(spark: SparkSession, folder: str, where=None, rsrc_stamp=None) -> DataFrame:
    li = read_table(spark, folder, "lineitem")
    if where is not None:
        li = li.where(where)
    staged = stage(li.select("l_partkey", "l_suppkey"), PART_SUPPLIER_MODEL, rsrc_stamp or stamp("lineitem"))
    return target_rows(staged, PART_SUPPLIER_MODEL, "part_supplier_link")


def part_supplier_link(spark: SparkSession, folder: str) -> DataFrame:
    """Part-supplier link keyed on both parents' business keys."""
    prepare(spark)
    return _part_supplier_rows(spark, folder)


def legacy_link_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys made from the last parent only, with how many relationships share each."""
    prepare(spark)
    li = read_table(spark, folder, "lineitem").select("l_partkey", "l_suppkey")
    pairs = li.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull()).distinct()
    keyed = stage(pairs, PART_SUPPLIER_MODEL, stamp("lineitem"), legacy_last_parent=True)
    return keyed.groupBy(F.col("lk_part_supplier").alias("legacy_key")).agg(F.count(F.lit(1)).alias("n_pairs"))


def order_part_supplier_link(spark: SparkSession, folder: str) -> DataFrame:
    """Three-way link of order, part and supplier."""
    prepare(spark)
    li = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_suppkey")
    staged = stage(li, LINEITEM_MODEL, stamp("lineitem"), check=False)
    return target_rows(staged, LINEITEM_MODEL, "order_part_supplier_link")


# ---------------------------------------------------------------- satellites
def customer_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """First load of a customer satellite under the customer hub key."""
    prepare(spark)
    c = read_table(spark, folder, "customer")
    staged = stage(c, CUSTOMER_MODEL, stamp("customer"))
    return target_rows(staged, CUSTOMER_MODEL, "customer_sat")


def lineitem_link_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """First load of a multi-row satellite on the order-part-supplier link."""
    prepare(spark)
    li = read_table(spark, folder, "lineitem")
    staged = stage(li.select("l_orderkey", "l_partkey", "l_suppkey", *LINE_ATTRIBUTES), LINEITEM_MODEL,
                   stamp("lineitem"))
    return target_rows(staged, LINEITEM_MODEL, "lineitem_sat")


# -------------------------------------------------------------------- deltas
def new_customers_since(spark: SparkSession, folder: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Hub delta: customers of orders from ``split_day`` on that the stored hub lacks.

    The stored hub is loaded from the orders before ``split_day``; the delta reads
    every stored partition.
    """
    vault = new_vault(spark, "customer_hub")
    orders = read_table(spark, folder, "orders").select("o_custkey", "o_orderdate")
    earlier = stage(orders.where(_before("o_orderdate", split_day)).select("o_custkey"), CUSTOMER_HUB_MODEL,
                    stamp("orders", utc(2023, 12, 31), 1703980800))
    load_batch(vault, CUSTOMER_HUB_MODEL, earlier)
    batch = stage(orders.where(~_before("o_orderdate", split_day)).select("o_custkey"), CUSTOMER_HUB_MODEL,
                  stamp("orders"))
    rows = target_rows(batch, CUSTOMER_HUB_MODEL, "customer_hub")
    return hub_delta(rows, vault.read("customer_hub"), "hk_customer")


def new_part_supplier_links(spark: SparkSession, folder: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Link delta: part-supplier relationships shipped from ``split_day`` on that are not stored."""
    vault = new_vault(spark, "part_supplier")
    li = read_table(spark, folder, "lineitem").select("l_partkey", "l_suppkey", "l_shipdate")
    earlier = stage(li.where(_before("l_shipdate", split_day)).select("l_partkey", "l_suppkey"),
                    PART_SUPPLIER_MODEL, stamp("lineitem", utc(2023, 12, 31), 1703980800))
    load_batch(vault, PART_SUPPLIER_MODEL, earlier, tables=["part_supplier_link"])
    rows = _part_supplier_rows(spark, folder, _not_before("l_shipdate", split_day))
    return link_delta(rows, vault.read("part_supplier_link"), "lk_part_supplier")


# ------------------------------------------------------------------- staging
def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All orders columns plus every vault key and the audit columns, in one pass."""
    prepare(spark)
    return stage(read_table(spark, folder, "orders"), ORDERS_MODEL, stamp("orders"))


def split_order_loads(spark: SparkSession, folder: str, split_day: str = SPLIT_DAY) -> DataFrame:
    """Load the orders vault in two time-ordered pieces; returns the stored rows.

    Load 1 holds orders before ``split_day`` (LDTS 2024-01-01), load 2 the rest
    (LDTS 2024-01-02); the second load reads all stored partitions.
    """
    vault = new_vault(spark, "orders")
    orders = read_table(spark, folder, "orders")
    load_batch(vault, ORDERS_MODEL, stage(orders.where(_before("o_orderdate", split_day)), ORDERS_MODEL,
                                          stamp("orders", utc(2024, 1, 1), 1704067200)))
    load_batch(vault, ORDERS_MODEL, stage(orders.where(_not_before("o_orderdate", split_day)), ORDERS_MODEL,
                                          stamp("orders", utc(2024, 1, 2), 1704153600)))
    return stored_rows(vault, ORDERS_MODEL)


__all__ = [
    "ORDERS_MODEL", "hash_lineitem_columns", "customer_row_fingerprints", "escaped_document_keys",
    "customer_hub_from_orders", "preview_customer_hub", "brand_type_hub", "part_supplier_link",
    "legacy_link_key_collisions", "order_part_supplier_link", "customer_satellite", "lineitem_link_satellite",
    "new_customers_since", "new_part_supplier_links", "stage_orders", "split_order_loads",
]


# ------------------------------------------------------------ reference SQL
# Plain SQL stating what the hub and link loads above return, over the source tables
# registered under their names.  Keys are lower-hex MD5 of the decimal key text,
# parts joined by '|'; the audit columns are the fixed initial-load stamp.
_AUDIT_SQL = ("TIMESTAMP '2024-01-01 00:00:00' AS LDTS, '{rsrc}' AS RSRC, FALSE AS META_IS_DELETED, "
              "CAST(1704067200 AS BIGINT) AS META_JOB_INSTANCE_ID")

CUSTOMER_HUB_SQL = f"""
SELECT md5(CAST(o_custkey AS VARCHAR)) AS hk_customer, o_custkey, {_AUDIT_SQL.format(rsrc='orders')}
FROM (SELECT DISTINCT o_custkey FROM orders WHERE o_custkey IS NOT NULL) AS k
"""

BRAND_TYPE_HUB_SQL = f"""
SELECT md5(p_brand || '|' || p_type) AS hk_brand_type, p_brand, p_type, {_AUDIT_SQL.format(rsrc='part')}
FROM (SELECT DISTINCT p_brand, p_type FROM part WHERE p_brand IS NOT NULL AND p_type IS NOT NULL) AS k
"""

PART_SUPPLIER_LINK_SQL = f"""
SELECT md5(CAST(l_partkey AS VARCHAR) || '|' || CAST(l_suppkey AS VARCHAR)) AS lk_part_supplier,
       md5(CAST(l_partkey AS VARCHAR)) AS hk_part, md5(CAST(l_suppkey AS VARCHAR)) AS hk_supplier,
       {_AUDIT_SQL.format(rsrc='lineitem')}
FROM (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem
      WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL) AS k
"""

ORDER_PART_SUPPLIER_LINK_SQL = f"""
SELECT md5(CAST(l_orderkey AS VARCHAR) || '|' || CAST(l_partkey AS VARCHAR) || '|' || CAST(l_suppkey AS VARCHAR))
           AS lk_order_part_supplier,
       md5(CAST(l_orderkey AS VARCHAR)) AS hk_order, md5(CAST(l_partkey AS VARCHAR)) AS hk_part,
       md5(CAST(l_suppkey AS VARCHAR)) AS hk_supplier, {_AUDIT_SQL.format(rsrc='lineitem')}
FROM (SELECT DISTINCT l_orderkey, l_partkey, l_suppkey FROM lineitem
      WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL) AS k
"""

PREVIEW_CUSTOMER_HUB_SQL = f"SELECT * FROM ({CUSTOMER_HUB_SQL}) AS h ORDER BY hk_customer LIMIT 20"
