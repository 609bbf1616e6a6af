"""Gold layer: the star schema of two dimensions and one fact.

Dimensions carry dense surrogate keys (see :mod:`salesyard.operators.keys`),
so the fact must always be rebuilt together with them: one new product can
renumber the others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import prefer_source
from salesyard.operators.cleanse import current_versions, rename_columns
from salesyard.operators.joins import (
    BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, enrich, estimated_bytes, lookup_left,
)
from salesyard.operators.keys import Keyed, add_surrogate_key

CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_number", "first_name", "last_name",
                    "country", "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_key", "product_id", "product_number", "product_name", "category_id",
                   "category", "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


# Silver product columns and their business names in the dimension.
PRODUCT_NAMES = {"prd_id": "product_id", "prd_key": "product_number", "prd_nm": "product_name",
                 "cat_id": "category_id", "cat": "category", "subcat": "subcategory",
                 "maintenance": "maintenance", "prd_cost": "cost", "prd_line": "product_line",
                 "prd_start_dt": "start_date"}


def customers_enriched(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date, country and reconciled gender, before numbering.

    Joins on ``cst_key = cid`` by exact text; a repeated ``cid`` yields one
    row per match.
    """
    demo = demographics.select(F.col("cid").alias("_dcid"), "bdate", F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_lcid"), "cntry")
    joined = enrich(enrich(customers, demo, "cst_key", "_dcid"), loc, "cst_key", "_lcid")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("_erp_gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Keyed:
    """The customer dimension: ``customer_key`` follows customer_id, birthdate, country, gender."""
    base = customers_enriched(customers, demographics, locations)
    order = ["customer_id", "birthdate", "country", "gender",
             "customer_number", "first_name", "last_name", "marital_status", "create_date"]
    keyed = add_surrogate_key(base, order, "customer_key")
    return Keyed(keyed.df.select(*CUSTOMER_COLUMNS), keyed.rows)


def products_enriched(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category attributes, before numbering."""
    cats = categories.select(F.col("id").alias("_cid"), "cat", "subcat", "maintenance")
    joined = lookup_left(current_versions(products, "prd_end_dt"), cats, "cat_id", "_cid", dim_rows=cats.count())
    return rename_columns(joined, PRODUCT_NAMES)


def dim_products(products: DataFrame, categories: DataFrame) -> Keyed:
    """The product dimension: ``product_key`` follows start date, product number, product id."""
    base = products_enriched(products, categories)
    order = ["start_date", "product_number", "product_id", "product_name", "category_id",
             "category", "subcategory", "maintenance", "cost", "product_line"]
    keyed = add_surrogate_key(base, order, "product_key")
    return Keyed(keyed.df.select(*PRODUCT_COLUMNS), keyed.rows)


def lookup_surrogate_keys(df: DataFrame, dim: Keyed, natural_key: str, dim_natural_key: str,
                          surrogate_key: str, fold_case: bool = False) -> DataFrame:
    """Adds the dimension's surrogate key for each row's natural key; no match gives NULL.

    The natural key column stays; a natural key on k dimension rows yields k
    rows.  With ``fold_case`` text keys match ignoring case and trailing spaces.
    """
    keys = dim.df.select(dim_natural_key, surrogate_key)
    return lookup_left(df, keys, natural_key, dim_natural_key, dim_rows=dim.rows, fold_case=fold_case)


def star_join(df: DataFrame, dim: Keyed, key: str, attributes: list[str] | tuple[str, ...],
              left_rows: int | None = None) -> DataFrame:
    """Attaches dimension attributes by surrogate key; unmatched rows get NULLs.

    Meant for rows already aggregated per key, so the join sees one row per
    key rather than one per order line.  ``left_rows`` is a known bound on
    ``df`` (a top-n result): when it is small, the dimension is first cut
    down to those keys by a semi join against the broadcast keys, so a large
    dimension is scanned once and never shuffled.
    """
    attrs = dim.df.select(key, *attributes)
    dim_broadcast = dim.rows <= BROADCAST_ROW_LIMIT and estimated_bytes(attrs, dim.rows) <= BROADCAST_BYTE_LIMIT
    if left_rows is not None and left_rows <= BROADCAST_ROW_LIMIT and not dim_broadcast:
        wanted = F.broadcast(df.select(key).where(F.col(key).isNotNull()).distinct())
        attrs = attrs.join(wanted, key, "left_semi")
        return lookup_left(df, attrs, key, key, dim_rows=left_rows)
    return lookup_left(df, attrs, key, key, dim_rows=dim.rows)


def fact_sales(sales: DataFrame, products: Keyed, customers: Keyed, source_keys: bool = False) -> DataFrame:
    """Every silver order line with both surrogate keys, three dates and three measures.

    ``source_keys`` adds the order line's own product key and customer id.

    The current product version is matched whatever the order date; no match
    gives a NULL key, and a key matching k dimension rows yields k rows.
    """
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                         "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    with_prod = lookup_surrogate_keys(lines, products, "sls_prd_key", "product_number", "product_key")
    with_both = lookup_surrogate_keys(with_prod, customers, "sls_cust_id", "customer_id", "customer_key")
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        *(["sls_prd_key", "sls_cust_id"] if source_keys else []))


def repeated_customers(customers: Keyed) -> Keyed:
    """The customer ids that several dimension rows share, with their number of rows as ``copies``."""
    ids = (customers.df.where("customer_id IS NOT NULL").groupBy("customer_id")
           .agg(F.count("*").cast("int").alias("copies")).where("copies > 1").persist())
    return Keyed(ids, ids.count())


def product_sales(sales: DataFrame, products: Keyed, repeated: Keyed) -> DataFrame:
    """The rows of :func:`fact_sales` without customers, for queries that read none of their columns.

    A customer matters here only where its id is on several dimension rows,
    because each of its lines is then as many fact rows.  ``repeated`` lists
    these ids; they are few, so the order lines are not shuffled by customer.
    """
    lines = lookup_surrogate_keys(sales, products, "sls_prd_key", "product_number", "product_key")
    if repeated.rows:
        lines = lookup_left(lines, repeated.df, "sls_cust_id", "customer_id", dim_rows=repeated.rows)
        lines = lines.select("*", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))))
    return rename_columns(lines, {"sls_ord_num": "order_number", "product_key": "product_key",
                                  "sls_order_dt": "order_date", "sls_sales": "sales_amount",
                                  "sls_quantity": "quantity", "sls_price": "price"})


class Star(NamedTuple):
    """The gold star: fact and both dimensions; a cached star also has the fact without customers.

    ``lines`` is the number of order lines, counted without joining them.
    """

    fact: DataFrame
    products: Keyed
    customers: Keyed
    repeated: Keyed | None = None
    product_sales: DataFrame | None = None
    lines: int | None = None
