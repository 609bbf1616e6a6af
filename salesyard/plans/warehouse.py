"""Assembling the layers: bronze tables -> silver tables -> gold star.

These builders return lazy DataFrames (the dimensions run their small
numbering jobs eagerly).  The refresh job in :mod:`salesyard.plans.loads`
stores each layer; ad-hoc queries may also build the star straight from
bronze, in which case Catalyst prunes every column the query does not use.

:func:`session_star` keeps the numbered dimensions of one input snapshot
cached for the life of the Spark application, the way a warehouse keeps its
gold tables: every query over the same, unchanged bronze files reuses them
instead of renumbering both dimensions, while the fact stays a lazy plan
over the bronze order lines, read afresh by each query.  A change to any input file (size or
modification time) makes the next query build and cache the star afresh.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from salesyard.operators import cleanse
from salesyard.operators.gold import (
    Star, dim_customers, dim_products, fact_sales, product_sales, repeated_customers,
)
from salesyard.plans.storage import file_signature
from salesyard.sources.bronze import BRONZE_TABLES, read_bronze, table_path

DEFAULT_AS_OF = _dt.date(2024, 1, 1)


class Silver(NamedTuple):
    """The six silver tables of one load."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    def by_bronze_name(self) -> dict[str, DataFrame]:
        return {"crm_cust_info": self.customers, "crm_prd_info": self.products,
                "crm_sales_details": self.sales, "erp_cust_az12": self.demographics,
                "erp_loc_a101": self.locations, "erp_px_cat_g1v2": self.categories}


def silver_from_bronze(bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF, loaded_at=None,
                       as_written: bool = False) -> Silver:
    """Applies the six cleansing transformations with one shared load stamp."""
    if loaded_at is None:
        loaded_at = _dt.datetime.now().replace(microsecond=0)
    return Silver(
        customers=cleanse.silver_customers(bronze["crm_cust_info"], loaded_at),
        products=cleanse.silver_products(bronze["crm_prd_info"], loaded_at),
        sales=cleanse.silver_sales(bronze["crm_sales_details"], loaded_at),
        demographics=cleanse.silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at, as_written),
        locations=cleanse.silver_locations(bronze["erp_loc_a101"], loaded_at),
        categories=cleanse.silver_categories(bronze["erp_px_cat_g1v2"], loaded_at))


def read_silver_inputs(spark: SparkSession, bronze_dir: str, as_of=DEFAULT_AS_OF,
                       as_written: bool = False) -> Silver:
    """Silver tables computed from the bronze Parquet tables under ``bronze_dir``."""
    bronze = {n: read_bronze(spark, bronze_dir, n) for n in BRONZE_TABLES}
    return silver_from_bronze(bronze, as_of, as_written=as_written)


def star_from_silver(silver: Silver) -> Star:
    """Builds both dimensions and the fact; the fact is always rebuilt with its keys."""
    customers = dim_customers(silver.customers, silver.demographics, silver.locations)
    products = dim_products(silver.products, silver.categories)
    return Star(fact_sales(silver.sales, products, customers), products, customers)


def star_from_bronze(spark: SparkSession, bronze_dir: str, as_of=DEFAULT_AS_OF,
                     as_written: bool = False) -> Star:
    """The star built from the bronze tables under ``bronze_dir``, without caching."""
    return star_from_silver(read_silver_inputs(spark, bronze_dir, as_of, as_written))


# Stars kept per application, input folder and options; few, as each pins cached dimensions.
_SESSION_STARS: dict[tuple, tuple[tuple, Star]] = {}
_MAX_SESSION_STARS = 4


def _release(star: Star) -> None:
    star.customers.df.unpersist()
    star.products.df.unpersist()
    star.repeated.df.unpersist()


def session_star(spark: SparkSession, bronze_dir: str, as_of=DEFAULT_AS_OF, as_written: bool = False) -> Star:
    """The star over ``bronze_dir`` with its dimensions cached for this application.

    The dimensions are persisted in memory and on disk; a lost executor's
    blocks are recomputed from the plan.  The fact stays a lazy plan, so each
    query still prunes it to its own columns and pushes its filters down.
    """
    app = spark.sparkContext.applicationId
    # One Spark context runs per process: stars of another application died with its context.
    for stale in [k for k in _SESSION_STARS if k[0] != app]:
        del _SESSION_STARS[stale]
    key = (app, bronze_dir.rstrip("/"), as_of, as_written)
    signature = file_signature(spark, [table_path(bronze_dir, n) for n in BRONZE_TABLES])
    held = _SESSION_STARS.get(key)
    if held is not None and held[0] == signature:
        return held[1]
    if held is not None:
        _release(_SESSION_STARS.pop(key)[1])
    silver = read_silver_inputs(spark, bronze_dir, as_of, as_written)
    star = star_from_silver(silver)
    star.customers.df.persist(StorageLevel.MEMORY_AND_DISK)
    star.products.df.persist(StorageLevel.MEMORY_AND_DISK)
    repeated = repeated_customers(star.customers)
    star = star._replace(repeated=repeated, product_sales=product_sales(silver.sales, star.products, repeated),
                         lines=silver.sales.count())
    while len(_SESSION_STARS) >= _MAX_SESSION_STARS:
        _release(_SESSION_STARS.pop(next(iter(_SESSION_STARS)))[1])
    _SESSION_STARS[key] = (signature, star)
    return star


def register_views(spark: SparkSession, bronze_dir: str, as_of=DEFAULT_AS_OF) -> list[str]:
    """Registers the silver tables and the gold star over ``bronze_dir`` as temporary views.

    SQL users can then query ``silver_customers`` ... ``silver_categories``,
    ``dim_customers``, ``dim_products`` and ``fact_sales`` by name with
    ``spark.sql``; Catalyst plans those queries exactly like the DataFrame jobs.
    Returns the view names.
    """
    silver = read_silver_inputs(spark, bronze_dir, as_of)
    star = session_star(spark, bronze_dir, as_of)
    relations = {
        "silver_customers": silver.customers, "silver_products": silver.products,
        "silver_sales": silver.sales, "silver_demographics": silver.demographics,
        "silver_locations": silver.locations, "silver_categories": silver.categories,
        "dim_customers": star.customers.df, "dim_products": star.products.df, "fact_sales": star.fact,
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)
