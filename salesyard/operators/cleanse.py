"""Silver layer: one cleansing transformation per bronze table.

Each function takes its bronze DataFrame and returns the silver rows with a
``dwh_create_date`` load stamp.  Repairs always read raw input values: every
table is cleansed in a single ``select``, so no rule sees another rule's
output.  Only customers (latest version per id) and products (validity per
key) need a shuffle; the rest are narrow, scan-side transformations.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import (
    decode_codes, fill_default, int_div, normalize_gender, null_future_dates, parse_int_date, remove_separator,
    split_category_id, split_product_number, strip_key_prefix, strip_line_breaks, trim_spaces,
)
from salesyard.operators.windows import close_validity, latest_per_key

# Code maps of the CRM extracts: code -> label.
MARITAL_STATUS = {"S": "SINGLE", "M": "MARRIED"}
CUSTOMER_GENDER = {"M": "MALE", "F": "FEMALE"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

DEFAULT_AS_OF = _dt.date(2024, 1, 1)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Projects the source columns named in ``mapping`` under their new names, in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present (the filter reaches the Parquet scan)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Leading and trailing spaces removed from the listed text columns, others untouched."""
    wanted = set(columns)
    return df.select(*[trim_spaces(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def current_versions(df: DataFrame, end_column: str) -> DataFrame:
    """Versions still open: those whose end date is NULL."""
    return df.where(F.col(end_column).isNull())


def load_stamp(loaded_at=None) -> Column:
    """The load time as ``TIMESTAMP_NTZ``; one value for a whole run."""
    if loaded_at is None:
        loaded_at = _dt.datetime.now().replace(microsecond=0)
    return F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")


def stamp_load_time(df: DataFrame, loaded_at=None) -> DataFrame:
    """Appends the ``dwh_create_date`` load stamp to every row."""
    return df.select("*", load_stamp(loaded_at))


def silver_customers(df: DataFrame, loaded_at=None) -> DataFrame:
    """Latest version per ``cst_id``, names trimmed, codes decoded.

    Rows without an id are dropped.  The newest ``cst_create_date`` wins (NULL
    dates lose); ties go to the smallest remaining columns, NULLs first.
    """
    latest = latest_per_key(
        drop_null_rows(df, ["cst_id"]), ["cst_id"], ["cst_create_date"],
        ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"])
    return latest.select(
        "cst_id", "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode_codes("cst_gndr", CUSTOMER_GENDER).alias("cst_gndr"),
        "cst_create_date", load_stamp(loaded_at))


def silver_products(df: DataFrame, loaded_at=None) -> DataFrame:
    """Splits the key, defaults cost, decodes line and recomputes end dates.

    The raw end date is discarded: among versions of one unsplit key, ordered
    by start (NULL first) and ``prd_id``, a version ends the day before the
    next one starts; the last stays open.
    """
    start = F.col("prd_start_dt").cast("date")
    staged = df.select(
        "prd_id", F.col("prd_key").alias("_raw_key"),
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE, trim_left=True).alias("prd_line"),
        start.alias("prd_start_dt"))
    closed = close_validity(staged, ["_raw_key"], "prd_start_dt", ["prd_id"], "prd_end_dt")
    return closed.select("prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                         "prd_start_dt", "prd_end_dt", load_stamp(loaded_at))


def repair_amount(sales, quantity, price) -> Column:
    """``quantity * |price|`` when the raw amount is NULL, <= 0 or disagrees with it.

    A comparison involving NULL keeps the raw amount; a product beyond the
    column's range gives NULL.
    """
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    expected = q.cast("long") * F.abs(p.cast("long"))
    return F.when(s.isNull() | (s <= 0) | (s.cast("long") != expected), expected.try_cast("int")) \
        .otherwise(s)


def repair_price(sales, quantity, price) -> Column:
    """Raw amount div quantity (toward zero) when the raw price is NULL or <= 0."""
    s, q, p = F.col(sales), F.col(quantity), F.col(price)
    return F.when(p.isNull() | (p <= 0), int_div(s, q).cast("int")).otherwise(p)


def silver_sales_columns() -> list[Column]:
    """The cleansed order-line columns, computed from the raw ones."""
    return [
        F.col("sls_ord_num"), F.col("sls_prd_key"), F.col("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(df: DataFrame, loaded_at=None) -> DataFrame:
    """Parses the three integer dates and repairs amount and price.

    No line is dropped or merged and quantity never changes; one narrow
    ``select`` with no shuffle.
    """
    return df.select(*silver_sales_columns(), load_stamp(loaded_at))


def silver_demographics(df: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=None,
                        as_written: bool = False) -> DataFrame:
    """Strips the ``NAS`` key prefix, nulls birth dates after ``as_of``, normalizes gender."""
    return df.select(
        strip_key_prefix("cid").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        normalize_gender("gen", as_written=as_written).alias("gen"),
        load_stamp(loaded_at))


def silver_locations(df: DataFrame, loaded_at=None) -> DataFrame:
    """Removes dashes from the key and line breaks and outer spaces from the country.

    Spellings are not unified: ``US``, ``USA`` and ``United States`` stay apart.
    """
    return df.select(remove_separator("cid").alias("cid"),
                     strip_line_breaks("cntry").alias("cntry"), load_stamp(loaded_at))


def silver_categories(df: DataFrame, loaded_at=None) -> DataFrame:
    """Cleans the maintenance flag, then keeps each distinct row once."""
    cleaned = df.select("id", "cat", "subcat", strip_line_breaks("maintenance").alias("maintenance"))
    return stamp_load_time(cleaned.distinct(), loaded_at)
