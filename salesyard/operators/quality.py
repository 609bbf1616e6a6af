"""Data-quality checks over bronze, silver and gold.

Each check returns the offending rows or groups, so an empty result means
clean.  Checks that count occurrences group first and join afterwards: the
orphan search, for example, aggregates order lines per key (combined
map-side) and then anti-joins the distinct keys, so a key on a third of all
lines is one row by the time it reaches the join.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import lit_date, parse_int_date, prefer_source
from salesyard.operators.joins import anti_join

DEFAULT_AS_OF = _dt.date(2024, 1, 1)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _melt(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value) for each listed text column, one scan."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells)).select(F.lit(table).alias("table_name"), "column_name", "value")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Keys that repeat, and the NULL key whatever its count, with row counts.

    A grouped count (combined map-side) followed by a filter on the groups.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull())


def check_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat, and the NULL id, with row counts."""
    return check_primary_key(customers, "cst_id").select("cst_id", "row_count")


def check_product_ids(products: DataFrame) -> DataFrame:
    """Product version ids that repeat, and the NULL id, with row counts."""
    return check_primary_key(products, "prd_id").select("prd_id", "row_count")


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def check_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed text column differs from its space-trimmed form."""
    return df.where(_any([F.col(c) != F.trim(F.col(c)) for c in columns]))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with any listed column NULL."""
    return df.where(_any([F.col(c).isNull() for c in columns]))


def check_range(df: DataFrame, columns: Sequence[str], minimum, inclusive: bool = True,
                allow_null: bool = False) -> DataFrame:
    """Rows where any listed column is below ``minimum`` (or at it when not
    ``inclusive``), or NULL unless ``allow_null``."""
    def bad(c):
        low = F.col(c) < minimum if inclusive else F.col(c) <= minimum
        return low if allow_null else low | F.col(c).isNull()
    return df.where(_any([bad(c) for c in columns]))


def check_date_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows that end before they start (both dates present)."""
    return df.where(F.col(end) < F.col(start))


def check_int_date(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``yyyyMMdd`` integer names no calendar day."""
    return df.where(F.col(column).isNotNull() & parse_int_date(F.col(column)).isNull())


def check_future_dates(df: DataFrame, column: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows whose date lies after ``as_of``."""
    return df.where(F.col(column) > lit_date(as_of))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      fold_case: bool = False) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (a left anti join)."""
    return anti_join(child, parent, child_key, parent_key, fold_case)


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (NULL included) with their row counts."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))


def source_agreement(df: DataFrame, primary: str, fallback: str, chosen: str = "chosen",
                     count_name: str = "rows") -> DataFrame:
    """Distinct (primary, fallback) pairs, the value the fallback rule keeps, and row counts."""
    pairs = df.groupBy(primary, fallback).agg(F.count(F.lit(1)).alias(count_name))
    return pairs.select(primary, fallback, prefer_source(F.col(primary), F.col(fallback)).alias(chosen),
                        count_name)


# Text columns checked for stray outer spaces, by bronze table.
WHITESPACE_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_key"],
    "crm_prd_info": ["prd_key", "prd_nm"],
    "crm_sales_details": ["sls_prd_key"],
}


def check_name_whitespace(tables: dict[str, DataFrame],
                          columns: dict[str, list[str]] = WHITESPACE_COLUMNS) -> DataFrame:
    """Values with leading or trailing U+0020 spaces, with their row counts."""
    parts = [_melt(tables[t], t, cols) for t, cols in columns.items()]
    cells = _union(parts).where(F.col("value") != F.trim(F.col("value")))
    return cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_rows) for every column, from one aggregate pass."""
    cols = list(columns or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], cols, "column_name", "null_rows")


def check_sales_nulls(sales: DataFrame) -> DataFrame:
    """Order-line columns holding NULLs, with how many rows; clean columns are absent."""
    return null_counts(sales).where(F.col("null_rows") > 0)


def check_product_dates(products: DataFrame) -> DataFrame:
    """Raw product versions that end before they start (both dates present)."""
    return check_date_order(products, "prd_start_dt", "prd_end_dt")


INT_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def check_int_dates(sales: DataFrame, columns: Sequence[str] = INT_DATE_COLUMNS) -> DataFrame:
    """Integer dates that cannot become a calendar day, with occurrences."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("value"))
                      for c in columns])
    melted = sales.select(F.inline(cells))
    bad = melted.where(F.col("value").isNotNull() & parse_int_date(F.col("value")).isNull())
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def check_future_birthdates(demographics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw ERP rows whose birth date lies after ``as_of``."""
    return check_future_dates(demographics, "bdate", as_of).select("cid", "bdate", "gen")


def check_amount_rule(sales: DataFrame) -> DataFrame:
    """Raw order lines where amount differs from quantity x price (no absolute value)."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return sales.where(s.isNotNull() & q.isNotNull() & p.isNotNull()
                       & (s.cast("long") != q.cast("long") * p.cast("long")))


def _orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
             label_col: str, label: str, value_name: str) -> DataFrame:
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(child_key) \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    parents = parent.select(F.col(parent_key).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    missing = check_foreign_key(per_key, parents, child_key, "_p")
    return missing.select(F.lit(label).alias(label_col), F.col(child_key).cast("string").alias(value_name),
                          "occurrences")


def check_sales_orphans(sales: DataFrame, silver_products: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Order-line product keys and customer ids that match no product or customer."""
    prods = _orphans(sales, "sls_prd_key", silver_products, "prd_key", "kind", "product", "value")
    custs = _orphans(sales, "sls_cust_id", silver_customers, "cst_id", "kind", "customer", "value")
    return prods.unionByName(custs)


def check_erp_orphans(bronze_customers: DataFrame, silver_demographics: DataFrame,
                      silver_locations: DataFrame) -> DataFrame:
    """Cleansed ERP customer keys that match no CRM customer number."""
    demo = _orphans(silver_demographics, "cid", bronze_customers, "cst_key", "source", "erp_cust_az12", "cid")
    loc = _orphans(silver_locations, "cid", bronze_customers, "cst_key", "source", "erp_loc_a101", "cid")
    return demo.unionByName(loc)


def check_join_fanout(customers_enriched: DataFrame, products_enriched: DataFrame) -> DataFrame:
    """Master keys that are no longer unique after enrichment."""
    def fan(df, key, dim):
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        return counts.select(F.lit(dim).alias("dimension"), F.col(key).cast("string").alias("natural_key"),
                             "row_count")
    return fan(customers_enriched, "customer_id", "customer").unionByName(
        fan(products_enriched, "product_number", "product"))


def gender_source_agreement(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Distinct (CRM, ERP) gender pairs, the value the dimension keeps, and customer counts."""
    demo = silver_demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = silver_customers.join(demo, F.col("cst_key") == F.col("_cid"), "left") \
        .withColumnRenamed("cst_gndr", "crm_gender")
    return source_agreement(joined, "crm_gender", "erp_gender", "chosen", "customers")


def check_star_integrity(fact: DataFrame) -> DataFrame:
    """Fact rows missing the product, the customer, or either dimension row."""
    p, c = F.col("product_key").isNull(), F.col("customer_key").isNull()
    agg = fact.agg(F.count_if(p).alias("product"), F.count_if(c).alias("customer"),
                   F.count_if(p | c).alias("either"))
    return agg.unpivot([], ["product", "customer", "either"], "kind", "fact_rows")


def check_value_ranges(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Counts of missing or negative costs and missing or non-positive sales measures."""
    prod = products.agg(F.count_if(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).alias("prd_cost"))
    meas = ["sls_sales", "sls_quantity", "sls_price"]
    sal = sales.agg(*[F.count_if(F.col(m).isNull() | (F.col(m) <= 0)).alias(m) for m in meas])
    return (prod.unpivot([], ["prd_cost"], "rule_name", "offending_rows")
            .unionByName(sal.unpivot([], meas, "rule_name", "offending_rows")))


# Coded columns whose raw values are listed before decoding, by bronze table.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def value_domains(tables: dict[str, DataFrame], columns: dict[str, list[str]] = CODED_COLUMNS) -> DataFrame:
    """Distinct raw values of every coded column (NULL included) with row counts."""
    parts = [_melt(tables[t], t, cols) for t, cols in columns.items()]
    return _union(parts).groupBy("table_name", "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("occurrences"))


LENGTH_COLUMNS = {"erp_loc_a101": ["cntry"], "erp_px_cat_g1v2": ["maintenance"]}


def length_profile(tables: dict[str, DataFrame], columns: dict[str, list[str]] = LENGTH_COLUMNS) -> DataFrame:
    """Distinct values with raw and space-trimmed lengths and a control-character flag."""
    parts = [_melt(tables[t], t, cols) for t, cols in columns.items()]
    vals = _union(parts).where(F.col("value").isNotNull()).distinct()
    return vals.select("table_name", "column_name", "value",
                       F.length("value").cast("int").alias("raw_length"),
                       F.length(F.trim(F.col("value"))).cast("int").alias("trimmed_length"),
                       F.col("value").rlike(r"\p{Cc}").alias("hidden"))


def check_text_widths(tables: dict[str, DataFrame], width: int = 50) -> DataFrame:
    """Text values longer than the declared width, with length and occurrences."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if text_cols:
            parts.append(_melt(df, name, text_cols).where(F.length("value") > width))
    return _union(parts).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences")).select(
        "table_name", "column_name", "value", F.length("value").cast("int").alias("value_length"), "occurrences")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table with its row count (repeats and all-NULL rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return _union(parts)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column with its 1-based position, Spark type name and NULL count."""
    parts = []
    for name, df in tables.items():
        meta = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}
        counts = null_counts(df)
        pos = F.create_map(*[x for c, (i, _) in meta.items() for x in (F.lit(c), F.lit(i))])
        typ = F.create_map(*[x for c, (_, t) in meta.items() for x in (F.lit(c), F.lit(t))])
        parts.append(counts.select(F.lit(name).alias("table_name"), "column_name",
                                   pos[F.col("column_name")].cast("int").alias("ordinal_position"),
                                   typ[F.col("column_name")].alias("data_type"),
                                   F.col("null_rows").alias("null_count")))
    return _union(parts)
