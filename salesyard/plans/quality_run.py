"""Running every data-quality check as one job and keeping the flagged rows.

Each check's offending rows are written under the run's folder for later
follow-up, and the summary is computed from what was written, so the counts a
data steward reads are exactly the rows kept.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.operators import quality
from salesyard.operators.gold import customers_enriched, products_enriched
from salesyard.operators.row_rules import LINE_COLUMNS, flag_order_lines, orphan_keys, unmatched_facts
from salesyard.plans import storage
from salesyard.plans.warehouse import silver_from_bronze

DEFAULT_AS_OF = _dt.date(2024, 1, 1)

# How a check's output becomes its flagged count: number of rows, the sum of a
# count column, or one named row's count.
_ROWS, _SUM, _KIND = "rows", "sum", "kind"


def flagged_lines(bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """The order lines that break any rule, each with its rules, from one pass over all lines."""
    silver = silver_from_bronze(bronze, as_of)
    return flag_order_lines(bronze["crm_sales_details"], silver.products,
                            products_enriched(silver.products, silver.categories),
                            customers_enriched(silver.customers, silver.demographics, silver.locations))


def all_checks(bronze: dict[str, DataFrame], as_of=DEFAULT_AS_OF,
               lines: DataFrame | None = None) -> dict[str, tuple[DataFrame, tuple]]:
    """Every check's output with the rule that turns it into a flagged count.

    ``lines`` are the stored :func:`flagged_lines`; no check reads any other order line.
    """
    silver = silver_from_bronze(bronze, as_of)
    lines = flagged_lines(bronze, as_of) if lines is None else lines
    sales = lines.select(*LINE_COLUMNS)
    return {
        "check_customer_ids": (quality.check_customer_ids(bronze["crm_cust_info"]), (_ROWS,)),
        "check_product_ids": (quality.check_product_ids(bronze["crm_prd_info"]), (_ROWS,)),
        "check_name_whitespace": (quality.check_name_whitespace(bronze | {"crm_sales_details": sales}), (_ROWS,)),
        "check_sales_nulls": (quality.check_sales_nulls(sales), (_SUM, "null_rows")),
        "check_product_dates": (quality.check_product_dates(bronze["crm_prd_info"]), (_ROWS,)),
        "check_int_dates": (quality.check_int_dates(sales), (_SUM, "occurrences")),
        "check_future_birthdates": (quality.check_future_birthdates(bronze["erp_cust_az12"], as_of), (_ROWS,)),
        "check_amount_rule": (quality.check_amount_rule(sales), (_ROWS,)),
        "check_sales_orphans": (orphan_keys(lines), (_SUM, "occurrences")),
        "check_erp_orphans": (quality.check_erp_orphans(
            bronze["crm_cust_info"], silver.demographics, silver.locations), (_SUM, "occurrences")),
        "check_join_fanout": (quality.check_join_fanout(
            customers_enriched(silver.customers, silver.demographics, silver.locations),
            products_enriched(silver.products, silver.categories)), (_ROWS,)),
        "check_star_integrity": (unmatched_facts(lines), (_KIND, "either", "fact_rows")),
    }


def _flagged(stored: DataFrame, rule: tuple) -> DataFrame:
    if rule[0] == _ROWS:
        return stored.agg(F.count(F.lit(1)).alias("flagged"))
    if rule[0] == _SUM:
        return stored.agg(F.coalesce(F.sum(rule[1]), F.lit(0)).cast("long").alias("flagged"))
    return stored.where(F.col("kind") == rule[1]).agg(
        F.coalesce(F.sum(rule[2]), F.lit(0)).cast("long").alias("flagged"))


def quality_summary(spark: SparkSession, bronze: dict[str, DataFrame], root: str, as_of=DEFAULT_AS_OF,
                    run_id: str | None = None) -> DataFrame:
    """Writes each check's flagged rows under ``root`` and returns one row per check.

    Each check's output is published as ``quality.<check>``, and every order line
    that breaks a rule as ``quality.order_lines``, with its rules.
    """
    run_id = run_id or storage.new_run_id()
    layer = storage.LayerWriter(spark, root, run_id)
    lines = layer.write("quality.order_lines", lambda: flagged_lines(bronze, as_of))
    parts = []
    for name, (df, rule) in all_checks(bronze, as_of, lines).items():
        stored = layer.write(f"quality.{name}", lambda d=df: d)
        parts.append(_flagged(stored, rule).select(F.lit(name).alias("check_name"), "flagged"))
    layer.publish()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "flagged", (F.col("flagged") == 0).alias("passed"))

