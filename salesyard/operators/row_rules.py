"""Every rule that an order line can break, judged in one pass over the lines.

Each rule is one bit of a mask.  A line that breaks none is clean; the others
keep their mask and the names of their rules, so that a data steward sees all
that is wrong with a line at once.  The checks of :mod:`salesyard.operators.quality`
give the same results on the flagged lines as on all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesyard.functions.expressions import parse_int_date
from salesyard.operators.joins import lookup_left
from salesyard.operators.quality import INT_DATE_COLUMNS
from salesyard.sources.bronze import BRONZE_SCHEMAS

LINE_COLUMNS = BRONZE_SCHEMAS["crm_sales_details"].names


def line_rules() -> dict[str, Column]:
    """The condition that breaks each rule; ``product_rows`` and ``customer_rows`` are the matches of the line's keys."""
    sales, quantity, price = (F.col(c).cast("long") for c in ("sls_sales", "sls_quantity", "sls_price"))
    none = lambda rows: F.coalesce(rows, F.lit(0)) == 0
    return {
        **{f"missing {c}": F.col(c).isNull() for c in LINE_COLUMNS},
        **{f"impossible {c}": F.col(c).isNotNull() & parse_int_date(F.col(c)).isNull() for c in INT_DATE_COLUMNS},
        "wrong amount": sales != quantity * price,
        "padded product key": F.col("sls_prd_key") != F.trim("sls_prd_key"),
        "unknown product": F.col("sls_prd_key").isNotNull() & F.col("product_rows").isNull(),
        "unknown customer": F.col("sls_cust_id").isNotNull() & F.col("customer_rows").isNull(),
        "no product in the star": none(F.col("product_rows")),
        "no customer in the star": none(F.col("customer_rows")),
    }


def breaks(rule: str) -> Column:
    """Whether a flagged line breaks ``rule``."""
    return F.col("broken").bitwiseAND(F.lit(1 << list(line_rules()).index(rule))) != 0


def flag_order_lines(sales: DataFrame, products: DataFrame, product_dimension: DataFrame,
                     customer_dimension: DataFrame) -> DataFrame:
    """The order lines that break a rule: their columns, ``broken``, ``rules`` and ``fact_rows``.

    ``products`` are the silver products; the dimensions need no surrogate key.
    ``broken`` is the mask, ``rules`` names its bits, and ``fact_rows`` is how
    many rows of the sales fact come from the line.
    """
    current = product_dimension.groupBy("product_number").agg(F.count("*").alias("product_rows"))
    known = products.select("prd_key").where("prd_key IS NOT NULL").distinct()
    matches = known.join(current, F.col("prd_key") == F.col("product_number"), "left").select(
        "prd_key", F.coalesce("product_rows", F.lit(0)).alias("product_rows"))
    customers = customer_dimension.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("*").alias("customer_rows"))
    lines = lookup_left(sales.select(*LINE_COLUMNS), matches, "sls_prd_key", "prd_key")
    lines = lookup_left(lines, customers, "sls_cust_id", "customer_id")
    bits = [F.when(condition, F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(line_rules().values())]
    times = lambda rows: F.greatest(F.coalesce(rows, F.lit(1)), F.lit(1))
    flagged = lines.withColumn("broken", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("int")).where("broken != 0")
    names = F.array_compact(F.array(*[F.when(breaks(rule), F.lit(rule)) for rule in line_rules()]))
    return flagged.select(*LINE_COLUMNS, "broken", names.alias("rules"),
                          (times(F.col("product_rows")) * times(F.col("customer_rows"))).cast("long").alias("fact_rows"))


def orphan_keys(flagged: DataFrame) -> DataFrame:
    """Product keys and customer ids without a match, with their lines: kind, value and occurrences."""
    def of(kind: str, column: str) -> DataFrame:
        return flagged.where(breaks(f"unknown {kind}")).groupBy(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("value")) \
            .agg(F.count("*").alias("occurrences"))

    return of("product", "sls_prd_key").unionByName(of("customer", "sls_cust_id"))


def unmatched_facts(flagged: DataFrame) -> DataFrame:
    """Rows of the fact without their product, customer, or either: kind and fact_rows."""
    p, c = breaks("no product in the star"), breaks("no customer in the star")
    count = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("fact_rows"))), F.lit(0)).alias(name)
    return flagged.agg(count(p, "product"), count(c, "customer"), count(p | c, "either")) \
        .unpivot([], ["product", "customer", "either"], "kind", "fact_rows")
