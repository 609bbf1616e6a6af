"""Runnable jobs: each takes a session and the folder holding the bronze tables.

Every job reads the bronze Parquet tables named in
:data:`salesyard.sources.bronze.BRONZE_SCHEMAS` from ``base_dir`` and derives
its answer through the silver and gold layers, so a job's cost grows with the
tables it reads.  All dates in the reports are relative to ``AS_OF``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesyard.operators import analytics, behaviour, buyers, cleanse, drift, forecast, gold, lines, matching, quality, recommend, repeat, reports
from salesyard.operators.gold import Star, customers_enriched, products_enriched
from salesyard.plans import loads, monthly_sales, quality_run, upsert
from salesyard.plans.storage import LayerWriter, file_signature, is_complete, new_run_id, root_for, state_folder
from salesyard.plans.warehouse import read_silver_inputs, session_star, silver_from_bronze
from salesyard.sources.bronze import BRONZE_TABLES, read_bronze, read_bronze_tables, table_path
from salesyard.sources.extracts import classify_lines, quarantine, typed_rows
from salesyard.streaming import sales_stream

AS_OF = _dt.date(2024, 1, 1)

# The raw inputs of the warehouse: six bronze tables and the newer extract drop.
RAW_TABLES = [*BRONZE_TABLES, "extract_lines"]


def _star(spark: SparkSession, base_dir: str, as_written: bool = False) -> Star:
    return session_star(spark, base_dir, AS_OF, as_written=as_written)


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the customer dimension without its surrogate key, for queries that never read it."""
    silver = read_silver_inputs(spark, base_dir, AS_OF)
    return customers_enriched(silver.customers, silver.demographics, silver.locations)


def _signature(spark: SparkSession, base_dir: str, tables: list[str]) -> str:
    """A short text that changes whenever a file of the tables does."""
    return hashlib.sha1(repr(file_signature(spark, [table_path(base_dir, t) for t in tables])).encode()).hexdigest()


# --------------------------------------------------------------------- silver


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed CRM customers: the latest version per id, names trimmed, codes decoded."""
    return cleanse.silver_customers(read_bronze(spark, base_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed product versions: key split into category and number, cost defaulted, validity recomputed."""
    return cleanse.silver_products(read_bronze(spark, base_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed order lines: integer dates parsed, amount and price repaired, every line kept."""
    return cleanse.silver_sales(read_bronze(spark, base_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed ERP demographics: key prefix removed, future birth dates nulled, gender normalized."""
    return cleanse.silver_demographics(read_bronze(spark, base_dir, "erp_cust_az12"), AS_OF)


def silver_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed ERP countries: key dashes and line breaks removed, spellings left as they are."""
    return cleanse.silver_locations(read_bronze(spark, base_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleansed product categories: maintenance flag trimmed, repeated rows kept once."""
    return cleanse.silver_categories(read_bronze(spark, base_dir, "erp_px_cat_g1v2"))


# ----------------------------------------------------------------------- gold


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer dimension with its dense surrogate key."""
    return _star(spark, base_dir).customers.df


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product dimension of current versions with its dense surrogate key."""
    return _star(spark, base_dir).products.df


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact: every cleansed order line with both surrogate keys."""
    return _star(spark, base_dir).fact


def customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer with a dated sale: measures, age band, spend segment, recency and averages."""
    star = _star(spark, base_dir)
    return reports.customer_report(star.fact, star.customers, AS_OF, lines=star.lines)


def customer_report_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer report with the original column list and gender reading, for reconciliation."""
    star = _star(spark, base_dir, as_written=True)
    return reports.customer_report(star.fact, star.customers, AS_OF, as_written=True, lines=star.lines)


def product_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product with a dated sale: measures, recency, performance segment and averages."""
    star = _star(spark, base_dir)
    return reports.product_report(star.fact, star.products, AS_OF, lines=star.lines)


# ------------------------------------------------------------------ analytics


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer countries."""
    return analytics.countries(_customers(spark, base_dir))


def product_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct category, subcategory and product-name combinations of current products."""
    return analytics.product_hierarchy(_star(spark, base_dir).products.df)


def category_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories and category-subcategory pairs of current products."""
    silver = read_silver_inputs(spark, base_dir, AS_OF)
    return analytics.category_lists(products_enriched(silver.products, silver.categories))


def preview(spark: SparkSession, base_dir: str, job=silver_products, rows: int = 5) -> DataFrame:
    """A few full rows of a job's result, by default of the cleansed products."""
    return job(spark, base_dir).limit(rows)


def unmatched_fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows without a product or customer, with the source keys that found no match."""
    star = _star(spark, base_dir)
    fact = gold.fact_sales(silver_sales(spark, base_dir), star.products, star.customers, source_keys=True)
    return fact.where("product_key IS NULL OR customer_key IS NULL")


def order_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last order dates and the calendar years and months between them."""
    return analytics.order_date_range(_star(spark, base_dir).fact)


def customer_age_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ages of the oldest and youngest customers on the report day."""
    return analytics.customer_age_range(_customers(spark, base_dir), AS_OF)


def sales_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline measures: revenue, items, mean price, lines, distinct orders and buyers."""
    star = _star(spark, base_dir)
    return analytics.sales_measures(star.fact, star.lines)


def approx_sales_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline measures with sketch-based distinct counts, for very large facts."""
    return analytics.approx_sales_measures(_star(spark, base_dir).fact)


def dimension_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product rows, distinct products and customers in the dimensions."""
    silver = read_silver_inputs(spark, base_dir, AS_OF)
    products = gold.dim_products(silver.products, silver.categories)
    return analytics.dimension_counts(_customers(spark, base_dir), products.df)


def key_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven key business measures as a name-value list."""
    star = _star(spark, base_dir)
    return analytics.key_measures(star.fact, star.customers.df, star.products.df, star.lines)


def customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return analytics.customers_by_country(_customers(spark, base_dir))


def customers_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per reconciled gender, largest first."""
    return analytics.customers_by_gender(_customers(spark, base_dir))


def products_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current products per category, largest first."""
    return analytics.products_by_category(_star(spark, base_dir).products.df)


def avg_cost_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated mean product cost per category, highest first."""
    return analytics.avg_cost_by_category(_star(spark, base_dir).products.df)


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per product category, highest first."""
    star = _star(spark, base_dir)
    return analytics.revenue_by_category(star.product_sales, star.products)


def revenue_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer with the customer's name, highest first."""
    star = _star(spark, base_dir)
    return analytics.revenue_by_customer(star.fact, star.customers)


def items_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items sold per customer country, highest first."""
    star = _star(spark, base_dir)
    return analytics.items_by_country(star.fact, star.customers)


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five product names with the highest revenue."""
    star = _star(spark, base_dir)
    return analytics.top_products(star.product_sales, star.products)


def bottom_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five product names with the lowest revenue."""
    star = _star(spark, base_dir)
    return analytics.bottom_products(star.product_sales, star.products)


def ranked_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five top-revenue product names with their rank."""
    star = _star(spark, base_dir)
    return analytics.ranked_products(star.product_sales, star.products)


def least_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three buying customers with the fewest distinct orders."""
    star = _star(spark, base_dir)
    return analytics.least_active_customers(star.fact, star.customers, lines=star.lines)


def sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, buying customers and quantity per order year."""
    return analytics.sales_by_year(_star(spark, base_dir).fact)


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, buying customers and quantity per order month."""
    return analytics.sales_by_month(_star(spark, base_dir).fact)


def approx_sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue and quantity with a sketch-based count of buying customers."""
    return analytics.approx_sales_by_year(_star(spark, base_dir).fact)


def monthly_running_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with a running total over all months."""
    return analytics.monthly_running_sales(_star(spark, base_dir).product_sales)


def monthly_running_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly truncated mean price and its cumulative mean."""
    return analytics.monthly_running_price(_star(spark, base_dir).product_sales)


def product_yearly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product name's yearly sales against its mean year and its previous year."""
    star = _star(spark, base_dir)
    return analytics.product_yearly_performance(star.product_sales, star.products)


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's revenue and its percentage of all revenue."""
    star = _star(spark, base_dir)
    return analytics.category_share(star.product_sales, star.products)


def product_cost_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current products per cost band."""
    return analytics.product_cost_bands(_star(spark, base_dir).products.df)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per spend segment (VIP, Regular, New)."""
    return analytics.customer_segments(_star(spark, base_dir).fact)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, quantity, orders and buyers by year, country and category, with all subtotals."""
    star = _star(spark, base_dir)
    return behaviour.sales_cube(star.fact, star.customers, star.products)


def product_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sales and profit per product, at the cost valid on each order date."""
    return behaviour.product_profit(silver_sales(spark, base_dir), silver_products(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return behaviour.products_bought_together(silver_sales(spark, base_dir), silver_products(spark, base_dir))


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's orders in sequence, with the gap to the previous one and the spend so far."""
    return behaviour.customer_order_history(_star(spark, base_dir).fact)


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-order month that buy again in later months, and their spend."""
    return behaviour.customer_retention(_star(spark, base_dir).fact)


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products for every customer that they have not bought yet, best first."""
    star = _star(spark, base_dir)
    return recommend.recommend_products(star.fact, star.customers.df)


def purchase_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders in which customers buy from the subcategories, and how often the last step follows."""
    star = _star(spark, base_dir)
    return behaviour.purchase_sequences(star.fact, star.products)


def repeat_purchase_chance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's chance to order again within six months; how earlier estimates held is stored beside."""
    layer = LayerWriter(spark, root_for(spark, base_dir, "repeat-purchase"), new_run_id())
    days = layer.write("repeat_purchase.order_days", lambda: repeat.order_days(_star(spark, base_dir).fact))
    layer.write("repeat_purchase.measured", lambda: repeat.measured_chance(days, AS_OF))
    layer.publish()
    return repeat.repeat_purchase_chance(days, AS_OF)


def sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category's monthly sales for the year that starts on the report day."""
    star = _star(spark, base_dir)
    return forecast.sales_forecast(star.product_sales, star.products, AS_OF)


def daily_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders and sales that were ordered but not yet shipped, day by day."""
    return lines.daily_backlog(silver_sales(spark, base_dir))


# ------------------------------------------------------------ quality checks


def _bronze(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_bronze_tables(spark, base_dir)


def _silver(spark: SparkSession, base_dir: str):
    return silver_from_bronze(_bronze(spark, base_dir), AS_OF)


def check_customer_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids that repeat or are missing in the raw CRM table."""
    return quality.check_customer_ids(read_bronze(spark, base_dir, "crm_cust_info"))


def check_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product version ids that repeat or are missing in the raw product table."""
    return quality.check_product_ids(read_bronze(spark, base_dir, "crm_prd_info"))


def check_name_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text values with leading or trailing spaces, with occurrences."""
    return quality.check_name_whitespace(_bronze(spark, base_dir))


def check_sales_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line columns holding NULLs, with how many rows."""
    return quality.check_sales_nulls(read_bronze(spark, base_dir, "crm_sales_details"))


def check_product_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw product versions that end before they start."""
    return quality.check_product_dates(read_bronze(spark, base_dir, "crm_prd_info"))


def check_int_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer order, ship and due dates that name no calendar day."""
    return quality.check_int_dates(read_bronze(spark, base_dir, "crm_sales_details"))


def check_future_birthdates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ERP rows born after the report day."""
    return quality.check_future_birthdates(read_bronze(spark, base_dir, "erp_cust_az12"), AS_OF)


def check_amount_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines whose amount is not quantity times price."""
    return quality.check_amount_rule(read_bronze(spark, base_dir, "crm_sales_details"))


def check_sales_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line product keys and customer ids that match no product or customer."""
    silver = _silver(spark, base_dir)
    return quality.check_sales_orphans(read_bronze(spark, base_dir, "crm_sales_details"),
                                       silver.products, silver.customers)


def check_erp_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP customer keys that match no CRM customer."""
    silver = _silver(spark, base_dir)
    return quality.check_erp_orphans(read_bronze(spark, base_dir, "crm_cust_info"),
                                     silver.demographics, silver.locations)


def check_join_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys that stop being unique once enriched for the dimensions."""
    silver = _silver(spark, base_dir)
    return quality.check_join_fanout(
        customers_enriched(silver.customers, silver.demographics, silver.locations),
        products_enriched(silver.products, silver.categories))


def gender_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM and ERP gender pairs, the value the dimension keeps, and customer counts."""
    silver = _silver(spark, base_dir)
    return quality.gender_source_agreement(silver.customers, silver.demographics)


def check_star_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows missing the product, the customer, or either dimension row."""
    return quality.check_star_integrity(_star(spark, base_dir).fact)


def check_value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of missing or negative costs and non-positive sales measures."""
    return quality.check_value_ranges(read_bronze(spark, base_dir, "crm_prd_info"),
                                      read_bronze(spark, base_dir, "crm_sales_details"))


def value_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw values of every coded column, with occurrences."""
    return quality.value_domains(_bronze(spark, base_dir))


def length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of padded columns with raw and trimmed lengths and hidden characters."""
    return quality.length_profile(_bronze(spark, base_dir))


def check_text_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text values longer than the declared 50-character width."""
    return quality.check_text_widths(_bronze(spark, base_dir))


def unusual_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw order lines whose amount per unit is far from the product's usual one."""
    return lines.unusual_amounts(read_bronze(spark, base_dir, "crm_sales_details"))


def match_orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likeliest partner of every product, category and customer key that matches nothing."""
    silver, customers = _silver(spark, base_dir), read_bronze(spark, base_dir, "crm_cust_info")
    compared = {"crm_sales_details": (silver.sales, "sls_prd_key", silver.products, "prd_key"),
                "crm_prd_info": (silver.products, "cat_id", silver.categories, "id"),
                "erp_cust_az12": (silver.demographics, "cid", customers, "cst_key"),
                "erp_loc_a101": (silver.locations, "cid", customers, "cst_key")}
    return reduce(DataFrame.unionByName, [
        matching.match_orphan_keys(keys, candidates, key, candidate).select(F.lit(source).alias("source"), "*")
        for source, (keys, key, candidates, candidate) in compared.items()])


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs every check, keeps the flagged rows, and reports how many each flagged."""
    root = root_for(spark, base_dir, "quality")
    return quality_run.quality_summary(spark, _bronze(spark, base_dir), root, AS_OF)


# ------------------------------------------------------------------ profiling


def _raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The warehouse inputs exactly as stored (types as read, no projection)."""
    return {name: spark.read.parquet(table_path(base_dir, name)) for name in RAW_TABLES}


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw input table."""
    return quality.profile_tables(_raw_tables(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw column with its position, type and NULL count."""
    return quality.profile_columns(_raw_tables(spark, base_dir))


def column_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the values of every raw column moved between the stored tables and the newer drop."""
    def summary(inputs: list[str], tables) -> DataFrame:
        path = f"{root_for(spark, base_dir, 'column-summaries')}/{_signature(spark, base_dir, inputs)}"
        if not is_complete(spark, path):
            drift.summarize_columns(tables()).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def newer() -> dict[str, DataFrame]:
        classified = classify_lines(_lines(spark, base_dir))
        return {t: typed_rows(classified, t, keep_position=False) for t in BRONZE_TABLES}

    return drift.column_drift(summary(BRONZE_TABLES, lambda: _bronze(spark, base_dir)), summary(["extract_lines"], newer))


# ------------------------------------------------------------ extract loading


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "extract_lines")).select("extract", "line_no", "line")


def parse_sales_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good sales-detail extract lines as typed order-line rows with file and line number."""
    return typed_rows(classify_lines(_lines(spark, base_dir)), "crm_sales_details")


def parse_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good customer extract lines as typed customer rows with file and line number."""
    return typed_rows(classify_lines(_lines(spark, base_dir)), "crm_cust_info")


def quarantine_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed extract lines with the first rule each breaks."""
    return quarantine(classify_lines(_lines(spark, base_dir)))


def load_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the extract lines as six bronze tables, publishes them, and reports counts."""
    return loads.load_bronze(spark, _lines(spark, base_dir), root_for(spark, base_dir, "warehouse"))


def load_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilds and publishes the six silver tables, reporting rows read and written."""
    summary, _ = loads.load_silver(spark, _bronze(spark, base_dir), root_for(spark, base_dir, "warehouse"), AS_OF)
    return summary


def refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuilds silver and gold together, publishing each layer whole, and reports row counts."""
    return loads.refresh_warehouse(spark, _bronze(spark, base_dir), root_for(spark, base_dir, "warehouse"), AS_OF,
                                   inputs=_signature(spark, base_dir, BRONZE_TABLES))


def upsert_silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges bronze customers, then the newer customer extract, into the stored table."""
    target = root_for(spark, base_dir, "upsert") + "/silver_customers"
    bronze = read_bronze(spark, base_dir, "crm_cust_info")
    extract = parse_customer_extract(spark, base_dir).drop("extract", "line_no")
    for name, rows in {"crm_cust_info": bronze, "extract_lines": extract}.items():
        upsert.merge_input(spark, rows, target, name, _signature(spark, base_dir, [name]))
    return upsert.read_customers(spark, target)


# ------------------------------------------------------------------ streaming


def stream_sales_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the ingestion stream over the extract lines until caught up; returns all landed lines."""
    source = table_path(base_dir, "extract_lines")
    state = state_folder(spark, root_for(spark, base_dir, "stream-lines"), source)
    sales_stream.ingest_sales_lines(spark, source, f"{state}/out", f"{state}/checkpoint")
    return sales_stream.read_ingested(spark, f"{state}/out")


def streaming_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the monthly-totals stream until caught up; returns the current totals."""
    source = table_path(base_dir, "extract_lines")
    state = state_folder(spark, root_for(spark, base_dir, "stream-monthly"), source)
    sales_stream.run_monthly_sales(spark, source, f"{state}/out", f"{state}/checkpoint")
    return sales_stream.read_monthly_sales(spark, f"{state}/out")


def apply_extract_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the newer extract lines into the stored warehouse, on top of all earlier drops."""
    return loads.apply_extract_drop(spark, _bronze(spark, base_dir), _lines(spark, base_dir),
                                    root_for(spark, base_dir, "warehouse"), AS_OF,
                                    _signature(spark, base_dir, BRONZE_TABLES), _signature(spark, base_dir, ["extract_lines"]))


def add_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adds the newer order lines to the cleansed ones stored by month; reports what each month gained."""
    state = _signature(spark, base_dir, ["crm_sales_details"])
    root = f"{root_for(spark, base_dir, 'sales-by-month')}/{state}"
    monthly_sales.add_lines(spark, silver_sales(spark, base_dir), root, monthly_sales.BASE)
    newer = cleanse.silver_sales(parse_sales_extract(spark, base_dir).drop("extract", "line_no"))
    number = monthly_sales.add_lines(spark, newer, root, _signature(spark, base_dir, ["extract_lines"]))
    return monthly_sales.months_of_drop(spark, root, number)


def active_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers of the last 30 and 365 days for every order date, from stored daily summaries."""
    path = f"{root_for(spark, base_dir, 'daily-buyers')}/{_signature(spark, base_dir, BRONZE_TABLES)}"
    if not is_complete(spark, path):
        buyers.daily_buyers(_star(spark, base_dir).fact).write.mode("overwrite").parquet(path)
    return buyers.active_buyers(spark.read.parquet(path))


def compare_extract_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the newer drop would add to and remove from each silver table; the warehouse stays as it is."""
    return loads.compare_extract_drop(spark, _bronze(spark, base_dir), _lines(spark, base_dir),
                                      root_for(spark, base_dir, "drop-changes"), AS_OF)
