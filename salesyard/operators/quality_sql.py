"""The data-quality and profiling checks restated as plain SQL for DuckDB.

Over the bronze tables registered as views under their own names; checks that
need silver or gold relations reuse the common table expressions of
:mod:`salesyard.operators.star_sql`.  The test suite compares these with the
Spark checks.
"""

from __future__ import annotations

from salesyard.operators.star_sql import STAR_CTES


def _cells(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}"
        for c in columns)


CHECK_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_IDS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_NAME_WHITESPACE_SQL = f"""
SELECT table_name, column_name, value, count(*) AS occurrences
FROM ({_cells('crm_cust_info', ['cst_firstname', 'cst_lastname', 'cst_key'])}
      UNION ALL {_cells('crm_prd_info', ['prd_key', 'prd_nm'])}
      UNION ALL {_cells('crm_sales_details', ['sls_prd_key'])})
WHERE value <> trim(value, ' ')
GROUP BY table_name, column_name, value
"""

_SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                  "sls_sales", "sls_quantity", "sls_price"]

CHECK_SALES_NULLS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows FROM crm_sales_details"
    for c in _SALES_COLUMNS) + ") WHERE null_rows > 0"

CHECK_PRODUCT_DATES_SQL = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"

CHECK_INT_DATES_SQL = "SELECT column_name, value, count(*) AS occurrences FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM crm_sales_details"
    for c in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]) + """)
WHERE value IS NOT NULL
  AND (value NOT BETWEEN 10000000 AND 99999999
       OR try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL)
GROUP BY column_name, value
"""

CHECK_FUTURE_BIRTHDATES_SQL = "SELECT cid, bdate, gen FROM erp_cust_az12 WHERE bdate > DATE '2024-01-01'"

CHECK_AMOUNT_RULE_SQL = """
SELECT * FROM crm_sales_details
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
"""

CHECK_SALES_ORPHANS_SQL = STAR_CTES + """
SELECT 'product' AS kind, sls_prd_key AS value, count(*) AS occurrences FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = sls_prd_key)
GROUP BY sls_prd_key
UNION ALL
SELECT 'customer', CAST(sls_cust_id AS VARCHAR), count(*) FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = sls_cust_id)
GROUP BY sls_cust_id
"""

CHECK_ERP_ORPHANS_SQL = STAR_CTES + """
SELECT 'erp_cust_az12' AS source, cid, count(*) AS occurrences FROM silver_demographics d
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_key = d.cid)
GROUP BY cid
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM silver_locations l
WHERE cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_key = l.cid)
GROUP BY cid
"""

CHECK_JOIN_FANOUT_SQL = STAR_CTES + """
SELECT 'customer' AS dimension, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS row_count
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_number, count(*) FROM dim_products GROUP BY product_number HAVING count(*) > 1
"""

GENDER_SOURCE_AGREEMENT_SQL = STAR_CTES + """
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       upper(coalesce(nullif(c.cst_gndr, 'N/A'), d.gen, 'N/A')) AS chosen, count(*) AS customers
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid
GROUP BY c.cst_gndr, d.gen
"""

CHECK_STAR_INTEGRITY_SQL = STAR_CTES + """
SELECT 'product' AS kind, count(*) FILTER (WHERE product_key IS NULL) AS fact_rows FROM fact_sales
UNION ALL SELECT 'customer', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales
UNION ALL SELECT 'either', count(*) FILTER (WHERE product_key IS NULL OR customer_key IS NULL) FROM fact_sales
"""

CHECK_VALUE_RANGES_SQL = """
SELECT 'prd_cost' AS rule_name, count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost < 0) AS offending_rows
FROM crm_prd_info
UNION ALL SELECT 'sls_sales', count(*) FILTER (WHERE sls_sales IS NULL OR sls_sales <= 0) FROM crm_sales_details
UNION ALL SELECT 'sls_quantity', count(*) FILTER (WHERE sls_quantity IS NULL OR sls_quantity <= 0)
FROM crm_sales_details
UNION ALL SELECT 'sls_price', count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) FROM crm_sales_details
"""

VALUE_DOMAINS_SQL = f"""
SELECT table_name, column_name, value, count(*) AS occurrences
FROM ({_cells('crm_cust_info', ['cst_marital_status', 'cst_gndr'])}
      UNION ALL {_cells('crm_prd_info', ['prd_line'])}
      UNION ALL {_cells('erp_cust_az12', ['gen'])}
      UNION ALL {_cells('erp_loc_a101', ['cntry'])}
      UNION ALL {_cells('erp_px_cat_g1v2', ['cat', 'subcat', 'maintenance'])})
GROUP BY table_name, column_name, value
"""

LENGTH_PROFILE_SQL = f"""
SELECT DISTINCT table_name, column_name, value,
       CAST(length(value) AS INTEGER) AS raw_length,
       CAST(length(trim(value, ' ')) AS INTEGER) AS trimmed_length,
       regexp_matches(value, '\\p{{Cc}}') AS hidden
FROM ({_cells('erp_loc_a101', ['cntry'])} UNION ALL {_cells('erp_px_cat_g1v2', ['maintenance'])})
WHERE value IS NOT NULL
"""

_TEXT_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

CHECK_TEXT_WIDTHS_SQL = ("SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS value_length, "
                         "count(*) AS occurrences FROM ("
                         + " UNION ALL ".join(_cells(t, c) for t, c in _TEXT_COLUMNS.items())
                         + ") WHERE length(value) > 50 GROUP BY table_name, column_name, value")

PROFILE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in [*_TEXT_COLUMNS, "extract_lines"])

# Query name -> SQL stating its result.
QUALITY_SQL: dict[str, str] = {
    "check_customer_ids": CHECK_CUSTOMER_IDS_SQL,
    "check_product_ids": CHECK_PRODUCT_IDS_SQL,
    "check_name_whitespace": CHECK_NAME_WHITESPACE_SQL,
    "check_sales_nulls": CHECK_SALES_NULLS_SQL,
    "check_product_dates": CHECK_PRODUCT_DATES_SQL,
    "check_int_dates": CHECK_INT_DATES_SQL,
    "check_future_birthdates": CHECK_FUTURE_BIRTHDATES_SQL,
    "check_amount_rule": CHECK_AMOUNT_RULE_SQL,
    "check_sales_orphans": CHECK_SALES_ORPHANS_SQL,
    "check_erp_orphans": CHECK_ERP_ORPHANS_SQL,
    "check_join_fanout": CHECK_JOIN_FANOUT_SQL,
    "gender_source_agreement": GENDER_SOURCE_AGREEMENT_SQL,
    "check_star_integrity": CHECK_STAR_INTEGRITY_SQL,
    "check_value_ranges": CHECK_VALUE_RANGES_SQL,
    "value_domains": VALUE_DOMAINS_SQL,
    "length_profile": LENGTH_PROFILE_SQL,
    "check_text_widths": CHECK_TEXT_WIDTHS_SQL,
    "profile_tables": PROFILE_TABLES_SQL,
}
