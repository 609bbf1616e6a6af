"""The six raw extracts: declared schemas and readers.

Bronze tables keep the extracts exactly as received, typed by a declared
schema (never inferred).  Readers select the declared columns by name, so a
query that needs two columns reads two columns from Parquet, and filters on
them reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared bronze schemas, in file column order.
BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D)),
    "crm_prd_info": _schema(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS)),
    "crm_sales_details": _schema(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I)),
    "erp_cust_az12": _schema(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _schema(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _schema(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

BRONZE_TABLES = list(BRONZE_SCHEMAS)

# Declared width of every stored text column.
TEXT_WIDTH = 50

# Which extract file feeds which bronze table, by path prefix.
EXTRACT_PREFIXES: dict[str, str] = {
    "crm/sales_details": "crm_sales_details",
    "crm/cust_info": "crm_cust_info",
    "crm/prd_info": "crm_prd_info",
    "erp/CUST_AZ12": "erp_cust_az12",
    "erp/LOC_A101": "erp_loc_a101",
    "erp/PX_CAT_G1V2": "erp_px_cat_g1v2",
}


def table_path(base_dir: str, name: str) -> str:
    """Where the bronze table ``name`` is stored under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto a declared schema by column name, casting types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one bronze table stored as Parquet under ``base_dir``.

    The Parquet reader is given the declared schema, so no footer inference
    runs on the driver and only referenced columns are read.
    """
    schema = BRONZE_SCHEMAS[name]
    return conform(spark.read.schema(schema).parquet(table_path(base_dir, name)), schema)


def read_bronze_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All six bronze tables under ``base_dir`` by name."""
    return {name: read_bronze(spark, base_dir, name) for name in BRONZE_TABLES}


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads comma-delimited extract files with one header line by position.

    No quoting: quotes are ordinary characters.  Empty fields are NULL and
    spaces are kept.  Malformed lines become NULL fields in ``PERMISSIVE``
    mode, and their text goes to a ``_corrupt_record`` column when the schema
    has one; :mod:`salesyard.sources.extract_files` validates and sets them aside.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .csv(path))
