"""Extract files read straight from CSV storage, with malformed records kept aside.

The counterpart of :mod:`salesyard.sources.extracts` for extracts that arrive
as files rather than as stored lines.  Each bronze table's files are read by
Spark's CSV reader with the declared schema in ``PERMISSIVE`` mode: a record
with the wrong number of fields or a value that does not parse as its type
lands in the corrupt-record column, and its typed fields are not used.  Good
records are then held to the declared text width.  Reading, checking and
splitting are column expressions, so files are validated where they are read.

The CSV reader does not report line numbers, so records set aside here carry
their file and text but a NULL ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesyard.plans.storage import glob_matches
from salesyard.sources.bronze import BRONZE_SCHEMAS, EXTRACT_PREFIXES, TEXT_WIDTH, read_extract

CORRUPT = "_corrupt_record"


def extract_glob(source_dir: str, table: str) -> str:
    """The file pattern of one bronze table's extracts under ``source_dir``."""
    prefix = next(p for p, t in EXTRACT_PREFIXES.items() if t == table)
    return f"{source_dir.rstrip('/')}/{prefix}*.csv"


def read_extract_files(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """``extract``, the declared columns and ``_corrupt_record`` for every record of the table's files.

    ``extract`` is the file's folder and name (``crm/sales_details_01.csv``).
    A table without files gives an empty frame of the same shape.
    """
    schema = BRONZE_SCHEMAS[table]
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    pattern = extract_glob(source_dir, table)
    if not glob_matches(spark, pattern):
        empty = T.StructType([T.StructField("extract", T.StringType()), *with_corrupt.fields])
        return spark.createDataFrame([], empty)
    records = read_extract(spark, pattern, with_corrupt)
    # Named like stored extract lines: the source folder and the file name.
    extract = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return records.select(extract.alias("extract"), *with_corrupt.fieldNames())


def _too_wide(schema: T.StructType) -> Column:
    flags = [F.coalesce(F.length(F.col(f.name)) > TEXT_WIDTH, F.lit(False))
             for f in schema.fields if isinstance(f.dataType, T.StringType)]
    out = F.lit(False)
    for flag in flags:
        out = out | flag
    return out


def classify_records(records: DataFrame, table: str) -> DataFrame:
    """Adds ``reason``: the first rule a record breaks (field count, type, width), NULL when good."""
    schema = BRONZE_SCHEMAS[table]
    fields = F.size(F.split(F.col(CORRUPT), ",", -1))
    reason = (F.when(F.col(CORRUPT).isNotNull() & (fields != len(schema.fields)), F.lit("field_count"))
              .when(F.col(CORRUPT).isNotNull(), F.lit("type"))
              .when(_too_wide(schema), F.lit("width")))
    return records.withColumn("reason", reason)


def good_records(classified: DataFrame, table: str) -> DataFrame:
    """Records that break no rule, in the declared schema."""
    return classified.where(F.col("reason").isNull()).select(*BRONZE_SCHEMAS[table].fieldNames())


def bad_records(classified: DataFrame, table: str) -> DataFrame:
    """Set-aside records as ``extract, line_no, line, reason``.

    ``line`` is the record as read; for a record that parsed but is too wide
    it is rebuilt from its fields (empty for NULL).
    """
    names = BRONZE_SCHEMAS[table].fieldNames()
    rebuilt = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in names])
    return classified.where(F.col("reason").isNotNull()).select(
        "extract", F.lit(None).cast("long").alias("line_no"),
        F.coalesce(F.col(CORRUPT), rebuilt).alias("line"), "reason")
