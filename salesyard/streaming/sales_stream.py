"""Continuous ingestion of sales-detail extract lines with Structured Streaming.

Extract lines arrive as Parquet files of ``(extract, line_no, line)``.  Each
micro-batch is validated and cleansed with the same column expressions as the
batch loads.  Progress lives in the query's checkpoint, and every batch writes
into its own ``batch=<id>`` folder with overwrite, so a batch replayed after
a restart replaces its own earlier output: each line lands exactly once.

The monthly totals keep one aggregate state row per month with no watermark,
so lines for old months, arriving late, still update their month.  The state
is bounded by the number of months, not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesyard.operators.cleanse import silver_sales_columns
from salesyard.plans import storage
from salesyard.sources.extracts import classify_lines, quarantine, typed_rows

LINE_SCHEMA = T.StructType([T.StructField("extract", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])

SALES_PREFIX = "crm/sales_details"


def read_line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Extract lines of sales-detail files, read as a stream of Parquet files.

    ``source_dir`` may also be a single file; it is then found by name in its folder.
    """
    if storage.is_file(spark, source_dir):
        source_dir, file_glob = source_dir.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir).where(F.col("extract").startswith(SALES_PREFIX))


def cleansed_lines(classified: DataFrame) -> DataFrame:
    """Good sales lines, typed and cleansed as silver order lines, with their position."""
    typed = typed_rows(classified, "crm_sales_details")
    return typed.select("extract", "line_no", *silver_sales_columns())


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch)
        good = cleansed_lines(classified)
        bad = quarantine(classified)
        good.write.mode("overwrite").parquet(f"{out_dir}/lines/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    return write


def ingest_sales_lines(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       file_glob: str | None = None, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Starts (and with ``available_now`` finishes) the ingestion stream."""
    stream = read_line_stream(spark, source_dir, file_glob, files_per_batch)
    writer = stream.writeStream.foreachBatch(_batch_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All good lines ingested so far."""
    schema = T.StructType([*LINE_SCHEMA.fields[:2], *[
        T.StructField(n, t) for n, t in [
            ("sls_ord_num", T.StringType()), ("sls_prd_key", T.StringType()), ("sls_cust_id", T.LongType()),
            ("sls_order_dt", T.DateType()), ("sls_ship_dt", T.DateType()), ("sls_due_dt", T.DateType()),
            ("sls_sales", T.IntegerType()), ("sls_quantity", T.IntegerType()), ("sls_price", T.IntegerType())]]])
    return spark.read.schema(schema).option("basePath", f"{out_dir}/lines").parquet(f"{out_dir}/lines") \
        .select(*[f.name for f in schema.fields])


def monthly_sales_stream(stream: DataFrame) -> DataFrame:
    """Monthly revenue and line counts over a stream of raw sales extract lines."""
    good = cleansed_lines(classify_lines(stream)).where(F.col("sls_order_dt").isNotNull())
    return good.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.count(F.lit(1)).alias("order_lines"))


def _snapshot_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole, small result (one row per month);
        # each epoch gets its own folder so readers never see a half-written one.
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={batch_id}")
    return write


def run_monthly_sales(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      file_glob: str | None = None, files_per_batch: int | None = None,
                      available_now: bool = True):
    """Keeps ``out_dir`` holding current monthly totals while extract files arrive."""
    agg = monthly_sales_stream(read_line_stream(spark, source_dir, file_glob, files_per_batch))
    writer = (agg.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_monthly_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete snapshot of the monthly totals."""
    schema, epochs = "month date, total_sales bigint, order_lines bigint", storage.complete_folders(spark, f"{out_dir}/epoch=*")
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/epoch={max(epochs, key=int)}")
