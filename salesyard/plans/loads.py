"""Layer loads: extract lines or files -> bronze, bronze -> silver, and the full refresh.

Every load is a full refresh of the latest snapshot, written as new version
folders and published only when the whole layer is written (see
:mod:`salesyard.plans.storage`).  Each relation's duration, row count and
status go to the load log; a failure is logged and raised, and the previous
publication stays readable.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesyard.functions.expressions import remove_separator, strip_key_prefix
from salesyard.operators import reports
from salesyard.operators.gold import dim_customers, dim_products, fact_sales
from salesyard.operators.keys import Keyed
from salesyard.plans import storage
from salesyard.plans.warehouse import silver_from_bronze
from salesyard.sources.bronze import BRONZE_TABLES
from salesyard.sources import extract_files
from salesyard.sources.extracts import classify_lines, quarantine, table_of_extract, typed_rows

DEFAULT_AS_OF = _dt.date(2024, 1, 1)

_STAGED = "staged_lines"


def stage_lines(spark: SparkSession, lines: DataFrame, root: str, run_id: str) -> DataFrame:
    """Classifies every extract line once and stores it partitioned by bronze table.

    Later steps read only their table's partition, so the raw lines are
    scanned and validated a single time.
    """
    path = storage.version_path(root, run_id, _STAGED)
    classified = classify_lines(lines).drop("_text")
    if not storage.is_complete(spark, path):
        classified.write.mode("overwrite").partitionBy("table_name").parquet(path)
    # A drop without lines leaves no file that could tell the columns.
    return spark.read.schema(classified.schema).parquet(path)


def load_bronze(spark: SparkSession, lines: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Lands the six bronze tables from raw extract lines and quarantines bad lines.

    Returns ``table_name, rows_loaded, rows_rejected`` for all six tables
    (zeros for a table without files).
    """
    run_id = run_id or storage.new_run_id()
    staged = stage_lines(spark, lines, root, run_id)
    layer = storage.LayerWriter(spark, root, run_id)
    for table in BRONZE_TABLES:
        layer.write(f"bronze.{table}", lambda t=table: typed_rows(staged, t, keep_position=False))
    layer.write("bronze._quarantine", lambda: quarantine(staged))
    layer.publish()
    counts = staged.groupBy("table_name").agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected")).collect()
    found = {r["table_name"]: (r["rows_loaded"], r["rows_rejected"]) for r in counts}
    rows = [(t, *found.get(t, (0, 0))) for t in BRONZE_TABLES]
    schema = "table_name string, rows_loaded bigint, rows_rejected bigint"
    return spark.createDataFrame(rows, schema)


def load_bronze_from_files(spark: SparkSession, source_dir: str, root: str,
                           run_id: str | None = None) -> DataFrame:
    """Lands the six bronze tables from CSV extract files under ``source_dir``.

    Files are found by their path prefix (``crm/sales_details*.csv`` and so
    on).  Malformed and too-wide records go to ``bronze._quarantine``.
    Returns ``table_name, rows_loaded, rows_rejected`` for all six tables.
    """
    run_id = run_id or storage.new_run_id()
    layer = storage.LayerWriter(spark, root, run_id)
    classified = {t: extract_files.classify_records(extract_files.read_extract_files(spark, source_dir, t), t)
                  for t in BRONZE_TABLES}
    for table in BRONZE_TABLES:
        layer.write(f"bronze.{table}", lambda t=table: extract_files.good_records(classified[t], t))
    bad = [extract_files.bad_records(classified[t], t) for t in BRONZE_TABLES]
    layer.write("bronze._quarantine", lambda: reduce(DataFrame.unionByName, bad))
    layer.publish()
    quarantined = storage.read_published(spark, root, "bronze._quarantine")
    rejected = {r["table_name"]: r["n"] for r in quarantined.groupBy(
        table_of_extract(F.col("extract")).alias("table_name")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(t, layer.rows[f"bronze.{t}"], rejected.get(t, 0)) for t in BRONZE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint")


def load_silver(spark: SparkSession, bronze: dict[str, DataFrame], root: str, as_of=DEFAULT_AS_OF,
                run_id: str | None = None, publish: bool = True,
                resumed: list[str] | tuple[str, ...] = ()) -> tuple[DataFrame, storage.LayerWriter]:
    """Rebuilds the six silver tables with one load stamp; returns rows read and written.

    Every written row carries the run's start time as ``dwh_create_date``; if
    the run resumes stopped ones, it is the start of the first of them.
    """
    run_id = run_id or storage.new_run_id()
    loaded_at = storage.run_started_at(min([run_id, *resumed]))
    silver = silver_from_bronze(bronze, as_of, loaded_at).by_bronze_name()
    layer = storage.LayerWriter(spark, root, run_id, resumed)
    for table in BRONZE_TABLES:
        layer.write(f"silver.{table}", lambda t=table: silver[t])
    if publish:
        layer.publish()
    else:
        layer.flush_log()
    read = {t: bronze[t].count() for t in BRONZE_TABLES}
    rows = [(t, read[t], layer.rows[f"silver.{t}"]) for t in BRONZE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint"), layer


_RUNS = "_runs"
_RUN_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("run_id", "state", "inputs")])


def _note_runs(spark: SparkSession, root: str, run_ids: list[str], state: str, inputs: str) -> None:
    spark.createDataFrame([(r, state, inputs) for r in run_ids], _RUN_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{root.rstrip('/')}/{_RUNS}")


def unfinished_runs(spark: SparkSession, root: str, inputs: str) -> list[str]:
    """The refresh runs over ``inputs`` that started but never finished, latest first."""
    path = f"{root.rstrip('/')}/{_RUNS}"
    if not storage.path_exists(spark, path):
        return []
    runs = spark.read.schema(_RUN_SCHEMA).parquet(path).where(F.col("inputs") == inputs).groupBy("run_id") \
        .agg(F.count_if(F.col("state") == "finished").alias("done")).where("done = 0").collect()
    return sorted((r["run_id"] for r in runs), reverse=True)


def refresh_warehouse(spark: SparkSession, bronze: dict[str, DataFrame], root: str, as_of=DEFAULT_AS_OF,
                      run_id: str | None = None, inputs: str = "") -> DataFrame:
    """Bronze -> silver -> gold star and reports, resumable after a stop.

    Relations that stopped runs had already written are used as they are, with
    the same load stamp; the rest are written, and each layer is published only
    once complete.  Only runs with the same ``as_of`` and ``inputs`` count:
    pass a text there that changes with the data, such as a file signature.
    Surrogate keys and the fact belong together and follow from the same silver
    tables.  Returns ``relation, row_count``.
    """
    inputs = f"{as_of} {inputs}"
    resumed = unfinished_runs(spark, root, inputs)
    run_id = run_id or storage.new_run_id()
    _note_runs(spark, root, [run_id], "started", inputs)

    _, silver_layer = load_silver(spark, bronze, root, as_of, run_id, publish=False, resumed=resumed)
    silver = {t: spark.read.parquet(silver_layer.paths[f"silver.{t}"]) for t in BRONZE_TABLES}
    silver_layer.publish()

    gold = storage.LayerWriter(spark, root, run_id, resumed)
    cust = gold.write("gold.dim_customers", lambda: dim_customers(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]).df)
    prod = gold.write("gold.dim_products", lambda: dim_products(
        silver["crm_prd_info"], silver["erp_px_cat_g1v2"]).df)
    customers = Keyed(cust, gold.rows["gold.dim_customers"])
    products = Keyed(prod, gold.rows["gold.dim_products"])
    fact = gold.write("gold.fact_sales", lambda: fact_sales(silver["crm_sales_details"], products, customers))
    gold.write("gold.report_customers", lambda: reports.customer_report(fact, customers, as_of))
    gold.write("gold.report_products", lambda: reports.product_report(fact, products, as_of))
    gold.publish()
    _note_runs(spark, root, [run_id, *resumed], "finished", inputs)

    rows = [(f"silver.{t}", silver_layer.rows[f"silver.{t}"]) for t in BRONZE_TABLES]
    rows += [(rel, n) for rel, n in gold.rows.items()]
    return spark.createDataFrame(rows, "relation string, row_count bigint")


# Tables whose newer lines replace the rows of the same key, with that key as cleansed; other tables keep versions.
_REPLACED_BY = {"erp_cust_az12": lambda: strip_key_prefix("cid"), "erp_loc_a101": lambda: remove_separator("cid"),
                "erp_px_cat_g1v2": lambda: F.col("id")}


def merged_with_drop(table: str, rows: DataFrame, newer: DataFrame) -> DataFrame:
    """A raw table with the rows of newer drops added; lookup rows with a key in a drop give way.

    If ``newer`` has a column ``delivery``, lookup rows also give way to those of a later one.
    """
    if table in _REPLACED_BY:
        key = _REPLACED_BY[table]()
        keys = newer.select(key.alias("_key"))
        rows = rows.withColumn("_key", key).join(keys, "_key", "left_anti").drop("_key")
        if "delivery" in newer.columns:
            last = newer.groupBy(key.alias("_key")).agg(F.max("delivery").alias("_last"))
            newer = newer.withColumn("_key", key).join(last, "_key", "left").where("_key IS NULL OR delivery = _last")
    return rows.unionByName(newer.select(*rows.columns))


_DROPS = "_drops"
_DROP_SCHEMA = "base string, drop string, delivery bigint, path string"


def stored_drops(spark: SparkSession, lines: DataFrame, root: str, run_id: str, base: str, drop: str) -> tuple[DataFrame, str]:
    """The classified lines of every drop delivered on top of the tables ``base``, and the folder they are in.

    A drop that was stored before is not stored again.  A new one is added as
    the next ``delivery``; extract files that it brings again replace their
    earlier lines.
    """
    log, earlier = f"{root.rstrip('/')}/{_DROPS}", []
    if storage.path_exists(spark, log):
        noted = spark.read.schema(_DROP_SCHEMA).parquet(log).where(F.col("base") == base)
        earlier = sorted(noted.collect(), key=lambda r: r["delivery"])
    stored = classify_lines(lines).drop("_text").withColumn("delivery", F.lit(len(earlier) + 1).cast("long"))
    schema = stored.schema
    if drop in [r["drop"] for r in earlier]:
        path = earlier[-1]["path"]
    else:
        path = storage.version_path(root, run_id, "drops")
        if earlier:
            before = spark.read.schema(schema).parquet(earlier[-1]["path"])
            stored = before.join(lines.select("extract").distinct(), "extract", "left_anti").unionByName(stored)
        stored.write.mode("overwrite").partitionBy("table_name").parquet(path)
        spark.createDataFrame([(base, drop, len(earlier) + 1, path)], _DROP_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    # Without any line there is no file that could tell the columns.
    return spark.read.schema(schema).parquet(path), path


def apply_extract_drop(spark: SparkSession, bronze: dict[str, DataFrame], lines: DataFrame, root: str,
                       as_of=DEFAULT_AS_OF, base: str = "", drop: str | None = None) -> DataFrame:
    """Merges a newer drop of extract lines into the stored warehouse and refreshes it.

    Drops add up: the warehouse follows from the tables ``bronze`` and every drop
    applied to them so far, each counted once.  ``base`` and ``drop`` identify
    the contents of both, for example by a file signature; with other ``bronze``
    tables the drops start anew.  The merged raw tables are stored as ``raw.*``,
    bad lines with their reason as ``raw._quarantine``.  A failure leaves the
    previous relations published.  Returns ``relation, row_count, total_sales``.
    """
    run_id = storage.new_run_id()
    staged, path = stored_drops(spark, lines, root, run_id, base, drop or run_id)
    raw = storage.LayerWriter(spark, root, run_id)
    raw.write("raw._quarantine", lambda: quarantine(staged))
    merged = {t: raw.write(f"raw.{t}", lambda t=t: merged_with_drop(
        t, bronze[t], typed_rows(staged, t, keep_position=False, also=("delivery",)))) for t in BRONZE_TABLES}
    counts = refresh_warehouse(spark, merged, root, as_of, run_id, f"{base} {path}")
    raw.publish()
    amounts = {"gold.fact_sales": "sales_amount", "gold.report_customers": "total_sales",
               "gold.report_products": "total_sales"}
    totals = reduce(DataFrame.unionByName, [
        storage.read_published(spark, root, relation).agg(F.sum(c).cast("long").alias("total_sales"))
        .select(F.lit(relation).alias("relation"), "total_sales") for relation, c in amounts.items()])
    return counts.join(totals, "relation", "left")


def compare_extract_drop(spark: SparkSession, bronze: dict[str, DataFrame], lines: DataFrame, root: str,
                         as_of=DEFAULT_AS_OF) -> DataFrame:
    """What merging a newer drop would change in the silver tables, without merging it.

    Every row that would come or go is published below ``root`` as
    ``changes.<table>``, with its number of copies in ``change`` (negative if they
    go).  Returns ``table_name, rows_before, rows_added, rows_removed``.
    """
    run_id, classified = storage.new_run_id(), classify_lines(lines)
    merged = {t: merged_with_drop(t, bronze[t], typed_rows(classified, t, keep_position=False)) for t in BRONZE_TABLES}
    before, after = (silver_from_bronze(tables, as_of).by_bronze_name() for tables in (bronze, merged))
    layer, rows = storage.LayerWriter(spark, root, run_id), []
    for table in BRONZE_TABLES:
        old, new = (side[table].drop("dwh_create_date") for side in (before, after))
        both = old.withColumn("_old", F.lit(1)).union(new.withColumn("_old", F.lit(0)))
        counted = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum(1 - 2 * F.col("_old")).alias("change"))
        seen = Observation()
        observed = counted.observe(seen, F.coalesce(F.sum("_old"), F.lit(0)).alias("before"))
        stored = layer.write(f"changes.{table}", lambda df=observed: df.where("change != 0").drop("_old"))
        change = F.col("change")
        found = stored.agg(F.sum(F.when(change > 0, change)).alias("added"), F.sum(F.when(change < 0, -change)).alias("removed")).first()
        rows.append((table, seen.get["before"], found["added"] or 0, found["removed"] or 0))
    layer.publish()
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint")
