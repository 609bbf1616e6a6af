"""Warehouse storage: versioned table folders, a publication manifest and a load log.

A published relation is a folder of Parquet files written by one run.  Runs
never write into a published folder: each run writes ``<root>/runs/<run_id>/
<relation>``, and once a whole layer is written, one append to the manifest
points every relation of the layer at the new folders.  A failed or stopped
run therefore leaves the previous relations readable, and the next run can use
the folders it had finished (Spark writes ``_SUCCESS`` on commit).

All paths go through Hadoop's FileSystem API, so the root may be on HDFS,
object storage or a local disk alike.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
LOAD_LOG = "_load_log"

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("sequence", T.LongType())])

_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("relation", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("duration_s", T.DoubleType()),
    T.StructField("rows", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType())])


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    the warehouse never falls back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder for warehouse storage")
    return "/".join([base.rstrip("/"), "salesyard", *parts])


def root_for(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A stable warehouse root for one source folder, so reruns replace their own tables."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_root(spark, purpose, tag)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """Name, size and modification time of every file under ``paths`` (one listing each)."""
    out = []
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            out.append((path, None))
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        out.append((path, tuple(sorted(entries))))
    return tuple(out)


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when at least one file or folder matches the glob ``pattern``."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file, not a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isFile()


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The values ``v`` of all folders ``<name>=<v>`` that match ``pattern`` and hold a committed Spark write."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    return [st.getPath().getParent().getName().split("=", 1)[1] for st in fs.globStatus(p) or []]


_INPUTS = "_inputs"
_INPUT_SCHEMA = "state bigint, path string, length bigint, modified bigint"


def state_folder(spark: SparkSession, root: str, source: str) -> str:
    """The folder below ``root`` for state built up from the files of ``source``.

    The folder stays the same while files are only added.  Once a file that it
    was built from has changed or gone, a new folder starts from nothing.
    """
    files = {f for f in file_signature(spark, [source])[0][1] or () if f[0].rsplit("/", 1)[1][0] not in "._"}
    log = f"{root.rstrip('/')}/{_INPUTS}"
    number, held = 1, set()
    if path_exists(spark, log):
        noted = spark.read.schema(_INPUT_SCHEMA).parquet(log)
        number = noted.agg(F.max("state")).first()[0]
        rows = noted.where(F.col("state") == number).collect()
        held = {(r["path"], r["length"], r["modified"]) for r in rows}
    if held - files:
        number, held = number + 1, set()
    if files - held:
        spark.createDataFrame([(number, *f) for f in sorted(files - held)], _INPUT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(log)
    return f"{root.rstrip('/')}/state-{number}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_run_id(now: _dt.datetime | None = None) -> str:
    """A sortable run id: the start time to the second plus a short random suffix."""
    now = now or _dt.datetime.now()
    return now.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def run_started_at(run_id: str) -> _dt.datetime:
    """The start time encoded in a run id."""
    return _dt.datetime.strptime(run_id.split("-")[0], "%Y%m%dT%H%M%S")


def version_path(root: str, run_id: str, relation: str) -> str:
    """The folder one run writes a relation to; never a published folder of another run."""
    return f"{root.rstrip('/')}/runs/{run_id}/{relation}"


def write_version(df: DataFrame, path: str) -> int:
    """Writes ``df`` as Parquet to a fresh version folder; returns the rows written.

    The row count is observed during the write itself, so no second pass runs.
    """
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def _publications(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(path)


def publish(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> None:
    """Points each relation at its new folder with one manifest append.

    Publications are numbered, so the newest one counts even if the clock was set back.
    """
    now = _dt.datetime.now().replace(microsecond=0)
    last = _publications(spark, root).agg(F.max("sequence")).first()[0] or 0
    rows = [(rel, p, run_id, now, last + 1) for rel, p in paths.items()]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{root.rstrip('/')}/{MANIFEST}")


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Relation -> folder of its latest publication (small: one row per relation)."""
    rows = (_publications(spark, root).groupBy("relation")
            .agg(F.max_by("path", F.struct("sequence", "published_at", "run_id")).alias("path")).collect())
    return {r["relation"]: r["path"] for r in rows}


def read_published(spark: SparkSession, root: str, relation: str) -> DataFrame:
    """The latest published version of ``relation`` under ``root``."""
    current = published(spark, root)
    if relation not in current:
        raise KeyError(f"{relation} has not been published under {root}")
    return spark.read.parquet(current[relation])


def register_published_views(spark: SparkSession, root: str) -> list[str]:
    """Registers every published relation under ``root`` as a temporary view.

    ``silver.crm_cust_info`` becomes the view ``silver_crm_cust_info``, read
    from the folder of its latest publication.  Returns the view names.
    """
    names = []
    for relation, path in sorted(published(spark, root).items()):
        name = relation.replace(".", "_")
        spark.read.parquet(path).createOrReplaceTempView(name)
        names.append(name)
    return names


def log_load(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Appends (run_id, relation, started_at, duration_s, rows, status, error) rows."""
    if entries:
        spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{root.rstrip('/')}/{LOAD_LOG}")


def read_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Every load-log row written under ``root``."""
    return spark.read.schema(_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/{LOAD_LOG}")


class LayerWriter:
    """Writes the relations of one layer for a run, logging each, then publishes them together.

    A relation that one of the runs ``resumed`` has already written in full is
    taken from there.  Every run writes only below its own folder, so a run
    that was believed stopped but still goes on is not disturbed.  A failing
    write is logged and re-raised; nothing of the layer is published then.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str, resumed: list[str] | tuple[str, ...] = ()):
        self.spark, self.root, self.run_id, self.resumed = spark, root, run_id, resumed
        self.paths: dict[str, str] = {}
        self.rows: dict[str, int] = {}
        self._log: list[tuple] = []

    def write(self, relation: str, build) -> DataFrame:
        """Writes ``build()`` unless already done; returns the stored relation."""
        own = version_path(self.root, self.run_id, relation)
        written = (version_path(self.root, run, relation) for run in (self.run_id, *self.resumed))
        path = next((p for p in written if is_complete(self.spark, p)), None)
        started = _dt.datetime.now().replace(microsecond=0)
        t0 = time.monotonic()
        try:
            if path:
                rows, status = self.spark.read.parquet(path).count(), "resumed"
            else:
                path = own
                rows, status = write_version(build(), path), "loaded"
        except Exception as exc:
            self._log.append((self.run_id, relation, started, time.monotonic() - t0, None, "failed",
                              str(exc)))
            self.flush_log()
            raise
        self._log.append((self.run_id, relation, started, time.monotonic() - t0, rows, status, None))
        self.paths[relation] = path
        self.rows[relation] = rows
        return self.spark.read.parquet(path)

    def flush_log(self) -> None:
        log_load(self.spark, self.root, self._log)
        self._log = []

    def publish(self) -> None:
        self.flush_log()
        publish(self.spark, self.root, self.run_id, self.paths)
