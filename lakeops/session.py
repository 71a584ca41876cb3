"""Session helpers: where jobs keep their own files and how they name scratch objects.

Jobs that write (tables, reports, checkpoints) keep their files under the shared
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be on shared storage; jobs never fall back to a machine-local folder there.
Only a local-mode session without the setting gets a fresh temporary folder, so
that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SAFE = re.compile(r"[^0-9A-Za-z_]")
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this job's own files, from ``spark.checkpoint.dir``.

    The session's setting wins; then a checkpoint folder set on the context.
    A local-mode session with neither gets a new temporary folder, which is also
    set as the checkpoint folder. A cluster session with neither is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store or HDFS path) before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="lakeops-")
        spark.sparkContext.setCheckpointDir(root)
    else:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the work root (not created until written)."""
    name = f"{_SAFE.sub('_', label)}_{uuid.uuid4().hex[:12]}"
    path = f"{work_root(spark)}/lakeops/{name}"
    if path.startswith("/") or path.startswith("file:"):
        local = path[5:] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path


def small_text_batches(spark: SparkSession) -> None:
    """Send whole texts to Python about a megabyte at a time, unless the session has a limit of its own.

    Spark's default lets a batch grow to 64 MB. Each running task then holds several copies of it,
    in the executor's memory outside the heap and in its Python worker. The setting stays with the
    session, since Spark reads it only when a query runs.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "1m")


def unique_name(label: str) -> str:
    """A unique identifier safe to use as a database or table name."""
    return f"{_SAFE.sub('_', label).lower()}_{uuid.uuid4().hex[:10]}"


def quote_ident(name: str) -> str:
    """Quote a (possibly qualified) identifier for SQL text."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a new database whose files live in a new folder of the work root."""
    name = unique_name(label)
    location = new_work_dir(spark, name + ".db")
    spark.sql(f"CREATE DATABASE {quote_ident(name)} LOCATION '{location}'")
    return name


def _file_status(spark: SparkSession, path: str):
    """Hadoop FileStatus of ``path`` (any file system Spark can read), or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'dir', 'file' or None (missing), through Spark's Hadoop file system."""
    status = _file_status(spark, path)
    if status is None:
        return None
    return "dir" if status.isDirectory() else "file"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet data of table ``name`` kept in ``folder``.

    A table is stored either as ``<folder>/<name>.parquet`` (a file or a folder of
    part files) or as a plain folder ``<folder>/<name>``.
    """
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    if path_kind(spark, path) is None and path_kind(spark, f"{base}/{name}") == "dir":
        path = f"{base}/{name}"
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet data of table ``name`` kept in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
