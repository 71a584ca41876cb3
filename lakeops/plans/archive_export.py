"""Export of archive scripts: incrementally into a script table, and from damaged archives.

Each incremental run processes only archives whose path is new or whose modified_at is later
than the version recorded for it (in the script table, or in the quarantine for
archives that did not open), and upserts the results by path. A run that stops
midway can simply be repeated: the upsert replaces rows by path, so reruns give
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators.archives import CODE_SUFFIX, assemble_scripts, recover_scripts
from lakeops.operators.mutations import delete_by_key, upsert_by_key
from lakeops.session import new_work_dir, work_root
from lakeops.sources.archives import corrupt_archives, expand_archives

SCRIPT_TABLE_SCHEMA = "path string, script_name string, script string, n_blocks int, modified_at timestamp_ntz"
QUARANTINE_SCHEMA = "path string, size_bytes long, modified_at timestamp_ntz, reason string"


def _ensure(spark: SparkSession, name: str, schema: str) -> None:
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(name)


def export_changed_archives(spark: SparkSession, archives: DataFrame, script_table: str, quarantine_table: str) -> int:
    """Export scripts for new or changed archives; returns how many archives were processed."""
    _ensure(spark, script_table, SCRIPT_TABLE_SCHEMA)
    _ensure(spark, quarantine_table, QUARANTINE_SCHEMA)
    seen = (
        spark.table(script_table).select("path", "modified_at")
        .unionByName(spark.table(quarantine_table).select("path", "modified_at"))
        .groupBy("path").agg(F.max("modified_at").alias("_done"))
    )
    # Kept in the shared folder: the tables it was compared with change below.
    work_root(spark)
    todo = (
        archives.join(seen, "path", "left")
        .where(F.col("_done").isNull() | (F.col("modified_at") > F.col("_done")))
        .drop("_done")
        .checkpoint()
    )
    n = todo.count()
    if n == 0:
        return 0
    versions = todo.select(F.col("path").alias("_p"), "modified_at")
    scripts = assemble_scripts(todo)
    scripts = scripts.join(versions, scripts["path"] == versions["_p"]).drop("_p")
    upsert_by_key(spark, script_table, scripts, ["path"])
    bad = corrupt_archives(todo)
    upsert_by_key(spark, quarantine_table, bad, ["path"])
    # An archive that broke has no script any more, a repaired one is no longer in quarantine.
    delete_by_key(spark, script_table, bad, ["path"])
    delete_by_key(spark, quarantine_table, scripts, ["path"])
    return n


def recover_damaged_archives(spark: SparkSession, archives: DataFrame, quarantine_table: str) -> DataFrame:
    """Scripts of all code that can still be read; everything else is named in the quarantine.

    The quarantine has one row for each unreadable code member (path, member_name, reason) and
    one, without a member name, for each archive that does not open. Archives are unpacked once.
    """
    unpacked = new_work_dir(spark, "unpacked_code")
    expand_archives(archives, lambda name: name.endswith(CODE_SUFFIX)).write.parquet(unpacked)
    members = spark.read.parquet(unpacked)
    members.where("error is not null").select("path", "member_name", F.col("error").alias("reason")).write.format(
        "parquet"
    ).saveAsTable(quarantine_table)
    return recover_scripts(members)
