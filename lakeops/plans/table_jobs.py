"""Runnable table-management jobs: the table cookbook over warehouse tables.

Each job creates what it needs in a new scratch database (its files in a new
folder under the shared work root), applies one operation, and returns the
resulting table read back, so the result outlives the call. Existing tables are
never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import catalog, checks, mutations, tables, versions
from lakeops.plans.check_suite import run_check_suite
from lakeops.session import (
    new_work_dir, path_kind, quote_ident, read_table, scratch_database, table_path, unique_name, work_root,
)
from lakeops.sources import files

PAYROLL_PARTITIONS = ("year", "month")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def table_folder(spark: SparkSession, folder: str, name: str) -> str:
    """A folder holding only table ``name``'s Parquet files.

    A table kept as a folder is used in place; a table kept as a single file is
    first landed as a folder of its own under the work root.
    """
    path = table_path(folder, name)
    if path_kind(spark, path) == "dir":
        return path
    out = new_work_dir(spark, f"{name}_folder")
    _t(spark, folder, name).write.mode("error").parquet(out)
    return out


def _payroll_table(spark: SparkSession, folder: str, partitioned: bool = True, label: str = "payroll", versioned: bool = False) -> str:
    """A new managed (or versioned) table holding all payroll rows, partitioned by year and month."""
    db = scratch_database(spark, label)
    name = f"{db}.payroll"
    payroll = _t(spark, folder, "payroll")
    create = versions.create_versioned if versioned else tables.save_as_table
    create(payroll, name, PAYROLL_PARTITIONS if partitioned else ())
    return name


# ---------------------------------------------------------------- creating and loading

def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create staff_copy with payroll's columns (if not existing) and list its columns."""
    db = scratch_database(spark, "create")
    name = f"{db}.staff_copy"
    ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in _t(spark, folder, "payroll").schema.fields)
    tables.create_table(spark, name, ddl)
    tables.create_table(spark, name, ddl)  # a second create keeps the table
    n = spark.table(name).count()
    cols = catalog.describe_columns(spark, name)
    return cols.select("col_name", "data_type", "position", F.lit(n).cast("long").alias("row_count"))


def create_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create an empty table partitioned by year and month and list its columns."""
    db = scratch_database(spark, "create_part")
    name = f"{db}.payroll_parts"
    tables.create_partitioned_table(spark, name, _t(spark, folder, "payroll").schema, PAYROLL_PARTITIONS)
    return catalog.describe_columns(spark, name).select("col_name", "data_type", "position", "is_partition")


def create_external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Put an external table over path_inventory's folder and read it back."""
    location = table_folder(spark, folder, "path_inventory")
    db = scratch_database(spark, "external")
    name = f"{db}.path_inventory_ext"
    tables.create_external_table(spark, name, location)
    return spark.table(name)


def save_as_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an existing table of another schema with all file_events rows."""
    db = scratch_database(spark, "save")
    name = f"{db}.events_copy"
    spark.createDataFrame([(1, "old")], "old_id int, note string").write.format("parquet").saveAsTable(name)
    tables.save_as_table(_t(spark, folder, "file_events"), name)
    return spark.table(name)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Start with payroll's month-1 rows, append the rows with age > 30."""
    payroll = _t(spark, folder, "payroll")
    db = scratch_database(spark, "insert_select")
    name = f"{db}.payroll_subset"
    tables.save_as_table(payroll.where(F.col("month") == 1), name)
    tables.insert_select(payroll, name, F.col("age") > 30)
    return spark.table(name)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append sessions, with renamed columns, to an empty table by position."""
    sessions = _t(spark, folder, "sessions")
    db = scratch_database(spark, "append")
    name = f"{db}.sessions_copy"
    tables.create_table(spark, name, sessions.schema)
    tables.append_rows(sessions.toDF(*[f"c{i}" for i in range(1, len(sessions.columns) + 1)]), name)
    return spark.table(name)


def overwrite_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the partitioned payroll table with the rows aged 40 or more."""
    name = _payroll_table(spark, folder, label="overwrite")
    tables.overwrite_rows(_t(spark, folder, "payroll").where(F.col("age") >= 40), name)
    return spark.table(name)


def insert_static_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Append payroll's month-12 rows to partition year=2025, month=1 of an empty table."""
    payroll = _t(spark, folder, "payroll")
    db = scratch_database(spark, "static_part")
    name = f"{db}.payroll_parts"
    tables.create_partitioned_table(spark, name, payroll.schema, PAYROLL_PARTITIONS)
    source = payroll.where(F.col("month") == 12).drop(*PAYROLL_PARTITIONS)
    tables.insert_static_partition(source, name, {"year": 2025, "month": 1})
    return spark.table(name)


def insert_dynamic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Append all payroll rows to an empty partitioned table, routed by year and month."""
    payroll = _t(spark, folder, "payroll")
    db = scratch_database(spark, "dynamic_part")
    name = f"{db}.payroll_parts"
    tables.create_partitioned_table(spark, name, payroll.schema, PAYROLL_PARTITIONS)
    tables.insert_dynamic_partitions(payroll, name)
    return spark.table(name)


# ---------------------------------------------------------------- changing rows and schemas

def update_where(spark: SparkSession, folder: str) -> DataFrame:
    """A 10% raise where age exceeds 30, in place."""
    name = _payroll_table(spark, folder, label="update", versioned=True)
    mutations.update_where(spark, name, {"salary": F.col("salary") * 1.1}, F.col("age") > 30)
    return spark.table(name)


def retain_where(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the rows aged 25 or more."""
    name = _payroll_table(spark, folder, label="retain", versioned=True)
    mutations.retain_where(spark, name, F.col("age") >= 25)
    return spark.table(name)


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the rows aged under 25."""
    name = _payroll_table(spark, folder, label="delete", versioned=True)
    mutations.delete_where(spark, name, F.col("age") < 25)
    return spark.table(name)


def truncate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate a table of file_events; report rows left and columns kept."""
    db = scratch_database(spark, "truncate")
    name = f"{db}.events_copy"
    tables.save_as_table(_t(spark, folder, "file_events"), name)
    mutations.truncate_table(spark, name)
    n_cols = len(spark.table(name).columns)
    return spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(n_cols).alias("n_columns"))


def drop_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Drop partition 2024/3, then the missing 2030/1, and read the table back."""
    name = _payroll_table(spark, folder, label="drop_part")
    mutations.drop_partition(spark, name, {"year": 2024, "month": 3})
    mutations.drop_partition(spark, name, {"year": 2030, "month": 1})
    return spark.table(name)


def add_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add department and bonus to an unpartitioned payroll table."""
    name = _payroll_table(spark, folder, partitioned=False, label="add_cols")
    mutations.add_columns(spark, name, "department STRING, bonus DOUBLE")
    return spark.table(name)


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rename salary to base_salary."""
    name = _payroll_table(spark, folder, label="rename_col", versioned=True)
    mutations.rename_column(spark, name, "salary", "base_salary")
    return spark.table(name)


def change_column_type(spark: SparkSession, folder: str) -> DataFrame:
    """Widen age from INT to BIGINT."""
    name = _payroll_table(spark, folder, label="retype", versioned=True)
    mutations.change_column_type(spark, name, "age", "bigint")
    return spark.table(name)


def rename_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rename a table of sessions and read it under its new name."""
    db = scratch_database(spark, "rename")
    tables.save_as_table(_t(spark, folder, "sessions"), f"{db}.sessions_old")
    mutations.rename_table(spark, f"{db}.sessions_old", f"{db}.sessions_new")
    return spark.table(f"{db}.sessions_new")


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop managed, partitioned and external tables (twice); report what remains."""
    db = scratch_database(spark, "drop")
    payroll = _t(spark, folder, "payroll")
    location = table_folder(spark, folder, "path_inventory")
    names = {
        "managed": f"{db}.payroll_managed",
        "partitioned": f"{db}.payroll_partitioned",
        "external": f"{db}.inventory_external",
    }
    tables.save_as_table(payroll, names["managed"])
    tables.save_as_table(payroll, names["partitioned"], PAYROLL_PARTITIONS)
    tables.create_external_table(spark, names["external"], location)
    expected_rows = _t(spark, folder, "path_inventory").count()
    rows = []
    for kind, name in names.items():
        mutations.drop_table(spark, name)
        mutations.drop_table(spark, name)
        remains = False
        if kind == "external":
            remains = spark.read.parquet(location).count() == expected_rows
        rows.append((kind, spark.catalog.tableExists(name), remains))
    return spark.createDataFrame(rows, "table_kind string, table_exists boolean, data_remains boolean")


def drop_database(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a database holding a table: refused without cascade, done with it."""
    db = scratch_database(spark, "dropdb")
    tables.save_as_table(_t(spark, folder, "teams"), f"{db}.teams")
    rows = []
    for attempt, cascade in (("plain", False), ("cascade", True)):
        try:
            mutations.drop_database(spark, db, cascade)
            ok = True
        except Exception:
            ok = False
        rows.append((attempt, ok, spark.catalog.databaseExists(db)))
    return spark.createDataFrame(rows, "attempt string, succeeded boolean, database_exists boolean")


# ---------------------------------------------------------------- reading and writing

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """payroll registered as a catalog table, read by name."""
    db = scratch_database(spark, "scan")
    name = f"{db}.payroll"
    tables.create_external_table(spark, name, table_folder(spark, folder, "payroll"))
    return tables.scan_table(spark, name)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The Parquet data of path_inventory."""
    return files.scan_parquet(spark, table_path(folder, "path_inventory"))


def scan_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Only partition year=2024, month=10 of the partitioned payroll table."""
    name = _payroll_table(spark, folder, label="scan_part")
    return tables.scan_partition(spark, name, {"year": 2024, "month": 10})


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write mail_messages with overwrite twice and append once; read the folder back."""
    messages = _t(spark, folder, "mail_messages")
    out = new_work_dir(spark, "mail_copy")
    files.write_parquet(messages, out, "overwrite")
    files.write_parquet(messages, out, "overwrite")
    files.write_parquet(messages, out, "append")
    files.write_parquet(messages, out, "ignore")
    try:
        files.write_parquet(messages, out, "error")
    except Exception:
        pass  # an existing folder is refused in error mode, as intended
    else:
        raise RuntimeError(f"writing with mode 'error' over {out} was not refused")
    return spark.read.parquet(out)


def write_csv_report(spark: SparkSession, folder: str, label: str = "Denied File Events",
                     run_ts: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 58)) -> DataFrame:
    """Denied file events written as a named header CSV folder and read back."""
    events = _t(spark, folder, "file_events")
    report = events.where(F.col("denied") == F.lit(True))
    path = files.write_csv_report(report, new_work_dir(spark, "reports"), label, run_ts)
    return files.read_csv(spark, path, report.schema)


# ---------------------------------------------------------------- catalog

def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Databases ops_a (file_events, sessions), ops_b (teams) and ops_c (empty)."""
    layout = {"ops_a": ("file_events", "sessions"), "ops_b": ("teams",), "ops_c": ()}
    for db, names in layout.items():
        if not spark.catalog.databaseExists(db):
            location = new_work_dir(spark, f"{db}.db")
            spark.sql(f"CREATE DATABASE {quote_ident(db)} LOCATION '{location}'")
        for t in names:
            if not spark.catalog.tableExists(t, db):
                tables.save_as_table(_t(spark, folder, t), f"{db}.{t}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase("ops_a")
    try:
        inventory = catalog.catalog_inventory(spark, list(layout))
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return inventory


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the partitioned payroll table."""
    return catalog.describe_columns(spark, _payroll_table(spark, folder, label="describe"))


def describe_details(spark: SparkSession, folder: str) -> DataFrame:
    """Details of a managed partitioned table with a property and of an external table."""
    db = scratch_database(spark, "details")
    managed = f"{db}.payroll"
    payroll = _t(spark, folder, "payroll")
    tables.create_partitioned_table(spark, managed, payroll.schema, PAYROLL_PARTITIONS, {"owner_team": "ledger"})
    tables.insert_dynamic_partitions(payroll, managed)
    external = f"{db}.path_inventory"
    tables.create_external_table(spark, external, table_folder(spark, folder, "path_inventory"))
    return catalog.describe_details(spark, [managed, external])


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions of the partitioned payroll table."""
    parts = catalog.list_partitions(spark, _payroll_table(spark, folder, label="partitions"))
    return parts.select(
        F.col("values")["year"].cast("int").alias("year"),
        F.col("values")["month"].cast("int").alias("month"),
        "spec",
    )


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and size of a table of mail_messages, from computed statistics."""
    db = scratch_database(spark, "stats")
    name = f"{db}.mail_messages"
    tables.save_as_table(_t(spark, folder, "mail_messages"), name)
    return catalog.table_statistics(spark, name)


# ---------------------------------------------------------------- composite jobs

def payroll_cookbook_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Load payroll into a partitioned table, raise salaries over 30, delete ages
    under 25, describe, and read the table back."""
    payroll = _t(spark, folder, "payroll")
    db = scratch_database(spark, "cookbook")
    name = f"{db}.payroll"
    tables.create_partitioned_table(spark, name, payroll.schema, PAYROLL_PARTITIONS)
    tables.insert_dynamic_partitions(payroll, name)
    mutations.update_where(spark, name, {"salary": F.col("salary") * 1.1}, F.col("age") > 30)
    mutations.delete_where(spark, name, F.col("age") < 25)
    catalog.describe_columns(spark, name).collect()
    return spark.table(name)


def permission_check_suite(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """The twenty-step check suite on a new scratch database with all payroll rows."""
    return run_check_suite(spark, _t(spark, folder, "payroll"), unique_name("perm_suite"), run_id)


def cluster_permission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the check suite in every database of the catalog and report, per
    database, what the running user may do.

    Scratch databases this library made under the work root are not audited.
    The suite's tables carry unique names, so no existing table is touched.
    Columns: database, run_id, total, passed, failed, verdict and one flag per
    category (can_access, can_create, can_write, can_read, can_update,
    can_delete), true when every check of the category passed.
    """
    dataset = _t(spark, folder, "payroll")
    own = f"{work_root(spark)}/lakeops/"
    own_uri = own if "://" in own or own.startswith("file:") else f"file:{own}"
    databases = sorted(
        r.name for r in spark.catalog.listDatabases()
        if not (r.locationUri or "").startswith((own, own_uri))
    )
    logs = None
    run_of = []
    for run_id, db in enumerate(databases, start=1):
        log = run_check_suite(spark, dataset, db, run_id, create_database=False)
        logs = log if logs is None else logs.unionByName(log)
        run_of.append((run_id, db))
    if logs is None:
        raise RuntimeError("the catalog lists no database")
    runs = spark.createDataFrame(run_of, "run_id long, database string")
    summary = checks.run_summary(logs)
    flags = checks.check_checklist(logs).groupBy("run_id").pivot(
        "category", [c for c, _, _ in checks.CHECK_CATEGORIES]
    ).agg(F.first(F.col("status") == "PASS"))
    names = ["can_access", "can_create", "can_write", "can_read", "can_update", "can_delete"]
    for (cat, _, _), alias in zip(checks.CHECK_CATEGORIES, names):
        flags = flags.withColumnRenamed(cat, alias)
    return runs.join(summary, "run_id").join(flags, "run_id").select(
        "database", "run_id", "total", "passed", "failed", "verdict", *names
    )
