"""The permission check suite: take a dataset through a table's whole life in one
database and log every step.

Twenty checks in six categories, in order: Database Access (3), Create
Permissions (3), Write Permissions (3), Read Permissions (4), Update
Permissions (3), Delete Permissions (4). A failed Database Access check ends the
run after its row; a failed first check of another category skips the rest of
that category; any other failure is logged as FAIL and the run goes on. The log
is returned as a DataFrame with the check-log schema, so the reports of
``lakeops.operators.checks`` apply to it directly.

The suite never touches a table it did not create: table names carry a unique
suffix and a name that already exists fails the create check. At the end the
database holds none of the suite's tables.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeops.operators import catalog, mutations, tables
from lakeops.operators.checks import log_frame
from lakeops.session import new_work_dir, quote_ident, unique_name


class _StepFailed(Exception):
    pass


class _Log:
    def __init__(self, run_id: int):
        self.run_id = run_id
        self.rows: list[tuple] = []
        self.last_ts = None

    def add(self, name, category, operation, status, message, details):
        now = dt.datetime.now()
        if self.last_ts is not None and now < self.last_ts:
            now = self.last_ts
        self.last_ts = now
        self.rows.append((self.run_id, len(self.rows) + 1, name, category, operation, status, message, details, now))


def _run_step(log: _Log, name: str, category: str, operation: str, action: Callable[[], str]) -> bool:
    try:
        details = action() or ""
    except Exception as exc:
        message = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
        log.add(name, category, operation, "FAIL", message, traceback.format_exc())
        return False
    log.add(name, category, operation, "PASS", "ok", details)
    return True


def _count(spark: SparkSession, name: str) -> int:
    return spark.table(name).count()


def run_check_suite(
    spark: SparkSession,
    dataset: DataFrame,
    database: str,
    run_id: int,
    create_database: bool = True,
    partition_by: tuple[str, ...] = ("year", "month"),
) -> DataFrame:
    """Run the twenty checks against ``database`` with ``dataset``; return the log.

    With ``create_database`` the database must not exist yet and is created in a
    new folder under the work root; otherwise it must exist (a real database
    whose permissions are being checked).
    """
    log = _Log(run_id)
    tag = unique_name("perm_check")
    managed = f"{database}.{tag}_managed"
    partitioned = f"{database}.{tag}_partitioned"
    external = f"{database}.{tag}_external"
    renamed = f"{database}.{tag}_renamed"
    ext_path = new_work_dir(spark, f"{tag}_external")
    parts = [c for c in partition_by if c in dataset.columns]
    data_cols = [c for c in dataset.columns if c not in parts]
    ordered = dataset.select(*data_cols, *parts)
    schema_ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in ordered.schema.fields)
    n_rows = dataset.count()
    previous_db = spark.catalog.currentDatabase()
    made: list[str] = []  # tables of this run, all that clean-up may drop

    def step(name, category, operation, action):
        return _run_step(log, name, category, operation, action)

    # Database Access: a failure here ends the run.
    def db_listed():
        if create_database:
            if spark.catalog.databaseExists(database):
                raise _StepFailed(f"database {database} already exists")
            location = new_work_dir(spark, f"{database}.db")
            spark.sql(f"CREATE DATABASE {quote_ident(database)} LOCATION '{location}'")
        names = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
        if database.lower() not in [n.lower() for n in names]:
            raise _StepFailed(f"database {database} not listed")
        return f"databases={len(names)}"

    def use_db():
        spark.catalog.setCurrentDatabase(database)
        return f"current={spark.catalog.currentDatabase()}"

    def list_tables():
        return f"tables={len(spark.sql(f'SHOW TABLES IN {quote_ident(database)}').collect())}"

    try:
        for name, op, action in (
            ("list_databases", "SHOW DATABASES", db_listed),
            ("use_database", "USE", use_db),
            ("list_tables", "SHOW TABLES", list_tables),
        ):
            if not step(name, "Database Access", op, action):
                return log_frame(spark, log.rows)

        def run_category(category, checks):
            for i, (name, op, action) in enumerate(checks):
                ok = step(name, category, op, action)
                if not ok and i == 0:
                    return

        def fresh(name):
            if spark.catalog.tableExists(name):
                raise _StepFailed(f"table {name} already exists; it is left untouched")
            made.append(name)

        def create_managed():
            fresh(managed)
            tables.create_table(spark, managed, schema_ddl)
            if not spark.catalog.tableExists(managed):
                raise _StepFailed("table not listed after create")
            return "created"

        def create_part():
            fresh(partitioned)
            tables.create_partitioned_table(spark, partitioned, schema_ddl, parts)
            return f"partitioned by {','.join(parts)}"

        def create_ext():
            fresh(external)
            ordered.limit(0).write.mode("error").parquet(ext_path)
            tables.create_external_table(spark, external, ext_path, ordered.schema)
            return f"location={ext_path}"

        run_category("Create Permissions", [
            ("create_table", "CREATE TABLE", create_managed),
            ("create_partitioned_table", "CREATE TABLE PARTITIONED", create_part),
            ("create_external_table", "CREATE EXTERNAL TABLE", create_ext),
        ])

        def insert_managed():
            """One row as literal values, all others from a query."""
            rest, first = ordered, ordered.first()
            if first is not None:
                tables.insert_values(spark, managed, [tuple(first)])
                rest = ordered.exceptAll(spark.createDataFrame([first], ordered.schema))
            tables.append_rows(rest, managed)
            n = _count(spark, managed)
            if n < n_rows:
                raise _StepFailed(f"rows={n}, expected at least {n_rows}")
            return f"rows={n}"

        def insert_part():
            """One partition by its name, all others by their rows' values."""
            rest, named = ordered, ordered.select(*parts).dropna().first() if parts else None
            if named is not None:
                chosen = reduce(and_, (F.col(c).eqNullSafe(F.lit(named[c])) for c in parts))
                tables.insert_static_partition(ordered.where(chosen).drop(*parts), partitioned, named.asDict())
                rest = ordered.where(~chosen)
            tables.insert_dynamic_partitions(rest, partitioned)
            return f"rows={_count(spark, partitioned)}"

        def insert_ext():
            tables.append_rows(ordered, external)
            return f"rows={_count(spark, external)}"

        run_category("Write Permissions", [
            ("insert_rows", "INSERT INTO", insert_managed),
            ("insert_partitioned", "INSERT INTO PARTITIONS", insert_part),
            ("insert_external", "INSERT INTO EXTERNAL", insert_ext),
        ])

        def read_count():
            return f"rows={_count(spark, managed)}"

        def read_filter():
            cols = spark.table(managed).columns
            first = cols[0]
            return f"rows={spark.table(managed).where(F.col(first).isNotNull()).count()}"

        def read_agg():
            numbers = [f.name for f in ordered.schema.fields if isinstance(f.dataType, NumericType)][:1]
            found = spark.table(managed).agg(
                F.count(F.lit(1)).alias("count"), *(f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.sum, F.avg))
            ).first()
            return " ".join(f"{name}={value}" for name, value in found.asDict().items())

        def read_describe():
            return f"columns={catalog.describe_columns(spark, managed).count()}"

        run_category("Read Permissions", [
            ("select_count", "SELECT COUNT(*)", read_count),
            ("select_filter", "SELECT WHERE", read_filter),
            ("aggregate", "SELECT AGG", read_agg),
            ("describe_table", "DESCRIBE", read_describe),
        ])

        def overwrite():
            tables.overwrite_rows(ordered, managed)
            return f"rows={_count(spark, managed)}"

        def add_col():
            mutations.add_columns(spark, managed, "check_note STRING")
            if "check_note" not in spark.table(managed).columns:
                raise _StepFailed("added column not listed")
            return "added check_note"

        def rename():
            fresh(renamed)
            mutations.rename_table(spark, managed, renamed)
            if not spark.catalog.tableExists(renamed):
                raise _StepFailed("renamed table not listed")
            return f"renamed to {renamed}"

        run_category("Update Permissions", [
            ("overwrite_table", "INSERT OVERWRITE", overwrite),
            ("add_column", "ALTER TABLE ADD COLUMNS", add_col),
            ("rename_table", "ALTER TABLE RENAME", rename),
        ])

        def current_managed():
            return renamed if spark.catalog.tableExists(renamed) else managed

        def truncate():
            target = current_managed()
            mutations.truncate_table(spark, target)
            n = _count(spark, target)
            if n != 0:
                raise _StepFailed(f"rows={n} after truncate")
            return f"rows={n}"

        def drop(name_fn):
            def action():
                target = name_fn()
                mutations.drop_table(spark, target)
                if spark.catalog.tableExists(target):
                    raise _StepFailed("table still listed")
                return "dropped"
            return action

        run_category("Delete Permissions", [
            ("truncate_table", "TRUNCATE TABLE", truncate),
            ("drop_partitioned_table", "DROP TABLE", drop(lambda: partitioned)),
            ("drop_external_table", "DROP TABLE", drop(lambda: external)),
            ("drop_table", "DROP TABLE", drop(current_managed)),
        ])
    finally:
        for leftover in made:
            try:
                if spark.catalog.databaseExists(database) and spark.catalog.tableExists(leftover):
                    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(leftover)}")
            except Exception:  # clean-up must not hide the log
                pass
        if spark.catalog.databaseExists(previous_db):
            spark.catalog.setCurrentDatabase(previous_db)
    return log_frame(spark, log.rows)
