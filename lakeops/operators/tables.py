"""Creating, loading and reading catalog tables stored as Parquet.

Writers take the session and a (possibly database-qualified) table name. Names
are quoted and values are bound, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.session import quote_ident


class _Now:
    """Marker for a value to be replaced by the supplied current time."""

    def __repr__(self) -> str:
        return "NOW"


NOW = _Now()


def sql_literal(value) -> str:
    """A SQL literal for a partition value (int, float, bool, date or string)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def partition_clause(spec: Mapping[str, object]) -> str:
    return ", ".join(f"{quote_ident(k)} = {sql_literal(v)}" for k, v in spec.items())


def create_table(spark: SparkSession, name: str, schema: str | StructType, partition_by: Sequence[str] = (),
                 properties: Mapping[str, str] | None = None) -> None:
    """Create an empty managed Parquet table.

    With DDL text the table is created only if it does not exist (an existing
    table and its rows are kept). With a StructType an existing table is an
    error.
    """
    if isinstance(schema, StructType):
        if partition_by or properties:
            ddl = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
            _create_from_ddl(spark, name, ddl, partition_by, properties, if_not_exists=False)
        else:
            spark.catalog.createTable(name, source="parquet", schema=schema)
        return
    _create_from_ddl(spark, name, schema, partition_by, properties, if_not_exists=True)


def _create_from_ddl(spark, name, ddl, partition_by, properties, if_not_exists):
    parts = f" PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_by)})" if partition_by else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in properties.items()) + ")"
    exists = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {exists}{quote_ident(name)} ({ddl}) USING PARQUET{parts}{props}")


def create_partitioned_table(spark: SparkSession, name: str, schema: str | StructType, partition_by: Sequence[str],
                             properties: Mapping[str, str] | None = None) -> None:
    """Create an empty managed table partitioned by ``partition_by`` (which come last)."""
    if isinstance(schema, StructType):
        schema = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    _create_from_ddl(spark, name, schema, partition_by, properties, if_not_exists=True)


def create_external_table(spark: SparkSession, name: str, location: str, schema: StructType | None = None) -> DataFrame:
    """Register a table over an existing Parquet folder; dropping it keeps the files."""
    if schema is None:
        return spark.catalog.createTable(name, path=location, source="parquet")
    return spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def save_as_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create or replace a managed Parquet table from ``df``, schema included."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


# Rows that one INSERT statement holds.
INSERT_ROWS = 500


def insert_values(spark: SparkSession, name: str, rows: Sequence[Sequence[object]], now: dt.datetime | None = None) -> None:
    """Append literal rows with bound parameters, each cast to its column's type.

    A value ``NOW`` takes the supplied ``now``. Text for a DATE or TIMESTAMP
    column is cast to that type. More than ``INSERT_ROWS`` rows take several statements.
    """
    for at in range(0, len(rows), INSERT_ROWS):
        _insert_values(spark, name, rows[at : at + INSERT_ROWS], now)


def _insert_values(spark: SparkSession, name: str, rows: Sequence[Sequence[object]], now: dt.datetime | None) -> None:
    fields = spark.table(name).schema.fields
    tuples, args = [], {}
    for row in rows:
        if len(row) != len(fields):
            raise ValueError(f"row has {len(row)} values, table {name} has {len(fields)} columns")
        marks = []
        for value, field in zip(row, fields):
            if value is NOW:
                if now is None:
                    raise ValueError("NOW used without a supplied current time")
                value = now
            key = f"p{len(args)}"
            marks.append(f"CAST(:{key} AS {field.dataType.simpleString()})")
            args[key] = value
        tuples.append("(" + ", ".join(marks) + ")")
    spark.sql(f"INSERT INTO {quote_ident(name)} VALUES " + ", ".join(tuples), args=args)


def insert_select(source: DataFrame, name: str, cond: Column | str | None = None) -> None:
    """Append the rows of ``source`` satisfying ``cond`` to table ``name`` (by position)."""
    rows = source if cond is None else source.where(F.expr(cond) if isinstance(cond, str) else cond)
    rows.write.insertInto(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` binding columns by position; unsafe casts are refused."""
    df.write.insertInto(name)


def _with_overwrite_mode(spark: SparkSession, mode: str, action):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        return action()
    finally:
        spark.conf.set(key, before)


def overwrite_rows(df: DataFrame, name: str) -> None:
    """Replace every row of the table (all partitions) and keep its definition."""
    spark = df.sparkSession
    _with_overwrite_mode(spark, "static", lambda: df.write.insertInto(name, overwrite=True))
    spark.catalog.refreshTable(name)


def insert_static_partition(df: DataFrame, name: str, spec: Mapping[str, object]) -> None:
    """Append ``df`` (without the partition columns) to the partition ``spec``."""
    spark = df.sparkSession
    view = f"_lakeops_src_{abs(hash((name, tuple(spec.items())))) % 10**9}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(quote_ident(c) for c in df.columns)
        spark.sql(f"INSERT INTO {quote_ident(name)} PARTITION ({partition_clause(spec)}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def insert_dynamic_partitions(df: DataFrame, name: str) -> None:
    """Append ``df``, each row going to the partition named by its trailing columns.

    Rows are rebalanced by partition value first, so each partition is written
    by few tasks (few files) without creating one huge task for a hot partition.
    """
    spark = df.sparkSession
    part_cols = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    src = df.hint("rebalance", *df.columns[-len(part_cols):]) if part_cols else df
    src.write.insertInto(name)


def scan_table(spark: SparkSession, name: str, sql: bool = False) -> DataFrame:
    """Read a catalog table, through the API or as SELECT *."""
    if sql:
        return spark.sql(f"SELECT * FROM {quote_ident(name)}")
    return spark.table(name)


def scan_partition(spark: SparkSession, name: str, spec: Mapping[str, object]) -> DataFrame:
    """Read only the partitions matching ``spec`` (a partition filter, pruned at planning)."""
    df = spark.table(name)
    cond = None
    for k, v in spec.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)
