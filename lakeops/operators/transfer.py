"""Moving a whole database: export its tables into one folder, rebuild them from it alone."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.tables import save_as_table
from lakeops.operators.versions import external_table, partition_columns
from lakeops.session import quote_ident

_DEFINITIONS = (
    "table_name string, table_type string, partition_by array<string>, schema string, n_rows long, content string, "
    "files array<struct<name: string, length: long>>"
)


def _totals(rows: DataFrame) -> list[Column]:
    """Number of rows and a sum that changes with any of them; their order does not matter."""
    row = F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns))
    total = F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0))
    return [F.count(F.lit(1)).alias("n_rows"), total.cast("string").alias("content")]


def _content(rows: DataFrame) -> tuple[int, str]:
    return tuple(rows.agg(*_totals(rows)).first())


def _files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Data files with their lengths; their bytes are not read."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    return sorted(map(tuple, found.select(F.element_at(F.split("path", "/"), -1), "length").collect()))


def export_database(spark: SparkSession, database: str, folder: str) -> None:
    """Write every table of ``database`` with its definition below ``folder``, which must be new.

    Views and temporary tables are left out. The definitions are written last, so an export that
    was stopped cannot be rebuilt by mistake. They hold the totals of each table's own rows, taken while
    these are written; the files are read again only by the rebuild, which compares them.
    """
    found = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary or table.tableType == "VIEW":
            continue
        name = f"{database}.{table.name}"
        rows, path = spark.table(name), f"{folder}/tables/{table.name}"
        totals = Observation()
        rows.observe(totals, *_totals(rows)).write.parquet(path)
        n_rows, content = totals.get["n_rows"], totals.get["content"]
        found.append((table.name, table.tableType, partition_columns(spark, name), rows.schema.json(), n_rows, content, _files(spark, path)))
    spark.createDataFrame(found, _DEFINITIONS).coalesce(1).write.parquet(f"{folder}/definitions")


def _verify(spark: SparkSession, folder: str, definition: Row) -> DataFrame:
    """The exported rows of a table; an error if any file is missing, added or altered."""
    path = f"{folder}/tables/{definition.table_name}"
    try:
        rows = spark.read.schema(StructType.fromJson(json.loads(definition.schema))).parquet(path)
        intact = _files(spark, path) == [tuple(f) for f in definition.files] and _content(rows) == (definition.n_rows, definition.content)
    except Exception as exc:
        raise ValueError(f"the export of {definition.table_name} cannot be read") from exc
    if not intact:
        raise ValueError(f"the export of {definition.table_name} is not as it was written")
    return rows


def rebuild_database(spark: SparkSession, folder: str, database: str, location: str) -> DataFrame:
    """Create ``database`` at ``location`` from an export; one row per table with its kind, partitions and rows.

    The whole export is verified before anything is created, and every rebuilt table is compared
    with it. Partitioning, column order, types and kind (managed or external) are kept.
    """
    definitions = spark.read.schema(_DEFINITIONS).parquet(f"{folder}/definitions").collect()  # one row per table
    exported = {d.table_name: _verify(spark, folder, d) for d in definitions}
    spark.sql(f"CREATE DATABASE {quote_ident(database)} LOCATION '{location}'")
    report = []
    for d in definitions:
        name, rows = f"{database}.{d.table_name}", exported[d.table_name]
        if d.table_type == "EXTERNAL":
            path = f"{location}/external/{d.table_name}"
            (rows.write.partitionBy(*d.partition_by) if d.partition_by else rows.write).parquet(path)
            external_table(spark, name, rows.schema, d.partition_by, path, {})
            if d.partition_by:
                spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")
        else:
            save_as_table(rows, name, d.partition_by)
        if _content(spark.table(name).select(*rows.columns)) != (d.n_rows, d.content):
            raise RuntimeError(f"{name} differs from its export")
        partitions = spark.sql(f"SHOW PARTITIONS {quote_ident(name)}").count() if d.partition_by else 0
        report.append((d.table_name, d.table_type, ",".join(d.partition_by) or None, partitions, d.n_rows))
    return spark.createDataFrame(report, "table_name string, table_type string, partitioned_by string, partitions long, n_rows long")
