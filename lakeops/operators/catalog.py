"""Table inventory and statistics from the catalog, returned as DataFrames.

Only catalog metadata travels to the driver here (names, columns, properties,
statistics), never table rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.session import quote_ident


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Whether ``database.table`` exists; a missing database answers False."""
    if not spark.catalog.databaseExists(database):
        return False
    return spark.catalog.tableExists(table, database)


def catalog_inventory(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """One row per table of each listed database, plus a NULL-table row for each
    database that holds none; names in lower case; is_current marks the current
    database. Databases that do not exist are left out."""
    current = spark.catalog.currentDatabase().lower()
    rows = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        names = sorted(t.name.lower() for t in spark.catalog.listTables(db) if not t.isTemporary)
        is_current = db.lower() == current
        if not names:
            rows.append((db.lower(), None, is_current))
        rows.extend((db.lower(), n, is_current) for n in names)
    return spark.createDataFrame(rows, "database string, table_name string, is_current boolean")


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns with simple type names, nullability, partition role and position
    (partition columns last, each column once)."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, bool(c.nullable), bool(c.isPartition), i) for i, c in enumerate(cols, start=1)]
    return spark.createDataFrame(
        rows, "col_name string, data_type string, nullable boolean, is_partition boolean, position int"
    )


def _describe_json(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)} AS JSON").first()[0])


def describe_details(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Provider, table type, partition columns, properties and location per table
    (table_name is the name within its database)."""
    rows = []
    for name in names:
        meta = _describe_json(spark, name)
        rows.append((
            meta.get("table_name") or name.split(".")[-1],
            (meta.get("provider") or "").lower(),
            (meta.get("type") or "").upper(),
            list(meta.get("partition_columns") or []),
            {str(k): str(v) for k, v in (meta.get("table_properties") or {}).items()},
            meta.get("location"),
        ))
    return spark.createDataFrame(
        rows,
        "table_name string, provider string, table_type string, partition_columns array<string>, "
        "properties map<string,string>, location string",
    )


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """One row per partition: the partition values as a map and the spec text.

    An unpartitioned table is an error (raised by Spark).
    """
    parts = spark.sql(f"SHOW PARTITIONS {quote_ident(name)}")
    return parts.select(F.str_to_map(F.col("partition"), F.lit("/"), F.lit("=")).alias("values"), F.col("partition").alias("spec"))


_STATS = re.compile(r"(\d+)\s+bytes(?:,\s*(\d+)\s+rows)?")


def table_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Compute the table's statistics, then read row count and size back from the catalog."""
    spark.sql(f"ANALYZE TABLE {quote_ident(name)} COMPUTE STATISTICS")
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(name)}").collect()
    text = next((r["data_type"] for r in rows if r["col_name"] == "Statistics"), None)
    if text is None:
        raise RuntimeError(f"no statistics recorded for {name}")
    m = _STATS.search(text)
    size = int(m.group(1))
    n_rows = int(m.group(2)) if m.group(2) is not None else None
    return spark.createDataFrame([(n_rows, size)], "n_rows long, size_bytes long")
