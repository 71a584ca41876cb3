"""Stored tables that keep every version and change as a whole.

A versioned table is a view under the table's name. Each version is an external Parquet table of its
own, with its definition and partitions; the view selects the current one, and its properties
list all of them. A change writes a new version beside the old ones and then replaces the view.
That one catalog statement is the switch: a run that stops before it leaves the old table,
and readers never see half a change. Partitions that a change does not touch are not written
again; the new version points to their files.

The operators of ``mutations`` work on versioned tables as on plain ones. Two changes at the same
time are refused if the second one notices the first; a lock must make sure that it does.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lakeops.functions.dims import sized_broadcast
from lakeops.operators.tables import partition_clause, sql_literal
from lakeops.session import quote_ident

_VERSION, _CURRENT = "version.", "current_version"
# Partitions registered by one statement.
_AT_ONCE = 200


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(stored_as(spark, name)) if c.isPartition]


def in_partitions(rows: DataFrame, partitions: DataFrame, part_cols: list[str], how: str) -> DataFrame:
    """Semi or anti join on the partition values; a NULL value equals NULL."""
    named = partitions.toDF(*(f"_other_{c}" for c in part_cols))
    same = F.lit(True)
    for c in part_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_other_{c}"))
    return rows.join(named, same, how)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties that users set."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(name)}").collect()
    return {r["key"]: r["value"] for r in rows if not r["key"].startswith(("spark.", "transient_", "view."))}


def _versions(spark: SparkSession, name: str) -> tuple[int, dict[int, dict]]:
    """The current version's number, 0 for a plain table, and what is known of each version."""
    if spark.catalog.getTable(name).tableType != "VIEW":
        return 0, {}
    found = table_properties(spark, name)
    entries = {int(k.removeprefix(_VERSION)): json.loads(v) for k, v in found.items() if k.startswith(_VERSION)}
    return int(found.get(_CURRENT, 0)), entries


def is_versioned(spark: SparkSession, name: str) -> bool:
    return _versions(spark, name)[0] > 0


def stored_as(spark: SparkSession, name: str) -> str:
    """The table that holds the rows of ``name``: its current version, or itself if it is a plain table."""
    current, entries = _versions(spark, name)
    return entries[current]["table"] if current else name


def history(spark: SparkSession, name: str) -> DataFrame:
    """``version``, ``created_at``, ``n_rows`` and ``is_current`` of every version."""
    current, entries = _versions(spark, name)
    rows = [(n, dt.datetime.fromisoformat(e["at"]), e["rows"], n == current) for n, e in sorted(entries.items())]
    return spark.createDataFrame(rows, "version int, created_at timestamp_ntz, n_rows long, is_current boolean")


def _column(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return f"{quote_ident(field.name)} {field.dataType.simpleString()}" + (f" COMMENT {sql_literal(comment)}" if comment else "")


def external_table(spark: SparkSession, table: str, fields: Iterable[StructField], part_cols: Sequence[str], location: str,
            properties: Mapping[str, str]) -> None:
    """An external table; its partition columns come last."""
    fields = sorted(fields, key=lambda f: part_cols.index(f.name) if f.name in part_cols else -1)
    parts = f" PARTITIONED BY ({', '.join(map(quote_ident, part_cols))})" if part_cols else ""
    props = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in properties.items())
    spark.sql(
        f"CREATE TABLE {quote_ident(table)} ({', '.join(map(_column, fields))}) USING PARQUET{parts} "
        f"LOCATION {sql_literal(location)}" + (f" TBLPROPERTIES ({props})" if props else "")
    )


def _share_partitions(spark: SparkSession, source: str, target: str, part_cols: list[str], without: DataFrame | None = None) -> None:
    """Let ``target`` point to the files of all partitions of ``source`` that hold rows, except those ``without``."""
    file = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    folders = spark.table(source).select(*part_cols, F.url_decode(F.regexp_extract(file, "^(.*)/[^/]*$", 1)).alias("_folder")).distinct()
    if without is not None:
        folders = in_partitions(folders, sized_broadcast(without), part_cols, "left_anti")
    held: list[str] = []

    def add() -> None:
        if held:
            spark.sql(f"ALTER TABLE {quote_ident(target)} ADD {' '.join(held)}")
            held.clear()

    for row in folders.toLocalIterator():  # one row per partition
        spec = partition_clause({c: row[c] for c in part_cols})
        held.append(f"PARTITION ({spec}) LOCATION {sql_literal(row['_folder'])}")
        if len(held) == _AT_ONCE:
            add()
    add()


def _next_table(spark: SparkSession, name: str, number: int) -> tuple[str, str]:
    """A new version's table name and folder, beside the other tables of the database."""
    database, _, table = name.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    stored = f"{table}__v{number}_{uuid.uuid4().hex[:8]}"
    home = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"{database}.{stored}", f"{home}/{table}__versions/{stored}"


def _switch(spark: SparkSession, name: str, base: int, entries: dict[int, dict], table: str, note: str | None) -> int:
    """Make ``table`` the next version of ``name``, if ``base`` is still the current one."""
    number = max(entries, default=0) + 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    entries = entries | {number: {"table": table, "at": now, "rows": spark.table(table).count(), "note": note}}
    props = {_CURRENT: str(number)} | {f"{_VERSION}{n}": json.dumps(e) for n, e in entries.items()}
    listed = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
    if base and _versions(spark, name)[0] != base:
        raise RuntimeError(f"{name} was changed by another run; nothing was changed here")
    create = "CREATE OR REPLACE VIEW" if base else "CREATE VIEW"
    spark.sql(f"{create} {quote_ident(name)} TBLPROPERTIES ({listed}) AS SELECT * FROM {quote_ident(table)}")
    return number


def create_versioned(df: DataFrame, name: str, partition_by: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """Create a versioned table whose first version holds ``df``; an existing table is an error."""
    spark = df.sparkSession
    table, folder = _next_table(spark, name, 1)
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(folder)
    external_table(spark, table, df.schema, list(partition_by), folder, properties or {})
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_ident(table)} RECOVER PARTITIONS")
    _switch(spark, name, 0, {}, table, None)


def note_of(spark: SparkSession, name: str) -> str | None:
    """What the current version's writer noted."""
    current, entries = _versions(spark, name)
    return entries[current].get("note")


def commit(spark: SparkSession, name: str, rows: DataFrame, affected: DataFrame | None = None, note: str | None = None) -> int:
    """Make ``rows`` the table's next version, with their own schema, and return its number.

    With ``affected`` they replace only these partitions, given by their values. ``rows`` may be
    computed from the table itself. A ``note``, such as what has been loaded so far, becomes
    valid with the version; without one the last note stays.
    """
    base, entries = _versions(spark, name)
    old = entries[base]["table"]
    part_cols = partition_columns(spark, old)
    table, folder = _next_table(spark, name, base + 1)
    (rows.write.partitionBy(*part_cols) if part_cols else rows.write).parquet(folder)
    external_table(spark, table, rows.schema, part_cols, folder, table_properties(spark, old))
    if part_cols:
        spark.sql(f"ALTER TABLE {quote_ident(table)} RECOVER PARTITIONS")
        if affected is not None:
            _share_partitions(spark, old, table, part_cols, without=affected)
    return _switch(spark, name, base, entries, table, entries[base].get("note") if note is None else note)


def _reuse(spark: SparkSession, name: str, source: str, fields: Sequence[StructField]) -> int:
    """Make the files of version table ``source``, read as ``fields``, the next version."""
    base, entries = _versions(spark, name)
    part_cols = partition_columns(spark, source)
    table, folder = _next_table(spark, name, base + 1)
    if not part_cols:
        details = spark.sql(f"DESCRIBE FORMATTED {quote_ident(source)}")
        folder = details.where("col_name = 'Location'").first()["data_type"]
    external_table(spark, table, fields, part_cols, folder, table_properties(spark, source))
    if part_cols:
        _share_partitions(spark, source, table, part_cols)
    note = next(e.get("note") for e in entries.values() if e["table"] == source)
    return _switch(spark, name, base, entries, table, note)


def add_columns(spark: SparkSession, name: str, fields: Sequence[StructField]) -> int:
    """Add columns without writing any row; existing rows read NULL in them."""
    old = stored_as(spark, name)
    return _reuse(spark, name, old, [*spark.table(old).schema, *fields])


def restore_version(spark: SparkSession, name: str, version: int) -> int:
    """Put the table back to an earlier version, rows and columns alike, without writing any row.

    The restored state is a new version, so the restore can be undone. An unknown version is
    refused and changes nothing.
    """
    entries = _versions(spark, name)[1]
    if version not in entries:
        raise ValueError(f"{name} has no version {version}; it has {sorted(entries)}")
    source = entries[version]["table"]
    return _reuse(spark, name, source, spark.table(source).schema)


def drop_versioned(spark: SparkSession, name: str) -> None:
    """Drop the table with all its versions; their files stay."""
    entries = _versions(spark, name)[1]
    spark.sql(f"DROP VIEW {quote_ident(name)}")
    for entry in entries.values():
        spark.sql(f"DROP TABLE IF EXISTS {quote_ident(entry['table'])}")
