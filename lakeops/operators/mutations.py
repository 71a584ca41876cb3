"""Changing the rows and schemas of stored Parquet tables.

Stock Spark refuses UPDATE and DELETE on Parquet tables and refuses to overwrite
a table while reading it. These operators use a staged rewrite instead:

* same schema: the new rows are written to a staging folder under the shared
  work root, then inserted over the table, keeping its definition, location and
  properties. On a partitioned table only the affected partitions are read and
  rewritten (dynamic partition overwrite), and partitions left empty are
  dropped. The staging data is removed only after the overwrite succeeded.
* new schema (rename or retype a column): the new rows are staged first, then
  the table is dropped and recreated under its name from the staged rows with
  the same partitioning and properties. If recreating fails, the staged rows
  are kept and their folder is named in the error. (Renaming a partitioned
  table keeps its partition entries pointing at the old folder, so a
  rename-based swap is not used.)

Neither path is atomic or safe under concurrent writers. On a versioned table (see ``versions``)
the same operators are atomic: they write a new version and switch to it in one step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.operators import versions
from lakeops.operators.tables import _with_overwrite_mode, partition_clause, sql_literal
from lakeops.operators.versions import in_partitions, partition_columns, table_properties
from lakeops.session import new_work_dir, quote_ident, work_root


def _as_column(cond: Column | str | None) -> Column | None:
    if cond is None:
        return None
    return F.expr(cond) if isinstance(cond, str) else cond


def _remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new staging folder and return it read back, with its path."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path), path


def _rewrite(spark: SparkSession, name: str, new_rows: DataFrame, affected: DataFrame | None, part_cols: list[str]) -> None:
    """Overwrite the table with ``new_rows`` (all of it, or only the ``affected``
    partitions when given) through a staging folder, or as a new version of a versioned table."""
    if versions.is_versioned(spark, name):
        versions.commit(spark, name, new_rows.select(*spark.table(name).columns), affected)
        return
    staged, path = _stage(new_rows.select(*spark.table(name).columns), "staging")
    if affected is None:
        _with_overwrite_mode(spark, "static", lambda: staged.write.insertInto(name, overwrite=True))
    else:
        # Partitions of the staged rows replace theirs; others are untouched.
        _with_overwrite_mode(spark, "dynamic", lambda: staged.write.insertInto(name, overwrite=True))
        kept = staged.select(*part_cols).distinct()
        emptied = in_partitions(affected, kept, part_cols, "left_anti").collect()
        for row in emptied:
            spec = {c: row[c] for c in part_cols}
            spark.sql(f"ALTER TABLE {quote_ident(name)} DROP IF EXISTS PARTITION ({partition_clause(spec)})")
    spark.catalog.refreshTable(name)
    _remove_folder(spark, path)


def _affected_partitions(table: DataFrame, touched: Column, part_cols: list[str]) -> DataFrame:
    """Distinct partition values holding at least one row where ``touched`` is true."""
    return table.where(F.coalesce(touched, F.lit(False))).select(*part_cols).distinct()


def update_where(spark: SparkSession, name: str, assignments: Mapping[str, Column | str], cond: Column | str | None = None) -> None:
    """Set columns where ``cond`` is true (every row without a condition).

    All assignments see the row's old values; a NULL condition leaves the row
    alone; each column keeps its type. On a partitioned table only partitions
    with a matching row are rewritten, unless a partition column is assigned.
    """
    table = spark.table(name)
    types = {f.name: f.dataType for f in table.schema.fields}
    c = _as_column(cond)
    exprs = {}
    for col_name, value in assignments.items():
        v = F.expr(value) if isinstance(value, str) else value
        new_v = v if c is None else F.when(F.coalesce(c, F.lit(False)), v).otherwise(F.col(col_name))
        exprs[col_name] = new_v.cast(types[col_name])
    part_cols = partition_columns(spark, name)
    if part_cols and c is not None and not set(assignments) & set(part_cols):
        affected = _affected_partitions(table, c, part_cols)
        source = in_partitions(table, sized_broadcast(affected), part_cols, "left_semi")
        _rewrite(spark, name, source.withColumns(exprs), affected, part_cols)
    else:
        _rewrite(spark, name, table.withColumns(exprs), None, part_cols)


def retain_where(spark: SparkSession, name: str, cond: Column | str) -> None:
    """Keep only the rows for which ``cond`` is true (NULL removes the row)."""
    table = spark.table(name)
    keep = F.coalesce(_as_column(cond), F.lit(False))
    part_cols = partition_columns(spark, name)
    if part_cols:
        affected = _affected_partitions(table, ~keep, part_cols)
        source = in_partitions(table, sized_broadcast(affected), part_cols, "left_semi")
        _rewrite(spark, name, source.where(keep), affected, part_cols)
    else:
        _rewrite(spark, name, table.where(keep), None, part_cols)


def delete_where(spark: SparkSession, name: str, cond: Column | str) -> None:
    """Remove only the rows for which ``cond`` is true (NULL keeps the row)."""
    retain_where(spark, name, ~F.coalesce(_as_column(cond), F.lit(False)))


def upsert_by_key(spark: SparkSession, name: str, changes: DataFrame, key: Sequence[str]) -> None:
    """Merge ``changes`` into the table by ``key``: rows whose key appears in the
    change set are replaced, new keys are inserted, others stay. The change set
    must hold one row per key; applying it twice gives the same table. On a partitioned
    table only partitions that lose or gain rows are rewritten."""
    _merge_by_key(spark, name, changes.select(*key), list(key), changes)


def delete_by_key(spark: SparkSession, name: str, keys: DataFrame, key: Sequence[str]) -> None:
    """Remove the rows whose key appears in ``keys``; a NULL key matches nothing."""
    _merge_by_key(spark, name, keys.select(*key), list(key), None)


def _merge_by_key(spark: SparkSession, name: str, keys: DataFrame, key: list[str], incoming: DataFrame | None) -> None:
    """Take the rows with these keys out of the table and put ``incoming`` in."""
    table = source = spark.table(name)
    part_cols, affected = partition_columns(spark, name), None
    if incoming is not None:
        incoming = incoming.select(*table.columns)
    if part_cols:
        affected = table.join(keys, key, "left_semi").select(*part_cols)
        if incoming is not None:
            affected = affected.unionByName(incoming.select(*part_cols))
        work_root(spark)
        affected = affected.distinct().checkpoint()
        source = in_partitions(table, sized_broadcast(affected), part_cols, "left_semi")
    kept = source.join(keys, key, "left_anti").select(*table.columns)
    _rewrite(spark, name, kept if incoming is None else kept.unionByName(incoming), affected, part_cols)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows and keep the schema; refused by Spark for external tables."""
    if versions.is_versioned(spark, name):
        versions.commit(spark, name, spark.table(name).limit(0))
        return
    spark.sql(f"TRUNCATE TABLE {quote_ident(name)}")


def drop_partition(spark: SparkSession, name: str, spec: Mapping[str, object]) -> None:
    """Remove one partition if it exists."""
    spark.sql(f"ALTER TABLE {quote_ident(name)} DROP IF EXISTS PARTITION ({partition_clause(spec)})")


def add_columns(spark: SparkSession, name: str, fields: str) -> None:
    """Add columns given as DDL, e.g. 'department STRING, bonus DOUBLE'; old rows read NULL."""
    if versions.is_versioned(spark, name):
        versions.add_columns(spark, name, spark.createDataFrame([], fields).schema.fields)
        return
    spark.sql(f"ALTER TABLE {quote_ident(name)} ADD COLUMNS ({fields})")


def _replace_with_schema_change(spark: SparkSession, name: str, new_rows: DataFrame) -> None:
    """Swap in a table with a new schema, keeping partitioning and properties."""
    if versions.is_versioned(spark, name):
        versions.commit(spark, name, new_rows)
        return
    info = spark.catalog.getTable(name)
    if (info.tableType or "").upper() == "EXTERNAL":
        raise ValueError(f"{name} is external; rewriting it would move its location")
    part_cols = partition_columns(spark, name)
    props = table_properties(spark, name)
    staged, path = _stage(new_rows, "staging")
    spark.sql(f"DROP TABLE {quote_ident(name)}")
    try:
        writer = staged.write.format("parquet")
        if part_cols:
            writer = writer.partitionBy(*part_cols)
        writer.saveAsTable(name)
        if props:
            assigns = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
            spark.sql(f"ALTER TABLE {quote_ident(name)} SET TBLPROPERTIES ({assigns})")
    except Exception as exc:
        raise RuntimeError(f"recreating {name} failed; its rows are kept in {path}") from exc
    _remove_folder(spark, path)


def rename_column(spark: SparkSession, name: str, old: str, new: str) -> None:
    """Rename a column, keeping its values and position. Renaming onto an existing
    column name fails and changes nothing."""
    table = spark.table(name)
    lower = [c.lower() for c in table.columns]
    if old.lower() not in lower:
        raise ValueError(f"{name} has no column {old}")
    if new.lower() in lower:
        raise ValueError(f"{name} already has a column {new}")
    if old in partition_columns(spark, name):
        raise ValueError("renaming a partition column is not supported")
    cols = [F.col(c).alias(new) if c.lower() == old.lower() else F.col(c) for c in table.columns]
    _replace_with_schema_change(spark, name, table.select(*cols))


def change_column_type(spark: SparkSession, name: str, column: str, new_type: str) -> None:
    """Retype a column, keeping its values. A value that does not fit the new
    type fails the job before the table is touched."""
    table = spark.table(name)
    known = [c for c in table.columns if c.lower() == column.lower()]
    if not known:
        raise ValueError(f"{name} has no column {column}")
    column = known[0]
    target = F.col(column).try_cast(new_type)
    checked = F.when(
        F.col(column).isNotNull() & target.isNull(),
        F.raise_error(F.concat(F.lit(f"value of {column} does not fit {new_type}: "), F.col(column).cast("string"))),
    ).otherwise(target)
    cols = [checked.cast(new_type).alias(c) if c == column else F.col(c) for c in table.columns]
    _replace_with_schema_change(spark, name, table.select(*cols))


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table and keep its rows; an existing target name is an error."""
    kind = "VIEW" if versions.is_versioned(spark, old) else "TABLE"
    spark.sql(f"ALTER {kind} {quote_ident(old)} RENAME TO {quote_ident(new)}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; the files of external and versioned tables stay."""
    if spark.catalog.tableExists(name) and versions.is_versioned(spark, name):
        versions.drop_versioned(spark, name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(name)}")


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop a database; one holding tables is refused unless ``cascade``."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(name)}{' CASCADE' if cascade else ''}")


# Size up to which compaction puts a partition's rows in one file.
FILE_BYTES = 128 * 1024 * 1024


def _partition_files(table: DataFrame, part_cols: list[str]) -> DataFrame:
    """Rows, data files and bytes of each partition, read from the files' footers."""
    files = table.groupBy(*part_cols, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n_rows"))
    return files.groupBy(*part_cols).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def _write_compacted(rows: DataFrame, sizes: DataFrame, part_cols: list[str], path: str) -> None:
    """Write ``rows`` below ``path``, each partition in as few files as its size in ``sizes`` needs."""
    wanted = sizes.select(*(F.col(c).alias(f"_other_{c}") for c in part_cols), F.ceil(F.col("bytes") / FILE_BYTES).alias("_files"))
    same = F.lit(True)
    for c in part_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_other_{c}"))
    file_no = F.pmod(F.xxhash64(F.to_json(F.struct(*rows.columns))), "_files")
    placed = rows.join(sized_broadcast(wanted), same).withColumn("_file", file_no)
    writer = placed.repartition(*part_cols, "_file").select(*rows.columns).write.partitionBy(*part_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _check_same_rows(old: DataFrame, new: DataFrame, part_cols: list[str]) -> None:
    """Fail unless both have the same rows in every partition, by count and sum of row hashes."""
    def sums(rows: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(F.to_json(F.struct(*old.columns))).cast("decimal(38,0)")
        return rows.groupBy(*part_cols).agg((F.count(F.lit(1)) * sign).alias("n"), (F.sum(row) * sign).cast("decimal(38,0)").alias("h"))

    apart = sums(old, 1).unionByName(sums(new, -1)).groupBy(*part_cols).agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    if not apart.where("n <> 0 or h <> 0").isEmpty():
        raise RuntimeError("compacted rows differ from the table's; the table is unchanged")


def compact_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Merge small files of a partitioned table; one row per partition with its rows and files.

    A partition of up to FILE_BYTES becomes one file, a larger one as few as that size allows.
    Partitions that have no more files than that are left alone, so compacting again changes
    nothing. The rows are first written to the work folder and compared with the table's. The
    partitions then point there while their own folders are rewritten, and back afterwards:
    a run that stops at any moment leaves a table with every row once.
    """
    work_root(spark)
    table, part_cols = spark.table(name), partition_columns(spark, name)
    before = _partition_files(table, part_cols).checkpoint()
    crowded = before.where(F.col("files") > F.ceil(F.col("bytes") / FILE_BYTES))
    specs = [partition_clause(row.asDict()) for row in crowded.select(*part_cols).toLocalIterator()]
    if specs:
        old = in_partitions(table, sized_broadcast(crowded.select(*part_cols)), part_cols, "left_semi")
        aside = new_work_dir(spark, "compacted")
        _write_compacted(old, crowded, part_cols, aside)
        new = spark.read.schema(table.schema).parquet(aside)
        _check_same_rows(old, new, part_cols)
        home = spark.sql(f"DESCRIBE FORMATTED {quote_ident(name)}").where("col_name = 'Location'").first()["data_type"]

        def point_to(root: str) -> None:
            for spec in specs:
                folder = spark.sql(f"SHOW PARTITIONS {quote_ident(name)} PARTITION ({spec})").first()[0]
                spark.sql(f"ALTER TABLE {quote_ident(name)} PARTITION ({spec}) SET LOCATION {sql_literal(f'{root}/{folder}')}")
            spark.catalog.refreshTable(name)

        point_to(aside)
        _write_compacted(new, _partition_files(new, part_cols), part_cols, home)
        point_to(home)
        _remove_folder(spark, aside)
    after = _partition_files(spark.table(name), part_cols).select(
        *(F.col(c).alias(f"_other_{c}") for c in part_cols), F.col("n_rows").alias("_rows"), F.col("files").alias("files_after")
    )
    same = F.lit(True)
    for c in part_cols:
        same &= F.col(c).eqNullSafe(F.col(f"_other_{c}"))
    return before.join(after, same).select(*part_cols, F.col("_rows").alias("n_rows"), F.col("files").alias("files_before"), "files_after")
