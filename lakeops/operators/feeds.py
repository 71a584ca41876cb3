"""Recurring CSV deliveries loaded into one typed table whose columns may grow.

The table is versioned and has a partition for each delivery, named by the delivery's content. A
load adds its partition in one step and writes no other row again; loading the same content
again, under any name, adds nothing. Rows that do not fit are set aside in
``<table>_quarantine``; ``<table>_deliveries`` records what was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeops.operators import tables, versions
from lakeops.sources import files

_CONTENT = "_content"
_QUARANTINE = "delivery STRING, reason STRING, line STRING, _content STRING"
_DELIVERIES = "delivery STRING, _content STRING, loaded BIGINT, quarantined BIGINT"


def create_feed(spark: SparkSession, name: str, schema: StructType) -> None:
    """An empty table for deliveries with these columns."""
    empty = spark.createDataFrame([], schema).withColumn(_CONTENT, F.lit(""))
    versions.create_versioned(empty, name, [_CONTENT])
    tables.create_partitioned_table(spark, f"{name}_quarantine", _QUARANTINE, [_CONTENT])
    tables.create_table(spark, f"{name}_deliveries", _DELIVERIES)


def _content_of(spark: SparkSession, path: str) -> str:
    """A name for a delivery's content, whatever its files are called."""
    line = F.xxhash64("value")
    row = spark.read.text(path).agg(F.count(F.lit(1)), F.sum(line.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(line))).first()
    return "_".join(str(x or 0) for x in row)


def load_delivery(spark: SparkSession, name: str, path: str, delivery: str) -> bool:
    """Add the rows of the CSV file or folder at ``path``; False if its content was loaded before.

    Columns bind by name in any case and order. A missing column is NULL, a new one is added to
    the table as text. A row with a value that does not fit its column's type is quarantined whole,
    with the delivery's name and the reason.
    """
    content = _content_of(spark, path)
    if not spark.table(f"{name}_deliveries").where(F.col(_CONTENT) == content).isEmpty():
        return False
    raw = files.read_csv_text(spark, path)
    given = {c.lower(): c for c in raw.columns}
    known = [f for f in spark.table(name).schema.fields if f.name != _CONTENT]
    names = {f.name.lower() for f in known}
    fields = known + [StructField(c, StringType()) for c in raw.columns if c.lower() not in names]

    def text(field: StructField):
        column = given.get(field.name.lower())
        return F.lit(None).cast("string") if column is None else F.col("`" + column.replace("`", "``") + "`")

    unfit = [
        F.when(text(f).isNotNull() & text(f).try_cast(f.dataType).isNull(), F.concat(F.lit(f"{f.name}: not {f.dataType.simpleString()}: "), text(f)))
        for f in known
    ]
    judged = raw.select(
        F.concat_ws("; ", *unfit).alias("reason"), F.to_json(F.struct(*(text(f).alias(f.name) for f in fields))).alias("line"),
        F.struct(*(text(f).try_cast(f.dataType).alias(f.name) for f in fields)).alias("row"),
    )
    bad = judged.where("reason <> ''").select(F.lit(delivery).alias("delivery"), "reason", "line", F.lit(content).alias(_CONTENT))
    tables._with_overwrite_mode(spark, "dynamic", lambda: bad.write.insertInto(f"{name}_quarantine", overwrite=True))
    good = judged.where("reason = ''").select("row.*", F.lit(content).alias(_CONTENT))
    versions.commit(spark, name, good, affected=spark.createDataFrame([(content,)], f"{_CONTENT} string"))

    def count(table: str) -> int:
        return spark.table(table).where(F.col(_CONTENT) == content).count()

    done = [(delivery, content, count(name), count(f"{name}_quarantine"))]
    spark.createDataFrame(done, _DELIVERIES).coalesce(1).write.insertInto(f"{name}_deliveries")
    return True


def feed_rows(spark: SparkSession, name: str) -> DataFrame:
    """All rows loaded so far."""
    return spark.table(name).drop(_CONTENT)


def quarantined(spark: SparkSession, name: str) -> DataFrame:
    """``delivery``, ``reason`` and ``line`` (as JSON) of all rows set aside."""
    return spark.table(f"{name}_quarantine").drop(_CONTENT)
