"""A dated history of a table, kept from its successive full extracts.

The history holds one row per unbroken series of extracts with the same values: ``valid_from`` is the
first extract's date, ``valid_to`` the date of the next extract after the series, NULL while it
lasts. Extracts can be loaded in any order. Each load switches the whole table in one
step, together with the list of extracts loaded so far, so a stopped load leaves no trace.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators import versions


def create_history(spark: SparkSession, name: str, schema: StructType) -> None:
    """An empty history of rows of ``schema``."""
    empty = spark.createDataFrame([], schema)
    none = F.lit(None).cast("date")
    versions.create_versioned(empty.withColumns({"valid_from": none, "valid_to": none}), name)


def load_extract(spark: SparkSession, name: str, extract: DataFrame, day: dt.date, key: str = "id") -> bool:
    """Work the full extract of ``day`` into the history; False if this date is already in it.

    Rows equal in all columns count once; NULL equals NULL. Only series that reach one of the
    neighbouring extracts are compared with the new one.
    """
    loaded = sorted(dt.date.fromisoformat(d) for d in json.loads(versions.note_of(spark, name) or "[]"))
    if day in loaded:
        return False
    before = max((d for d in loaded if d < day), default=None)
    after = min((d for d in loaded if d > day), default=None)
    history = spark.table(name)
    values = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    this, following = F.lit(day), F.lit(after).cast("date")

    held_before = F.lit(False) if before is None else (F.col("valid_from") <= before) & F.coalesce(F.col("valid_to") > before, F.lit(True))
    begins_after = F.lit(False) if after is None else F.col("valid_from") == after
    near = held_before | begins_after
    new = extract.select(*(F.col(c).cast(history.schema[c].dataType).alias(f"_{c}") for c in values)).distinct().withColumn("_held", F.lit(True))
    old = history.where(near).withColumn("_known", F.lit(True))
    same = F.col(key).eqNullSafe(F.col(f"_{key}"))
    for c in values:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))

    def period(start, end):
        return F.struct(start.alias("valid_from"), end.alias("valid_to"))

    start, end = F.col("valid_from"), F.col("valid_to")
    periods = (
        F.when(F.col("_known").isNull(), F.array(period(this, following)))
        .when(begins_after, F.array(period(F.when(F.col("_held"), this).otherwise(start), end)))
        .when(F.col("_held"), F.array(period(start, end)))
        .when(end.eqNullSafe(following), F.array(period(start, this)))
        .otherwise(F.array(period(start, this), period(following, end)))
    )
    merged = old.join(new, same, "full").select(
        *(F.when(F.col("_known"), F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in values), F.explode(periods).alias("_period")
    ).select(*values, "_period.*")
    versions.commit(spark, name, history.where(~near).unionByName(merged), note=json.dumps([d.isoformat() for d in [*loaded, day]]))
    return True


def as_of(spark: SparkSession, name: str, day: dt.date) -> DataFrame:
    """The rows that were valid on ``day``."""
    rows = spark.table(name).where((F.col("valid_from") <= day) & F.coalesce(F.col("valid_to") > day, F.lit(True)))
    return rows.drop("valid_from", "valid_to")
