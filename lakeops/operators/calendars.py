"""Business-day calendars: working days numbered within their month, and date gates.

A working day is Monday to Friday and not a holiday. Working days are numbered
1, 2, ... from the first of their month, so a range that starts mid-month still
numbers from the 1st. Calendars are small (one row per date), are built by
exploding a date sequence, and reach fact tables through broadcast joins on the
date, so fact rows are never shuffled for a calendar lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast


def holidays_from(calendar_dates: DataFrame) -> DataFrame:
    """Distinct holiday dates (column ``d``) of a calendar table with ``kind``."""
    return calendar_dates.where(F.col("kind") == "holiday").select("d").where(F.col("d").isNotNull()).distinct()


def allowed_dates_from(calendar_dates: DataFrame) -> DataFrame:
    """Distinct allowed run dates (column ``d``) of a calendar table with ``kind``."""
    return calendar_dates.where(F.col("kind") == "run").select("d").where(F.col("d").isNotNull()).distinct()


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _check_n(n) -> int:
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"working-day number must be a positive integer, got {n!r}")
    return n


def date_range(spark: SparkSession, start, end) -> DataFrame:
    """One row per date ``d`` from ``start`` to ``end`` inclusive."""
    s, e = _as_date(start), _as_date(end)
    if e < s:
        raise ValueError(f"end {e} is before start {s}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("d")
    )


def business_calendar(spark: SparkSession, start, end, holidays: DataFrame) -> DataFrame:
    """Working days from ``start`` to ``end`` with their number within the month.

    Columns: d, month_start, wd_number, month_working_days. The range is widened
    to whole months before numbering, then cut back to [start, end].
    """
    s, e = _as_date(start), _as_date(end)
    first = s.replace(day=1)
    last = (e.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    days = date_range(spark, first, last)
    working = (
        days.where(F.weekday("d") < 5)
        .join(sized_broadcast(holidays.select("d")), "d", "left_anti")
        .withColumn("month_start", F.trunc("d", "month"))
    )
    by_month = Window.partitionBy("month_start")
    numbered = working.select(
        "d",
        "month_start",
        F.row_number().over(by_month.orderBy("d")).cast("int").alias("wd_number"),
        F.count("*").over(by_month).cast("int").alias("month_working_days"),
    )
    return numbered.where(F.col("d").between(F.lit(s), F.lit(e)))


def nth_business_day(spark: SparkSession, first_month, last_month, holidays: DataFrame, n: int) -> DataFrame:
    """Each month's nth working day (NULL when the month is too short) and its count.

    Columns: month_start, nth_day, working_days.
    """
    n = _check_n(n)
    first = _as_date(first_month).replace(day=1)
    last_m = _as_date(last_month)
    last = (last_m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    cal = business_calendar(spark, first, last, holidays)
    months = date_range(spark, first, last).select(F.trunc("d", "month").alias("month_start")).distinct()
    per_month = cal.groupBy("month_start").agg(
        F.max(F.when(F.col("wd_number") == n, F.col("d"))).alias("nth_day"),
        F.count("*").cast("int").alias("working_days"),
    )
    return (
        months.join(per_month, "month_start", "left")
        .select("month_start", "nth_day", F.coalesce("working_days", F.lit(0)).cast("int").alias("working_days"))
    )


def working_day_gate(spark: SparkSession, start, end, holidays: DataFrame, n: int) -> DataFrame:
    """Every date from ``start`` to ``end`` with its working-day number (or NULL) and
    whether a job gated on working day ``n`` runs. Columns: d, wd_number, runs."""
    n = _check_n(n)
    cal = business_calendar(spark, start, end, holidays).select("d", "wd_number")
    return (
        date_range(spark, start, end)
        .join(cal, "d", "left")
        .select("d", "wd_number", F.coalesce(F.col("wd_number") == n, F.lit(False)).alias("runs"))
    )


def allowed_date_gate(spark: SparkSession, start, end, allowed: DataFrame) -> DataFrame:
    """Every date from ``start`` to ``end`` and whether it is an allowed run date."""
    flags = allowed.select("d").distinct().withColumn("runs", F.lit(True))
    return (
        date_range(spark, start, end)
        .join(sized_broadcast(flags), "d", "left")
        .select("d", F.coalesce("runs", F.lit(False)).alias("runs"))
    )


def _fact_date_bounds(df: DataFrame, date_expr) -> tuple[dt.date, dt.date] | None:
    row = df.agg(F.min(date_expr).alias("lo"), F.max(date_expr).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def nth_day_dates(spark: SparkSession, start, end, holidays: DataFrame, n: int) -> DataFrame:
    """The nth working day (column ``wd_date``) of every month touching [start, end]."""
    n = _check_n(n)
    cal = business_calendar(spark, _as_date(start).replace(day=1), end, holidays)
    return cal.where(F.col("wd_number") == n).select(F.col("d").alias("wd_date"))


def on_business_day(
    df: DataFrame, date_col: str, holidays: DataFrame, n: int = 5, flag: bool = False,
    start=None, end=None,
) -> DataFrame:
    """Keep the rows whose ``date_col`` falls on the nth working day of its month,
    adding ``wd_date``; with ``flag`` keep every row and add ``is_wd_n`` instead.

    The calendar spans [start, end], by default the data's own date range (one
    small aggregate over a single column). It is broadcast: at most one date per
    month, so its size is bounded by the length of the range.
    """
    n = _check_n(n)
    spark = df.sparkSession
    day = F.to_date(F.col(date_col))
    if start is None or end is None:
        bounds = _fact_date_bounds(df, day)
        if bounds is None:
            if flag:
                return df.withColumn("is_wd_n", F.lit(False))
            return df.withColumn("wd_date", F.lit(None).cast("date")).limit(0)
        start = start or bounds[0]
        end = end or bounds[1]
    gate = nth_day_dates(spark, start, end, holidays, n)
    if flag:
        flagged = gate.withColumn("is_wd_n", F.lit(True))
        out = df.join(F.broadcast(flagged), day == F.col("wd_date"), "left")
        return out.withColumn("is_wd_n", F.coalesce("is_wd_n", F.lit(False))).drop("wd_date")
    return df.join(F.broadcast(gate), day == F.col("wd_date"), "inner")


def on_allowed_dates(df: DataFrame, date_col: str, allowed: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose ``date_col`` date is an allowed date (keep=True), or all the
    others, NULL dates included (keep=False). Typed date equality; each row once."""
    dates = sized_broadcast(allowed.select(F.col("d").alias("_allowed_d")).distinct())
    cond = F.to_date(F.col(date_col)) == F.col("_allowed_d")
    return df.join(dates, cond, "left_semi" if keep else "left_anti")
