"""Reports over permission-check logs.

A check log has one row per check step: run_id, seq, name, category, operation,
status, message, details, ts. Logs arrive dirty: re-sent lines repeat a
(run_id, seq) identically, and statuses differ in case or carry spaces. Every
report below first validates the log (one line per (run_id, seq), status trimmed
and upper-cased) and then aggregates it; no report collects a run's lines into
one place, so a run of any size is fine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.functions.text import normalize_status
from lakeops.functions.times import ntz_micros
from lakeops.session import work_root

KNOWN_STATUSES = ("PASS", "FAIL", "WARNING")

# The six required check categories, in suite order, with their report label and
# what a passing category is required for.
CHECK_CATEGORIES = (
    ("Database Access", "Database Access", "Basic connectivity"),
    ("Create Permissions", "CREATE Tables", "Creating new tables/schemas"),
    ("Write Permissions", "INSERT/WRITE Data", "Loading data into tables"),
    ("Read Permissions", "SELECT/READ Data", "Querying and analyzing data"),
    ("Update Permissions", "UPDATE/ALTER Tables", "Modifying table structure/data"),
    ("Delete Permissions", "DELETE/DROP Tables", "Removing tables/data"),
)


def dedupe_log(log: DataFrame) -> DataFrame:
    """One line per (run_id, seq); re-sent lines are identical, so any copy serves."""
    return log.dropDuplicates(["run_id", "seq"])


def normalized_log(log: DataFrame, normalized: bool = False) -> DataFrame:
    """The log with one line per (run_id, seq) and statuses trimmed and upper-cased.

    ``normalized`` says the log already is, so several reports can share one
    normalized (and checkpointed) copy instead of each deduplicating again.
    """
    if normalized:
        return log
    return dedupe_log(log).withColumn("status", normalize_status(F.col("status")))


def validate_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into (clean, quarantine).

    Clean lines carry a known status (PASS, FAIL, WARNING); the rest, NULL status
    included, go to quarantine with a ``reason``.
    """
    norm = normalized_log(log)
    known = F.col("status").isin(*KNOWN_STATUSES)
    clean = norm.where(known)
    quarantine = norm.where(~F.coalesce(known, F.lit(False))).withColumn(
        "reason", F.when(F.col("status").isNull(), "no status").otherwise("unknown status")
    )
    return clean, quarantine


def _status_counts():
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "PASS").alias("passed"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(s == "WARNING").alias("warnings"),
    ]


def _summary_columns(first: str, last: str):
    return [
        F.when(F.col("total") > 0, F.col("passed") * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias("pass_rate"),
        F.col(first),
        F.col(last),
        F.timestamp_diff("MICROSECOND", F.col(first), F.col(last)) / 1e6,
        F.when(F.col("failed") == 0, "PASS").otherwise("FAIL").alias("verdict"),
    ]


def check_summary(log: DataFrame, by: Sequence[str] | None = None, first: str = "first_ts", last: str = "last_ts",
                  normalized: bool = False) -> DataFrame:
    """Totals by status, pass rate, first and last time, duration and verdict per group.

    ``by`` defaults to the day of ``ts`` (column ``day``). Warnings do not fail
    the verdict; statuses other than PASS, FAIL and WARNING count only in total.
    """
    norm = normalized_log(log, normalized)
    if not by:
        norm = norm.withColumn("day", F.to_date("ts"))
        by = ["day"]
    agg = norm.groupBy(*by).agg(*_status_counts(), F.min("ts").alias(first), F.max("ts").alias(last))
    cols = _summary_columns(first, last)
    return agg.select(
        *by, "total", "passed", "failed", "warnings",
        cols[0], cols[1], cols[2], cols[3].alias("duration_seconds"), cols[4],
    )


def run_summary(log: DataFrame, normalized: bool = False) -> DataFrame:
    """check_summary per run: started, ended and duration of each run."""
    return check_summary(log, ["run_id"], first="started", last="ended", normalized=normalized)


def check_status_pivot(log: DataFrame, by: Sequence[str] = ("run_id",), normalized: bool = False) -> DataFrame:
    """Checks per group and category by status, 0 where a status is absent."""
    s = F.col("status")
    return normalized_log(log, normalized).groupBy(*by, "category").agg(
        F.count_if(s == "PASS").alias("pass_count"),
        F.count_if(s == "FAIL").alias("fail_count"),
        F.count_if(s == "WARNING").alias("warning_count"),
    )


def check_checklist(log: DataFrame, categories=CHECK_CATEGORIES, normalized: bool = False) -> DataFrame:
    """Every run times every required category: PASS, FAIL or NOT RUN, passed/total
    and purpose.

    One aggregation per run computes the counts of all categories at once; the
    grid is then produced by exploding a literal array of categories, so there is
    no join and no cross product with the category list.
    """
    norm = normalized_log(log, normalized)
    aggs = []
    for i, (cat, _label, _purpose) in enumerate(categories):
        in_cat = F.col("category") == cat
        aggs.append(F.count_if(in_cat).alias(f"t{i}"))
        aggs.append(F.count_if(in_cat & (F.col("status") == "PASS")).alias(f"p{i}"))
    per_run = norm.groupBy("run_id").agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(cat).alias("category"), F.lit(label).alias("label"), F.lit(purpose).alias("required_for"),
            F.col(f"p{i}").alias("passed"), F.col(f"t{i}").alias("total"),
        )
        for i, (cat, label, purpose) in enumerate(categories)
    ])
    grid = per_run.select("run_id", F.explode(entries).alias("e")).select("run_id", "e.*")
    status = (
        F.when(F.col("total") == 0, "NOT RUN")
        .when(F.col("passed") == F.col("total"), "PASS")
        .otherwise("FAIL")
    )
    return grid.select(
        "run_id", "category", "label", status.alias("status"),
        F.format_string("%d/%d", F.col("passed"), F.col("total")).alias("tests_passed"),
        "required_for",
    )


def check_failed_categories(log: DataFrame, normalized: bool = False) -> DataFrame:
    """Failing categories of each run with failure counts, ranked by first failure."""
    fails = normalized_log(log, normalized).where(F.col("status") == "FAIL")
    per_cat = fails.groupBy("run_id", "category").agg(
        F.count(F.lit(1)).alias("failures"), F.min("seq").alias("first_seq")
    )
    # A run has at most a few categories, so this window's partitions stay tiny.
    w = Window.partitionBy("run_id").orderBy("first_seq", "category")
    return per_cat.withColumn("rank", F.row_number().over(w).cast("int"))


def check_failure_trend(log: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly failure rate per category with a moving rate over ``weeks`` calendar weeks.

    week is the Monday of the week of ts; moving_rate = failures / checks summed
    over the week and the ``weeks - 1`` calendar weeks before it.
    """
    clean, _ = validate_log(log)
    weekly = (
        clean.withColumn("week", F.to_date(F.date_trunc("week", F.col("ts"))))
        .groupBy("category", "week")
        .agg(F.count(F.lit(1)).alias("checks"), F.count_if(F.col("status") == "FAIL").alias("failures"))
    )
    span = Window.partitionBy("category").orderBy(F.unix_date("week")).rangeBetween(-7 * (weeks - 1), 0)
    return weekly.select(
        "category", "week", "checks", "failures",
        (F.col("failures") / F.col("checks")).alias("rate"),
        (F.sum("failures").over(span) / F.sum("checks").over(span)).alias("moving_rate"),
    )


def log_schema() -> str:
    return (
        "run_id BIGINT, seq BIGINT, name STRING, category STRING, operation STRING, "
        "status STRING, message STRING, details STRING, ts TIMESTAMP"
    )


def log_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A check log DataFrame from in-memory log rows (as a suite run produces)."""
    return spark.createDataFrame(rows, log_schema())


def permission_outages(log: DataFrame) -> DataFrame:
    """Unbroken series of runs in which a check (category, name) failed, and when it recovered.

    A check fails in a run if any of its lines there has status FAIL; re-sent lines change
    nothing. Runs are ordered by their earliest time, then run_id; runs without the check are
    passed over. Failing runs with equally many good runs before them form a series, and the
    good run with that many before it ends it. Good runs are counted within hours and then over
    the hours, so no task holds the whole history of a check.
    """
    work_root(log.sparkSession)
    failing = F.coalesce(normalize_status(F.col("status")) == "FAIL", F.lit(False))
    starts = log.groupBy("run_id").agg(F.min("ts").alias("started"))
    hour = F.floor(ntz_micros(F.col("started")) / 3_600_000_000)
    runs = (
        log.groupBy("run_id", "category", "name").agg(F.max(failing).alias("failed"))
        .join(starts, "run_id").withColumn("hour", hour).checkpoint()
    )
    earlier_hours = Window.partitionBy("category", "name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = runs.groupBy("category", "name", "hour").agg(F.count_if(~F.col("failed")).alias("good")).select(
        "category", "name", "hour", F.coalesce(F.sum("good").over(earlier_hours), F.lit(0)).alias("good_before")
    )
    same_hour = Window.partitionBy("category", "name", "hour").orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    series = runs.withColumn("good_in_hour", F.count_if(~F.col("failed")).over(same_hour)).join(
        sized_broadcast(per_hour), ["category", "name", "hour"]
    )
    run = F.struct("started", "run_id")
    return (
        series.groupBy("category", "name", F.col("good_before") + F.col("good_in_hour"))
        .agg(
            F.min(F.when(F.col("failed"), run)).alias("first"),
            F.count_if("failed").alias("failed_runs"),
            F.min(F.when(~F.col("failed"), run)).alias("next"),
        )
        .where("failed_runs > 0")
        .select(
            "category", "name", F.col("first.run_id").alias("first_run_id"), "first.started", "failed_runs",
            F.col("next.run_id").alias("recovered_run_id"), F.col("next.started").alias("recovered"),
        )
    )
