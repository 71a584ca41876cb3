"""Runnable jobs over a folder of warehouse tables.

Each job takes a session and the folder holding the tables (``<name>.parquet``)
and returns its result as a DataFrame. Jobs that write (tables, reports) keep
their output under the shared work root (``spark.checkpoint.dir``); the returned
DataFrame reads that output back, so it outlives the call.

The fixed parameters of each job (dates, roots, labels) are keyword arguments
with the team's usual values as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators import access, arrivals, calendars, checks, lineage, paths, relational
from lakeops.operators import archives as code
from lakeops.session import new_work_dir, read_table, scratch_database
from lakeops.sources import archives as zips
from lakeops.sources import files

YEAR_2024 = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))

ARRIVAL_REPORT_SCHEMA = (
    "expectation_id long, pattern string, mailbox string, day date, received_at timestamp_ntz, status string"
)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- access audit

def effective_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's direct and inherited groups with their distance."""
    return access.effective_groups(_t(spark, folder, "memberships"), _t(spark, folder, "group_parents"))


def headcount_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct people and service accounts by team, division and overall."""
    return access.headcount_rollup(_t(spark, folder, "memberships"), _t(spark, folder, "teams"))


def authorize_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each session's user could use the session's service account."""
    groups = effective_groups(spark, folder)
    return access.authorize_sessions(_t(spark, folder, "sessions"), groups, _t(spark, folder, "teams"))


def effective_access(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed or denied for each distinct file event by the resource's mode."""
    stored = _t(spark, folder, "file_events")
    inventory, groups = _t(spark, folder, "path_inventory"), effective_groups(spark, folder)
    return access.effective_access(access.distinct_events(stored), inventory, groups, scanned=stored)


def access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Resource by team grid of rwx strings."""
    return access.access_matrix(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"), effective_groups(spark, folder))


def inherited_group(spark: SparkSession, folder: str) -> DataFrame:
    """Expected group of entries below setgid directories."""
    return access.inherited_group(_t(spark, folder, "path_inventory"))


def attribute_file_events(spark: SparkSession, folder: str, tolerance_seconds: int = 3600) -> DataFrame:
    """The person who last took the account before each file event."""
    events = access.distinct_events(_t(spark, folder, "file_events")).select("event_id", "account", "ts")
    return access.attribute_file_events(events, _t(spark, folder, "sessions"), tolerance_seconds).select(
        "event_id", "account", "ts", "session_id", "user_name"
    )


def cross_team_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Denied events by one team's account on another team's area."""
    return access.cross_team_attempts(_t(spark, folder, "file_events"), _t(spark, folder, "teams"))


def team_access_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and month: events, denials, cross-team denials, attributed events."""
    return access.team_access_review(_t(spark, folder, "file_events"), _t(spark, folder, "sessions"), _t(spark, folder, "teams"))


def approx_distinct_paths_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct paths per account and month."""
    return access.approx_distinct_paths(_t(spark, folder, "file_events"))


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate file-size percentiles per team area."""
    return paths.file_size_quantiles(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"))


def hot_paths_top_k(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most accessed paths by distinct events."""
    return access.hot_paths(_t(spark, folder, "file_events"), k)


def group_nesting_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestors, furthest distance and cycle flag per group."""
    return access.group_nesting_depth(_t(spark, folder, "group_parents"))


def session_overlap_report(spark: SparkSession, folder: str, tolerance_seconds: int = 3600) -> DataFrame:
    """Pairs of sessions by different people on one account within the tolerance."""
    return access.session_overlaps(_t(spark, folder, "sessions"), tolerance_seconds)


def access_recertification(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts each person can get into, directly or through others, with their use of them."""
    return access.access_recertification(*(_t(spark, folder, t) for t in ("memberships", "group_parents", "teams", "sessions")))


# ---------------------------------------------------------------- check logs

def check_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the check log into a table (and its quarantine); return the clean table."""
    clean, quarantine = checks.validate_log(_t(spark, folder, "check_log"))
    db = scratch_database(spark, "check_log")
    clean.write.format("parquet").saveAsTable(f"{db}.check_log_clean")
    quarantine.write.format("parquet").saveAsTable(f"{db}.check_log_quarantine")
    return spark.table(f"{db}.check_log_clean")


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per day: totals by status, pass rate, times and verdict."""
    return checks.check_summary(_t(spark, folder, "check_log"))


def check_status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per run and category by status."""
    return checks.check_status_pivot(_t(spark, folder, "check_log"))


def check_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Required-category checklist per run."""
    return checks.check_checklist(_t(spark, folder, "check_log"))


def check_failed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Failing categories per run in order of first failure."""
    return checks.check_failed_categories(_t(spark, folder, "check_log"))


def check_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly failure rate per category with a four-week moving rate."""
    return checks.check_failure_trend(_t(spark, folder, "check_log"))


def check_report_publish(spark: SparkSession, folder: str, run_ts: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59)) -> DataFrame:
    """Publish the per-run reports as tables and header CSV folders; return the
    per-run summary table."""
    db = scratch_database(spark, "check_reports")
    out_dir = new_work_dir(spark, "check_reports_csv")
    # Deduplicate and normalize once, checkpointed, and build every report from it. A checkpoint stores
    # every column it is given, so only those that the reports use are shuffled and stored.
    log = checks.normalized_log(_t(spark, folder, "check_log")).select("run_id", "seq", "category", "status", "ts").checkpoint()
    reports = {
        "Check Summary": checks.run_summary(log, normalized=True),
        "Category Status": checks.check_status_pivot(log, normalized=True),
        "Manager Checklist": checks.check_checklist(log, normalized=True),
        "Failed Categories": checks.check_failed_categories(log, normalized=True),
    }
    for label, df in reports.items():
        table = f"{db}.{label.lower().replace(' ', '_')}"
        df.write.format("parquet").saveAsTable(table)
        files.write_csv_report(spark.table(table), out_dir, label, run_ts)
    return spark.table(f"{db}.check_summary")


def permission_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Series of runs in which a check kept failing, and when it recovered."""
    return checks.permission_outages(_t(spark, folder, "check_log"))


# ---------------------------------------------------------------- calendars

def _holidays(spark, folder):
    return calendars.holidays_from(_t(spark, folder, "calendar_dates"))


def business_calendar(spark: SparkSession, folder: str, start=dt.date(2023, 3, 15), end=dt.date(2025, 12, 31)) -> DataFrame:
    """Working days in a range, numbered within their month."""
    return calendars.business_calendar(spark, start, end, _holidays(spark, folder))


def nth_business_day(spark: SparkSession, folder: str, first=dt.date(2023, 1, 1), last=dt.date(2025, 12, 1), n: int = 5) -> DataFrame:
    """Each month's nth working day and working-day count."""
    return calendars.nth_business_day(spark, first, last, _holidays(spark, folder), n)


def on_business_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """File events dated on the nth working day of their month."""
    return calendars.on_business_day(_t(spark, folder, "file_events"), "ts", _holidays(spark, folder), n)


def on_allowed_dates(spark: SparkSession, folder: str, keep: bool = True) -> DataFrame:
    """Messages received on an allowed run date (or the others)."""
    allowed = calendars.allowed_dates_from(_t(spark, folder, "calendar_dates"))
    return calendars.on_allowed_dates(_t(spark, folder, "mail_messages"), "received_at", allowed, keep)


def working_day_run_gate(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Working-day number of each date of 2024 and whether the day-n job runs."""
    return calendars.working_day_gate(spark, *YEAR_2024, _holidays(spark, folder), n)


def allowed_date_run_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the allowed-dates job runs on each date of 2024."""
    allowed = calendars.allowed_dates_from(_t(spark, folder, "calendar_dates"))
    return calendars.allowed_date_gate(spark, *YEAR_2024, allowed)


def working_day_activity(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """File events and denials on the nth working day of each month of 2024."""
    gate = calendars.nth_day_dates(spark, *YEAR_2024, _holidays(spark, folder), n).where(
        F.year("wd_date") == 2024
    )
    events = _t(spark, folder, "file_events").select("ts", "account", "denied")
    hits = events.join(F.broadcast(gate), F.to_date("ts") == F.col("wd_date"))
    per_day = hits.groupBy("wd_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("denied") == F.lit(True)).alias("denied_events"),
        F.count_distinct("account").alias("distinct_accounts"),
    )
    return gate.join(per_day, "wd_date", "left").select(
        "wd_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events", "denied_events", "distinct_accounts")],
    )


# ---------------------------------------------------------------- mail arrivals

def messages_for_day(spark: SparkSession, folder: str, mailbox: str = "Ops Reporting Desk",
                     as_of: dt.datetime = dt.datetime(2024, 6, 11, 9, 30), day: str = "yesterday") -> DataFrame:
    """One mailbox's messages of a day, newest first."""
    return arrivals.messages_for_day(_t(spark, folder, "mail_messages"), mailbox, as_of, day)


def expected_arrivals(spark: SparkSession, folder: str, first=YEAR_2024[0], last=YEAR_2024[1]) -> DataFrame:
    """Found or Not Found for every expectation and day."""
    return arrivals.expected_arrivals(
        spark, _t(spark, folder, "mail_messages"), _t(spark, folder, "expected_subjects"), first, last
    )


def arrival_rate_on_working_days(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 2024 working days on which each expectation arrived."""
    wd = calendars.business_calendar(spark, *YEAR_2024, _holidays(spark, folder)).select("d")
    return arrivals.arrival_rate_on_working_days(
        _t(spark, folder, "mail_messages"), _t(spark, folder, "expected_subjects"), wd
    )


def mail_message_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the inbox into a table (and its quarantine); return the clean table."""
    clean, quarantine = arrivals.validate_messages(_t(spark, folder, "mail_messages"))
    db = scratch_database(spark, "mail")
    clean.write.format("parquet").saveAsTable(f"{db}.mail_clean")
    quarantine.write.format("parquet").saveAsTable(f"{db}.mail_quarantine")
    return spark.table(f"{db}.mail_clean")


def mail_arrival_check(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 6, 11, 9, 30),
                       day: str = "yesterday") -> DataFrame:
    """One day's arrival report, written as one header CSV folder per mailbox,
    named from the mailbox label and the run time; returns the report read back
    from those folders."""
    expected = _t(spark, folder, "expected_subjects")
    report = arrivals.arrival_check(_t(spark, folder, "mail_messages"), expected, as_of, day)
    out_dir = new_work_dir(spark, "arrival_reports")
    report = report.checkpoint()
    # Mailboxes of the expectations: a small, fixed dimension.
    mailboxes = [r[0] for r in expected.select("mailbox").distinct().collect()]
    paths = [
        files.write_csv_report(report.where(F.col("mailbox") == m), out_dir, m, as_of) for m in sorted(mailboxes)
    ]
    return files.read_csv(spark, paths, ARRIVAL_REPORT_SCHEMA)


def daily_ops_entry(spark: SparkSession, folder: str, n: int = 5, year: int = 2024) -> DataFrame:
    """On each gated date (working day n or an allowed date) run the arrival
    check and count the expectations found; one CSV report per gated date."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    cal = _t(spark, folder, "calendar_dates")
    wd = calendars.working_day_gate(spark, first, last, calendars.holidays_from(cal), n).select("d", F.col("runs").alias("gate_wd5"))
    allowed = calendars.allowed_date_gate(spark, first, last, calendars.allowed_dates_from(cal)).select("d", F.col("runs").alias("gate_allowed"))
    gates = wd.join(allowed, "d").where(F.col("gate_wd5") | F.col("gate_allowed"))
    gated = [r["d"] for r in gates.select("d").collect()]  # a calendar slice: at most one row per day
    if not gated:
        return gates.select("d", "gate_wd5", "gate_allowed", F.lit(0).cast("long").alias("found"), F.lit(0).cast("long").alias("not_found"))
    report = arrivals.arrivals_on_days(_t(spark, folder, "mail_messages"), _t(spark, folder, "expected_subjects"), gated)
    out_dir = new_work_dir(spark, "daily_ops_reports")
    report.write.partitionBy("day").option("header", True).option("escape", '"').option(
        "ignoreTrailingWhiteSpace", False
    ).option("ignoreLeadingWhiteSpace", False).csv(out_dir)
    # Count from the reports as written (one folder per gated date), so the
    # figures and the published files cannot disagree and the mail is read once.
    written = spark.read.option("header", True).option("escape", '"').csv(out_dir)
    counts = written.groupBy(F.col("day").cast("date").alias("d")).agg(
        F.count_if(F.col("status") == "Found").alias("found"),
        F.count_if(F.col("status") == "Not Found").alias("not_found"),
    )
    return gates.join(counts, "d", "left").select(
        "d", "gate_wd5", "gate_allowed",
        F.coalesce("found", F.lit(0)).cast("long").alias("found"),
        F.coalesce("not_found", F.lit(0)).cast("long").alias("not_found"),
    )


# ---------------------------------------------------------------- archives

def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member of each archive that opens; those that do not open go to a quarantine table."""
    archives = _t(spark, folder, "project_archives")
    zips.corrupt_archives(archives).write.format("parquet").saveAsTable(f"{scratch_database(spark, 'members')}.quarantine")
    return zips.archive_members(archives)


def extract_code_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, numbered code blocks of each archive."""
    return code.extract_code_blocks(_t(spark, folder, "project_archives"))


def assemble_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """One combined script per archive."""
    return code.assemble_scripts(_t(spark, folder, "project_archives"))


def inspect_xml_members(spark: SparkSession, folder: str) -> DataFrame:
    """First text element of each XML-like member."""
    return code.inspect_xml_members(_t(spark, folder, "project_archives"))


def corrupt_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archives that cannot be opened, with sizes."""
    return zips.corrupt_archives(_t(spark, folder, "project_archives"))


def archive_script_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one text file per archive (and a quarantine of corrupt archives);
    return the script rows read back from the script table."""
    archives = _t(spark, folder, "project_archives")
    db = scratch_database(spark, "scripts")
    code.assemble_scripts(archives).write.format("parquet").saveAsTable(f"{db}.scripts")
    zips.corrupt_archives(archives).write.format("parquet").saveAsTable(f"{db}.quarantine")
    scripts = spark.table(f"{db}.scripts")
    code.write_script_files(scripts, new_work_dir(spark, "script_files"))
    return scripts


def project_dataset_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets that each archived project reads and writes."""
    return lineage.dataset_lineage(code.extract_code_blocks(_t(spark, folder, "project_archives")))


# ---------------------------------------------------------------- path inventory

def tree_listing(spark: SparkSession, folder: str, root: str = "/lake/finance", max_depth: int | None = 3, kinds: str = "both") -> DataFrame:
    """Visible entries under a root in depth-first order."""
    return paths.tree_listing(_t(spark, folder, "path_inventory"), root, max_depth, kinds)


def tree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible directories and files under each team root."""
    return paths.tree_counts(_t(spark, folder, "path_inventory"), paths.team_roots(_t(spark, folder, "teams")))


def directory_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and depth below every directory."""
    return paths.directory_size_rollup(_t(spark, folder, "path_inventory"))


def orphaned_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with a missing or unknown owner or a foreign group."""
    return paths.orphaned_paths(_t(spark, folder, "path_inventory"), _t(spark, folder, "memberships"), _t(spark, folder, "teams"))


def largest_files_per_team(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest files of each team area."""
    return paths.largest_files_per_team(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"), k)


def path_tree_report(spark: SparkSession, folder: str, root: str = "/lake") -> DataFrame:
    """Write the full listing under the root and its totals; return the listing."""
    inventory = _t(spark, folder, "path_inventory")
    db = scratch_database(spark, "tree")
    paths.tree_listing(inventory, root).write.format("parquet").saveAsTable(f"{db}.tree_listing")
    paths.tree_totals(inventory, root).write.format("parquet").saveAsTable(f"{db}.tree_totals")
    return spark.table(f"{db}.tree_listing")


def permission_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Owners, groups and modes to set so that every entry is as its area prescribes."""
    return paths.permission_repairs(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"))


# ---------------------------------------------------------------- simple relational

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """path, owner and mode of every inventory entry."""
    return relational.project(_t(spark, folder, "path_inventory"), ["path", "owner", "mode"])


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Denied writes since June 2024."""
    cond = "action = 'write' AND ts >= TIMESTAMP_NTZ'2024-06-01 00:00:00' AND denied = true"
    return relational.filter_rows(_t(spark, folder, "file_events"), cond)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of file_events rows."""
    return relational.count_rows(_t(spark, folder, "file_events"))


def global_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, average, minimum and maximum over payroll."""
    return relational.global_aggregate(_t(spark, folder, "payroll"), {
        "n_rows": F.count(F.lit(1)),
        "n_age": F.count("age"),
        "avg_age": F.avg("age"),
        "salary_sum": F.sum("salary"),
        "salary_avg": F.avg("salary"),
        "salary_min": F.min("salary"),
        "salary_max": F.max("salary"),
    })


def preview_top_n(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The newest n messages with their rank."""
    order = [F.col("received_at").desc_nulls_last(), F.col("message_id").desc()]
    return relational.preview(_t(spark, folder, "mail_messages"), n, order, rank_col="rank")


# ---------------------------------------------------------------- insights

def subject_pattern_discovery(spark: SparkSession, folder: str, min_days: int = 20) -> DataFrame:
    """Recurring daily subjects that no expectation covers yet."""
    return arrivals.subject_pattern_discovery(
        _t(spark, folder, "mail_messages"), _t(spark, folder, "expected_subjects"), min_days
    )


def denied_event_model(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Train on events before the cut-off, score the events after it, and record
    the area under the ROC curve; returns event_id and p_denied per scored event."""
    from lakeops.operators import model

    feats = model.denied_features(
        _t(spark, folder, "file_events"), _t(spark, folder, "teams"), _t(spark, folder, "path_inventory")
    )
    scored, auc = model.train_and_score(feats, cutoff)
    db = scratch_database(spark, "denied_model")
    scored.write.format("parquet").saveAsTable(f"{db}.scores")
    spark.createDataFrame([(cutoff, auc)], "cutoff timestamp_ntz, auc double").write.format("parquet").saveAsTable(f"{db}.metrics")
    print(f"denied_event_model: area under ROC = {auc}")
    return spark.table(f"{db}.scores").select("event_id", "p_denied")


def stale_paths_report(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Team directories whose whole subtree is older than the cut-off, with the
    files and bytes they hold."""
    return paths.stale_directories(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"), cutoff)


def account_activity_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of file activity per service account (a gap over 30 minutes
    starts a new session), with event and denial counts."""
    return access.account_activity_sessions(_t(spark, folder, "file_events"), gap_seconds)


def mailbox_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """When each expected mail first arrives on 2024 working days (minutes after
    midnight: median, 90th percentile, earliest, latest)."""
    wd = calendars.business_calendar(spark, *YEAR_2024, _holidays(spark, folder)).select("d")
    return arrivals.arrival_time_profile(_t(spark, folder, "mail_messages"), _t(spark, folder, "expected_subjects"), wd)


def team_storage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of files per team and month of last modification, with running
    totals and month-over-month change."""
    return paths.storage_growth(_t(spark, folder, "path_inventory"), _t(spark, folder, "teams"))


def denied_burst_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute windows where an account's denials reach three times its own
    median per window (and at least two)."""
    return access.denied_bursts(_t(spark, folder, "file_events"))


def last_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Who last changed each file, and how many of its changes came from people who may not use the account."""
    groups = access.effective_groups(_t(spark, folder, "memberships"), _t(spark, folder, "group_parents"))
    return access.last_file_changes(
        _t(spark, folder, "path_inventory"), _t(spark, folder, "file_events"), _t(spark, folder, "sessions"), groups,
        _t(spark, folder, "teams"),
    )


def project_copied_code(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each archived project's code was copied from older projects."""
    return code.copied_code(_t(spark, folder, "project_archives"))


def person_data_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Files of each team area that each person can read or change through service accounts."""
    return access.person_data_reach(*(_t(spark, folder, t) for t in ("path_inventory", "teams", "memberships", "group_parents")))
