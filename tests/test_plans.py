"""Physical-plan checks: pushed filters, pruned partitions, broadcasts, no Python
outside the archive jobs, and approximate answers within their bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from compare import data_root
from lakeops.operators import access, paths
from lakeops.plans import table_jobs, warehouse_jobs
from lakeops.session import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.001")


def test_partition_scan_is_pruned(spark):
    df = table_jobs.scan_partition(spark, folder())
    scan = [line for line in plan_text(df).split("\n") if "PartitionFilters" in line][0]
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "= 2024)" in filters and "= 10)" in filters
    assert "PushedFilters: []" in scan  # nothing left to filter row by row


def test_filters_are_pushed_to_the_scan(spark):
    text = plan_text(warehouse_jobs.filter_rows(spark, folder()))
    assert "PushedFilters: [IsNotNull(action), IsNotNull(ts), IsNotNull(denied), EqualTo(action,write)" in text


def test_arrival_match_broadcasts_expectations(spark):
    text = plan_text(warehouse_jobs.expected_arrivals(spark, folder()))
    assert "BroadcastHashJoin" in text or "BroadcastNestedLoopJoin" in text
    assert "Python" not in text


def test_no_python_stage_outside_archive_jobs(spark):
    for job in (warehouse_jobs.effective_access, warehouse_jobs.team_access_review, warehouse_jobs.tree_listing,
                warehouse_jobs.check_checklist, warehouse_jobs.working_day_activity):
        text = plan_text(job(spark, folder()))
        assert "ArrowEvalPython" not in text and "MapInPandas" not in text and "BatchEvalPython" not in text


def test_top_k_per_team_limits_before_the_shuffle(spark):
    text = plan_text(warehouse_jobs.largest_files_per_team(spark, folder()))
    assert "WindowGroupLimit" in text


def test_approximate_distinct_paths_within_ten_percent(spark):
    f = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, f, "file_events")
    approx = access.approx_distinct_paths(events)
    exact = access.distinct_events(events).groupBy("account", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count_distinct("path").alias("exact")
    )
    for r in approx.join(exact, ["account", "month"]).collect():
        assert abs(r.approx_paths - r.exact) <= 0.1 * r.exact


def test_approximate_quantiles_within_one_percent_of_rank(spark):
    f = os.path.join(data_root(), "sf0.01")
    inv, teams = read_table(spark, f, "path_inventory"), read_table(spark, f, "teams")
    q = {r.team: r for r in paths.file_size_quantiles(inv, teams).collect()}
    files = paths.team_area(inv, teams).where("team IS NOT NULL AND kind = 'file' AND size_bytes IS NOT NULL")
    by_team = {}
    for r in files.select("team", "size_bytes").collect():
        by_team.setdefault(r.team, []).append(r.size_bytes)
    for team, sizes in by_team.items():
        sizes.sort()
        n = len(sizes)
        assert q[team].n_files == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = q[team][name]
            ranks = [i + 1 for i, v in enumerate(sizes) if v == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_suggested_patterns_are_recurring_and_uncovered(spark):
    f = os.path.join(data_root(), "sf0.01")
    suggestions = warehouse_jobs.subject_pattern_discovery(spark, f).collect()
    assert suggestions
    expected = read_table(spark, f, "expected_subjects").collect()
    for s in suggestions:
        assert s.days_seen >= 20 and 0 < s.share_of_days <= 1 and s.messages >= s.days_seen
        covered = [e for e in expected if e.mailbox == s.mailbox and e.pattern.lower() in s.sample_subject.lower()]
        assert not covered
