"""Arrival-check semantics on hand-made messages."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeops.operators import arrivals


def test_day_options():
    as_of = dt.datetime(2024, 3, 1, 0, 0, 1)
    assert arrivals.resolve_day(as_of, "Today") == dt.date(2024, 3, 1)
    assert arrivals.resolve_day(as_of, " YESTERDAY ") == dt.date(2024, 2, 29)
    with pytest.raises(ValueError):
        arrivals.resolve_day(as_of, "tomorrow")


def test_literal_case_insensitive_match_latest_time_and_midnight(spark):
    # Made-up inbox rows for the test.
    msgs = spark.createDataFrame(
        [
            (1, "Box", "s", "RE: Daily 100% Report_v2 - 2024-03-01", dt.datetime(2024, 3, 1, 0, 0, 0)),
            (2, "Box", "s", "fwd: daily 100% report_v2", dt.datetime(2024, 3, 1, 23, 59, 59, 999999)),
            (2, "Box", "s", "fwd: daily 100% report_v2", dt.datetime(2024, 3, 1, 23, 59, 59, 999999)),
            (3, "Box", "s", "Daily 100X Report-v2", dt.datetime(2024, 3, 1, 12, 0)),
            (4, "Box", "s", None, dt.datetime(2024, 3, 1, 13, 0)),
            (5, "Box", "s", "daily 100% report_v2", None),
            (6, "Box", "s", "daily 100% report_v2", dt.datetime(2024, 3, 2, 0, 0, 0)),
            (7, "Other", "s", "daily 100% report_v2", dt.datetime(2024, 3, 1, 10, 0)),
        ],
        "message_id long, mailbox string, sender string, subject string, received_at timestamp_ntz",
    )
    expected = spark.createDataFrame(
        [(1, "Box", "Daily 100% Report_v2"), (2, "Box", "Daily 100% Report_v2"), (3, "Box", "report_v2 "), (4, "Box", "never")],
        "expectation_id long, mailbox string, pattern string",
    )
    out = {r.expectation_id: (r.status, r.received_at) for r in arrivals.arrival_check(msgs, expected, dt.datetime(2024, 3, 1, 9), "today").collect()}
    latest = dt.datetime(2024, 3, 1, 23, 59, 59, 999999)
    assert out == {1: ("Found", latest), 2: ("Found", latest), 3: ("Found", dt.datetime(2024, 3, 1, 0, 0, 0)), 4: ("Not Found", None)}


def test_suggested_patterns_find_the_mail_they_came_from(spark):
    # Made-up recurring mail: odd spacing, running numbers and dates, and one subject that is expected already.
    day = dt.datetime(2024, 3, 1, 8)
    subjects = ["RE: Night  Batch done", "Load 17{0} finished (ok) - 2024-03-0{0} with further remarks", "Known report", "{0}{0}"]
    rows = [(10 * d + i, "Box", "s", s.format(d), day + dt.timedelta(days=d)) for d in range(1, 5) for i, s in enumerate(subjects)]
    messages = spark.createDataFrame(
        rows + rows[:3] + [(99, "Box", "s", None, day)],
        "message_id long, mailbox string, sender string, subject string, received_at timestamp_ntz",
    )
    schema = "expectation_id long, mailbox string, pattern string"
    expected = spark.createDataFrame([(1, "Box", "known REPORT"), (2, "Box", None)], schema)
    found = arrivals.subject_pattern_discovery(messages, expected, min_days=4).collect()
    assert {(r.suggested_pattern, r.days_seen, r.messages) for r in found} == {("night  batch done", 4, 4), ("finished (ok)", 4, 4)}
    suggested = spark.createDataFrame([(i, r.mailbox, r.suggested_pattern) for i, r in enumerate(found)], schema)
    assert {r.status for r in arrivals.arrival_check(messages, suggested, day + dt.timedelta(days=2), "today").collect()} == {"Found"}


def test_many_patterns_are_found_as_few_are(spark, monkeypatch):
    names = ["Daily", "report", "É_100%", "ab", "x", "", "İstanbul", "daily report", "aaaa"]
    expected = [(i, "Box" if i % 3 else "Other", names[i % len(names)]) for i in range(40)]
    subjects = ["Re: DAILY REPORT", "é_100%", "ab", "", "aaaaaa", "istanbul İSTANBUL", None]
    day = dt.datetime(2024, 3, 1, 12)
    messages = [(i, "Box" if i % 2 else "Other", "s", subjects[i % len(subjects)], day + dt.timedelta(minutes=i)) for i in range(28)]
    args = (
        spark.createDataFrame(messages, "message_id long, mailbox string, sender string, subject string, received_at timestamp_ntz"),
        spark.createDataFrame(expected, "expectation_id long, mailbox string, pattern string"), day,
    )
    plain = sorted(map(str, arrivals.arrival_check(*args).collect()))
    monkeypatch.setattr(arrivals, "FEW_PATTERNS", 0)
    assert sorted(map(str, arrivals.arrival_check(*args).collect())) == plain
