"""Business-day calendar semantics on hand-made holiday lists."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeops.operators import calendars


def holidays(spark, days):
    return spark.createDataFrame([(d,) for d in days], "d date")


def test_january_and_february_2024(spark):
    cal = calendars.business_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 2, 29), holidays(spark, [dt.date(2024, 1, 1)]))
    rows = {r.d: r for r in cal.collect()}
    jan = [d for d in rows if d.month == 1]
    feb = [d for d in rows if d.month == 2]
    assert len(jan) == 22 and len(feb) == 21
    fifth = {r.wd_number: r.d for r in rows.values() if r.d.month == 1}
    assert fifth[5] == dt.date(2024, 1, 8) and fifth[7] == dt.date(2024, 1, 10)
    assert {r.wd_number: r.d for r in rows.values() if r.d.month == 2}[5] == dt.date(2024, 2, 7)


def test_range_starting_mid_month_numbers_from_the_first(spark):
    cal = calendars.business_calendar(spark, dt.date(2023, 3, 15), dt.date(2023, 3, 31), holidays(spark, []))
    first = min(cal.collect(), key=lambda r: r.d)
    assert first.d == dt.date(2023, 3, 15) and first.wd_number == 11 and first.month_working_days == 23


def test_duplicate_and_weekend_holidays_are_harmless(spark):
    hol = holidays(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 6)])
    cal = calendars.business_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31), hol)
    assert cal.count() == 22


@pytest.mark.parametrize("n", [0, -1, 1.5, True])
def test_n_must_be_positive(spark, n):
    with pytest.raises(ValueError):
        calendars.nth_business_day(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 1), holidays(spark, []), n)


def test_short_month_gives_null_nth_day(spark):
    out = calendars.nth_business_day(spark, dt.date(2024, 2, 1), dt.date(2024, 2, 1), holidays(spark, []), 24).collect()
    assert out[0].nth_day is None and out[0].working_days == 21


def test_on_allowed_dates_partitions_the_rows(spark):
    facts = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 9)), (2, dt.datetime(2024, 1, 3, 0)), (3, None), (4, dt.datetime(2024, 1, 2, 23, 59))],
        "id long, ts timestamp_ntz",
    )
    allowed = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 1, 2),)], "d date")
    kept = {r.id for r in calendars.on_allowed_dates(facts, "ts", allowed, keep=True).collect()}
    skipped = {r.id for r in calendars.on_allowed_dates(facts, "ts", allowed, keep=False).collect()}
    assert kept == {1, 4} and skipped == {2, 3}


@settings(max_examples=15, deadline=None)
@given(
    start=st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 6, 1)),
    length=st.integers(min_value=0, max_value=90),
    hol=st.lists(st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 9, 30)), max_size=8),
)
def test_working_days_agree_with_numpy(spark, start, length, hol):
    end = start + dt.timedelta(days=length)
    cal = calendars.business_calendar(spark, start, end, holidays(spark, hol))
    got = sorted(r.d for r in cal.collect())
    days = np.arange(np.datetime64(start), np.datetime64(end) + 1)
    want = [d.astype(object) for d in days if np.is_busday(d, holidays=[np.datetime64(h) for h in hol])]
    assert got == want
