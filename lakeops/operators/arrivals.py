"""Expected-arrival reconciliation for shared mailboxes.

An expectation is (expectation_id, mailbox, pattern). A message satisfies it on a
day when its mailbox equals the expectation's mailbox exactly, its received_at
lies in [day 00:00, next day 00:00), and the lower-cased pattern is a literal
substring of the lower-cased subject (``%`` and ``_`` are plain characters and
spaces count). The latest matching time wins.

Plan shape: messages are filtered by time first (pushed into the scan), then
joined to the expectations on mailbox with the substring test as a join
condition. Expectations are a small dimension broadcast behind a size check, so
messages are never shuffled for the match, and a hot mailbox costs no skew.
Only the (expectation, day) maxima are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.functions.text import contains_ci
from lakeops.functions.times import ntz_lit
from lakeops.operators.calendars import _as_date, date_range
from lakeops.operators.ordinal import with_ordinal


def resolve_day(as_of, day: str = "today") -> dt.date:
    """The day a check looks at: as_of's date ('today') or the date before ('yesterday')."""
    option = str(day).strip().lower()
    base = as_of.date() if isinstance(as_of, dt.datetime) else _as_date(as_of)
    if option == "today":
        return base
    if option == "yesterday":
        return base - dt.timedelta(days=1)
    raise ValueError(f"unknown day option {day!r}; use 'today' or 'yesterday'")


def _day_bounds(first: dt.date, last: dt.date):
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return ntz_lit(lo), ntz_lit(hi)


def messages_for_day(messages: DataFrame, mailbox: str, as_of, day: str = "today") -> DataFrame:
    """One mailbox's messages of a day, newest first, with ``position`` 1, 2, ...

    Order: received_at descending, then message_id descending. Items without a
    time are skipped. The time range reaches the Parquet scan as a pushed
    filter; positions come from the distributed ordinal (range partitioning
    and per-partition offsets), so even a very busy mailbox-day is not ranked
    in a single task.
    """
    target = resolve_day(as_of, day)
    lo, hi = _day_bounds(target, target)
    rows = messages.where(
        (F.col("mailbox") == mailbox) & (F.col("received_at") >= lo) & (F.col("received_at") < hi)
    )
    order = [F.col("received_at").desc(), F.col("message_id").desc()]
    ranked = with_ordinal(rows, order, name="position")
    return ranked.select(F.col("position").cast("int").alias("position"), *messages.columns)


# Patterns of one mailbox up to which each message is simply compared with all of them.
FEW_PATTERNS = 100


def _trigrams(text: Column) -> Column:
    """All distinct runs of three characters."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def _matching(messages: DataFrame, expected: DataFrame) -> DataFrame:
    """Messages with each expectation of their mailbox whose pattern is in the subject.

    With many patterns in a mailbox, each is filed under its rarest three characters, so that a
    message is only compared with the patterns whose key its subject holds.
    """
    exp = expected.select("expectation_id", F.col("mailbox").alias("_exp_mailbox"), "pattern")
    same = (F.col("mailbox") == F.col("_exp_mailbox")) & contains_ci(F.col("subject"), F.col("pattern"))
    busiest = exp.groupBy("_exp_mailbox").count().agg(F.max("count")).first()[0] or 0
    if busiest <= FEW_PATTERNS:
        return messages.join(sized_broadcast(exp), same)
    keyed = exp.where(F.length(F.lower("pattern")) >= 3).withColumn("_key", F.explode(_trigrams(F.lower("pattern"))))
    use = keyed.groupBy("_exp_mailbox", "_key").agg(F.count(F.lit(1)).alias("_use"))
    keyed = keyed.join(use, ["_exp_mailbox", "_key"]).groupBy(*exp.columns).agg(F.min(F.struct("_use", "_key"))["_key"].alias("_key"))
    subjects = messages.withColumn("_held", F.explode(_trigrams(F.lower("subject"))))
    found = subjects.join(sized_broadcast(keyed), same & (F.col("_held") == F.col("_key"))).drop("_held", "_key")
    short = exp.where(F.length(F.lower("pattern")) < 3)
    return found.unionByName(messages.join(sized_broadcast(short), same))


def daily_matches(messages: DataFrame, expected: DataFrame, first_day, last_day) -> DataFrame:
    """Latest matching received_at per (expectation_id, day) over [first_day, last_day].

    Only (expectation, day) pairs with a match appear. Repeated messages change
    nothing; NULL subject or time never matches.
    """
    first, last = _as_date(first_day), _as_date(last_day)
    lo, hi = _day_bounds(first, last)
    msgs = messages.select("mailbox", "subject", "received_at").where(
        F.col("subject").isNotNull() & (F.col("received_at") >= lo) & (F.col("received_at") < hi)
    )
    return (
        _matching(msgs, expected)
        .groupBy("expectation_id", F.to_date("received_at").alias("day"))
        .agg(F.max("received_at").alias("received_at"))
    )


def expected_arrivals(spark: SparkSession, messages: DataFrame, expected: DataFrame, first_day, last_day) -> DataFrame:
    """Found (with the latest matching time) or Not Found for every expectation and
    every day of [first_day, last_day], days without mail included."""
    found = daily_matches(messages, expected, first_day, last_day)
    days = F.sequence(F.lit(_as_date(first_day)), F.lit(_as_date(last_day)), F.expr("INTERVAL 1 DAY"))
    grid = expected.select("expectation_id", "pattern", "mailbox", F.explode(days).alias("day"))
    return (
        grid.join(found, ["expectation_id", "day"], "left")
        .select(
            "expectation_id", "pattern", "mailbox", "day", "received_at",
            F.when(F.col("received_at").isNotNull(), "Found").otherwise("Not Found").alias("status"),
        )
    )


def arrival_check(messages: DataFrame, expected: DataFrame, as_of, day: str = "today") -> DataFrame:
    """One day's report: one row per expectation, Found with the latest time or Not Found."""
    target = resolve_day(as_of, day)
    return expected_arrivals(messages.sparkSession, messages, expected, target, target)


def arrivals_on_days(messages: DataFrame, expected: DataFrame, days) -> DataFrame:
    """The arrival report for every expectation and every date in ``days``.

    ``days`` is a list of dates (a calendar slice, such as the gated dates of a
    year). The grid is built by exploding that list on the expectations, and the
    matches are restricted to the listed days before aggregation.
    """
    wanted = sorted({_as_date(d) for d in days})
    if not wanted:
        raise ValueError("no days given")
    found = daily_matches(messages, expected, wanted[0], wanted[-1]).where(
        F.col("day").isin(*[F.lit(d) for d in wanted])
    )
    grid = expected.select(
        "expectation_id", "pattern", "mailbox", F.explode(F.array(*[F.lit(d) for d in wanted])).alias("day")
    )
    return (
        grid.join(found, ["expectation_id", "day"], "left")
        .select(
            "expectation_id", "pattern", "mailbox", "day", "received_at",
            F.when(F.col("received_at").isNotNull(), "Found").otherwise("Not Found").alias("status"),
        )
    )


def arrival_rate_on_working_days(messages: DataFrame, expected: DataFrame, working_days: DataFrame) -> DataFrame:
    """Share of the given working days (column ``d``) on which each expectation arrived."""
    bounds = working_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"), F.count_distinct("d").alias("n")).first()
    n_days = int(bounds["n"]) if bounds and bounds["n"] else 0
    if n_days == 0:
        return expected.select(
            "expectation_id", "pattern", "mailbox", F.lit(0).cast("long").alias("working_days"),
            F.lit(0).cast("long").alias("found_days"), F.lit(None).cast("double").alias("rate"),
            F.lit(None).cast("timestamp_ntz").alias("last_seen"),
        )
    days = sized_broadcast(working_days.select(F.col("d").alias("day")).distinct())
    found = (
        daily_matches(messages, expected, bounds["lo"], bounds["hi"])
        .join(days, "day", "left_semi")
        .groupBy("expectation_id")
        .agg(F.count(F.lit(1)).alias("found_days"), F.max("received_at").alias("last_seen"))
    )
    return (
        expected.join(found, "expectation_id", "left")
        .select(
            "expectation_id", "pattern", "mailbox",
            F.lit(n_days).cast("long").alias("working_days"),
            F.coalesce("found_days", F.lit(0)).cast("long").alias("found_days"),
            (F.coalesce("found_days", F.lit(0)) / F.lit(float(n_days))).alias("rate"),
            "last_seen",
        )
    )


def validate_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw inbox into (clean, quarantine).

    Clean: one row per message_id with both received_at and subject present.
    Quarantine: rows without a time ('no time', also when both are missing) or
    without a subject ('no subject'), one per message_id.
    """
    unique = messages.dropDuplicates(["message_id"])
    ok = F.col("received_at").isNotNull() & F.col("subject").isNotNull()
    clean = unique.where(ok)
    quarantine = unique.where(~ok).withColumn(
        "reason", F.when(F.col("received_at").isNull(), "no time").otherwise("no subject")
    )
    return clean, quarantine


def days_in_year(spark: SparkSession, year: int) -> DataFrame:
    return date_range(spark, dt.date(year, 1, 1), dt.date(year, 12, 31))


# Reply and forward markers stripped from the start of a subject, in any case.
_REPLY_PREFIX = r"^(?i)(\s*(re|fw|fwd)\s*:\s*)+"
_DATE = r"\d{4}[-/.]\d{2}[-/.]\d{2}"
# Signs left at the ends of a text once numbers are cut out of it.
_LOOSE_ENDS = r"^[\s\-_:/.#(]+|[\s\-_:/.#(]+$"


def subject_stem(subject) -> F.Column:
    """The recurring part of a subject, in lower case, without dates and numbers.

    Dates and running numbers change from mail to mail. After reply and forward prefixes are
    removed, the text before the first date counts (after it, if the subject starts with one),
    and of that the longest piece without digits; of equally long ones the one that sorts
    last. It stands in the subject as it is, so a pattern made of it finds the subject again.
    """

    def pieces(text: F.Column, between: str) -> F.Column:
        return F.transform(F.split(text, between), lambda p: F.regexp_replace(p, _LOOSE_ENDS, ""))

    undated = F.filter(pieces(F.lower(F.regexp_replace(subject, _REPLY_PREFIX, "")), _DATE), lambda p: p != "")
    sized = F.transform(pieces(F.get(undated, F.lit(0)), r"\d+"), lambda p: F.struct(F.length(p).alias("size"), p.alias("piece")))
    return F.array_max(sized)["piece"]


def subject_pattern_discovery(messages: DataFrame, expected: DataFrame, min_days: int = 20, min_share: float = 0.0) -> DataFrame:
    """Suggest expected-subject patterns from recurring mail no expectation covers.

    Messages matched by an expectation of their mailbox are set aside in one anti
    join with the broadcast expectations; the rest are grouped by mailbox and
    subject stem. A stem seen on at least ``min_days`` distinct days (and on at
    least ``min_share`` of the mailbox's mail days) is suggested, with its day
    count, message count, first and last time and one sample subject.
    Columns: mailbox, suggested_pattern, days_seen, share_of_days, messages,
    first_seen, last_seen, sample_subject.
    """
    msgs = messages.where(F.col("subject").isNotNull() & F.col("received_at").isNotNull())
    exp = sized_broadcast(expected.select(F.col("mailbox").alias("_exp_mailbox"), "pattern"))
    uncovered = msgs.dropDuplicates(["message_id"]).join(
        exp, (F.col("mailbox") == F.col("_exp_mailbox")) & contains_ci(F.col("subject"), F.col("pattern")), "left_anti"
    )
    stems = uncovered.withColumn("stem", subject_stem(F.col("subject"))).where(F.length("stem") > 0)
    mail_days = msgs.groupBy("mailbox").agg(F.count_distinct(F.to_date("received_at")).alias("_mail_days"))
    per_stem = stems.groupBy("mailbox", "stem").agg(
        F.count_distinct(F.to_date("received_at")).alias("days_seen"),
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min("subject").alias("sample_subject"),
    )
    return (
        per_stem.join(mail_days, "mailbox")
        .withColumn("share_of_days", F.col("days_seen") / F.col("_mail_days"))
        .where((F.col("days_seen") >= min_days) & (F.col("share_of_days") >= min_share))
        .select(
            "mailbox", F.col("stem").alias("suggested_pattern"), "days_seen", "share_of_days", "messages",
            "first_seen", "last_seen", "sample_subject",
        )
    )


def arrival_time_profile(messages: DataFrame, expected: DataFrame, days: DataFrame) -> DataFrame:
    """When in the day each expectation first arrives, over the given days
    (column ``d``, e.g. working days): days_seen and the median, 90th
    percentile, earliest and latest first-arrival minute after midnight.

    The first matching message per (expectation, day) comes from the same
    broadcast match as the arrival check; the percentiles are exact over at most
    one value per day, so each group is bounded by the calendar.
    """
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        raise ValueError("no days given")
    lo, hi = _day_bounds(bounds["lo"], bounds["hi"])
    msgs = messages.select("mailbox", "subject", "received_at").where(
        F.col("subject").isNotNull() & (F.col("received_at") >= lo) & (F.col("received_at") < hi)
    )
    exp = sized_broadcast(expected.select("expectation_id", F.col("mailbox").alias("_exp_mailbox"), "pattern"))
    cond = (F.col("mailbox") == F.col("_exp_mailbox")) & contains_ci(F.col("subject"), F.col("pattern"))
    day_set = sized_broadcast(days.select(F.col("d").alias("day")).distinct())
    first = (
        msgs.join(exp, cond)
        .groupBy("expectation_id", F.to_date("received_at").alias("day"))
        .agg(F.min("received_at").alias("_first"))
        .join(day_set, "day", "left_semi")
        .withColumn("_minute", F.hour("_first") * 60 + F.minute("_first") + F.second("_first") / 60.0)
    )
    profile = first.groupBy("expectation_id").agg(
        F.count(F.lit(1)).alias("days_seen"),
        F.percentile("_minute", 0.5).alias("median_minute"),
        F.percentile("_minute", 0.9).alias("p90_minute"),
        F.min("_minute").alias("earliest_minute"),
        F.max("_minute").alias("latest_minute"),
    )
    return expected.select("expectation_id", "pattern", "mailbox").join(profile, "expectation_id", "left").select(
        "expectation_id", "pattern", "mailbox",
        F.coalesce("days_seen", F.lit(0)).cast("long").alias("days_seen"),
        "median_minute", "p90_minute", "earliest_minute", "latest_minute",
    )
