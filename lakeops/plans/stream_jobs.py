"""Runnable streaming jobs over a folder of warehouse tables.

Each job streams the table's files from the folder, runs until all available
input is processed (restartable from its checkpoint under the work root), and
returns the final result read back from its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeops.session import new_work_dir, read_table, table_path
from lakeops.streaming import jobs as streams


def _schema(spark: SparkSession, folder: str, name: str):
    return read_table(spark, folder, name).schema


def stream_check_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run check summaries maintained from the streamed check log."""
    out, ckpt = new_work_dir(spark, "check_summaries"), new_work_dir(spark, "check_summaries_ckpt")
    streams.run_check_log_summary(spark, table_path(folder, "check_log"), _schema(spark, folder, "check_log"), out, ckpt)
    return streams.check_log_summaries(spark, out)


def stream_mail_arrivals(spark: SparkSession, folder: str, first=dt.date(2024, 1, 1), last=dt.date(2024, 12, 31)) -> DataFrame:
    """Expected arrivals per day tracked from the streamed inbox."""
    expected = read_table(spark, folder, "expected_subjects")
    out, ckpt = new_work_dir(spark, "arrivals"), new_work_dir(spark, "arrivals_ckpt")
    streams.run_mail_arrivals(spark, table_path(folder, "mail_messages"), _schema(spark, folder, "mail_messages"), expected, out, ckpt)
    return streams.mail_arrival_status(spark, out, expected, first, last)


def stream_denied_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Denied events per account in ten-minute windows from the event stream."""
    out, ckpt = new_work_dir(spark, "denied_alerts"), new_work_dir(spark, "denied_alerts_ckpt")
    streams.run_denied_alerts(spark, table_path(folder, "file_events"), _schema(spark, folder, "file_events"), out, ckpt)
    return streams.denied_alerts(spark, out)


def stream_event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The event stream landed exactly once as a date-partitioned table."""
    out, ckpt = new_work_dir(spark, "landed_events"), new_work_dir(spark, "landed_events_ckpt")
    streams.run_event_landing(spark, table_path(folder, "file_events"), _schema(spark, folder, "file_events"), out, ckpt)
    return streams.landed_events(spark, out)


def stream_event_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed events attributed to the person holding the account."""
    events_path = table_path(folder, "file_events")
    schema = _schema(spark, folder, "file_events")
    landed, landed_ckpt = new_work_dir(spark, "attr_events"), new_work_dir(spark, "attr_events_ckpt")
    streams.run_event_landing(spark, events_path, schema, landed, landed_ckpt)
    out, ckpt = new_work_dir(spark, "attr_pairs"), new_work_dir(spark, "attr_pairs_ckpt")
    streams.run_event_attribution(
        spark, events_path, schema, table_path(folder, "sessions"), _schema(spark, folder, "sessions"), out, ckpt
    )
    return streams.event_attribution(spark, out, streams.landed_events(spark, landed))
