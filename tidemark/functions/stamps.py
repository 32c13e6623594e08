"""Snapshot ids and the log's day-first time stamps.

A snapshot id is the run time as ``yyyyMMdd'T'HHmmss`` in UTC.  The legacy log
writes run times as ``dd/MM/yyyy, HH:mm:ss``: day first, zero padded, 24-hour,
with a comma, so it must be quoted in CSV and does not sort by time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_FORMAT = "yyyyMMdd'T'HHmmss"
LOG_FORMAT = "dd/MM/yyyy, HH:mm:ss"


def snapshot_time(snapshot_id: Column) -> Column:
    """Observation time of a snapshot (session time zone is UTC)."""
    return F.try_to_timestamp(snapshot_id, F.lit(SNAPSHOT_FORMAT))


def log_text(ts: Column) -> Column:
    """A timestamp in the log's day-first text."""
    return F.date_format(ts, LOG_FORMAT)


def snapshot_id_of(ts: Column) -> Column:
    return F.date_format(ts, SNAPSHOT_FORMAT)


def parse_log_text(text: Column) -> Column:
    """Timestamp of a day-first log stamp; null unless the text round-trips exactly."""
    ts = F.try_to_timestamp(text, F.lit(LOG_FORMAT))
    return F.when(log_text(ts) == text, ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def landed_late(landed_at: Column, snapshot_id: Column) -> Column:
    """True for a file that landed more than 24 hours after its snapshot's time."""
    return landed_at > snapshot_time(snapshot_id) + F.expr("INTERVAL 24 HOURS")
