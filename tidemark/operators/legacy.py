"""The legacy CSV log.

The old job appended each run to one CSV file with a day-first text stamp.
Lines that cannot become observations are set aside with the first reason
that applies:

* ``header``         a header line repeated inside the data;
* ``cut_line``       a line cut short by a crash (collector_number, set,
                     rarity and usd all missing);
* ``bad_timestamp``  the stamp is not ``dd/MM/yyyy, HH:mm:ss``;
* ``bad_usd``        the price is missing, malformed or not finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.prices import is_finite, price_text_value
from tidemark.functions.stamps import LOG_FORMAT, log_text, parse_log_text, snapshot_id_of

LOG_COLUMNS = ("timestamp", "name", "id", "collector_number", "set", "rarity", "usd")


def _all_equal():
    cond = None
    for c in LOG_COLUMNS:
        e = F.col(c) == F.lit(c)
        cond = e if cond is None else (cond & e)
    return cond


def _is_cut():
    return (F.col("collector_number").isNull() & F.col("set").isNull()
            & F.col("rarity").isNull() & F.col("usd").isNull())


def classify_log_lines(log: DataFrame) -> DataFrame:
    """Each log line with observed_at, the parsed usd value and a reject ``reason``."""
    df = log.select(*log.columns, F.try_to_timestamp(F.col("timestamp"), F.lit(LOG_FORMAT)).alias("_ts"),
                    price_text_value(F.col("usd")).alias("_usd_raw"))
    df = df.select(*log.columns, "_usd_raw",
                   F.when(log_text(F.col("_ts")) == F.col("timestamp"), F.col("_ts")).alias("observed_at"))
    df = df.select(*log.columns, "observed_at",
                   F.when(is_finite(F.col("_usd_raw")), F.col("_usd_raw")).alias("usd_value"))
    reason = (F.when(F.coalesce(_all_equal(), F.lit(False)), F.lit("header"))
              .when(_is_cut(), F.lit("cut_line"))
              .when(F.col("observed_at").isNull(), F.lit("bad_timestamp"))
              .when(F.col("usd_value").isNull(), F.lit("bad_usd")))
    return df.withColumn("reason", reason)


def import_legacy_log(log: DataFrame) -> DataFrame:
    """Typed history rows of the kept log lines; repeated lines stay."""
    df = classify_log_lines(log).where(F.col("reason").isNull())
    return df.select("line_id", snapshot_id_of(F.col("observed_at")).alias("snapshot_id"),
                     "observed_at", "name", "id", "collector_number", "set", "rarity",
                     F.col("usd_value").alias("usd"))


def legacy_log_rejects(log: DataFrame) -> DataFrame:
    """Log lines set aside, with the first reason."""
    return (classify_log_lines(log).where(F.col("reason").isNotNull())
            .select("line_id", "reason", "timestamp", "usd"))


def _not_header(log: DataFrame) -> DataFrame:
    return log.where(~F.coalesce(_all_equal(), F.lit(False)))


def format_timestamp(log: DataFrame) -> DataFrame:
    """Each distinct stamp text, read day first and formatted back."""
    stamps = _not_header(log).select("timestamp").distinct()
    ts = parse_log_text(F.col("timestamp"))
    return stamps.select("timestamp", ts.alias("observed_at"), log_text(ts).alias("text"))


def drop_partial_runs(log: DataFrame) -> DataFrame:
    """One row per run (lines sharing a stamp text), flagging runs that hold a cut line."""
    return (_not_header(log).groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_id").alias("first_line"),
        F.max("line_id").alias("last_line"),
        F.max(_is_cut().cast("int")).cast("boolean").alias("partial")))


def without_partial_runs(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Imported log rows whose stamp is not that of a partial run."""
    partial = runs.where("partial").select(parse_log_text(F.col("timestamp")).alias("observed_at"))
    return history.join(F.broadcast(partial), "observed_at", "left_anti")
