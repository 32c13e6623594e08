"""The price history and the per-card views derived from it.

The history is the union of the legacy log (``source = 'log'``) and the bulk
snapshots (``source = 'bulk'``).  Every per-card view below shuffles on the
card id only; ids are spread evenly, and views that group by date (a day
holds every card) use aggregates that combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stamps import snapshot_time, utc_date
from tidemark.schemas import HISTORY_ROW

HISTORY_COLUMNS = tuple(f.name for f in HISTORY_ROW.fields)


def log_history(imported_log: DataFrame) -> DataFrame:
    return imported_log.withColumn("source", F.lit("log")).select(*HISTORY_COLUMNS)


def bulk_history(snapshot_rows: DataFrame) -> DataFrame:
    return (snapshot_rows.withColumn("observed_at", snapshot_time(F.col("snapshot_id")))
            .withColumn("source", F.lit("bulk")).select(*HISTORY_COLUMNS))


def accumulate_history(*batches: DataFrame) -> DataFrame:
    """Bag union of history batches: nothing is removed."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def merge_legacy_history(imported_log: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """One history from log and bulk rows; rows equal in every column are kept once."""
    return accumulate_history(log_history(imported_log), bulk_history(snapshot_rows)).distinct()


def observations(history: DataFrame) -> DataFrame:
    """History rows usable as prices (id and usd present), with their UTC date."""
    return (history.where(F.col("id").isNotNull() & F.col("usd").isNotNull())
            .withColumn("date", utc_date(F.col("observed_at"))))


def run_prices(obs: DataFrame) -> DataFrame:
    """One row per id and run (observed_at): the run's largest usd."""
    return obs.groupBy("id", "observed_at").agg(F.max("usd").alias("usd"),
                                                F.first("date").alias("date"))


def daily_close_price(obs: DataFrame) -> DataFrame:
    """Closing price per id and date: the day's latest run, ties to the largest usd."""
    runs = run_prices(obs)
    return (runs.groupBy("id", "date").agg(
        F.max(F.struct("observed_at", "usd")).alias("last"),
        F.count(F.lit(1)).cast("int").alias("runs"))
        .select("id", "date", F.col("last.usd").alias("usd"),
                F.col("last.observed_at").alias("observed_at"), "runs"))


def latest_price(obs: DataFrame) -> DataFrame:
    """The most recent observation of every id, with its descriptive fields.

    Order: latest observed_at, then largest usd, then bulk over log, then
    name, set and rarity ascending with null first.  The choice is one
    ``min`` over a struct whose leading fields are negated, so it combines
    map-side: an id holding a large share of all rows costs one partial row
    per task rather than one task sorting them all.
    """
    key = F.struct(
        F.col("observed_at").isNull(),
        -F.unix_micros(F.col("observed_at")),
        -F.col("usd"),
        F.when(F.col("source") == "bulk", 0).otherwise(1),
        F.col("name"), F.col("set"), F.col("rarity"),
        F.col("observed_at").alias("observed_at"), F.col("usd").alias("usd"))
    return (obs.groupBy("id").agg(F.min(key).alias("_k"))
            .select("id", "_k.observed_at", "_k.usd", "_k.name", "_k.set", "_k.rarity"))


def run_index(obs: DataFrame) -> DataFrame:
    """Distinct runs (observed_at) numbered in time order; one row per run."""
    runs = obs.select("observed_at").distinct()
    return runs.withColumn("run_no", F.row_number().over(Window.orderBy("observed_at")))


def card_presence(obs: DataFrame) -> DataFrame:
    """First and last sighting of each id, its rows, days, and the runs it missed in between.

    The missed runs come from the run numbers of the first and last sightings
    (a table of runs, one row each, broadcast), never from pairing ids with runs.
    """
    per_run = obs.groupBy("id", "observed_at").agg(F.count(F.lit(1)).alias("n"),
                                                   F.first("date").alias("date"))
    per_id = per_run.groupBy("id").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
        F.sum("n").alias("observations"), F.count(F.lit(1)).alias("seen_runs"),
        F.count_distinct("date").cast("int").alias("days"))
    runs = F.broadcast(run_index(obs))
    first = runs.select(F.col("observed_at").alias("first_seen"), F.col("run_no").alias("first_no"))
    last = runs.select(F.col("observed_at").alias("last_seen"), F.col("run_no").alias("last_no"))
    out = per_id.join(first, "first_seen").join(last, "last_seen")
    return out.select(
        "id", "first_seen", "last_seen", F.col("observations").cast("bigint").alias("observations"), "days",
        (F.col("last_no") - F.col("first_no") + 1 - F.col("seen_runs")).cast("int").alias("missed_runs"))


def missing_days(obs: DataFrame) -> DataFrame:
    """Runs and observations of every calendar day of the history's span, zero for missed days."""
    per_day = obs.groupBy("date").agg(F.count_distinct("observed_at").cast("int").alias("runs"),
                                      F.count(F.lit(1)).alias("observations"))
    span = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return (calendar.join(per_day, "date", "left")
            .select("date", F.coalesce("runs", F.lit(0)).alias("runs"),
                    F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations")))


def fill_missing_days(closes: DataFrame) -> DataFrame:
    """A price for every day between an id's first and last close, carrying the last close forward."""
    w = Window.partitionBy("id").orderBy("date")
    nxt = F.lead("date").over(w)
    spans = closes.select("id", "date", "usd", nxt.alias("_next"))
    end = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    days = spans.select("id", "usd", F.col("date").alias("_close"),
                        F.explode(F.sequence(F.col("date"), end)).alias("date"))
    return days.select("id", "date", "usd", (F.col("date") != F.col("_close")).alias("filled"))


def current_prices(obs: DataFrame) -> DataFrame:
    """The current-price table after merging every run in time order.

    ``changes`` counts the runs in which an id's price differs from its price
    in its previous run, the first run included.
    """
    runs = run_prices(obs)
    w = Window.partitionBy("id").orderBy("observed_at")
    prev = F.lag("usd").over(w)
    changed = runs.select("id", (prev.isNull() | (prev != F.col("usd"))).cast("int").alias("c"),
                          "observed_at")
    per_id = changed.groupBy("id").agg(F.sum("c").cast("bigint").alias("changes"),
                                       F.min("observed_at").alias("first_seen"))
    latest = latest_price(obs).select("id", "usd", "observed_at")
    return latest.join(per_id, "id").select("id", "usd", "observed_at", "first_seen", "changes")


def merge_run(current: DataFrame, run_obs: DataFrame) -> DataFrame:
    """Upsert one run's observations into a current-price table.

    ``current`` has (id, usd, observed_at, first_seen, changes).  A run that is
    not newer than an id's stored observation changes nothing for that id, so
    merging a run again is a no-op.  Ids missing from the run keep their row.
    """
    run = (run_obs.groupBy("id", "observed_at").agg(F.max("usd").alias("run_usd"))
           .withColumnRenamed("observed_at", "run_at"))
    j = current.join(run, "id", "full_outer")
    newer = F.col("run_at").isNotNull() & (F.col("observed_at").isNull() | (F.col("run_at") > F.col("observed_at")))
    differs = F.col("usd").isNull() | (F.col("usd") != F.col("run_usd"))
    return j.select(
        "id",
        F.when(newer, F.col("run_usd")).otherwise(F.col("usd")).alias("usd"),
        F.when(newer, F.col("run_at")).otherwise(F.col("observed_at")).alias("observed_at"),
        F.coalesce(F.col("first_seen"), F.col("run_at")).alias("first_seen"),
        (F.coalesce(F.col("changes"), F.lit(0))
         + F.when(newer & differs, 1).otherwise(0)).cast("bigint").alias("changes"))
