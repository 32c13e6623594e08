"""Jobs over a landing folder: each function takes (spark, base) and returns a DataFrame.

``base`` is a folder holding the landed tables as ``<table>.parquet`` (see
``tidemark.sources.tables``).  Jobs that write files put them in a new
folder below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session as S
from tidemark.operators import analytics as A
from tidemark.operators import cards as C
from tidemark.operators import catalogue as K
from tidemark.operators import history as H
from tidemark.operators import legacy as L
from tidemark.operators import manifests as M
from tidemark.operators import reports as P
from tidemark.operators import search as Q
from tidemark.operators import snapshot as N
from tidemark.sources import landings as D
from tidemark.sources import responses as R
from tidemark.sources import tables as T

DEFAULT_SEARCH_TEXT = "fox EMBER"
FORECAST_CUTOFF = "2025-07-29"


def _in(spark: SparkSession, base: str):
    S.use_utc(spark)
    return T.card_objects(spark, base), T.landed_files(spark, base)


# ---- landed files and card objects -------------------------------------------------

def dedupe_landings(spark, base):
    S.use_utc(spark)
    return D.dedupe_landings(T.landed_files(spark, base)).select(
        "file_id", "snapshot_id", "shard", "landed_at", "kept", "copies")


def scan_cards(spark, base):
    return C.scan_cards(*_in(spark, base))


def extract_price(spark, base):
    return C.extract_price(_in(spark, base)[0])


def filter_priced(spark, base):
    return C.filter_priced(_in(spark, base)[0])


def parse_price(spark, base):
    return C.parse_price(_in(spark, base)[0])


def require_fields(spark, base):
    return C.require_fields(_in(spark, base)[0])


def check_snapshot_files(spark, base):
    objects, landed = _in(spark, base)
    return N.check_snapshot_files(objects, landed)


def price_snapshot(spark, base):
    return N.price_snapshot(*_in(spark, base))


def quarantine_rejects(spark, base):
    """Write rejected cards to a quarantine table, partitioned by snapshot_id, and read it back."""
    from tidemark.plans.history_store import read_history, write_partitions
    rejected, path = N.quarantine_rejects(*_in(spark, base)), S.work_dir(spark, "rejected-cards")
    write_partitions(rejected, path)
    return read_history(spark, path, rejected.schema)


def project_observation(spark, base):
    return N.project_observation(*_in(spark, base))


def reject_summary(spark, base):
    return N.reject_summary(*_in(spark, base))


def count_appended(spark, base):
    return N.count_appended(price_snapshot(spark, base))


def skip_empty_batch(spark, base):
    objects, landed = _in(spark, base)
    return N.skip_empty_batch(N.price_snapshot(objects, landed), landed)


def stamp_batch(spark, base):
    S.use_utc(spark)
    return N.stamp_batch(T.landed_files(spark, base))


def multi_price_history(spark, base):
    """Write every kind of price to a history and the rejected ones, with their reasons, to a quarantine."""
    from tidemark.operators.all_prices import judged_prices
    from tidemark.plans.history_store import write_partitions
    root = S.work_dir(spark, "all-prices")
    judged_prices(*_in(spark, base)).write.parquet(f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    judged.where("reason IS NOT NULL").write.parquet(f"{root}/quarantine")
    write_partitions(judged.where("reason IS NULL").select("snapshot_id", "id", "kind", "price"), f"{root}/history")
    return (spark.read.schema("id string, kind string, price double, snapshot_id string").parquet(f"{root}/history")
            .select("snapshot_id", "id", "kind", "price"))


def duplicate_cards_in_snapshot(spark, base):
    return N.duplicate_cards_in_snapshot(*_in(spark, base))


def approx_distinct_cards(spark, base):
    return N.approx_distinct_cards(*_in(spark, base))


def history_as_of(spark, base, cutoff: str = "2025-07-20 12:00:00"):
    objects, landed = _in(spark, base)
    return N.price_snapshot(objects, D.landed_by(landed, cutoff))


# ---- legacy log -----------------------------------------------------------------------

def _log(spark, base):
    S.use_utc(spark)
    return T.price_log(spark, base)


def import_legacy_log(spark, base):
    """Write the log's typed history and its rejected lines; return the history."""
    from tidemark.plans.files import import_log
    root = S.work_dir(spark, "log-import")
    import_log(_log(spark, base), f"{root}/history", f"{root}/quarantine")
    return read_imported(spark, f"{root}/history", "line_id")


def read_imported(spark, path: str, position: str):
    fields = "observed_at timestamp, name string, id string, collector_number string, `set` string, rarity string, usd double"
    rows = spark.read.schema(f"{position} bigint, {fields}, snapshot_id string").parquet(path)
    return rows.select(position, "snapshot_id", *[c for c in rows.columns if c not in (position, "snapshot_id")])


def legacy_log_rejects(spark, base):
    """Write rejected log lines to a quarantine table and read it back."""
    path = S.work_dir(spark, "rejected-lines")
    L.legacy_log_rejects(_log(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def format_timestamp(spark, base):
    return L.format_timestamp(_log(spark, base))


def drop_partial_runs(spark, base):
    """Write the log's history without the runs that a crash cut short; return all runs, those flagged."""
    from tidemark.plans.history_store import write_partitions
    log = _log(spark, base)
    runs = L.drop_partial_runs(log)
    write_partitions(L.without_partial_runs(L.import_legacy_log(log), runs), S.work_dir(spark, "whole-runs"))
    return runs


# ---- history ----------------------------------------------------------------------------

def accumulate_history(spark, base):
    objects, landed = _in(spark, base)
    log = L.import_legacy_log(T.price_log(spark, base))
    return H.accumulate_history(H.log_history(log), H.bulk_history(N.price_snapshot(objects, landed)))


def merge_legacy_history(spark, base):
    """Write the merged history, partitioned by snapshot_id, and read it back."""
    from tidemark.plans.history_store import read_history, write_partitions
    from tidemark.schemas import HISTORY_ROW
    path = S.work_dir(spark, "merged-history")
    write_partitions(_merged(spark, base), path)
    return read_history(spark, path, HISTORY_ROW)


def _merged(spark, base):
    objects, landed = _in(spark, base)
    log = L.import_legacy_log(T.price_log(spark, base))
    return H.merge_legacy_history(log, N.price_snapshot(objects, landed))


def _obs(spark, base):
    return H.observations(_merged(spark, base))


def daily_close_price(spark, base):
    return H.daily_close_price(_obs(spark, base))


def _closes(spark, base):
    return daily_close_price(spark, base).select("id", "date", "usd")


def latest_price(spark, base):
    return H.latest_price(_obs(spark, base))


def card_presence(spark, base):
    return H.card_presence(_obs(spark, base))


def missing_days(spark, base):
    return H.missing_days(_obs(spark, base))


def fill_missing_days(spark, base):
    return H.fill_missing_days(_closes(spark, base))


def upsert_current_prices(spark, base):
    return H.current_prices(_obs(spark, base))


def reconcile_legacy_cutover(spark, base):
    objects, landed = _in(spark, base)
    log = L.import_legacy_log(T.price_log(spark, base))
    rows = N.price_snapshot(objects, landed)
    last = log.join(F.broadcast(log.agg(F.max("observed_at").alias("observed_at"))), "observed_at", "left_semi")
    first = rows.join(F.broadcast(rows.agg(F.min("snapshot_id").alias("snapshot_id"))), "snapshot_id", "left_semi")
    lp = last.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("usd").alias("log_usd"))
    bp = first.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("usd").alias("bulk_usd"))
    j = lp.join(bp, "id", "full_outer")
    status = (F.when(F.col("log_usd").isNull(), "only_bulk")
              .when(F.col("bulk_usd").isNull(), "only_log").otherwise("both"))
    ratio = F.when(F.col("log_usd").isNotNull() & F.col("bulk_usd").isNotNull() & (F.col("log_usd") > 0),
                   F.col("bulk_usd") / F.col("log_usd"))
    return j.select("id", "log_usd", "bulk_usd", status.alias("status"), ratio.alias("ratio"))


# ---- analytics over daily closes -----------------------------------------------------------

def price_changes(spark, base):
    return A.price_changes(_closes(spark, base))


def price_alerts(spark, base):
    return A.price_alerts(price_changes(spark, base))


def top_movers(spark, base):
    return A.top_movers(price_changes(spark, base))


def price_intervals(spark, base):
    return A.price_intervals(_closes(spark, base))


def moving_average_price(spark, base):
    return A.moving_average_price(_closes(spark, base))


def price_volatility(spark, base):
    return A.price_volatility(_closes(spark, base))


def price_trend(spark, base):
    return A.price_trend(_closes(spark, base))


def price_drawdown(spark, base):
    return A.price_drawdown(_closes(spark, base))


def stale_prices(spark, base):
    return A.stale_prices(_closes(spark, base))


def smoothed_price(spark, base):
    return A.smoothed_price(_closes(spark, base))


def forecast_next_price(spark, base):
    return A.forecast_next_price(_closes(spark, base), FORECAST_CUTOFF)


def backtest_forecast(spark, base):
    """Write forecasts of all past closes, and their mean errors per date; return the forecasts."""
    root = S.work_dir(spark, "backtest")
    A.candidate_forecasts(_closes(spark, base)).write.parquet(f"{root}/candidates")
    A.backtest_forecast(spark.read.parquet(f"{root}/candidates")).write.parquet(f"{root}/forecasts")
    forecasts = spark.read.parquet(f"{root}/forecasts")
    A.forecast_errors(forecasts).write.parquet(f"{root}/errors")
    return forecasts


def market_index(spark, base):
    return A.market_index(_closes(spark, base))


def price_glitches(spark, base):
    """Closes that are plainly wrong prices; the others are written to a table of their own."""
    path = S.work_dir(spark, "judged-closes")
    A.judged_closes(_closes(spark, base)).write.partitionBy("glitch").parquet(path)  # glitch=false holds the clean ones
    judged = spark.read.schema("id string, date date, usd double, typical_usd double, glitch boolean").parquet(path)
    return judged.where("glitch").drop("glitch")


def price_level_shifts(spark, base):
    """Lasting price levels of each card, without its price glitches."""
    from tidemark.operators.price_levels import price_level_shifts as cut
    return cut(A.judged_closes(_closes(spark, base)).where("NOT glitch"))


def price_sketches(spark, base, first: str = "2025-06-16", last: str = "2025-07-15"):
    """Store a small summary of every day and set, and answer a range of days from these alone."""
    from tidemark.plans.price_summaries import store_summaries, summarize_range
    path = S.work_dir(spark, "price-summaries")
    store_summaries(_obs(spark, base), path)
    return summarize_range(spark, path, first, last)


def learned_forecast(spark, base, cutoff: str = "2025-07-23"):
    """Train and store the price predictor, then forecast each card for the week after ``cutoff``."""
    from tidemark.plans.forecast_model import forecast_week, train_forecast
    root = S.work_dir(spark, "forecast-model")
    _closes(spark, base).write.parquet(f"{root}/closes")
    closes = spark.read.parquet(f"{root}/closes")
    trained = train_forecast(closes, cutoff, f"{root}/model", f"{root}/examples") is not None
    return forecast_week(closes, cutoff, f"{root}/model" if trained else None)


def set_value_index(spark, base):
    obs = _obs(spark, base)
    return P.set_value_index(H.daily_close_price(obs).select("id", "date", "usd"), H.latest_price(obs))


# ---- per-snapshot reports -------------------------------------------------------------------

def set_price_summary(spark, base):
    return P.set_price_summary(price_snapshot(spark, base))


def name_price_stats(spark, base):
    return P.name_price_stats(price_snapshot(spark, base))


def cheapest_printing(spark, base):
    return P.cheapest_printing(price_snapshot(spark, base))


def rarity_price_quantiles(spark, base):
    return P.rarity_price_quantiles(price_snapshot(spark, base))


def top_names_by_rows(spark, base):
    return P.top_names_by_rows(price_snapshot(spark, base))


# ---- catalogue and snapshot diffs -------------------------------------------------------------

def card_catalogue(spark, base):
    return K.card_catalogue(K.snapshot_members(*_in(spark, base), extra_fields=True))


def new_and_dropped_cards(spark, base):
    tables = _in(spark, base)
    return K.new_and_dropped_cards(K.snapshot_members(*tables), K.good_snapshots(*tables))


def price_availability_changes(spark, base):
    tables = _in(spark, base)
    return K.price_availability_changes(K.snapshot_members(*tables), K.good_snapshots(*tables))


def card_attribute_changes(spark, base):
    tables = _in(spark, base)
    return K.card_attribute_changes(K.snapshot_members(*tables), K.good_snapshots(*tables))


# ---- manifests and responses ----------------------------------------------------------------

def _responses(spark, base):
    S.use_utc(spark)
    return T.api_responses(spark, base)


def decode_responses(spark, base):
    return R.decode_responses(_responses(spark, base))


def scan_manifest(spark, base):
    return M.scan_manifest(_responses(spark, base))


def filter_manifest_type(spark, base):
    return M.filter_manifest_type(M.scan_manifest(_responses(spark, base)))


def resolve_download_uri(spark, base):
    return M.resolve_download_uri(_responses(spark, base)).drop("entries")


def require_dataset(spark, base):
    return M.require_dataset(M.resolve_download_uri(_responses(spark, base)))


def select_payload(spark, base):
    resp = _responses(spark, base)
    return M.select_payload(M.resolve_download_uri(resp), T.landed_files(spark, base))


def manifest_resolution_report(spark, base):
    return M.manifest_resolution_report(_responses(spark, base), T.landed_files(spark, base))


def manifest_uri_changes(spark, base):
    resp = _responses(spark, base)
    return M.manifest_uri_changes(M.resolve_download_uri(resp), T.landed_files(spark, base))


# ---- search ---------------------------------------------------------------------------------------

def _catalogue(spark, base):
    return Q.catalogue_cards(*_in(spark, base))


def search_cards(spark, base, text: str = DEFAULT_SEARCH_TEXT):
    return Q.search_cards(_catalogue(spark, base), text)


def batch_search(spark, base):
    return Q.batch_search(T.search_requests(spark, base), _catalogue(spark, base))


def ranked_card_search(spark, base):
    """The most relevant cards for every logged search, by the full card text."""
    from tidemark.operators.text_search import ranked_search
    return ranked_search(T.search_requests(spark, base), _catalogue(spark, base))


def price_when_asked(spark, base):
    """What the cards found by each logged search cost when it was asked."""
    from tidemark.operators.asked_prices import price_when_asked as look_up
    asked = Q.questions(T.search_requests(spark, base))
    return look_up(Q.cards_found(asked, _catalogue(spark, base)), asked, _merged(spark, base), by="question")


def schema_drift(spark, base):
    """Where the structure of the card data changed between consecutive snapshots."""
    from tidemark.operators.schema_drift import schema_drift as compare
    return compare(*_in(spark, base), S.work_dir(spark, "schema-drift"))


def name_word_index(spark, base):
    return Q.name_word_index(_catalogue(spark, base))


def search_term_stats(spark, base):
    S.use_utc(spark)
    return Q.search_term_stats(T.search_requests(spark, base))


def search_probe(spark, base):
    S.use_utc(spark)
    return Q.search_probe(T.search_requests(spark, base), T.api_responses(spark, base))


def search_response_summary(spark, base):
    return Q.search_response_summary(_responses(spark, base))


# ---- jobs that write ------------------------------------------------------------------------------

def _staged_snapshot_rows(spark, base) -> str:
    """price_snapshot rows written once to a staged table partitioned by snapshot_id."""
    from tidemark.plans.history_store import write_partitions
    path = S.work_dir(spark, "staged-snapshot-rows")
    write_partitions(price_snapshot(spark, base), path)
    return path


def create_log_csv(spark, base):
    """Create a CSV log from the earliest snapshot with rows and read it back."""
    from tidemark.plans import csv_log
    from tidemark.plans.history_store import read_history
    staged = read_history(spark, _staged_snapshot_rows(spark, base))
    first = staged.agg(F.min("snapshot_id")).first()[0]
    path = S.work_dir(spark, "price-log")
    csv_log.create_log_csv(staged.where(F.col("snapshot_id") == first), path)
    return csv_log.read_log_csv(spark, path)


def append_log_csv(spark, base):
    """Create the CSV log, append each later snapshot in snapshot_id order, read the whole log back."""
    from tidemark.plans import csv_log
    from tidemark.plans.history_store import read_history
    staged = read_history(spark, _staged_snapshot_rows(spark, base))
    ids = [r[0] for r in staged.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    path = S.work_dir(spark, "price-log")
    for i, sid in enumerate(ids):
        batch = staged.where(F.col("snapshot_id") == sid)
        (csv_log.create_log_csv if i == 0 else csv_log.append_log_csv)(batch, path)
    return csv_log.read_log_csv(spark, path)


def backfill_history(spark, base):
    """Ingest every landed snapshot into a partitioned history (twice, to show it is idempotent)."""
    from tidemark.plans.history_store import read_history
    from tidemark.plans.ingestion import backfill_history as run
    objects, landed = _in(spark, base)
    root = S.work_dir(spark, "backfill")
    for attempt in range(2):
        run(spark, objects, landed, f"{root}/history", f"{root}/quarantine", f"{root}/corrupt",
            f"{root}/staging-{attempt}")
    return read_history(spark, f"{root}/history")


def run_completeness(spark, base):
    """Per run, landed shards against announced ones, to hold back runs that miss some."""
    from tidemark.operators.completeness import run_completeness as compare
    return compare(spark.read.parquet(f"{base}/announced_shards.parquet"), T.landed_files(spark, base))


def run_ingestion_with_quarantine(spark, base):
    """The daily run that sets rejected cards aside and writes the others."""
    return run_ingestion(spark, base, on_error="quarantine")


def run_ingestion(spark, base, request_id: int | None = None, on_error: str = "fail"):
    """The daily run for one manifest response (by default the latest one whose payload landed)."""
    from tidemark.plans.history_store import read_history
    from tidemark.plans import ingestion as I
    objects, landed = _in(spark, base)
    resp = T.api_responses(spark, base)
    if request_id is None:
        ok = M.select_payload(M.resolve_download_uri(resp), landed).where(~F.col("missing"))
        latest = (ok.join(resp.select("request_id", "requested_at").dropDuplicates(["request_id"]), "request_id")
                  .orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).first())
        request_id = latest["request_id"]
    root = S.work_dir(spark, "daily-run")
    I.run_ingestion(spark, resp, landed, objects, request_id, f"{root}/history",
                    f"{root}/quarantine", on_error=on_error)
    from tidemark.schemas import SNAPSHOT_ROW
    hist = f"{root}/history"
    if not _exists(spark, hist):
        return spark.createDataFrame([], SNAPSHOT_ROW)
    return read_history(spark, hist)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_landed_layouts(spark, base):
    """Write every landed file in its JSON layout, read the files back, and report each file."""
    from tidemark.sources import card_files
    objects, landed = _in(spark, base)
    path = S.work_dir(spark, "landed-files")
    card_files.write_card_files(objects, landed, path)
    return card_files.card_file_summary(spark, objects, landed, path)
