"""Analytics over daily closing prices (one row per id and date).

Per-card computations use windows partitioned by id; an id has at most one
close per day, so a window partition grows with the time span, never with
the catalogue.  Per-day rankings use a filtered ``row_number``, which Spark
plans as a group limit applied before and after the shuffle, so a day's
partition carries at most k rows from each task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREND_ORIGIN = "2025-04-17"


def _by_id():
    return Window.partitionBy("id").orderBy("date")


def price_changes(closes: DataFrame) -> DataFrame:
    """Change of each close against the id's previous close (missing days skipped)."""
    w = _by_id()
    df = closes.select("id", "date", "usd",
                       F.lag("date").over(w).alias("prev_date"),
                       F.lag("usd").over(w).alias("prev_usd"))
    df = df.where(F.col("prev_date").isNotNull())
    change = F.col("usd") - F.col("prev_usd")
    return df.select("id", "date", "prev_date", "prev_usd", "usd", change.alias("change"),
                     F.when(F.col("prev_usd") != 0, change / F.col("prev_usd")).alias("pct"))


def price_alerts(changes: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Closes that moved by at least ``threshold`` (a fraction) since the previous close."""
    df = changes.where(F.col("pct").isNotNull() & (F.abs("pct") >= threshold))
    return df.select("id", "date", "prev_usd", "usd", "pct",
                     F.when(F.col("pct") > 0, "up").otherwise("down").alias("direction"))


def top_movers(changes: DataFrame, k: int = 10, min_prev: float = 1.0) -> DataFrame:
    """Per date, the k largest gainers and the k largest losers by pct; ties by id."""
    base = changes.where((F.col("prev_usd") >= min_prev) & F.col("pct").isNotNull())
    cols = ("date", "id", "prev_usd", "usd", "pct")
    up = base.select(*cols).withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.col("pct").desc(), "id")))
    down = base.select(*cols).withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.col("pct").asc(), "id")))
    up = up.where(F.col("rank") <= k).withColumn("direction", F.lit("up"))
    down = down.where(F.col("rank") <= k).withColumn("direction", F.lit("down"))
    out = up.unionByName(down)
    return out.select("date", "direction", F.col("rank").cast("int").alias("rank"),
                      "id", "prev_usd", "usd", "pct")


def price_intervals(closes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive closes with an unchanged price."""
    w = _by_id()
    prev = F.lag("usd").over(w)
    flagged = closes.select("id", "date", "usd",
                            F.when(prev.isNull() | (prev != F.col("usd")), 1).otherwise(0).alias("_new"))
    runs = flagged.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("id", "_run").agg(
        F.min("date").alias("valid_from"), F.max("date").alias("valid_to"),
        F.first("usd").alias("usd"), F.count(F.lit(1)).cast("int").alias("closes"))
        .select("id", "valid_from", "valid_to", "usd", "closes"))


def stale_prices(closes: DataFrame, min_closes: int = 7) -> DataFrame:
    """Cards whose latest ``min_closes`` or more closes all have the same price.

    A sign that a card's price has stopped being refreshed upstream.  One row
    per such id: the price, the first and last date of that final unchanged
    run, and its number of closes.  The final run is picked per id by a max
    over a struct, combined map-side.
    """
    last = (price_intervals(closes).groupBy("id")
            .agg(F.max(F.struct("valid_from", "valid_to", "usd", "closes")).alias("_r")))
    return (last.where(F.col("_r.closes") >= min_closes)
            .select("id", F.col("_r.usd").alias("usd"), F.col("_r.valid_from").alias("since"),
                    F.col("_r.valid_to").alias("last_close"), F.col("_r.closes").alias("closes")))


def moving_average_price(closes: DataFrame, days: int = 7) -> DataFrame:
    """Mean close over the trailing window of ``days`` calendar days, and how many closes it holds."""
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return closes.select("id", "date", F.avg("usd").over(w).alias("ma7"),
                         F.count("usd").over(w).cast("int").alias("n"))


def price_volatility(closes: DataFrame, min_closes: int = 10) -> DataFrame:
    """Mean and sample standard deviation of log returns, for ids with enough positive closes."""
    stats = closes.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.min("usd").alias("_min"))
    eligible = stats.where((F.col("_n") >= min_closes) & (F.col("_min") > 0)).select("id")
    df = closes.join(eligible, "id", "left_semi")
    r = F.log(F.col("usd") / F.lag("usd").over(_by_id()))
    rets = df.select("id", r.alias("r")).where(F.col("r").isNotNull())
    return rets.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("n_returns"),
                                  F.avg("r").alias("mean_return"),
                                  F.stddev_samp("r").alias("volatility"))


def price_trend(closes: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of each id's closes against days since ``origin``."""
    t = F.datediff(F.col("date"), F.lit(origin).cast("date")).cast("double")
    df = closes.select("id", "usd", t.alias("t"))
    return (df.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("n"),
                                 F.regr_slope("usd", "t").alias("slope"),
                                 F.regr_intercept("usd", "t").alias("intercept"))
            .where(F.col("n") >= 2))


def smoothed_price(closes: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponential smoothing ``s = alpha * usd + (1 - alpha) * s_prev``, seeded with the first close.

    The recursion runs over each id's closes in date order, at most one for each day.
    """
    series = closes.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("date", "usd"))).alias("closes"))
    levels = F.aggregate(
        F.slice("closes", 2, F.size("closes")), F.array(F.col("closes")[0]["usd"]),
        lambda done, c: F.array_append(done, alpha * c["usd"] + (1 - alpha) * F.element_at(done, -1)))
    each = series.select("id", F.inline(F.arrays_zip("closes", levels.alias("smoothed"))))
    return each.select("id", "closes.date", "closes.usd", "smoothed")


def _last_close_before(closes: DataFrame, cutoff) -> DataFrame:
    return (closes.where(F.col("date") <= F.lit(cutoff).cast("date"))
            .groupBy("id").agg(F.max(F.struct("date", "usd")).alias("_l"))
            .select("id", F.col("_l.usd").alias("last_usd")))


def _level_before(closes: DataFrame, cutoff, alpha: float) -> DataFrame:
    hist = closes.where(F.col("date") <= F.lit(cutoff).cast("date"))
    lev = smoothed_price(hist, alpha)
    return (lev.groupBy("id").agg(F.max(F.struct("date", "smoothed")).alias("_l"))
            .select("id", F.col("_l.smoothed").alias("level")))


def _candidates(closes: DataFrame, cutoff) -> DataFrame:
    """Per id, the forecasts of each candidate model from closes on or before ``cutoff``."""
    last = _last_close_before(closes, cutoff)
    out = last
    for a in (0.5, 0.8):
        lvl = _level_before(closes, cutoff, a).withColumnRenamed("level", f"ema_{int(a * 10)}")
        out = out.join(lvl, "id", "left")
    return out


_MODELS = ("last_usd", "ema_5", "ema_8")


def _log_err(pred, actual):
    return F.abs(F.log(F.greatest(pred, F.lit(0.0)) + 0.01) - F.log(actual + 0.01))


def forecast_next_price(closes: DataFrame, cutoff: str = "2025-07-29") -> DataFrame:
    """Forecast the close of the day after ``cutoff`` for every id that has one.

    Candidate models are the last close and exponentially smoothed levels.
    The model is chosen on held-out data: each candidate is fitted on the
    closes before ``cutoff`` and scored on the closes dated ``cutoff``
    (mean absolute log error); the best one then forecasts from all closes up
    to ``cutoff``.  The last close is kept unless another model is better.
    """
    import datetime as _dt
    cut = _dt.date.fromisoformat(cutoff)
    prev_cut = (cut - _dt.timedelta(days=1)).isoformat()
    held = closes.where(F.col("date") == F.lit(cutoff).cast("date")).select("id", F.col("usd").alias("_actual"))
    scored = _candidates(closes, prev_cut).join(held, "id")
    errs = scored.agg(*[F.avg(_log_err(F.coalesce(F.col(m), F.col("last_usd")), F.col("_actual"))).alias(m)
                        for m in _MODELS]).first()
    best = "last_usd"
    if errs is not None:
        for m in _MODELS:
            if errs[m] is not None and errs[best] is not None and errs[m] < errs[best]:
                best = m
    target_day = (cut + _dt.timedelta(days=1)).isoformat()
    targets = closes.where(F.col("date") == F.lit(target_day).cast("date")).select("id")
    final = _candidates(closes, cutoff).join(targets, "id", "left_semi")
    pred = F.greatest(F.coalesce(F.col(best), F.col("last_usd")), F.lit(0.0))
    return final.select("id", pred.alias("predicted_usd"))


def candidate_forecasts(closes: DataFrame, recent: int = 5) -> DataFrame:
    """What several simple models would have forecast for every close that has an earlier one.

    ``candidates`` holds, from the card's last ``recent`` closes before that date: the last one,
    the lower median of three, that of all, and the geometric mean.  Infinite closes are left out
    and negative ones count as 0; a card without any usable close gets 0.
    """
    usable = F.when(F.abs("usd") < float("inf"), F.greatest("usd", F.lit(0.0)))
    past = closes.select("id", "date", "usd", F.lag("usd").over(_by_id()).alias("last_usd"), F.lag("date").over(_by_id()).alias("_date"),
                         F.collect_list(usable).over(_by_id().rowsBetween(-recent, -1)).alias("_past"))

    def median(prices):
        return F.get(F.array_sort(prices), F.floor((F.size(prices) - 1) / 2).cast("int"))

    last_three = F.slice("_past", F.greatest(F.size("_past") - 2, F.lit(1)), F.lit(3))
    logs = F.aggregate("_past", F.lit(0.0), lambda total, x: total + F.log(x + 0.01))
    models = [F.get("_past", F.size("_past") - 1), median(last_three), median(F.col("_past")),
              F.greatest(F.exp(F.try_divide(logs, F.size("_past"))) - 0.01, F.lit(0.0))]
    return past.where(F.col("_date").isNotNull()).select(
        "id", "date", "usd", "last_usd", F.array(*[F.coalesce(m, F.lit(0.0)) for m in models]).alias("candidates"))


def backtest_forecast(forecasts: DataFrame, models: int = 4, margin: float = 0.02) -> DataFrame:
    """Forecast of every close by the model that had the smallest error on all earlier dates.

    Another model replaces the last close only once its summed error is smaller by ``margin``.
    Nothing dated on or after a close has a part in its forecast.  Errors are summed as whole
    millionths, so the choice doesn't depend on the order of rows.  One row per date meets the
    unpartitioned window and is broadcast.
    """
    finite = F.abs("usd") < float("inf")
    errors = [F.sum(F.when(finite, F.round(_log_err(F.col("candidates")[k], F.greatest("usd", F.lit(0.0))) * 1e6).cast("bigint")))
              .alias(f"e{k}") for k in range(models)]
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.sum(f"e{k}").over(earlier).cast("double") * (1.0 if k else 1 - margin) for k in range(models)]
    best = F.array_min(F.array(*[F.struct(total.alias("error"), F.lit(k).alias("model")) for k, total in enumerate(sums)]))
    chosen = forecasts.groupBy("date").agg(*errors).select("date", best["model"].alias("_model"))
    return forecasts.join(F.broadcast(chosen), "date").select(
        "id", "date", "usd", "last_usd", F.get("candidates", F.col("_model")).alias("predicted_usd"))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Per date, the mean error of the forecasts and of simply keeping the last close."""
    actual = F.greatest("usd", F.lit(0.0))
    return backtest.groupBy("date").agg(
        F.count(F.lit(1)).alias("closes"), F.avg(_log_err(F.col("predicted_usd"), actual)).alias("forecast_error"),
        F.avg(_log_err(F.col("last_usd"), actual)).alias("last_close_error"))


def price_drawdown(closes: DataFrame) -> DataFrame:
    """The deepest fall of each card's close below its running peak.

    The peak of a day is the highest close up to and including that day (the
    earliest day that reached it); drawdown = (usd - peak) / peak.  One row
    per id whose close ever falls below an earlier positive peak, for the day
    of its deepest drawdown (the earliest on ties) and the peak it fell from.
    The running peak is a window over daily closes, so a window partition
    grows with the time span; the pick of the deepest day is a min over a
    struct, combined map-side.
    """
    w = _by_id().rowsBetween(Window.unboundedPreceding, 0)
    day = F.unix_date(F.col("date"))
    peak = F.max(F.struct(F.col("usd").alias("usd"), (-day).alias("neg_day"))).over(w)
    df = (closes.where(F.col("usd").isNotNull()).select("id", "date", "usd", peak.alias("_pk"))
          .select("id", "date", "usd", F.col("_pk.usd").alias("peak_usd"),
                  F.date_from_unix_date(-F.col("_pk.neg_day")).alias("peak_date")))
    falls = (df.where((F.col("peak_usd") > 0) & (F.col("usd") < F.col("peak_usd")))
             .withColumn("drawdown", (F.col("usd") - F.col("peak_usd")) / F.col("peak_usd")))
    deepest = F.min(F.struct("drawdown", "date", "usd", "peak_date", "peak_usd"))
    return (falls.groupBy("id").agg(deepest.alias("_m"))
            .select("id", F.col("_m.peak_date").alias("peak_date"), F.col("_m.peak_usd").alias("peak_usd"),
                    F.col("_m.date").alias("trough_date"), F.col("_m.usd").alias("trough_usd"),
                    F.col("_m.drawdown").alias("drawdown")))


def market_index(closes: DataFrame) -> DataFrame:
    """How the market as a whole moved from each day with closes to the next, from 100 on.

    ``change`` is the geometric mean of the price ratios of the cards that have a positive
    close on both days, so cards that come, go or miss a price don't move the index.  Cards
    are matched by their own previous close; only one row per day meets the unpartitioned window.
    """
    dates = closes.select("date").distinct()
    in_order = Window.orderBy("date")
    previous = F.broadcast(dates.withColumn("_previous", F.lag("date").over(in_order)))
    moves = closes.select("date", "usd", F.lag("date").over(_by_id()).alias("_date"), F.lag("usd").over(_by_id()).alias("_usd"))
    both = (F.col("_date") == F.col("_previous")) & (F.col("usd") > 0) & (F.col("_usd") > 0)
    ratio = F.when(both, F.log(F.col("usd") / F.col("_usd")))
    days = moves.join(previous, "date").groupBy("date", "_previous").agg(
        F.count(ratio).alias("cards"), F.coalesce(F.avg(ratio), F.lit(0.0)).alias("_log"))
    return days.select("date", "cards", F.when(F.col("_previous").isNotNull(), F.exp("_log") - 1).alias("change"),
                       (100 * F.exp(F.sum("_log").over(in_order))).alias("index"))


def judged_closes(closes: DataFrame, around: int = 3, factor: float = 4.0) -> DataFrame:
    """Closes with ``typical_usd``, the lower median of the closes around each, and whether it is a ``glitch``.

    A glitch is more than ``factor`` times the typical price, or less than that part of it.  A lasting
    change of price is none once enough closes confirm it.
    """
    near = F.array_sort(F.collect_list("usd").over(_by_id().rowsBetween(-around, around)))
    judged = closes.select("id", "date", "usd", near.alias("_near")).select(
        "id", "date", "usd", F.element_at("_near", F.floor((F.size("_near") + 1) / 2).cast("int")).alias("typical_usd"))
    far = (F.col("usd") > factor * F.col("typical_usd")) | (factor * F.col("usd") < F.col("typical_usd"))
    return judged.withColumn("glitch", far)
