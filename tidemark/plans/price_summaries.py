"""Small stored summaries of each day and set, from which any range of days is answered.

A summary holds the number of observations, a HyperLogLog sketch of the card ids and a KLL
sketch of the prices.  Summaries of different days merge without reading the cards again.
They are stored by date, so a range reads only its own days, and a day can be summed up anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_PRECISION = 14   # 2^14 registers: a standard error of about 0.8 %
PRICE_DETAIL = 800  # a rank error of about 0.4 %; exact for up to as many prices
SUMMARY = "`set` string, observations bigint, ids binary, prices binary, date date"


def store_summaries(observations: DataFrame, path: str) -> None:
    """Write one summary per date and set; the dates in ``observations`` replace stored ones.

    Expects all observations of each date, with id and usd present.
    """
    (observations.groupBy("date", "set").agg(
        F.count(F.lit(1)).alias("observations"), F.hll_sketch_agg("id", ID_PRECISION).alias("ids"),
        F.kll_sketch_agg_double("usd", PRICE_DETAIL).alias("prices"))
     .repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))


def summarize_range(spark: SparkSession, path: str, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Per set, the observations, distinct cards, median and 90th percentile from ``first`` to ``last``.

    Both dates are included.  The number of observations is exact, the rest is estimated.
    Observations without a set form a group of their own.
    """
    stored = spark.read.schema(SUMMARY).parquet(path)
    days = stored.where(F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))
    merged = days.groupBy("set").agg(
        F.sum("observations").alias("observations"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("set", "observations", F.hll_sketch_estimate("ids").cast("double").alias("cards"),
                         F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("p50"),
                         F.kll_sketch_get_quantile_double("prices", F.lit(0.9)).alias("p90"))
