"""The CSV price log.

The log is a folder of CSV part files, each with the header
``timestamp,name,id,collector_number,set,rarity,usd`` and no index column.
A field holding a comma, quote or line break is quoted with quotes doubled;
null is an empty field; text keeps its spaces.  An append only adds part
files, so earlier rows are never rewritten, and every part file carries its
own header, which the reader skips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import OBSERVATION

LOG_COLUMNS = tuple(f.name for f in OBSERVATION.fields)

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _log_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*LOG_COLUMNS)


def create_log_csv(rows: DataFrame, path: str) -> int:
    """First write: create the log folder with ``rows``; fails if the log exists.  Returns rows written."""
    return _write(rows, path, "errorifexists")


def append_log_csv(rows: DataFrame, path: str) -> int:
    """Add ``rows`` as new part files.  Returns the rows this write added."""
    return _write(rows, path, "append")


def _write(rows: DataFrame, path: str, mode: str) -> int:
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation("log_write")
    out = _log_rows(rows).observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return int(obs.get.get("rows", 0))


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The whole log with its typed schema; each part file's header is skipped."""
    return spark.read.schema(OBSERVATION).options(**READ_OPTIONS).csv(path)
