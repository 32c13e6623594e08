"""Schemas of the landed tables and of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Text members of a card object copied into observations, in output order.
CARD_FIELDS = ("name", "id", "collector_number", "set", "rarity")

# Descriptive members kept by the card dimension.
CATALOGUE_FIELDS = ("name", "set", "collector_number", "rarity", "lang", "released_at", "oracle_id")

# Reject reasons in evaluation order: prices, then each required key, then the price text.
REJECT_REASONS = ("bad_prices", "missing_name", "missing_id", "missing_collector_number",
                  "missing_set", "missing_rarity", "bad_usd")

# Parse schema of a card body: every member read as VARIANT so that an absent
# key (SQL NULL) stays apart from a JSON null (variant null).  Members not
# listed here are skipped by the parser and never materialised.
CARD_PARSE_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType()) for f in
     ("id", "name", "collector_number", "set", "rarity", "prices", "lang", "released_at", "oracle_id")]
    + [T.StructField("_corrupt_record", T.StringType())])

OBSERVATION = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("collector_number", T.StringType()),
    T.StructField("set", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("usd", T.DoubleType()),
])

SNAPSHOT_ROW = T.StructType([T.StructField("snapshot_id", T.StringType())] + OBSERVATION.fields)

HISTORY_ROW = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("collector_number", T.StringType()),
    T.StructField("set", T.StringType()),
    T.StructField("rarity", T.StringType()),
    T.StructField("usd", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

# Card schema for reading landed JSON files directly.
CARD_FILE_SCHEMA = T.StructType(
    [T.StructField(f, T.VariantType()) for f in ("id", "name", "collector_number", "set", "rarity", "prices")]
    + [T.StructField("_corrupt_record", T.StringType())])

MANIFEST_PARSE_SCHEMA = T.StructType([
    T.StructField("data", T.VariantType()),
    T.StructField("_corrupt_record", T.StringType()),
])
