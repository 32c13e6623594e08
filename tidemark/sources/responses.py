"""Landed HTTP responses of the manifest (``/bulk-data``) and search (``/cards/search``) endpoints.

A response can be landed twice as an identical row; each request_id counts
once.  Two acceptance rules exist: ingestion accepts any status outside
400-599, the search probe only 200.  An accepted status whose body is not a
JSON object is an error of its own (``bad_body``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json_members as J

RESPONSE_PARSE_SCHEMA = T.StructType([
    T.StructField("data", T.VariantType()),
    T.StructField("total_cards", T.VariantType()),
])

BULK_DATA = "bulk-data"
SEARCH = "search"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per request_id; repeated landings are identical copies."""
    return responses.dropDuplicates(["request_id"])


def endpoint(url: Column) -> Column:
    path = F.parse_url(url, F.lit("PATH"))
    return (F.when(path.endswith("/bulk-data"), F.lit(BULK_DATA))
            .when(path.endswith("/cards/search"), F.lit(SEARCH)))


def ingest_ok(status: Column) -> Column:
    return ~status.between(400, 599)


def probe_ok(status: Column) -> Column:
    return status == 200


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Add the endpoint and what ``parse_bodies`` adds."""
    return parse_bodies(responses).withColumn("endpoint", endpoint(F.col("url")))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add body_json (one JSON object), has_data (its data is an array) and the parsed members."""
    parsed = J.parse_objects(F.coalesce("body", F.lit("")), RESPONSE_PARSE_SCHEMA)
    df = responses.select("*", parsed.alias("_objects")).select(*responses.columns, J.one_object(F.col("_objects")).alias("_resp"))
    data = F.col("_resp")["data"]
    return (df.withColumn("body_json", F.col("_resp").isNotNull())
              .withColumn("has_data", F.col("body_json") & F.coalesce(J.vtype(data).startswith("ARRAY"), F.lit(False)))
              .withColumn("data", F.when(F.col("has_data"), F.variant_get(data, "$", "array<variant>")))
              .withColumn("total_cards_member", F.col("_resp")["total_cards"])
              .drop("_resp"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Status checks under both rules and whether the body is one JSON object."""
    df = decode_bodies(distinct_responses(responses))
    ing = ingest_ok(F.col("status"))
    error = (F.when(~ing, F.lit("http_error"))
             .when(~F.col("body_json"), F.lit("bad_body")))
    return df.select("request_id", "endpoint", "status", ing.alias("ingest_accepted"),
                     probe_ok(F.col("status")).alias("probe_accepted"), "body_json", error.alias("error"))
