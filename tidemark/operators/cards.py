"""Decoding and validating card objects.

A card body is parsed once into VARIANT members (see
``tidemark.functions.json_members``), and every rule below is a column
expression over that parse, so a whole scan is one map-only stage.

Rules, in the order they are checked:

1. the body must be one JSON object (else the whole snapshot is corrupt);
2. ``prices`` present, not null and not an object: ``bad_prices``;
3. a card is *priced* when ``prices`` is an object whose ``usd`` is present
   and not null; unpriced cards are skipped, never rejected;
4. a priced card must have the keys name, id, collector_number, set and
   rarity (JSON null passes): ``missing_<key>`` for the first absent one;
5. its ``usd`` must be a finite JSON number or a valid price string: ``bad_usd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_members as J
from tidemark.functions.prices import NUMBER, is_finite, is_number_type
from tidemark.schemas import CARD_FIELDS, CARD_PARSE_SCHEMA, CATALOGUE_FIELDS

_P = "_card"

# Numbers in the usd member of any prices in a body, as they are written there.
USD_LITERAL = r'"prices"\s*:\s*\{[^{}]*"usd"\s*:\s*(-?\d[\d.eE+-]*)'


def _m(name: str) -> Column:
    return F.col(_P)[name]


def decode_cards(objects: DataFrame, extra_fields: bool = False) -> DataFrame:
    """Add the decoded members of ``body`` to each row.

    Adds: is_object, the five card fields as text, ``absent_<field>`` flags,
    prices_kind (absent, null, object, other), usd_member (variant),
    usd_text, priced, usd (parsed price or null), and with ``extra_fields``
    also lang, released_at and oracle_id.

    The work is split into successive projections, each computing its
    values once from plain columns of the previous one, so no costly
    expression is repeated inside a generated stage.
    """
    keep = list(objects.columns)
    fields = tuple(dict.fromkeys((CATALOGUE_FIELDS + ("id",)) if extra_fields else CARD_FIELDS))
    members = tuple(dict.fromkeys(fields + CARD_FIELDS))
    # 1. parse once
    df = objects.select(*keep, J.parse_objects(F.col("body"), CARD_PARSE_SCHEMA).alias("_objects"))
    df = df.select(*keep, J.one_object(F.col("_objects")).alias(_P))
    # 2. object test and raw members
    df = df.select(*keep, F.col(_P).isNotNull().alias("is_object"),
                   *[_m(f).alias(f"_v_{f}") for f in members], _m("prices").alias("_prices"))
    # 3. member texts, absence flags, the type of prices
    obj = F.col("is_object")
    df = df.select(*keep, "is_object",
                   *[F.when(obj, J.string_member(F.col(f"_v_{f}"))).alias(f) for f in fields],
                   *[(obj & F.col(f"_v_{f}").isNull()).alias(f"absent_{f}") for f in CARD_FIELDS],
                   "_prices", J.vtype(F.col("_prices")).alias("_ptype"))
    carried = keep + ["is_object", *fields, *[f"absent_{f}" for f in CARD_FIELDS]]
    # 4. kind of prices and the usd member
    prices = F.col("_prices")
    kind = (F.when(~obj, F.lit(None).cast("string"))
            .when(prices.isNull(), "absent")
            .when(F.is_variant_null(prices), "null")
            .when(F.col("_ptype").startswith("OBJECT"), "object")
            .otherwise("other"))
    df = df.select(*carried, kind.alias("prices_kind"),
                   F.when(F.col("_ptype").startswith("OBJECT"),
                          F.variant_get(prices, "$.usd", "variant")).alias("usd_member"))
    carried += ["prices_kind", "usd_member"]
    # 5. type and text of the usd member
    u = F.col("usd_member")
    df = df.select(*carried, J.vtype(u).alias("_utype"),
                   F.when(u.isNotNull() & ~F.is_variant_null(u), F.lit(True)).otherwise(F.lit(False)).alias("priced"))
    carried += ["priced"]
    t = F.col("_utype")
    as_string = F.variant_get(u, "$", "string")
    # 2.50 stays 2.50; other prices, such as those of a card's faces, have other values
    number = F.try_variant_get(u, "$", "double")
    literal = F.get(F.filter(F.regexp_extract_all("body", F.lit(USD_LITERAL), F.lit(1)),
                             lambda text: text.try_cast("double") == number), F.lit(0))
    df = df.select(*carried, "_utype",
                   F.when(~F.col("priced"), F.lit(None).cast("string"))
                   .when(t == F.lit("STRING"), as_string)
                   .when(is_number_type(t), F.coalesce(literal, F.to_json(u)))
                   .otherwise(F.to_json(u)).alias("usd_text"))
    carried += ["usd_text"]
    # 6. the value: a valid price text or a JSON number
    raw = (F.when(~F.col("priced"), F.lit(None).cast("double"))
           .when(t == F.lit("STRING"),
                 F.when(F.col("usd_text").rlike(NUMBER), F.trim(F.col("usd_text")).try_cast("double")))
           .when(is_number_type(t), F.try_variant_get(u, "$", "double")))
    df = df.select(*carried, raw.alias("_usd_raw"))
    df = df.select(*carried, F.when(is_finite(F.col("_usd_raw")), F.col("_usd_raw")).alias("usd"))
    return fence(df)


def fence(df: DataFrame) -> DataFrame:
    """Emit each row through a one-row generator so later filters stay above the decoding.

    Catalyst pushes a filter below projections by substituting their
    expressions, which would re-evaluate the JSON parse inside the filter.
    Filters on a generator's output cannot move below the generator, so the
    decoding runs once per row and filters test its finished columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def reject_reason(df: DataFrame) -> Column:
    """First failing rule of a decoded object, null when it passes or is unpriced."""
    priced = F.col("priced")
    reason = F.when(F.col("prices_kind") == "other", F.lit("bad_prices"))
    for f in CARD_FIELDS:
        reason = reason.when(priced & F.col(f"absent_{f}"), F.lit(f"missing_{f}"))
    return reason.when(priced & F.col("usd").isNull(), F.lit("bad_usd"))


def absent_fields(df: DataFrame) -> Column:
    """Absent card keys, in field order; empty when none."""
    flagged = F.array(*[F.when(F.col(f"absent_{f}"), F.lit(f)) for f in CARD_FIELDS])
    return F.filter(flagged, lambda x: x.isNotNull())


def scan_cards(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Every card object (all landings) decoded, with its file's snapshot_id."""
    files = landed.select("file_id", "snapshot_id")
    df = decode_cards(objects.join(files, "file_id", "left"))
    obj = F.col("is_object")
    return df.select(
        "file_id", "pos", "snapshot_id", "is_object", *CARD_FIELDS,
        F.when(obj, absent_fields(df)).alias("absent_fields"),
        "prices_kind", "usd_text")


def extract_price(objects: DataFrame) -> DataFrame:
    """The ``prices.usd`` text of every object that is one JSON object."""
    return (decode_cards(objects).where("is_object")
            .select("file_id", "pos", "usd_text"))


def filter_priced(objects: DataFrame) -> DataFrame:
    """Objects with a USD price text, before the text is checked."""
    return extract_price(objects).where(F.col("usd_text").isNotNull())


def parse_price(objects: DataFrame) -> DataFrame:
    """Each priced object's price as a double, with ``valid`` telling if the text was a price."""
    df = decode_cards(objects).where("is_object AND priced")
    return df.select("file_id", "pos", "usd_text", "usd", F.col("usd").isNotNull().alias("valid"))


def require_fields(objects: DataFrame) -> DataFrame:
    """Priced objects that lack one of the required keys, with the absent keys in order."""
    df = decode_cards(objects).where("is_object AND priced")
    df = df.withColumn("missing", absent_fields(df))
    return (df.where(F.size("missing") > 0)
            .select("file_id", "pos", "missing", F.col("missing")[0].alias("first")))
