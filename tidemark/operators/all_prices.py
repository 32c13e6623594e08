"""Every price that the catalogue gives for a card: USD, USD foil, euro and tickets.

Each kind of price is judged by itself, so a bad foil price does not cost a card its euro
price.  A card that lacks one of the copied fields is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_members as J
from tidemark.functions.prices import parse_price_variant
from tidemark.operators.snapshot import counted_objects, good_snapshot_objects
from tidemark.schemas import CARD_FIELDS, CARD_PARSE_SCHEMA

PRICE_KINDS = ("usd", "usd_foil", "eur", "tix")


def judged_prices(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per card object and given price, with the ``price`` or the ``reason`` against it.

    A card that is rejected whole gives one row without a kind.  Absent and null prices give none.
    """
    card, prices = F.col("card"), F.col("card")["prices"]
    parsed = good_snapshot_objects(counted_objects(objects, landed)).select(
        "snapshot_id", "file_id", "pos", F.get(J.parse_objects(F.col("body"), CARD_PARSE_SCHEMA), F.lit(0)).alias("card"))
    members = F.array(*[F.struct(F.lit(k).alias("kind"), F.when(
        J.is_object_variant(prices), F.variant_get(prices, f"$.{k}", "variant")).alias("value")) for k in PRICE_KINDS])
    given = F.filter(members, lambda m: m["value"].isNotNull() & ~F.is_variant_null(m["value"]))
    other = prices.isNotNull() & ~F.is_variant_null(prices) & ~J.is_object_variant(prices)
    missing = F.coalesce(*[F.when(card[f].isNull(), F.lit(f"missing_{f}")) for f in CARD_FIELDS])
    cards = parsed.select("snapshot_id", "file_id", "pos", J.string_member(card["id"]).alias("id"), members.alias("members"),
                          given.alias("given"), F.when(other, F.lit("bad_prices")).when(F.size(given) > 0, missing).alias("whole"))
    each = cards.select("snapshot_id", "file_id", "pos", "id", "whole", F.explode(
        F.when(F.col("whole").isNull(), F.col("given")).otherwise(F.slice("members", 1, 1))).alias("m"))
    priced = each.select("snapshot_id", "file_id", "pos", "id", "whole", F.when(F.col("whole").isNull(), F.col("m.kind")).alias("kind"),
                         F.when(F.col("whole").isNull(), parse_price_variant(F.col("m.value"))).alias("price"))
    reason = F.coalesce("whole", F.when(F.col("price").isNull(), F.concat(F.lit("bad_"), F.col("kind"))))
    return priced.select("snapshot_id", "file_id", "pos", "id", "kind", "price", reason.alias("reason"))
