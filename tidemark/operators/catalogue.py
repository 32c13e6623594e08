"""The card dimension and changes between consecutive snapshots.

Members of a snapshot are its card objects that are JSON objects with a
string id, in non-corrupt snapshots only.  When an id occurs in several
objects of one snapshot, its representative is the object with the smallest
(file_id, pos).  Consecutive snapshots are paired through a small table of
snapshot ids (one row per run, broadcast), and members are compared with
joins on (snapshot_id, id), which spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cards import reject_reason
from tidemark.operators.snapshot import counted_objects, member_objects, snapshot_health
from tidemark.schemas import CATALOGUE_FIELDS
from tidemark.sources.landings import counted_files

DIFF_FIELDS = ("name", "set", "collector_number", "rarity")


def snapshot_members(objects: DataFrame, landed: DataFrame, extra_fields: bool = False) -> DataFrame:
    """One row per (snapshot_id, id) of non-corrupt snapshots: the representative's fields and ``priced``.

    ``priced`` is true when any object of the id in that snapshot is accepted as a price.
    """
    m = member_objects(objects, landed, include_corrupt=False, extra_fields=extra_fields)
    m = m.withColumn("_accepted", F.col("priced") & reject_reason(m).isNull())
    fields = CATALOGUE_FIELDS if extra_fields else DIFF_FIELDS
    rep = F.min(F.struct("file_id", "pos", *[F.col(f) for f in fields]))
    agg = m.groupBy("snapshot_id", "id").agg(rep.alias("_rep"), F.max(F.col("_accepted").cast("int")).alias("_p"))
    return agg.select("snapshot_id", "id", *[F.col("_rep")[f].alias(f) for f in fields],
                      F.col("_p").cast("boolean").alias("priced"))


def good_snapshots(objects: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed snapshots that aren't corrupt, those without any card included; one row per run."""
    corrupt = snapshot_health(counted_objects(objects, landed)).where("corrupt")
    return counted_files(landed).select("snapshot_id").distinct().join(corrupt, "snapshot_id", "left_anti")


def snapshot_order(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, prev_snapshot_id) of each snapshot; one row per run."""
    return snapshots.withColumn("prev_snapshot_id", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")))


def card_catalogue(members: DataFrame) -> DataFrame:
    """One row per id: each field from the latest snapshot where it is known, first and last snapshot."""
    aggs = [F.max(F.when(F.col(f).isNotNull(), F.struct("snapshot_id", f)))[f].alias(f)
            for f in CATALOGUE_FIELDS]
    return members.groupBy("id").agg(*aggs, F.min("snapshot_id").alias("first_snapshot"),
                                     F.max("snapshot_id").alias("last_snapshot")).select(
        "id", *CATALOGUE_FIELDS, "first_snapshot", "last_snapshot")


def _paired(members: DataFrame, snapshots: DataFrame):
    order = F.broadcast(snapshot_order(snapshots).where(F.col("prev_snapshot_id").isNotNull()))
    cur = members.join(order, "snapshot_id")
    return order, cur


def new_and_dropped_cards(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ids that enter (new) or leave (dropped) between consecutive snapshots."""
    order, cur = _paired(members, snapshots)
    prev = members.select(F.col("snapshot_id").alias("prev_snapshot_id"), "id")
    new = (cur.select("snapshot_id", "prev_snapshot_id", "id")
           .join(prev, ["prev_snapshot_id", "id"], "left_anti").withColumn("change", F.lit("new")))
    old = prev.join(order, "prev_snapshot_id")
    now = members.select("snapshot_id", "id")
    dropped = (old.join(now, ["snapshot_id", "id"], "left_anti")
               .withColumn("change", F.lit("dropped")))
    cols = ("snapshot_id", "prev_snapshot_id", "id", "change")
    return new.select(*cols).unionByName(dropped.select(*cols))


def _both(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    order, cur = _paired(members, snapshots)
    prev = members.select(F.col("snapshot_id").alias("prev_snapshot_id"), "id",
                          *[F.col(c).alias(f"old_{c}") for c in members.columns if c not in ("snapshot_id", "id")])
    return cur.join(prev, ["prev_snapshot_id", "id"])


def price_availability_changes(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ids present in consecutive snapshots whose priced status flips."""
    b = _both(members, snapshots).where(F.col("priced") != F.col("old_priced"))
    return b.select("snapshot_id", "prev_snapshot_id", "id",
                    F.when(F.col("priced"), "gained_price").otherwise("lost_price").alias("change"))


def card_attribute_changes(members: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per id, field and consecutive snapshot pair whose value differs (null differs from text)."""
    b = _both(members, snapshots)
    diffs = F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"old_{f}")),
                             F.struct(F.lit(f).alias("field"), F.col(f"old_{f}").alias("old"),
                                      F.col(f).alias("new"))) for f in DIFF_FIELDS])
    return (b.select("snapshot_id", "id", F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
            .select("snapshot_id", "id", "d.field", "d.old", "d.new"))
