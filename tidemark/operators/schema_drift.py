"""Changes in the structure of card objects from one snapshot to the next.

Only the structure of a card matters, so values are first reduced to placeholders.  Cards then fall into a
few different skeletons per snapshot, which are counted in one pass.  All further work is on these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.snapshot import counted_objects, good_snapshot_objects

CHARS = r'(?:[^"\\]|\\.)*+'


def skeleton(body: Column) -> Column:
    """A JSON text with its texts emptied and its numbers cut to one digit; names of members stay."""
    texts = F.regexp_replace(body, rf'(?s)("{CHARS}"\s*:)|(")({CHARS})(")', "$1$2$4")
    return F.regexp_replace(texts, rf'(?s)("{CHARS}")|-?(\d)[\d.eE+-]*', "$1$2")


def json_type(value: Column) -> Column:
    """array, boolean, null, number, object or string."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    return F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in named.items()], F.lit("number"))


def member_types(objects: DataFrame, landed: DataFrame, folder: str) -> DataFrame:
    """``snapshot_id``, ``path`` and the sorted ``types`` found there, "absent" included, of all good snapshots.

    The path of the objects themselves is empty.  Nested values are opened level by level; each level is stored
    in ``folder``.
    """
    spark = objects.sparkSession
    cards = good_snapshot_objects(counted_objects(objects, landed))
    value = F.try_parse_json("text")
    (cards.groupBy("snapshot_id", skeleton(F.col("body")).alias("text")).agg(F.count(F.lit(1)).alias("n"))
     .select("snapshot_id", F.lit(None).cast("string").alias("above"), F.lit("").alias("path"), value.alias("value"), "n")
     .withColumn("type", json_type(F.col("value"))).write.parquet(f"{folder}/level-0"))
    levels = [spark.read.parquet(f"{folder}/level-0")]
    while not (nested := levels[-1].where("type IN ('object', 'array')")).isEmpty():
        opened = nested.select("snapshot_id", F.col("path").alias("above"), "type", F.col("value").alias("outer_value"), "n").lateralJoin(
            spark.tvf.variant_explode(F.col("outer_value").outer()))
        named = F.when(F.col("type") == "object", F.col("key")).otherwise("[]")
        (opened.select("snapshot_id", F.when(F.col("type") == "object", F.col("above")).alias("above"),
                       F.concat("above", F.lit("/"), named).alias("path"), "value", "n")
         .withColumn("type", json_type(F.col("value"))).write.parquet(f"{folder}/level-{len(levels)}"))
        levels.append(spark.read.parquet(f"{folder}/level-{len(levels)}"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    places = found.groupBy("snapshot_id", "path").agg(
        F.max("above").alias("above"), F.collect_set("type").alias("types"), F.sum(F.when(F.col("above").isNotNull(), F.col("n"))).alias("members"),
        F.sum(F.when(F.col("type") == "object", F.col("n"))).alias("objects"))
    around = places.select("snapshot_id", F.col("path").alias("above"), F.col("objects").alias("around"))
    lacking = F.when(F.col("around") > F.col("members"), F.array(F.lit("absent"))).otherwise(F.array().cast("array<string>"))
    return places.join(around, ["snapshot_id", "above"], "left").select(
        "snapshot_id", "path", F.array_sort(F.concat("types", lacking)).alias("types"))


def schema_drift(objects: DataFrame, landed: DataFrame, folder: str) -> DataFrame:
    """Members that appeared, vanished or changed their types since the snapshot before."""
    types = member_types(objects, landed, folder)
    # one row per snapshot, so a single ordered window is small
    order = types.select("snapshot_id").distinct().withColumn("next_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id")))
    old = types.join(order.where("next_id IS NOT NULL"), "snapshot_id").select(
        F.col("next_id").alias("snapshot_id"), "path", F.col("types").alias("old_types"))
    later = order.where("next_id IS NOT NULL").select(F.col("next_id").alias("snapshot_id"))
    new = types.join(later, "snapshot_id", "left_semi").withColumnRenamed("types", "new_types")
    none = F.array().cast("array<string>")
    both = old.join(new, ["snapshot_id", "path"], "full").select(
        "snapshot_id", "path", F.coalesce("old_types", none).alias("old_types"), F.coalesce("new_types", none).alias("new_types"))
    change = F.when(F.size("old_types") == 0, "appeared").when(F.size("new_types") == 0, "vanished").otherwise("retyped")
    return both.where("old_types != new_types").select("snapshot_id", "path", change.alias("change"), "old_types", "new_types")
