"""Exact self-join of texts on the Jaccard similarity of their word n-grams.

Two sets that are similar enough differ in few elements.  So when the universe of
elements is cut into a few more segments than that, both sets hold exactly the same
elements in some segment (pigeonhole).  Each set therefore files the contents of its
segments as signatures, and only sets that share one are compared.

* Sizes are split into bands so wide that partners lie in the same band or the next.
  A set files signatures for its own band and for the one below.
* More segments are cut than can differ, and as many of the emptiest are left out.  Equal
  segments have the same place in that order on both sides, so a pair still shares the
  fullest of them, and nearly empty segments, which unrelated texts share, are never filed.
* Small sets may differ by a single element.  For these a cost estimate decides between
  segments and one-deletion neighbourhoods: the whole set, and the set without each element.
* Equal sets are one node.  Nodes that share a signature are first compared with the
  least and greatest node of it, then with a few other hubs.  Only pairs that are still in different components are
  then compared with each other, behind a bound from 1,024 parity bits.  The last word
  always has the exact intersection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import components
from tidemark.llm.wordbytes import LOWER_ASCII, WHITE, chunks, mix, words
from tidemark.session import work_dir

LANES = 16  # 64-bit words of the parity sketch
SPARE = 3   # one segment is left out for so many that may differ, and at least one
SHARED = 2  # rows that a signature costs further on if unrelated sets share it
HUB_ROUNDS, HUBS = 2, 16  # rounds in which every node is compared with the hubs of so many of its signatures
LARGEST = 1 << 40


@dataclass(frozen=True)
class Plan:
    """How sets of each size band are cut into segments."""
    similarity: int           # in per cent
    first: np.ndarray         # smallest size of each band
    differ: np.ndarray        # elements that linked sets may differ by if the smaller one is in the band
    deletions: np.ndarray     # whether one-deletion neighbourhoods are filed instead of segments


def make_plan(similarity: int, texts: int, common: float = 0.05) -> Plan:
    """Size bands for a similarity, with the cheaper allocation where one difference is possible.

    The cost of a set is the number of signatures it files, plus SHARED rows for each that an
    unrelated set is expected to share, if that has a share ``common`` of its elements.
    """
    first = [1]
    while first[-1] < LARGEST:
        first.append(max(first[-1] + 1, -(-first[-1] * 100 // similarity)))
    low, above = np.array(first), np.array([*first[1:], first[-1] * 2])
    differ = (above - 1) * (100 - similarity) // similarity
    halves = 2 * (1 + np.minimum(SHARED, texts * common ** (low / 3)))
    return Plan(similarity, low, differ, (differ == 1) & (1 + low < halves))


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: (row, 64-bit hash), ordered by row."""
    found = words(LOWER_ASCII[data], offsets)
    n, hashes = len(offsets) - 1, found.hashes()
    count = np.bincount(found.row, minlength=n)
    begin = np.cumsum(count) - count
    grams = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    row = np.repeat(np.arange(n), grams)
    at = np.arange(len(row)) - np.repeat(np.cumsum(grams) - grams, grams) + begin[row]
    value = np.full(len(row), np.uint64(size))
    with np.errstate(over="ignore"):
        for k in range(size):  # a text with fewer words is one n-gram of all of them
            inside = k < count[row]
            value[inside] = mix(value[inside] * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(at + k, len(hashes) - 1)[inside]])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def signatures(row: np.ndarray, value: np.ndarray, count: np.ndarray, plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature) of every set, for its own band and the one below."""
    own = np.searchsorted(plan.first, count, "right") - 1
    tokens, rows, found = mix(value), [], []
    for below in (0, 1):
        band = np.maximum(own - below, 0)
        differ = np.where((count > 0) & (own >= below), plan.differ[band], 0)
        whole = plan.deletions[band] & (differ > 0)
        left_out = np.where((differ > 0) & ~whole, 1 + differ // SPARE, 0)
        cut = np.where(whole, 1, np.where(differ > 0, differ + 1 + left_out, 0))
        start, used = np.cumsum(cut) - cut, cut[row] > 0
        r, t = row[used], tokens[used]
        segment = start[r] + (value[used] % cut[r].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(int(cut.sum()), np.uint64), np.bincount(segment, minlength=int(cut.sum()))
        of = np.repeat(np.arange(len(count)), cut)
        with np.errstate(over="ignore"):
            np.add.at(total, segment, t)
            tag = mix((band[of] * 0x100000001 + np.arange(len(of)) - start[of]).astype(np.uint64) + np.uint64(1))
            signature = mix(total ^ tag)
            fullness = np.minimum(filled, 255).astype(np.uint64) << np.uint64(56) | signature >> np.uint64(8)
            order = np.lexsort((fullness, of))
            filed = order[np.arange(len(of)) - start[of] >= left_out[of]]
            less = whole[r]
            rows += [of[filed], r[less]]
            found += [signature[filed], mix((total[segment[less]] - t[less]) ^ tag[segment[less]])]
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.argsort(rows, kind="stable")
    return rows[order], found[order]


def lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """Values ordered by row as one list for each of ``n`` rows."""
    ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def describe(column: pa.Array, size: int, plan: Plan) -> Iterator[tuple[int, int, list[pa.Array]]]:
    """For each chunk of texts: first row, number of rows, and node, n, sketch and signatures."""
    for first, data, offsets in chunks(column):
        n = len(offsets) - 1
        row, value = shingles(data, offsets, size)
        count = np.bincount(row, minlength=n)
        node, sketch = np.zeros(n, np.uint64), np.zeros((n, LANES), np.uint64)
        with np.errstate(over="ignore"):
            np.add.at(node, row, mix(value ^ np.uint64(0x5851F42D4C957F2D)))
        bit = value >> np.uint64(54)
        np.bitwise_xor.at(sketch, (row, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        parity = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * LANES),
                                          pa.array(sketch.ravel().view(np.int64)))
        yield first, n, [pa.array(mix(node).view(np.int64)), pa.array(count), parity,
                         lists(*signatures(row, value, count, plan), n)]


def bits_apart(a: str, b: str) -> Column:
    """Parity bits in which two sketches differ; never more than the elements in which the sets differ."""
    x, y = F.col(f"{a}.sketch"), F.col(f"{b}.sketch")
    return sum((F.bit_count(x[k].bitwiseXOR(y[k])) for k in range(LANES)), F.lit(0))


def linkable(a: str, b: str, similarity: int) -> Column:
    """False only for pairs that can't link, because too many parity bits differ."""
    return bits_apart(a, b) * (100 + similarity) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - similarity)


def similar_texts(docs: DataFrame, size: int = 5, similarity: int = 80, text: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """Component of every text under the links ``100 * intersection >= similarity * union``.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text's set holds
    its distinct n-grams of ``size`` words, or all its words as one if there are fewer.  One row comes
    out for each that goes in: the id column, ``n_shingles``, ``component_id`` (smallest id
    reachable by links) and ``first_copy`` (smallest id with the same set),
    ``group`` (a number of the component, null without words) and ``row_key``.  Texts without
    words, null ones included, link with nothing and keep their own id.  Repeated rows have
    equal sets and so share a component; a null id never names a component that has others.
    Elements are compared by 64-bit hashes.  Links inside a component are not counted: once two
    texts are known to share one, they are not compared, as only the components are asked for.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join")
    plan = make_plan(similarity, docs.count())
    source = docs.select(F.col(id_column).alias("id"), row_key(text, id_column).alias("row_key"),
                         F.coalesce(text, F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, columns in describe(batch.column(2), size, plan):
                yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).slice(first, n).columns, *columns],
                                                 ["id", "row_key", "node", "n", "sketch", "signatures"])

    source.mapInArrow(run, f"id {id_type}, row_key bigint, node bigint, n bigint, sketch array<bigint>, signatures array<bigint>"
                      ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").where("n > 0")
    nodes = sets.groupBy("node").agg(F.min("id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    filed = sets.select(F.explode("signatures").alias("signature"), "node")
    shared = (filed.groupBy("signature").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high"))
    filed.join(shared, "signature").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    hubs = members.select("node", F.explode(F.array("low", "high")).alias("hub")).where("node != hub")
    pairs = hubs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    near = (pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
            .where(linkable("x", "y", similarity)).select("a", "b"))
    links = verified(near, nodes, source, size, plan, f"{folder}/links")
    found = components(links)

    for turn in range(1, HUB_ROUNDS + 2):
        rest = open_members(members, found, nodes, f"{folder}/open-{turn}")
        late = hub_pairs(rest, turn, similarity) if turn <= HUB_ROUNDS else all_pairs(rest, similarity)
        late_links = verified(late, nodes, source, size, plan, f"{folder}/links-{turn}")
        if not late_links.isEmpty():
            links = links.union(late_links)
            found = components(links)

    classes = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(least, "component").select("node", F.col("first").alias("first_copy"), "component_id",
                                                      F.col("component").alias("group"))
    rows = spark.read.parquet(f"{folder}/sets").select("id", "n", "node", "row_key")
    alone = F.col("n") == 0
    return (rows.join(classes, "node", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.when(alone, F.col("id")).otherwise(F.col("first_copy")).alias("first_copy"), "group", "row_key"))


def row_key(text: str, id_column: str) -> Column:
    """A hash of id and text by which a row is found again; never null."""
    return F.xxhash64(id_column, text)


def one_of_each(docs: DataFrame, size: int = 5, similarity: int = 80, text: str = "text",
                id_column: str = "doc_id") -> DataFrame:
    """Keep one row of each group of linked texts: the smallest id's.

    All columns stay as they are.  Texts without words, null ones included, link with nothing
    and all stay.
    """
    found = similar_texts(docs, size, similarity, text, id_column).where("group is not null")
    kept = (found.groupBy("group").agg(F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), "row_key")).alias("kept"))
            .select(F.col("kept.row_key").alias("kept_key")).distinct())
    wordless = F.coalesce(F.btrim(text, F.lit(WHITE.decode())), F.lit("")) == ""
    keyed = docs.where(~wordless).select(F.struct(*docs.columns).alias("doc"), row_key(text, id_column).alias("kept_key"))
    stays = keyed.join(kept, "kept_key").dropDuplicates(["kept_key"]).select("doc.*")
    return stays.unionByName(docs.where(wordless))


def open_members(members: DataFrame, found: DataFrame, nodes: DataFrame, path: str) -> DataFrame:
    """Members of the signatures that still have more than one component, with their component and sketch."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    divided = (placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x != y").select("signature"))
    rest = placed.join(divided, "signature").join(nodes, "node")
    rest.select("signature", "node", "low", "high", "component", "n", "sketch").write.parquet(path)
    return members.sparkSession.read.parquet(path)


def hub_pairs(rest: DataFrame, turn: int, similarity: int) -> DataFrame:
    """The likeliest pair for any two components, from comparing nodes with the hubs of a few of their signatures.

    Every signature has another hub, drawn by hash, so a group of near copies grows together
    without comparing each with each.
    """
    drawn = Window.partitionBy("node").orderBy(F.xxhash64("signature", F.lit(turn)))
    few = rest.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= HUBS)
    hubs = rest.groupBy("signature").agg(F.min_by(F.struct("node", "component", "n", "sketch"),
                                                  F.xxhash64("node", "signature", F.lit(turn))).alias("y"))
    likely = (few.select("signature", F.struct("node", "component", "n", "sketch").alias("x")).join(hubs, "signature")
              .where((F.col("x.component") != F.col("y.component")) & linkable("x", "y", similarity)))
    ends = F.array_sort(F.array("x.component", "y.component"))
    return (likely.groupBy(ends.alias("ends"))
            .agg(F.min_by(F.struct(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")),
                          bits_apart("x", "y")).alias("pair"))
            .select("pair.a", "pair.b").distinct())


def all_pairs(rest: DataFrame, similarity: int) -> DataFrame:
    """Every pair of different components that shares a signature, may link and wasn't compared with its ends before."""
    x, y = rest.alias("x"), rest.alias("y")
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    compared = F.col("x.node").isin(F.col("x.low"), F.col("x.high")) | F.col("y.node").isin(F.col("x.low"), F.col("x.high"))
    late = x.join(y, (F.col("x.signature") == F.col("y.signature")) & apart & ~compared & linkable("x", "y", similarity))
    return late.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def verified(pairs: DataFrame, nodes: DataFrame, source: DataFrame, size: int, plan: Plan, path: str) -> DataFrame:
    """Keep the pairs whose exact sets are similar enough; the sets of the texts involved are made anew."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{path}-candidates")
    pairs = spark.read.parquet(f"{path}-candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "first"), "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                n = len(offsets) - 1
                row, value = shingles(data, offsets, size)
                node = np.zeros(n, np.uint64)
                with np.errstate(over="ignore"):
                    np.add.at(node, row, mix(value ^ np.uint64(0x5851F42D4C957F2D)))
                yield pa.RecordBatch.from_arrays([pa.array(mix(node).view(np.int64)), lists(row, value, n)],
                                                 ["node", "elements"])

    ids = wanted.select(F.col("first").alias("wanted_id")).distinct()
    exact = (source.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
             .mapInArrow(run, "node bigint, elements array<bigint>").groupBy("node").agg(F.first("elements").alias("elements")))
    exact.write.parquet(f"{path}-elements")
    exact = spark.read.parquet(f"{path}-elements")
    both = (pairs.join(exact.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
            .join(exact.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b"))
    same = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"),
                       F.size(F.array_intersect("x", "y")).alias("same"))
    same.where(F.col("same") * 100 >= (F.col("total") - F.col("same")) * plan.similarity).select("a", "b").write.parquet(path)
    return spark.read.parquet(path)
