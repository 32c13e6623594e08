"""Remove passages that repeat, by overlapping windows of three lines.

Lines longer than ``LONG`` characters are cut behind their clauses first, so that a passage inside a
line is found like one of many lines.  Each part is hashed once, and every three parts in a row
form a window.  A window that occurs more than once in the whole corpus keeps its first
occurrence, in the order of documents and positions.  Later ones are covered, and a
document loses the union of its covered parts.  Built-in functions only.

Only numbers are shuffled to find repeats: two hashes of the window, the document's number and the
position.  Repeated windows are stored before they are joined to all windows, which lets Spark
split the rows of a very frequent one over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_dir

LONG = 160  # characters of a line that is not cut
LEAST = 48  # characters of a window, unless it spans three lines
MARKS = ".!?;:,"
# A short line, or a clause of a long one; with the white space and blank lines that follow.
PART = (rf"(?:\A\s++)?+(?:(?<![^\n])[^\n]{{1,{LONG}}}(?=\n|\z)|[^{MARKS}\n]++(?:[{MARKS}]++(?!\s)[^{MARKS}\n]*+)*+[{MARKS}]*+|[{MARKS}]++)"
        r"(?:(?:[^\S\n]*+\n)++|[^\S\n]*+)")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parts(text: Column) -> Column:
    """A text as an array of lines and clauses, which together are the text (``[text]`` for white space alone)."""
    return F.regexp_extract_all(text, F.lit(PART), F.lit(0))


def windows(text: Column) -> Column:
    """An array of (a, b, at) for a text: two hashes of each window, and the number of its first part.

    A text of one or two parts is a single window.
    """
    hashed = F.transform(parts(text), lambda part: F.struct(
        F.xxhash64(F.rtrim(part, F.lit(" \t\r\n"))).alias("h"), F.length(part).alias("n"), F.endswith(part, F.lit("\n")).alias("ends")))

    def three(found: Column) -> Column:
        def one(at: Column) -> Column:
            x, y, z = (F.get(found, at + k) for k in range(3))
            counts = (x["n"] + y["n"] + z["n"] >= LEAST) | (x["ends"] & y["ends"]) | (F.size(found) < 3)
            return F.when(counts, F.struct(F.xxhash64(x["h"], y["h"], z["h"]).alias("a"), F.hash(x["h"], y["h"], z["h"]).alias("b"),
                                           at.alias("at")))
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - 3, F.lit(0))), one)

    return F.filter(once(hashed, three), lambda window: window.isNotNull())


def number(docs: DataFrame, id_column: str, text: str) -> Column:
    """A number for the order of documents: a whole-number id itself, else a hash of the id, or of the text if there is none."""
    whole = isinstance(docs.schema[id_column].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    own = F.col(id_column).cast("bigint") if whole else F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column))
    return F.coalesce(own, F.xxhash64(text))


def remove_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Return ``docs`` with repeated passages taken out of the text column.

    All columns and rows stay, and ``parts_removed`` is added (in place of a column of that name): how
    many lines, or clauses of long lines, a text has lost.  Blank lines don't count towards a window and go
    with the line before them.  A null text stays null and an empty one stays empty.  Rows that agree
    in id and text are one document and are treated alike; so are, for the order of
    occurrences, rows that share an id only.  Texts of any length are read whole, and an empty table stays empty.
    """
    added, spark = "parts_removed", docs.sparkSession
    names = [c for c in docs.columns if c != added]
    key = [number(docs, id_column, text).alias("doc"), F.hash(text).alias("own")]
    found = docs.where(F.length(text) > 0).select(*key, F.inline(windows(F.col(text))))
    place = F.col("doc").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("at")
    folder = work_dir(spark, "passages")
    (found.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
     .select("a", "b", "first").write.parquet(f"{folder}/repeated"))
    covered = (found.join(spark.read.parquet(f"{folder}/repeated"), ["a", "b"]).where(place != F.col("first"))
               .groupBy("doc", "own").agg(F.collect_set("at").alias("places")))
    keyed = docs.select(*names, *[c.alias(f"_{n}") for c, n in zip(key, ("doc", "own"))])
    hit = covered.select(F.col("doc").alias("_doc"), F.col("own").alias("_own"), F.col("places").alias("_places"))
    joined = keyed.join(hit, ["_doc", "_own"], "left")

    def without(pieces: Column) -> Column:
        gone = F.flatten(F.transform("_places", lambda at: F.sequence(at, at + 2)))
        left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), gone)
        return F.struct(F.array_join(F.transform(left, lambda at: F.get(pieces, at)), "").alias("text"),
                        (F.size(pieces) - F.size(left)).alias("removed"))

    # The generator keeps Spark from computing what is left of a text once for each of its two uses.
    left = F.when(F.col("_places").isNotNull(), once(parts(F.col(text)), without)).otherwise(
        F.struct(F.col(text).alias("text"), F.lit(0).alias("removed")))
    done = joined.select(*names, F.inline(F.array(left)).alias("_text", "_removed"))
    return done.select(*[F.col("_text").alias(c) if c == text else F.col(c) for c in names], F.col("_removed").alias(added))
