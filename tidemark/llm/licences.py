"""Find licence texts and notices by looking up canonical digests.

A text is brought to a canonical form: lower case, one spelling where English has
several, no copyright lines, no punctuation and single spaces.  Its digest is then
joined with the digests of known texts in the same form.  The whole document is
looked up, and so is each of its lines, which finds short notices.  Where the first
words of a longer licence text stand inside a document, as many words from there on
are looked up as the known texts with that opening have.  Built-in functions only.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.licence_texts import KNOWN_TEXTS

# Spellings that licence texts use for the same word: (other, kept).
SPELLINGS = [
    ("licenc", "licens"), ("favour", "favor"), ("organis", "organiz"), ("authoris", "authoriz"), ("recognis", "recogniz"),
    ("acknowledgement", "acknowledgment"), ("merchantib", "merchantab"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("sub licens", "sublicens"), ("copyright owner", "copyright holder"),
    ("http www", "https www"),
]
OPENING, LEAST_WORDS = 4, 20  # words that tell where a text may begin, and that a text inside another must have
COPYRIGHT_LINE = r"^[\s/*#;.-]*(copyright\s*(\(c\)|©|\d)|©|\(c\)\s|all rights reserved).*"


def bare_lines(text: Column) -> Column:
    """Each line in lower case, its words parted by single spaces; a copyright line becomes empty."""
    return F.transform(F.split(F.lower(text), "\n"), lambda line: F.trim(
        F.regexp_replace(F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(line), r"[^\p{L}\p{N}]+", " ")))


def one_spelling(plain: Column) -> Column:
    for other, kept in SPELLINGS:
        plain = F.replace(plain, F.lit(other), F.lit(kept))
    return plain


def whole(lines: Column) -> Column:
    """The canonical form of a text from its bare lines."""
    return one_spelling(F.array_join(F.filter(lines, lambda line: line != ""), " "))


def known_digests(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Every known text: ``digest``, ``licence``, its first words (``opening``) and how many it has (``words``).

    Pass ``texts`` to look for others.
    """
    rows = [(name, text) for name, forms in (texts or KNOWN_TEXTS).items() for text in forms]
    known = spark.createDataFrame(rows, "licence string, text string")
    forms = known.select("licence", whole(bare_lines(F.col("text"))).alias("form"))
    return forms.groupBy(F.sha2("form", 256).alias("digest")).agg(
        F.min("licence").alias("licence"), F.min(F.substring_index("form", " ", OPENING)).alias("opening"),
        F.min(F.size(F.split("form", " "))).alias("words"))


def opening_lengths(known: DataFrame) -> dict[str, list[int]]:
    """How many words the longer known texts have, by their opening."""
    lengths: dict[str, list[int]] = {}
    for row in known.where(F.col("words") >= LEAST_WORDS).select("opening", "words").distinct().collect():
        lengths.setdefault(row["opening"], []).append(row["words"])
    return lengths


def texts_inside(words: Column, lengths: dict[str, list[int]]) -> Column:
    """The parts of a canonical text that begin like a known text and are as long as it."""
    sizes = F.create_map(*[x for opening, own in sorted(lengths.items()) for x in (F.lit(opening), F.array(*map(F.lit, sorted(own))))])
    starts = F.filter(F.transform(words, lambda _, i: F.struct(
        (i + 1).alias("at"), F.try_element_at(sizes, F.array_join(F.slice(words, i + 1, F.lit(OPENING)), " ")).alias("sizes"))),
        lambda start: start["sizes"].isNotNull())
    return F.flatten(F.transform(starts, lambda start: F.transform(
        start["sizes"], lambda n: F.array_join(F.slice(words, start["at"], n), " "))))


def scan_licences(docs: DataFrame, known: DataFrame | None = None, text: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """One row for each licence text or notice found.

    Columns: the id column, ``licence``, ``scope`` (``text``: the whole document is that
    text; ``line``: one of its lines is; ``part``: it stands inside the document), ``line``
    (0-based; null but for lines) and ``digest``.  A document that is a single line is
    reported once, as a whole text.  A licence is reported once as a part of a document, and
    not if the whole document is its text.  Null and empty texts, and lines of punctuation
    only, match nothing.  Repeated rows are each reported, but for parts.  Other columns are
    not read.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    lines = docs.where(F.length(text) > 0).select(F.col(id_column).alias("id"), bare_lines(F.col(text)).alias("lines"))
    filled = F.size(F.filter("lines", lambda line: line != ""))
    def candidate(scope, line, form):
        return F.struct(F.lit(scope).alias("scope"), line.cast("int").alias("line"), form.alias("form"))

    none = F.array().cast("array<struct<scope:string,line:int,form:string>>")
    each_line = F.when(filled > 1, F.transform("lines", lambda line, i: candidate("line", i, one_spelling(line))))
    texts = lines.select("id", each_line.alias("each_line"), whole(F.col("lines")).alias("form"))
    # only texts that hold an opening are split into words
    lengths = opening_lengths(known)
    begins = reduce(or_, [F.contains("form", F.lit(opening)) for opening in sorted(lengths)], F.lit(False))
    texts = texts.select("*", F.when(begins, F.split("form", " ")).alias("words"))
    inside = F.transform(texts_inside(F.col("words"), lengths), lambda part: candidate("part", F.lit(None), part)) if lengths else none
    forms = texts.select("id", F.inline(F.concat(
        F.array(candidate("text", F.lit(None), F.col("form"))), F.coalesce("each_line", none), F.coalesce(inside, none)))).where("form != ''")
    hits = forms.select("id", "scope", "line", F.sha2("form", 256).alias("digest")).join(
        F.broadcast(known.select("digest", "licence")), "digest")
    best_first = Window.partitionBy("id", "licence").orderBy(F.col("scope").desc(), "digest")  # text, part, line
    return hits.withColumn("_place", F.row_number().over(best_first)).where((F.col("scope") != "part") | (F.col("_place") == 1)).select(
        F.col("id").alias(id_column), "licence", "scope", "line", "digest")
