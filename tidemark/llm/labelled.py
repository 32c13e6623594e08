"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """True for documents kept away from training: crc32 of the id as text, modulo ``parts``, is ``part``.

    A null id is never held out.
    """
    rest = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % parts
    return F.coalesce(rest == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int, keep: Column,
                    text: str = "text", id_column: str = "doc_id") -> pa.Table:
    """About ``bound`` labelled texts at most (columns ``text`` and ``label``), chosen by a hash of the id.

    The labels are counted first, so the share that is taken shrinks as they grow and the
    driver never gets more than the bound.  Rows without a label or an id take no part.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull() & keep)
              .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label")))
    total = chosen.count()
    share = int(1_000_000 * min(1.0, bound / max(total, 1)))
    chosen = chosen.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    found = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(
        F.broadcast(chosen), "id")
    return found.orderBy("id").select("text", "label").toArrow()
