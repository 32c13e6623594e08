"""The USD price rules.

A price text is valid when it looks like a plain decimal number, optionally
signed, with an optional exponent and surrounding white space, and when its
value is finite.  Spark's own cast accepts more (``1.5d``, hex floats), and
Python's ``float`` accepts ``nan``, ``inf`` and ``1_000``; all of these are
rejected here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json_members import vtype

# Plain decimal number with optional sign, exponent and surrounding white space.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_MAX = 1.7976931348623157e308


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(_MAX))


def price_text_value(text: Column) -> Column:
    """Double value of a price text that looks like a number; may be infinite (check with is_finite)."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def parse_price_text(text: Column) -> Column:
    """Double value of a price text, or null when the text is malformed or not finite.

    Prefer ``price_text_value`` followed by ``is_finite`` on the resulting
    column in plans, so the cast is evaluated once.
    """
    value = price_text_value(text)
    return F.when(is_finite(value), value)


def is_number_type(t: Column) -> Column:
    """Variant type names of JSON numbers."""
    return (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | t.startswith("DECIMAL"))


def parse_price_variant(usd: Column) -> Column:
    """Double value of a ``usd`` member: a finite JSON number, or a valid price string.

    Booleans, objects, arrays and malformed or non-finite strings give null.
    """
    t = vtype(usd)
    as_text = parse_price_text(F.variant_get(usd, "$", "string"))
    as_number = F.try_variant_get(usd, "$", "double")
    return (F.when(t == F.lit("STRING"), as_text)
            .when(is_number_type(t), F.when(is_finite(as_number), as_number)))
