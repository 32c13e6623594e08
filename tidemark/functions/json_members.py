"""Reading members of JSON bodies without losing the absent/null difference.

Bodies are parsed once with ``from_json`` into a struct of VARIANT members.
For a member ``m`` of that struct:

* SQL NULL            the key is absent;
* variant null        the key is present with JSON null;
* any other variant   the value, whose type ``schema_of_variant`` names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


END = "end"  # the text that marks the object put behind each body


def parse_objects(body: Column, members: T.StructType) -> Column:
    """The objects of ``[body, end mark]``, as an array of structs; null if that isn't valid JSON.

    A body that is one JSON object gives exactly two structs, the second of which is the mark.  A body that
    closes the array itself, holds several objects or is cut off never does.  One parse thus tells
    both the members and whether the body is whole.
    """
    fields = [f for f in members.fields if f.name != "_corrupt_record"] + [T.StructField("_probe", T.StringType())]
    return F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"_probe":"{END}"}}]')), T.ArrayType(T.StructType(fields)))


def is_one_object(objects: Column) -> Column:
    """Whether ``parse_objects`` found one JSON object and nothing else, white space aside."""
    kinds = F.transform(objects, lambda o: F.when(o.isNull(), "none").otherwise(F.coalesce(o["_probe"], F.lit("object"))))
    return F.coalesce(kinds == F.array(F.lit("object"), F.lit(END)), F.lit(False))


def one_object(objects: Column) -> Column:
    """The struct of a body that is one JSON object, null for any other body."""
    return F.when(is_one_object(objects), F.get(objects, F.lit(0)))


def body_is_object(body: Column) -> Column:
    """True when the body is one complete JSON object, white space around it aside; no member is decoded."""
    return is_one_object(parse_objects(body, T.StructType()))


def vtype(v: Column) -> Column:
    """Variant type name, e.g. STRING, DOUBLE, DECIMAL(3,2), OBJECT<...>; null for SQL NULL."""
    return F.schema_of_variant(v)


def is_present_null(v: Column) -> Column:
    """The key is present and holds JSON null."""
    return v.isNotNull() & F.is_variant_null(v)


def string_member(v: Column) -> Column:
    """The member's text when it is a JSON string; null when absent, null or of another type."""
    return F.when(vtype(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def is_object_variant(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def literal_text(v: Column) -> Column:
    """A string as is, any other JSON value as its JSON text; null for absent or JSON null."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(vtype(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))
