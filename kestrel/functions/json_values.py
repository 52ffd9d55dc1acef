"""Typing values of a JSON field while keeping each value's own type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_field_type(payload: Column | str, field: str) -> Column:
    """JSON type of top-level ``field`` of a JSON object held as text.

    One of 'string', 'integer' (a number without fraction or exponent),
    'decimal' (any other number), 'boolean', 'array', 'object', 'null';
    'missing' when the object lacks the field; 'invalid' when the text is
    null, not JSON, or not an object. Parsing uses Spark's variant type;
    objects with repeated keys count as invalid JSON.
    """
    doc = F.try_parse_json(_col(payload))
    top = F.schema_of_variant(doc)
    v = F.try_variant_get(doc, f"$.{field}", "variant")
    t = F.schema_of_variant(v)
    return (F.when(doc.isNull() | ~top.startswith("OBJECT"), F.lit("invalid"))
            .when(v.isNull(), F.lit("missing"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            # Variant normalizes 26.0 to an integral decimal, so the number's
            # JSON text (which keeps a float token's point or exponent) decides.
            .when(F.get_json_object(_col(payload), f"$.{field}").rlike("^-?[0-9]+$"), F.lit("integer"))
            .otherwise(F.lit("decimal")))


def json_field_string(payload: Column | str, field: str) -> Column:
    """Value of ``field`` when it is a JSON string (quoted numbers stay strings), else null."""
    doc = F.try_parse_json(_col(payload))
    v = F.try_variant_get(doc, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(doc, f"$.{field}", "string"))
