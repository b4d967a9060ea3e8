"""Typed access to JSON payloads as Spark ``VARIANT`` values.

Payloads are parsed once with ``try_parse_json``, which rejects repeated
member names and ``NaN`` (both invalid JSON) by returning NULL.  Members are
looked up through a ``map<string, variant>`` view of an object, so the member
name may come from a column (a rule) and a dot in a name stays literal.

Values compare with the payload type system of the metric rules:

* numbers compare by value (``1`` equals ``1.0``); ``true`` equals ``1`` and
  ``false`` equals ``0``;
* a string equals only the identical string;
* JSON null and an absent member are both "null" and equal only null.

:func:`typed` reduces a variant to ``struct<k, num, txt>`` (kind ``n`` for
numbers and booleans, ``s`` for strings, ``z`` for null, ``o`` for objects
and arrays) so that equality is a plain comparison of three fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark type names that schema_of_variant reports for JSON numbers.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL for invalid JSON."""
    return F.try_parse_json(text)


def as_object(v: Column) -> Column:
    """``map<string, variant>`` of a JSON object, NULL for any other value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """``array<variant>`` of a JSON array, NULL for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True for a JSON object; a cast to an empty struct succeeds only for objects."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def get(v: Column, name: str) -> Column:
    """Top-level member ``name`` of a variant object (a dot in the name is literal).

    NULL when ``v`` is not an object or lacks the member; a JSON null member
    is a variant null.
    """
    if any(ch in name for ch in "'\\[]"):
        return member(as_object(v), name)
    return F.try_variant_get(v, f"$['{name}']", "variant")


def member(obj: Column, name) -> Column:
    """Member ``name`` (a column or a literal) of an object map; NULL if absent."""
    name_col = name if isinstance(name, Column) else F.lit(name)
    return F.element_at(obj, name_col)


def type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_null_value(v: Column) -> Column:
    """True for an absent member or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_number(v: Column) -> Column:
    t = type_name(v)
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def is_boolean(v: Column) -> Column:
    return type_name(v) == "BOOLEAN"


def is_string(v: Column) -> Column:
    return type_name(v) == "STRING"


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    """Text of a JSON string (callers check :func:`is_string` first)."""
    return F.try_variant_get(v, "$", "string")


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant."""
    return F.to_json(v)


def is_integral_number(v: Column) -> Column:
    """A JSON number whose value is a whole number (``2`` and ``2.0``)."""
    d = as_double(v)
    return F.coalesce(is_number(v) & (d == F.floor(d)) & (F.abs(d) < F.lit(float("inf"))), F.lit(False))


def integral_value(v: Column) -> Column:
    """A whole JSON number as ``bigint``; NULL otherwise."""
    return F.when(is_integral_number(v), F.try_variant_get(v, "$", "bigint"))


def strict_measure(v: Column) -> Column:
    """Numbers as doubles and booleans as 1.0 / 0.0; NULL for anything else."""
    return (F.when(is_number(v), as_double(v))
             .when(is_boolean(v), as_double(v)))


# A whole string spelling a decimal number: sign, digits, fraction, exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def coerced_measure(v: Column) -> Column:
    """Like :func:`strict_measure`, also accepting strings that spell a number."""
    txt = as_string(v)
    return (F.when(is_number(v) | is_boolean(v), as_double(v))
             .when(is_string(v) & txt.rlike(DECIMAL_TEXT), txt.cast("double")))


def typed(v: Column) -> Column:
    """Comparable ``struct<k, num, txt>`` of a variant (see module docs)."""
    kind = (F.when(is_null_value(v), F.lit("z"))
             .when(is_number(v) | is_boolean(v), F.lit("n"))
             .when(is_string(v), F.lit("s"))
             .otherwise(F.lit("o")))
    # Doubles can't tell large whole numbers apart, so these also compare by their digits.
    large = (kind == "n") & (F.abs(as_double(v)) >= 2.0 ** 53)
    digits = F.try_variant_get(v, "$", "decimal(38,0)").cast("string")
    return F.struct(
        kind.alias("k"),
        F.when(kind == "n", as_double(v)).alias("num"),
        F.when(kind == "s", as_string(v)).when(kind == "o", json_text(v)).when(large, digits).alias("txt"),
    )


def typed_equal(a: Column, b: Column) -> Column:
    """Equality of two :func:`typed` structs; never NULL."""
    return ((a["k"] == b["k"])
            & a["num"].eqNullSafe(b["num"])
            & a["txt"].eqNullSafe(b["txt"]))


def number_text(v: Column) -> Column:
    """A JSON number in plain digits, the same for equal numbers: ``1``, ``1.0`` and ``1e0`` give ``1``.

    Numbers that don't fit into 38 digits keep their JSON text.
    """
    number, text = as_double(v), json_text(v)
    # Only numbers spelled with an exponent are doubles; these have 17 digits at most.
    whole = F.when(number % 1 == 0, F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
    digits = F.when(F.abs(number) < 1, text.try_cast("decimal(38,37)")).otherwise(text.try_cast("decimal(38,18)"))
    plain = F.coalesce(whole, F.when(digits != 0, F.rtrim(digits.cast("string"), F.lit("0"))))
    return F.when(type_name(v).isin(*FLOAT_TYPES), F.coalesce(plain, text)).otherwise(text)


def dimension_text(v: Column) -> Column:
    """Text of a dimension value: strings as they are, numbers by value, others as JSON text."""
    return F.when(is_null_value(v), F.lit(None).cast("string")) \
            .when(is_string(v), as_string(v)) \
            .when(is_number(v), number_text(v)) \
            .otherwise(json_text(v))


def prefix_match(text: Column, pattern: Column) -> Column:
    """True when the Java regex ``pattern`` matches a prefix of ``text``."""
    anchored = F.concat(F.lit("^(?:"), pattern, F.lit(")"))
    return F.coalesce(F.regexp_like(text, anchored), F.lit(False))


def valid_java_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a ``java.util.regex.Pattern``."""
    compiled = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                               F.lit("compile"), pattern)
    return F.coalesce(compiled.isNotNull(), F.lit(False))
