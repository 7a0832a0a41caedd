"""Reading typed values out of feed text.

The feeds deliver every field as text. These helpers turn the text into typed
columns without ever failing a task: anything unreadable becomes NULL, so a
rule can reject the row with a reason instead.

* Integers are the trimmed text of a whole decimal number: ``12``, ``-1`` and
  ``12.0`` read as integers; ``2.7``, ``abc`` and ``+3`` do not.
* Decimals are the trimmed text of an optionally ``-``-signed plain decimal
  (no thousands separators, ``+``, currency signs or letters), rounded half
  away from zero to the target scale, NULL when out of the type's range.
* Timestamps are the trimmed ``YYYY-MM-DD`` + ``T`` or one space +
  ``HH:MM:SS`` with an optional fraction, read as UTC whatever the session
  time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.functions.text import strip_space

INTEGER_TEXT = r"^-?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def is_integer_text(c: Column) -> Column:
    """True when the trimmed text is a whole decimal number (NULL for NULL)."""
    return strip_space(c).rlike(INTEGER_TEXT)


def parse_integer(c: Column, data_type: str = "bigint") -> Column:
    """Whole-number text to ``data_type``; NULL when not whole or out of range."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("decimal(38,0)").try_cast(data_type))


def parse_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``, rounded half away from zero."""
    t = strip_space(c)
    exact = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(DECIMAL_TEXT), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(c: Column) -> Column:
    """ISO-8601 date-time text without offset, read as UTC; NULL when unreadable."""
    t = strip_space(c)
    as_utc = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z"))
    return F.when(t.rlike(TIMESTAMP_TEXT), as_utc.try_cast("timestamp"))


def json_value(c: Column) -> Column:
    """Strict JSON text to a VARIANT; NULL for NULL or invalid JSON."""
    return F.try_parse_json(c)


# Strict JSON reading for ``from_json``: double-quoted names and strings only,
# no NaN/Infinity; a malformed text lands in the corrupt-record column.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
}


def is_json_object(c: Column) -> Column:
    """Whether the text is one whole JSON object; NULL when the text is NULL.

    The JSON readers ignore what follows a value. The text is therefore read as
    the first of two array elements, the second being a hash of the text: only
    if both come back did the first end where the text ends.
    """
    mark = F.xxhash64(c).cast("string")
    items = F.from_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)) == mark) & c.rlike(r"^\s*\{")
    return F.when(c.isNotNull(), F.coalesce(whole, F.lit(False)))


def json_string_field(text: Column, key: str) -> Column:
    """String value of a top-level key of a text that is a JSON object; NULL if absent or not a string.

    Objects that repeat a key are read with ``from_json`` instead of the
    VARIANT path.
    """
    v = json_value(text)
    field = F.variant_get(v, f"$.{key}", "variant")
    from_variant = F.when(F.schema_of_variant(field) == F.lit("STRING"), F.variant_get(v, f"$.{key}", "string"))
    fallback = F.from_json(text, f"`{key}` string", STRICT_JSON_OPTIONS)[key]
    return F.when(v.isNotNull(), from_variant).otherwise(fallback)


def json_object_text(fields: dict[str, Column]) -> Column:
    """JSON object text with the given keys, in order; NULL values are left out."""
    return F.to_json(F.struct(*[value.alias(key) for key, value in fields.items()]))


def address_json(street: Column, city: Column, state: Column, postal_code: Column, country: Column) -> Column:
    """An address as the feed's JSON object text (keys street, city, state, postalCode, country)."""
    return json_object_text({"street": street, "city": city, "state": state, "postalCode": postal_code,
                             "country": country})
