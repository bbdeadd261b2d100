"""Decoding raw change messages: bytes to text, text to JSON fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The name of a field that no record has.
END = "__end_of_record"


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD.

    ``decode`` would fail the task on one bad byte; ``make_valid_utf8`` repairs
    the text instead, so a single damaged record cannot stop an ingest.
    """
    return F.make_valid_utf8(value.cast("string"))


def parse_record(text: Column, schema: str) -> Column:
    """Parse flat JSON text into a struct with the given DDL schema.

    A field whose JSON value does not fit its type is null while the other
    fields keep their values; unknown fields are ignored.  Null unless the text
    is one complete JSON object.
    """
    return F.get(complete_records(text, schema), F.lit(0))["record"]


def complete_records(text: Column, schema: str) -> Column:
    """One JSON object as an array of one struct with the field ``record``; else an empty array.

    The parser stops at the end of the first value and reads what it can of
    broken text.  So the text is parsed as the first of two elements of an array:
    only a single complete object leaves exactly it and the end mark behind it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END}":1}}]'))
    parsed = F.from_json(wrapped, f"array<struct<{schema}, `{END}` int>>", strict)
    first, last = (lambda found, k=k: F.get(found, F.lit(k)) for k in (0, 1))
    # The parse is named once, so that it runs once.
    single = F.transform(F.array(parsed), lambda found: F.when(
        (F.size(found) == 2) & (last(found)[END] == 1) & first(found).isNotNull(), F.struct(first(found).alias("record"))))
    return F.filter(single, lambda one: one.isNotNull() & ~text.contains(END))


def is_json_object(text: Column) -> Column:
    """Whether the text is one complete JSON object (false for arrays, scalars,
    truncated or invalid text, and null)."""
    return F.size(complete_records(text, "`__any` string")) > 0


def json_number_literal(text: Column, name: str) -> Column:
    """The literal text of a top-level JSON number field, or null.

    ``from_json`` re-renders numbers read into a string field through a double
    (``100.10`` becomes ``100.1``); this recovers the characters as sent.
    """
    pattern = r'"' + name + r'"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]'
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found)


def field_text(text: Column, parsed: Column, name: str) -> Column:
    """A JSON field as text: a string's content or a number's literal text.

    ``parsed`` is the field as ``from_json`` read it into a string.  A quoted
    value (the common case) is taken as parsed after a plain substring test;
    only an unquoted value is looked up in ``text`` by pattern, and its exact
    spelling is used when it has the same numeric value as ``parsed``.
    """
    quoted = text.contains(f'"{name}":"')
    literal = json_number_literal(text, name)
    same = literal.try_cast("double") == parsed.try_cast("double")
    return (F.when(parsed.isNull() | quoted, parsed)
             .when(same, literal)
             .otherwise(parsed))
