"""Strict JSON reading and the reply-text rules of the scoring model.

Spark's ``try_parse_json`` already rejects duplicate keys, NaN/Infinity,
single quotes, trailing commas and leading zeros, but it stops after the
first JSON value and ignores whatever follows.  ``strict_json`` closes that
gap by parsing the text inside an array with a sentinel after it: extra text
breaks the array.  Text crafted to close the array itself (``...,0]``) is
caught by a second wrapper with a different sentinel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.text import strip_ws

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a variable.

    A one-element ``transform`` binds the value to a lambda variable, so an
    expression can use an expensive input many times without Catalyst
    copying that input into every use (which also keeps plans small when a
    filter is pushed down through the projection that defines it).
    """
    return F.transform(F.array(value), body)[0]


def _sentinel_ok(parsed: Column, path: str, sentinel: int) -> Column:
    return F.try_variant_get(parsed, path, "int") == F.lit(sentinel)


def strict_json(text: Column) -> Column:
    """Parse text holding exactly one JSON value (white space around it allowed).

    Returns a VARIANT, or null when the text is not exactly one strict JSON value.
    """

    def check(t: Column) -> Column:
        first = F.try_parse_json(F.concat(F.lit("["), t, F.lit("\n,0]")))
        # Only text that itself contains ",0]" can close the first wrapper early.
        suspicious = t.rlike(r",\s*0\s*\]")
        second = F.try_parse_json(F.concat(F.lit("[["), t, F.lit("\n,1],2]")))
        confirmed = _sentinel_ok(second, "$[1]", 2) & _sentinel_ok(second, "$[0][1]", 1)
        return let(
            first,
            lambda f: F.when(
                _sentinel_ok(f, "$[1]", 0) & (~suspicious | F.coalesce(confirmed, F.lit(False))),
                F.variant_get(f, "$[0]", "variant"),
            ),
        )

    return let(text, check)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when strictly parsed text is a JSON object.

    A strict parse skips only JSON white space, so the first other character
    tells the value's type: '{' for an object.
    """
    return parsed.isNotNull() & text.rlike(r"^[ \t\r\n]*\{")


def json_type(parsed: Column, path: str) -> Column:
    """Type name of the value at ``path`` (null when absent, 'VOID' for JSON null)."""
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def is_json_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def number_field(parsed: Column, path: str) -> tuple[Column, Column, Column]:
    """(present, is_number, value) of a numeric field of a parsed object."""
    type_name = json_type(parsed, path)
    present = type_name.isNotNull()
    numeric = F.coalesce(is_json_number(type_name), F.lit(False))
    value = F.when(numeric, F.try_variant_get(parsed, path, "double"))
    return present, numeric, value


def string_field(parsed: Column, path: str) -> Column:
    """A string field of a parsed object; null when absent or not a string."""
    return F.when(json_type(parsed, path) == "STRING", F.variant_get(parsed, path, "string"))


def strip_fences(text: Column) -> Column:
    """Cut a verdict out of Markdown fences.

    A lower-case '```json' fence wins: take what follows its first marker up
    to the next '```' (or the end).  Otherwise, with any '```', take what lies
    between the first two markers, or after the only one.  Fenced text is
    trimmed; text without fences is returned unchanged.
    """
    return let(text, _strip_fences)


def _strip_fences(text: Column) -> Column:
    # Markers are taken from the left and never overlap, so four backticks are one marker and a backtick.
    after_json = F.get(F.split(text, "```json", 2), F.lit(1))
    return (
        F.when(text.contains("```json"), strip_ws(F.get(F.split(after_json, "```", 2), F.lit(0))))
        .when(text.contains("```"), strip_ws(F.get(F.split(text, "```", 3), F.lit(1))))
        .otherwise(text)
    )
