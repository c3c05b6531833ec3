"""Strict parsing of JSON objects in string columns.

Spark's JSON functions are too permissive for record validation: they ignore trailing content after
the first value, and they do not distinguish the number 7 from the string "7".
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curblake.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomized per process so that producers cannot forge it.
_END_SENTINEL = f"_end_{secrets.token_hex(6)}"
_TAG = "~"

# A string token. The closing quote is optional to avoid repeatedly rescanning truncated input.
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
_SIMPLE_PAIR = r'"\w+": ?(?:-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|"[\w.-]*")'
_SIMPLE_OBJECT = rf"\A\{{(?:{_SIMPLE_PAIR}(?:, ?{_SIMPLE_PAIR})*+)?\}}\z"


def parse_object(document: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of strings; null unless ``document`` is exactly one JSON object.

    The document is parsed as the first element of an array that ends with a sentinel. The sentinel
    is the second element only if the document has no trailing content other than whitespace.
    """

    def unwrap_if_valid(result: Column) -> Column:
        items = result["items"]
        ends_with_sentinel = (F.size(items) == 2) & F.get(items, 1)[
            _END_SENTINEL
        ].isNotNull()
        return F.when(result["corrupt"].isNull() & ends_with_sentinel, items[0])

    fields = ", ".join(f"`{key}` string" for key in (_END_SENTINEL, *keys))
    wrapped = F.concat(
        F.lit('{"items":['), document, F.lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped, f"items array<struct<{fields}>>, corrupt string", _STRICT_JSON_OPTIONS
    )
    return _bind_once(parsed, unwrap_if_valid)


def is_simple_object(document: Column) -> Column:
    """Check whether a document is a flat, compact object of numbers and simple strings.

    Nearly all payloads qualify. String splitting reads them several times faster than a parser.
    """
    return document.rlike(_SIMPLE_OBJECT)


def is_object(document: Column) -> Column:
    """Check whether a document is exactly one JSON object; null for a null document."""
    return is_simple_object(document) | parse_object(document, []).isNotNull()


def members(document: Column, keys: Sequence[str]) -> Column:
    """Extract top-level ``keys`` as a struct of JSON text; null unless ``document`` is one object.

    Missing keys and JSON nulls yield null. For duplicate keys, the last value is used.
    """

    def extract_value(key: str) -> Column:
        suffix = F.substring_index(document, f'"{key}":', -1)
        value = F.substring_index(F.substring_index(suffix, ",", 1), "}", 1)
        return F.when(document.contains(f'"{key}":'), F.ltrim(value)).alias(key)

    fast_path = F.struct(*map(extract_value, keys))
    return F.when(is_simple_object(document), fast_path).when(
        document.isNotNull(), parse_members(document, keys)
    )


def parse_members(document: Column, keys: Sequence[str]) -> Column:
    """Like :func:`members`, but without the fast path. Numbers keep full precision at any depth."""

    def restore_json_values(parsed: Column) -> Column:
        def restore_value(key: str) -> Column:
            text = parsed["texts"][key]
            is_string = parsed["tagged"][_TAG + key].startswith(_TAG)
            numbers_restored = F.regexp_replace(
                text, f'"?{_END_SENTINEL}([^"]*+)"?', "$1"
            )
            quoted = F.to_json(text.cast("variant"))
            return F.when(is_string, quoted).otherwise(numbers_restored).alias(key)

        return F.when(parsed["tagged"].isNotNull(), F.struct(*map(restore_value, keys)))

    # Parsing strips quotes, so identify strings by parsing a copy in which every string is tagged.
    tagged_copy = F.regexp_replace(document, _STRING, f'"{_TAG}$1')
    # The parser would convert numbers to doubles, so read them as sentinel-prefixed strings.
    numbers_as_text = F.regexp_replace(document, _NEXT_NUMBER, f'$1"{_END_SENTINEL}$2"')
    texts = parse_object(numbers_as_text, keys).alias("texts")
    tagged = parse_object(tagged_copy, [_TAG + key for key in keys]).alias("tagged")
    return _bind_once(F.struct(texts, tagged), restore_json_values)


def may_be_non_string(text: Column) -> Column:
    """Check whether a field from :func:`parse_object` could represent a non-string JSON value."""
    return text.rlike(r'\A(?:[{\["]|(?:true|false|[-+.\deE]+)\z)')


def as_integer(json: Column) -> Column:
    """Parse an optionally quoted 64-bit integer (no decimal point or exponent); null if invalid."""
    return _unquote_if_matches(json, r"-?\d+").try_cast("long")


def as_number(json: Column) -> Column:
    """Parse an optionally quoted finite number; null if invalid."""
    return finite_or_null(
        _unquote_if_matches(json, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?").try_cast(
            "double"
        )
    )


def as_string(json: Column) -> Column:
    """Decode a non-empty JSON string; null for any other value."""
    unquoted = json.substr(F.lit(2), F.length(json) - 2)
    decoded = F.when(json.contains("\\"), F.get_json_object(json, "$")).otherwise(
        unquoted
    )
    return F.when(json.startswith('"') & (json != '""'), decoded)


def _unquote_if_matches(json: Column, pattern: str) -> Column:
    """Unquote strings that match ``pattern``; a cast alone would accept ``1f`` or ``0x1p3``."""
    unquoted = F.regexp_extract(json, rf'\A"({pattern})"\z', 1)
    return F.when(json.startswith('"'), unquoted).otherwise(json)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
