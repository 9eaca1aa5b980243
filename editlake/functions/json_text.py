"""Strict parsing and manipulation of untrusted JSON, built on ``from_json``.

``from_json`` alone is too permissive for a dirty feed: it returns partial results for a document truncated
inside a nested object, cannot distinguish ``"4"`` from ``4`` in a string column, and ignores everything after
the first value. These helpers handle those cases without leaving the JVM.

Several of them operate on *marked* JSON, in which every string literal is prefixed with ``~``. When marked
JSON is parsed as a map of strings, the first character of each value identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from editlake.functions.binding import evaluate_once
from editlake.schemas import LONG, STRING, columns

PARSE_ERROR_FIELD = "defect"
EMPTY = "empty"
MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": PARSE_ERROR_FIELD,
}
_STRING_MARKER = "~"
# Matches a string after its opening quote. The closing quote is optional so truncated input is scanned only once.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into ``schema`` plus an error field for :func:`classify_parse_error`.

    The result is never null. A member with a type mismatch becomes null without affecting the others, and
    duplicate keys keep their last value. Input that is not an object yields all-null data fields; trailing text
    after a complete object is ignored. Valid documents are parsed once. Only those flagged as corrupt are
    validated and parsed again.
    """
    parse_schema = columns(schema, **{PARSE_ERROR_FIELD: STRING})

    def reparse_if_corrupt(parsed: Column) -> Column:
        # EMPTY and MALFORMED are invalid JSON, so parsing either yields nulls and stores it in the error field.
        cleaned = _unmark_strings(
            _deduplicate_keys(_mark_strings(text), _schema_depth(schema))
        )
        retry_input = F.when(parsed.isNull(), EMPTY).otherwise(
            F.coalesce(cleaned, F.lit(MALFORMED))
        )
        is_valid = parsed.isNotNull() & parsed[PARSE_ERROR_FIELD].isNull()
        return F.when(is_valid, parsed).otherwise(
            F.from_json(retry_input, parse_schema, _CORRUPT_RECORD_OPTIONS)
        )

    return evaluate_once(
        F.from_json(text, parse_schema, _CORRUPT_RECORD_OPTIONS), reparse_if_corrupt
    )


def classify_parse_error(error_field: Column) -> Column:
    """Classify the error field from :func:`parse_object` as EMPTY, MALFORMED or WRONG_TYPE, or null if valid."""
    return F.when(~error_field.isin(EMPTY, MALFORMED), WRONG_TYPE).otherwise(
        error_field
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def may_contain_word(text: Column, word: str) -> Column:
    """Check whether JSON text may contain a string equal to ``word``, which must use only the letters a to z.

    Use this as a prefilter to avoid parsing when searching for rare events. Text with an escaped letter always passes.
    """
    return (
        text.contains(f'"{word}"') | text.contains(r"\u006") | text.contains(r"\u007")
    )


def is_single_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, ignoring surrounding whitespace.

    The text is wrapped in an array, followed by its own hash as a sentinel. The sentinel is parsed as the
    second element only if the value is complete and has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def extract_members(text: Column, *keys: str) -> Column:
    """Extract ``keys`` as variants from text that is exactly one JSON object. Missing members are null.

    This takes one parse, whereas :func:`is_single_value` and :func:`members` take three passes. The text is wrapped
    in an array between two sentinels containing its hash; both parse correctly only if it is one complete value.
    The result is null for any other input, or if a member has duplicate keys, which a variant cannot represent.
    """
    sentinel = F.xxhash64(text)
    sentinel_json = F.concat(F.lit('{"seal":'), sentinel.cast("string"), F.lit("}"))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    item_schema = columns(seal=LONG, **dict.fromkeys(keys, VariantType()))

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        sentinels_match = (
            (F.size(items) == 3)
            & (F.get(items, 0)["seal"] == sentinel)
            & (F.get(items, 2)["seal"] == sentinel)
        )
        return F.when(parsed[PARSE_ERROR_FIELD].isNull() & sentinels_match, items[1])

    schema = columns(items=ArrayType(item_schema), **{PARSE_ERROR_FIELD: STRING})
    return evaluate_once(
        F.from_json(wrapped, schema, _CORRUPT_RECORD_OPTIONS), unwrap_if_valid
    )


def members(text: Column) -> Column:
    """Return a JSON object's top-level members, keeping the last value per key, or null for any other input.

    Access the array elements with :func:`member_name`, :func:`member_type` and :func:`member_string`.
    """
    return _parse_unique_members(_mark_strings(text))


def find_member(object_members: Column, key: str) -> Column:
    """Return the member with the given ``key``, or null if it is missing."""
    return F.get(
        F.filter(object_members, lambda member: member["key"] == _STRING_MARKER + key),
        0,
    )


def member_name(member: Column) -> Column:
    """Return a member's key without the string marker."""
    return F.substr(member["key"], F.lit(2))


def member_type(member: Column) -> Column:
    """Return a member's JSON type: string, object, array, boolean, null or number."""
    value = member["value"]
    return (
        F.when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNull(), "null")
        .otherwise("number")
    )


def member_string(member: Column) -> Column:
    """Return a member's value if it is a JSON string, otherwise null."""
    return F.when(
        member["value"].startswith(_STRING_MARKER), F.substr(member["value"], F.lit(2))
    )


def without_member(text: Column, key: str) -> Column:
    """Parse the JSON object ``text`` and reserialize it without any occurrence of the top-level ``key``."""
    return _unmark_strings(
        _serialize_object(
            F.filter(
                members(text), lambda member: member["key"] != _STRING_MARKER + key
            )
        )
    )


def append_member(text: Column, key: str, value: Column) -> Column:
    """Insert a string member before the closing brace of the JSON object ``text``. It must not require escaping.

    Existing members are preserved verbatim. The text is sliced as bytes to avoid counting characters.
    """
    brace_offset = (
        F.octet_length(text) - F.octet_length(F.substring_index(text, "}", -1)) - 1
    )
    prefix = F.substr(text.cast("binary"), F.lit(1), brace_offset).cast("string")
    comma = F.when(text.contains('"'), ",").otherwise("")
    return F.concat(prefix, comma, F.lit(f'"{key}":"'), value, F.lit('"}'))


def _mark_strings(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')


def _unmark_strings(marked_json: Column) -> Column:
    return F.regexp_replace(
        marked_json, f'"{_STRING_MARKER}?{_STRING_TAIL_PATTERN}', '"$1'
    )


def _parse_unique_members(marked_json: Column) -> Column:
    def keep_last_per_key(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        entries = F.map_entries(parsed)
        deduplicated = F.filter(
            entries,
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    return evaluate_once(
        F.from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS),
        keep_last_per_key,
    )


def _deduplicate_keys(marked_json: Column, depth: int) -> Column:
    return _serialize_object(_parse_unique_members(marked_json), depth)


def _serialize_object(object_members: Column, depth: int = 1) -> Column:
    """Serialize members as a marked JSON object, with keys deduplicated down to ``depth`` levels."""

    def serialize_member(member: Column) -> Column:
        value = member["value"]
        serialized = F.when(value.isNull(), "null").when(
            value.startswith(_STRING_MARKER), _quote(value)
        )
        if depth > 1:
            serialized = serialized.when(
                value.startswith("{"), _deduplicate_keys(value, depth - 1)
            )
        return F.concat_ws(":", _quote(member["key"]), serialized.otherwise(value))

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(object_members, serialize_member), ","),
        F.lit("}"),
    )


def _quote(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _schema_depth(schema: StructType) -> int:
    nested_depths = [
        _schema_depth(field.dataType)
        for field in schema
        if isinstance(field.dataType, StructType)
    ]
    return 1 + max(nested_depths, default=0)
