"""Strict JSON parsing and editing with built-in functions."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    from_json,
    json_object_keys,
    least,
    left,
    length,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from skyledger.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_SENTINEL_KEYS = [uuid4().hex, uuid4().hex]
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TOKEN = _STRING_LITERAL + r'|[\[\]{},]|[^\[\]{},"]++'
_WHITESPACE = " \t\r\n"


def parse_fields(text: Column | str, schema: str) -> Column:
    """Parse the fields of ``schema`` from text already known to be a single JSON object."""
    # Setting any option stops Catalyst from splitting this into one parse per field.
    return from_json(text, schema, {"mode": "PERMISSIVE"})


def parse_strict(text: Column | str, value_type: str) -> Column:
    """Parse ``text`` as ``value_type``, returning null unless it is exactly one such value.

    ``from_json`` stops after the first value and ignores the rest. Wrapping the text between two
    random sentinel keys forces a full parse, which detects trailing garbage or a second value.
    """
    start_key, end_key = _SENTINEL_KEYS
    wrapped = concat(
        lit(f'{{"frame":{{"{start_key}":'), text, lit(f',"{end_key}":null}}}}')
    )
    schema = f"frame MAP<STRING, {value_type}>, rejected STRING"

    def unwrap_value(parsed: Column) -> Column:
        is_valid = parsed["rejected"].isNull() & (
            map_keys(parsed["frame"]) == lit(_SENTINEL_KEYS)
        )
        return when(is_valid, parsed["frame"][start_key])

    return let(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_value)


def is_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON object. Never returns null."""
    return parse_strict(text, "STRUCT<>").isNotNull()


def upsert_member(json_col: str, key: str, value_json: Column) -> Column:
    """Return the JSON object in ``json_col`` with ``key`` set to ``value_json``.

    Existing members with that key are removed, and the new one is inserted before the closing
    brace. All other members keep their original formatting.
    """

    def add_braces(members: Column) -> Column:
        return concat(lit("{"), members, lit("}"))

    def has_key(json_object: Column) -> Column:
        return array_contains(json_object_keys(json_object), key)

    others = F.filter(
        _split_raw_members(json_col), lambda member: ~has_key(add_braces(member))
    )
    base = coalesce(
        when(has_key(col(json_col)), add_braces(array_join(others, ","))), json_col
    )

    def append_member(trimmed: Column) -> Column:
        separator = when(trimmed.rlike(r"^\{\s*\}"), "").otherwise(",")
        prefix = left(trimmed, length(trimmed) - 1)
        return concat(prefix, separator, lit(f'"{key}":'), value_json, lit("}"))

    return let(btrim(base, lit(_WHITESPACE)), append_member)


def _split_raw_members(json_col: str) -> Column:
    """Split a JSON object into the raw text of its top-level members by tracking nesting depth."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_boundary = (least(state["depth"], depth) == 0) | (token == ",") & (
            depth == 1
        )
        bounds = when(is_boundary, array_append(state["borders"], state["place"]))
        return struct(
            depth.alias("depth"),
            (state["place"] + 1).alias("place"),
            bounds.otherwise(state["borders"]).alias("borders"),
        )

    def extract_members(tokens: Column) -> Column:
        def split_at(bounds: Column) -> Column:
            def join_member_tokens(end: Column, i: Column) -> Column:
                return concat_ws(
                    "", F.slice(tokens, bounds[i] + 1, end - bounds[i] - 1)
                )

            return transform(F.slice(bounds, 2, size(bounds)), join_member_tokens)

        initial = expr(
            "struct(0 AS depth, 1 AS place, CAST(array() AS ARRAY<INT>) AS borders)"
        )
        return let(aggregate(tokens, initial, scan_token)["borders"], split_at)

    trimmed = btrim(json_col, lit(_WHITESPACE))
    return let(regexp_extract_all(trimmed, lit(_TOKEN), 0), extract_members)


def infer_field_types(json_col: str) -> Column:
    """Return (field, json_type) pairs for an object's top two levels, or null for a non-object.

    Parsed as a map of strings, "12" and 12 are indistinguishable. Every string literal is therefore
    prefixed with ``$`` first, so that the first character of a value identifies its type.
    """
    prefixed_json = regexp_replace(json_col, _STRING_LITERAL, r'"\$$1"')

    def describe_field(name: Column, value: Column) -> Column:
        first_char = substring(value, 1, 1)
        json_type = (
            when(value.isNull(), "null")
            .when(first_char == "$", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(name.alias("field"), json_type.alias("json_type"))

    def unprefix_key(member: Column) -> Column:
        return substr(member["key"], lit(2))

    def describe_with_children(parent: Column) -> Column:
        name = unprefix_key(parent)
        value = parent["value"]
        nested = when(value.startswith("{"), value).otherwise("{}")
        children = transform(
            _deduplicate_members(parse_fields(nested, "MAP<STRING, STRING>")),
            lambda child: describe_field(
                concat_ws(".", name, unprefix_key(child)), child["value"]
            ),
        )
        return array_append(children, describe_field(name, value))

    members = _deduplicate_members(parse_strict(prefixed_json, "MAP<STRING, STRING>"))
    return array_distinct(flatten(transform(members, describe_with_children)))


def _deduplicate_members(parsed_object: Column) -> Column:
    """Return the entries of a parsed object, keeping the last occurrence of each key."""

    def keep_last_per_key(members: Column) -> Column:
        keys = reverse(map_keys(members))
        entries = reverse(map_entries(members))
        return when(size(array_distinct(keys)) == size(members), entries).otherwise(
            F.filter(
                entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
            )
        )

    return let(parsed_object, keep_last_per_key)
