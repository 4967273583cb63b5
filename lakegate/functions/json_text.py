"""Split JSON text of unknown schema into objects and fields, preserving the raw text of each value.

``from_json`` rewrites numbers (an id ``1.50`` becomes ``1.5``), loses the type of a value read as a string and
ignores anything after the first document. This module instead tracks bracket depth outside strings to find object
and value boundaries, and uses Spark's JSON functions to validate each object's syntax and unescape strings. There is
no limit on nesting depth or on the length of numbers, keys and strings.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_size,
    btrim,
    call_function,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    length,
    lit,
    locate,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)

from lakegate.functions.text import MAX_VALUE_BYTES, matches

# Spark's parser accepts control characters and single quotes, so the patterns reject them explicitly.
_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WHITESPACE = r"[ \t\r\n]*+"
# Matches a key-value pair. For an array or object value, the text ends at the opening bracket and only that is captured.
_MEMBER = rf'\G[^"]*+({_STRING}){_WHITESPACE}:{_WHITESPACE}({_STRING}|[^,}} \t\r\n]*+)'

# The three file layouts, matched after every object has been collapsed to "{}".
_EMPTY_OBJECT = rf"{_WHITESPACE}\{{\}}{_WHITESPACE}"
_ARRAY = rf"{_WHITESPACE}\[(?:{_EMPTY_OBJECT}(?:,{_EMPTY_OBJECT})*+|{_WHITESPACE})\]{_WHITESPACE}"
_LINE = r"(?>[ \t\r]*+\{\}[ \t\r]*+|[\p{IsWhite_Space}&&[^\n]]*+)"
_LINES = rf"{_LINE}(?:\n{_LINE})*+"

_PARSER_OPTIONS = {
    **dict.fromkeys(
        ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(MAX_VALUE_BYTES)
    ),
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Finds top-level groups in ``pieces``, the text split after each bracket. If the bracket at index ``place`` is the
# n-th opening bracket, the depth before it is 2 * n - place, so computing depth needs no loop or recursion.
_BRACKET_GROUPS_SQL = """
pieces -> transform(
    array(filter(filter(sequence(0, size(pieces) - 1), place -> {closing}), (place, n) -> place = 2 * n + 1)),
    closes -> zip_with(
        filter(filter(sequence(0, size(pieces) - 1), place -> {opening}), (place, n) -> place = 2 * n),
        zip_with(concat(array(-1), closes), closes, (previous, own) -> named_struct('previous', previous, 'own', own)),
        (opens, ends) -> named_struct(
            'before', array_join(
                slice(pieces, ends.previous + 2, if(ends.own IS NULL, size(pieces), opens) - ends.previous), ''),
            'group', right(get(pieces, opens), 1) || array_join(slice(pieces, opens + 2, ends.own - opens), ''))))[0]
"""


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return get(transform(array(value), func), 0)


def _split_top_level_groups(text: Column, opening: str, closing: str) -> Column:
    """Return each top-level bracketed ``group`` with the text ``before`` it, then the remainder with a null ``group``.

    Every ``before`` ends with one extra character: the opening bracket, or a space for the remainder. That space
    also prevents a remainder containing a malformed string from ending in a bracket.
    """
    brackets = "".join(f"\\{bracket}" for bracket in opening + closing)
    pattern = rf"""(?:[^"'{brackets}]+|{_STRING})*+[{brackets}]|(?s:.++)"""
    pieces = regexp_extract_all(concat(text, lit(" ")), lit(pattern), 0)
    open_sql, close_sql = (
        " OR ".join(f"endswith(pieces[place], '{char}')" for char in chars)
        for chars in (opening, closing)
    )
    groups_sql = _BRACKET_GROUPS_SQL.format(opening=open_sql, closing=close_sql)
    return get(call_function("transform", array(pieces), expr(groups_sql)), 0)


def find_object_boundaries(text: Column) -> Column:
    """Split text at top-level object boundaries, for use by ``objects`` and ``collapse_objects``."""
    return _split_top_level_groups(text, "{", "}")


def objects(boundaries: Column) -> Column:
    """Return the raw text of each top-level object."""
    return F.slice(boundaries["group"], 1, array_size(boundaries) - 1)


def collapse_objects(boundaries: Column) -> Column:
    """Return the text with every top-level object replaced by ``{}``, plus one trailing space."""
    return array_join(boundaries["before"], "}")


def has_multiline_object(raw_objects: Column) -> Column:
    """Check whether any object contains a line break."""
    return exists(raw_objects, lambda text: text.contains("\n"))


def shape(collapsed: Column, raw_objects: Column) -> Column:
    """Classify the layout as ``array``, ``object`` or ``lines``; blank text is ``lines`` and anything else is null."""
    return (
        when(matches(collapsed, _ARRAY), "array")
        .when(matches(collapsed, _EMPTY_OBJECT), "object")
        .when(matches(collapsed, _LINES) & ~has_multiline_object(raw_objects), "lines")
    )


def _extract_nested_values(obj: Column) -> Column:
    """Extract an object's nested arrays and objects, each with the text of the scalar members preceding it."""
    return _split_top_level_groups(substr(obj, lit(2)), "[{", "]}")


def _extract_members(flat_text: Column, group_index: int) -> Column:
    return regexp_extract_all(flat_text, lit(_MEMBER), group_index)


def keys(obj: Column) -> Column:
    """Return an extracted object's unescaped keys in order, including duplicates, or null if it is malformed.

    ``json_object_keys`` also fails on very deep or long values, so objects it rejects are reparsed without limits.
    """
    masked_json = concat(lit('{"":'), regexp_replace(obj, _STRING, '""'), lit("}"))
    is_valid = from_json(masked_json, "corrupt string, unused int", _PARSER_OPTIONS)[
        "corrupt"
    ].isNull()
    raw_keys = _extract_members(
        array_join(_extract_nested_values(obj)["before"], ""), 1
    )
    return coalesce(
        json_object_keys(obj), when(is_valid, transform(raw_keys, string_value))
    )


def extract_raw_values(obj: Column) -> Column:
    """Extract the raw text of an object's values, in the same order as its keys."""

    def extract_segment_values(segment: Column) -> Column:
        return transform(
            _extract_members(segment["before"], 2),
            lambda raw: when(raw.isin("[", "{"), segment["group"]).otherwise(raw),
        )

    may_be_nested = obj.contains("[") | (locate("{", obj, 2) > 0)
    return when(
        may_be_nested,
        flatten(transform(_extract_nested_values(obj), extract_segment_values)),
    ).otherwise(_extract_members(obj, 2))


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    The parser ignores trailing content, so the fast path wraps the text in an array and expects one element, then two
    when another is appended. Text that closes the array early cannot pass both. Only failures need boundary detection.
    """
    wrapped_len, appended_len = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    fast_check = (
        matches(text, rf"""{_WHITESPACE}\{{(?:[^"']+|{_STRING})*+""")
        & wrapped_len.eqNullSafe(1)
        & appended_len.eqNullSafe(2)
    )
    full_check = (
        matches(collapse_objects(find_object_boundaries(text)), _EMPTY_OBJECT)
        & keys(btrim(text, lit(" \t\r\n"))).isNotNull()
    )
    return fast_check | full_check


def get_value(key_names: Column, values: Column, key: Column | str) -> Column:
    """Look up a key in parallel key and value arrays, using the last value for a duplicate key."""
    return get(
        values, size(key_names) - array_position(reverse(key_names), key).cast("int")
    )


def members_to_map(key_names: Column, values: Column) -> Column:
    """Build a map from parallel key and value arrays, using the last value for a duplicate key."""
    unique_keys = array_distinct(key_names)
    last_values = transform(unique_keys, lambda key: get_value(key_names, values, key))
    return map_from_arrays(
        unique_keys,
        when(size(unique_keys) == size(key_names), values).otherwise(last_values),
    )


def value_type(raw: Column) -> Column:
    """Return a raw value's JSON type: ``string``, ``object``, ``array``, ``boolean``, ``null`` or ``number``."""
    first_char = raw.substr(1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def string_value(raw: Column) -> Column:
    """Unescape a JSON string, replacing unpaired surrogates with ``?``; return null for any other type."""
    parsed = get(
        from_json(concat(lit("["), raw, lit("]")), "array<string>", _PARSER_OPTIONS), 0
    )
    unescaped = when(raw.contains("\\"), parsed)
    return when(
        raw.startswith('"'), unescaped.otherwise(raw.substr(lit(2), length(raw) - 2))
    )


def value_text(raw: Column) -> Column:
    """Convert a raw value to text: strings are unescaped, JSON null becomes null and other values are unchanged."""
    return coalesce(string_value(raw), when(raw != "null", raw))
