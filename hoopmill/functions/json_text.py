"""Strict JSON parsing. Spark's default parser is permissive and partially parses malformed input.

The same rule applies to landed response bodies and stored source rows: unless the entire string is
valid JSON, no values are extracted from it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    exists,
    explode,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    size,
    to_json,
    transform,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_SENTINEL_KEY = "_mark"

# Group 1 skips to the next number outside a string; group 2 is that number, if it is a value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

_STRING_PATTERN = (
    r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+"'
)
_SCALAR_PATTERN = rf"(?>-?(?:[1-9]\d*|0)(?:\.\d+)?|{_STRING_PATTERN}|null)"


def parse_json(text: Column, data_type: str) -> Column:
    """Parse a JSON string, returning null if it is invalid. Fields of the wrong type become null.

    ``data_type`` must be a struct or ``map<string,string>``. The string is parsed a second time
    only if the first attempt does not parse cleanly.
    """
    is_struct = data_type.startswith("struct<")
    item_type = (
        data_type.replace("<", f"<{_SENTINEL_KEY}: string, ", 1)
        if is_struct
        else data_type
    )

    def parse(body: Column) -> Column:
        def is_valid(parsed: Column) -> Column:
            intact = _is_intact(parsed, lambda item: item[_SENTINEL_KEY] == _hash(body))
            return intact | is_valid_json(body)

        valid_results = F.filter(
            array(_parse_with_sentinels(body, item_type)), is_valid
        )
        return get(get(valid_results, 0)["items"], 1)

    values = transform(array(text), parse)
    return get(
        (
            transform(values, lambda x: x.dropFields(_SENTINEL_KEY))
            if is_struct
            else values
        ),
        0,
    )


def array_cell(text: Column, member: str, place: int) -> Column:
    """Extract index ``place`` of the array ``member`` as a string, matching :func:`parse_json`.

    Nearly every stored row is a single flat array with an integer at ``place``. A regex validates
    those rows several times faster than the JSON parser, which is only used as a fallback.
    """
    flat_array_pattern = (
        rf'\A\{{"{member}": ?+\[(?:{_SCALAR_PATTERN}, ?+){{{place:d}}}("?+)(0|[1-9]\d{{0,17}}+)\1'
        rf"(?:, ?+{_SCALAR_PATTERN})*+\]\}}\z"
    )
    parsed = get(parse_json(text, f"struct<{member}: array<string>>")[member], place)
    return coalesce(
        get(regexp_extract_all(text, lit(flat_array_pattern), 2), 0), parsed
    )


def is_valid_json(text: Column) -> Column:
    """Return whether the text is one complete JSON value, without single quotes or bare ``NaN``."""
    return exists(
        array(_parse_with_sentinels(text, "string")),
        lambda parsed: _is_intact(parsed, lambda item: item == _build_sentinel(text)),
    )


def quote_numbers(text: Column) -> Column:
    """Quote every number so that parsing preserves literals like ``1.50`` and ``1e3`` verbatim."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def with_member(json_object: Column, name: str, value: Column) -> Column:
    """Add or replace one field in a flat JSON object string."""
    fields = parse_json(json_object, "map<string,string>")
    other_fields = map_filter(fields, lambda key, _: key != name)
    return to_json(
        map_concat(other_fields, create_map(lit(name), value.cast("string")))
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown cannot cause it to be recomputed.

    The optimizer inlines an expression into each filter that uses it, but not across a generator.
    """
    return explode(array(value))


def _parse_with_sentinels(text: Column, item_type: str) -> Column:
    """Parse the text between two sentinels in an array, since the parser ignores trailing content.

    Trailing content either adds an array element or cuts off a sentinel. The input cannot forge a
    sentinel, because each one contains the hash of the input.
    """
    wrapped = concat(
        lit('{"items":['),
        _build_sentinel(text),
        lit(","),
        text,
        lit(","),
        _build_sentinel(text),
    )
    schema = f"items array<{item_type}>, corrupt string"
    return from_json(concat(wrapped, lit("]}")), schema, _STRICT_JSON_OPTIONS)


def _is_intact(parsed: Column, is_sentinel: Callable[[Column], Column]) -> Column:
    items = parsed["items"]
    has_sentinels = (
        (size(items) == 3) & is_sentinel(get(items, 0)) & is_sentinel(get(items, 2))
    )
    return (parsed["corrupt"].isNull() & has_sentinels).eqNullSafe(True)


def _build_sentinel(text: Column) -> Column:
    return concat(lit(f'{{"{_SENTINEL_KEY}":"'), _hash(text), lit('"}'))


def _hash(text: Column) -> Column:
    return xxhash64(text).cast("string")
