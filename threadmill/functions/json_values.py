"""Strict JSON parsing.

Spark's parser is lenient: it stops at the end of the first value, accepts single quotes and NaN,
and coerces any value to a string. These helpers enforce the JSON standard instead. A field that
must be a JSON string is parsed as a variant and read with `as_string`.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
}

# Matches falsy JSON values: null, false, zero, and an empty string, array or object.
_EMPTY_VALUE_PATTERN = (
    r'\A\s*(null|false|-?0(\.0+)?([eE][+-]?\d+)?|""|\[\s*\]|\{\s*\})\s*\z'
)

# Resumes at the previous match, skips strings and integers, and captures the next number with a fraction or exponent.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
# Distinguishes a quoted number from a real string. Random so that producers can't spoof it.
_NUMBER_MARKER = uuid.uuid4().hex


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_with_sentinel(text: Column, fields: str) -> Column:
    """Parse the array `[<text>, <sentinel>]` into structs of `fields`; unwrap it with `extract_parsed_object`.

    The sentinel is parsed as the second element only if `text` is exactly one JSON value. It is
    a hash of the text, so the input can't inject a matching sentinel.
    """
    wrapped_json = F.concat(
        F.lit('{"list":['), text, F.lit(',{"_seal":"'), _seal(text), F.lit('"}]}')
    )
    return F.from_json(
        wrapped_json,
        f"list array<struct<{fields}, _seal string>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def extract_parsed_object(parsed: Column, text: Column) -> Column:
    """Return the object parsed by `parse_with_sentinel`, or null unless `text` is exactly one JSON object.

    The result is a struct of the parsed `fields` and a `mistyped` flag, which is true if any field
    is null because its JSON type does not match the schema.
    """
    is_single_object = F.get(parsed["list"], 1)["_seal"] == _seal(text)
    fields = F.get(parsed["list"], 0)
    result = F.struct(
        fields.alias("fields"), parsed["fault"].isNotNull().alias("mistyped")
    )
    return F.when(is_single_object & fields.isNotNull(), result)


def quote_decimals(text: Column) -> Column:
    """Quote non-integer JSON numbers with a marker prefix so the parser can't round or reformat them."""
    return F.regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unquote_decimals(field: Column) -> Column:
    """Undo `quote_decimals` in a field that was parsed as a string."""
    unquoted = F.regexp_replace(
        field, rf'"{_NUMBER_MARKER}([^"]*)"|\A{_NUMBER_MARKER}', "$1"
    )
    return F.when(field.contains(_NUMBER_MARKER), unquoted).otherwise(field)


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type."""
    sentinel = _seal(text)
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(sentinel)


def json_or_empty_object(text: Column) -> Column:
    """Return the JSON text unchanged, or `{}` if it is null, malformed or a falsy value."""
    return F.when(
        text.isNotNull() & ~text.rlike(_EMPTY_VALUE_PATTERN) & is_json(text), text
    ).otherwise("{}")


def with_raw_field(json_object: Column, name: str, json_value: Column) -> Column:
    """Append a field to a serialized JSON object whose last value is a scalar. The value is inserted verbatim."""
    return F.concat(
        F.rtrim(json_object, F.lit("}")), F.lit(f',"{name}":'), json_value, F.lit("}")
    )


def as_string(value: Column) -> Column:
    """Cast a variant to a string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def string_field(json_text: Column, name: str) -> Column:
    """Return a top-level field of valid JSON text, or null if it is not a string."""
    # Passing the parsed field as a lambda argument evaluates it once, although `as_string` uses it twice.
    parsed = F.from_json(json_text, f"{name} variant", _STRICT_JSON_OPTIONS)[name]
    return F.transform(F.array(parsed), as_string)[0]


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    top_level_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(lookup, top_level_type), F.lit("number"))
