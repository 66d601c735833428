"""Strict JSON parsing, lenient type coercion and ASCII encoding.

``json_tuple`` is Spark's fastest way to read JSON, but it accepts duplicate keys and trailing text,
and it does not expose value types. It is therefore only used on normalised objects, where these
limitations do not matter. Most messages need no changes; the rest are parsed as a VARIANT and
rewritten.

The functions take the name of a string or binary column.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

_SPACE = r"[ \t\r\n]*"
_UNESCAPED = r'(?>[^"\\\x00-\x1f]*)'
# Surrogates are only valid as part of a pair.
_CODE_POINT = r"(?![dD][89a-fA-F])\p{XDigit}{4}"
_SURROGATE_PAIR = r"[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_ESCAPE = rf'\\(?:["\\/bfnrt]|u{_CODE_POINT}|u{_SURROGATE_PAIR})'

# Patterns for values that need no coercion, keyed by field type.
_PLAIN_VALUE_PATTERNS = {
    "string": f'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"',
    "bigint": "-?(?:0|[1-9][0-9]{0,17})",
}

# Skips strings and punctuation from where the last match ended, and captures the next number.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def object_members(column: str) -> Column:
    """Parse the top-level members of a JSON object into a map from key to VARIANT.

    Return null unless the input is exactly one UTF-8 JSON object with no duplicate keys at any depth.
    """
    return expr(_members(_cast_to_string_sql(column)))


def json_type(column: str) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, null, array or object."""
    return expr(_json_type_sql(f"`{column}`"))


def normalize_json_object(column: str, field_types: Mapping[str, str]) -> Column:
    """Normalise a JSON object so each field can be cast to its type. Return null if malformed.

    A ``string`` field accepts a string, or the original text of a number or boolean. A ``bigint``
    field accepts a number (truncated toward zero), a string of digits with an optional sign, or a
    boolean. Any other value becomes null.
    """
    json_sql = _cast_to_string_sql(column)
    member_patterns = (
        f'{_SPACE}"{re.escape(name)}"{_SPACE}:{_SPACE}{_PLAIN_VALUE_PATTERNS[data_type]}{_SPACE}'
        for name, data_type in field_types.items()
    )
    object_pattern = rf"^{_SPACE}\{{{','.join(member_patterns)}\}}{_SPACE}\z"
    is_normalized = (
        f"{json_sql} RLIKE r'{object_pattern}' AND is_valid_utf8({json_sql})"
    )
    return expr(
        f"if({is_normalized}, {json_sql}, {_normalize_object_sql(json_sql, field_types)})"
    )


def coerce_members(column: str, data_type: str) -> Column:
    """Map each top-level key to its value as text, coerced as in :func:`normalize_json_object`."""
    return expr(_coerce_members_sql(_cast_to_string_sql(column), f"'{data_type}'"))


def to_ascii_json(fields: Sequence[str]) -> Column:
    """Serialise the fields as a single-line JSON object, escaping all non-ASCII characters."""
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    return to_json(struct(*fields), options)


def _cast_to_string_sql(column: str) -> str:
    return f"CAST(`{column}` AS string)"


def _members(json_sql: str) -> str:
    """Build SQL that strictly parses a JSON object into a map of its members.

    Spark's parser ignores anything after the first value, so the input is wrapped as
    ``[<json>, <hash>]``. If the second element is the hash, the input was exactly one value.
    """
    parsed_pair = (
        f"try_parse_json('[' || {json_sql} || ',' || xxhash64({json_sql}) || ']')"
    )
    return f"""
        transform(array({parsed_pair}), pair -> CASE
            WHEN try_variant_get(pair, '$[1]', 'bigint') = xxhash64({json_sql})
                AND is_valid_utf8({json_sql})
            THEN try_variant_get(pair, '$[0]', 'map<string, variant>')
        END)[0]"""


def _json_type_sql(variant_sql: str) -> str:
    return f"""
        CASE substring_index(schema_of_variant({variant_sql}), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END"""


def _normalize_object_sql(json_sql: str, field_types: Mapping[str, str]) -> str:
    """Build SQL that rewrites the object with each value coerced and stored as a string or null."""
    type_by_name = ", ".join(
        f"'{name}', '{data_type}'" for name, data_type in field_types.items()
    )
    return f"to_json({_coerce_members_sql(json_sql, f'map({type_by_name})[name]')})"


def _coerce_members_sql(json_sql: str, field_type_sql: str) -> str:
    # VARIANT normalises numbers (1.50 becomes 1.5, 1e18 a double), so quote them to keep their text.
    quoted_json = f"""regexp_replace({json_sql}, r'{_NEXT_NUMBER}', '$1"$2"')"""
    raw_number = f"try_cast(try_parse_json({quoted_json}) AS map<string, string>)[name]"
    as_string = f"""
        CASE {_json_type_sql("value")}
            WHEN 'string' THEN string(value)
            WHEN 'boolean' THEN string(value)
            WHEN 'number' THEN {raw_number}
        END"""
    # Casting to decimal rounds, so drop the fractional digits first.
    exponent = "coalesce(try_cast(regexp_extract(number, '[eE](.*)') AS int), 0)"
    digits = (
        r"regexp_replace(regexp_replace(number, r'\.|[eE].*', ''), '[0-9]+', '0$0')"
    )
    integer_len = f"1 + length(regexp_substr(number, '^-?[0-9]+')) + {exponent}"
    truncated = f"transform(array({raw_number}), number -> rpad({digits}, {integer_len}, '0'))[0]"
    as_integer = rf"""
        CASE
            WHEN schema_of_variant(value) = 'STRING'
                THEN regexp_substr(string(value), r'^[+-]?[0-9]+\z')
            WHEN schema_of_variant(value) = 'DOUBLE' AND try_cast(value AS bigint) != 0
                THEN string(try_cast({truncated} AS bigint))
            ELSE string(try_cast(value AS bigint))
        END"""
    return f"""
        transform_values({_members(json_sql)}, (name, value) -> CASE {field_type_sql}
            WHEN 'string' THEN {as_string}
            WHEN 'bigint' THEN {as_integer}
        END)"""
