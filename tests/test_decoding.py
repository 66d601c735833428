"""Tests for message decoding and validation. The malformed messages are synthetic."""

import json
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postflow.functions.json_values import to_ascii_json
from postflow.operators.decoding import decode, validate_messages
from postflow.schema import EVENT_FIELDS, EVENT_SCHEMA, EVENT_TYPES
from tests.comparison import sort_rows, get_physical_plan, collect_rows, collect_values
from tests.samples import make_post_json, make_dataframe, make_post

MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "not json",
    f"[{make_post_json()}]",
    make_post_json()[:-1],
    make_post_json() + " x",
    make_post_json() + "]",
    make_post_json() + ", 1]",
    make_post_json() + make_post_json(),
    f"{make_post_json()},{make_post_json()}",
    make_post_json()[:-1] + ",}",
    make_post_json().replace('"', "'"),
    make_post_json().replace("A day", "A\nday"),
    make_post_json().replace("A day", r"A \x"),
    make_post_json().replace(": 7", ": 07"),
    make_post_json().replace(": 7", ": NaN"),
    make_post_json()[:-1] + ', "title": "again"}',
    make_post_json()[:-1] + r', "\u0074itle": "again"}',
    make_post_json()[:-1] + ', "extra": [{"a": 1, "a": 1}]}',
    "/* note */" + make_post_json(),
]

# (JSON literal, expected value in a string field, expected value in a bigint field)
TYPE_CONVERSION_CASES = [
    ('"7"', "7", 7),
    ('"+007"', "+007", 7),
    ('"-7"', "-7", -7),
    ('" 7"', " 7", None),
    (r'"7\n"', "7\n", None),
    ('"7.0"', "7.0", None),
    ('"true"', "true", None),
    ('""', "", None),
    ('"{}"', "{}", None),
    ('"٣"', "٣", None),
    (r'"\ud83c\udf3f \u00e9\/"', "🌿 é/", None),
    (r'"cut \ud83c"', "cut ?", None),
    ("532", "532", 532),
    ("-7.90", "-7.90", -7),
    ("1e3", "1e3", 1000),
    ("0.99999999999999999999e0", "0.99999999999999999999e0", 0),
    ("-99.999999999999999999999e-2", "-99.999999999999999999999e-2", 0),
    ("-0.0129999999999999999999999E+3", "-0.0129999999999999999999999E+3", -12),
    ("1E-30", "1E-30", 0),
    ("1e400", "1e400", None),
    ("1.234567890123456789e18", "1.234567890123456789e18", 1234567890123456789),
    ("9223372036854775807", "9223372036854775807", 2**63 - 1),
    ("9223372036854775807.9", "9223372036854775807.9", 2**63 - 1),
    ("9223372036854775808", "9223372036854775808", None),
    ("-9223372036854775808", "-9223372036854775808", -(2**63)),
    ("true", "true", 1),
    ("false", "false", 0),
    ("null", None, None),
    ("[]", None, None),
    ("[7]", None, None),
    ("{}", None, None),
    ('{"a": 7}', None, None),
]

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def decode_to_rows(spark, messages, *columns, data_type="string"):
    decoded = decode(
        make_dataframe(spark, enumerate(messages), f"n int, message {data_type}"),
        "message",
    )
    return [row[1:] for row in collect_rows(decoded.select("n", *columns))]


def test_malformed_messages_are_flagged_with_null_fields(spark):
    malformed_row = (True, *[None] * len(EVENT_FIELDS))
    results = decode_to_rows(spark, MALFORMED_MESSAGES, "malformed", *EVENT_FIELDS)
    assert dict(zip(MALFORMED_MESSAGES, results)) == dict.fromkeys(
        MALFORMED_MESSAGES, malformed_row
    )


def test_binary_payloads_must_be_utf8(spark):
    text = json.dumps(make_post(), ensure_ascii=False)
    payloads = [text.encode(encoding) for encoding in ("utf-8", "latin-1", "utf-16")]
    results = decode_to_rows(spark, payloads, "malformed", "title", data_type="binary")
    assert results == [(False, "Café walk"), (True, None), (True, None)]


def test_values_are_coerced_to_field_type(spark_in_both_modes):
    json_literals, as_string, as_bigint = zip(*TYPE_CONVERSION_CASES)
    for field, expected in (("title", as_string), ("index", as_bigint)):
        messages = [
            make_post_json(**{field: "?"}).replace('"?"', value)
            for value in json_literals
        ]
        results = decode_to_rows(spark_in_both_modes, messages, field, "unique_id")
        assert results == [(value, "post-7") for value in expected]


def test_long_strings_are_decoded_intact(spark):
    texts = ["x" * padding + '🌿"é\n' * 10_000 for padding in range(5)] + [
        "x" + "🌿" * 20_000
    ]
    messages = [
        make_post_json(description=text, **extra)
        for text in texts
        for extra in ({}, {"extra": 1})
    ]
    assert decode_to_rows(spark, messages, "description") == [
        (text,) for text in texts for _ in range(2)
    ]


def test_validation_reports_failing_fields_in_schema_order(spark):
    cases = [
        (make_post_json(), None, []),
        (
            make_post_json(
                index="7", follower_count=532, downloaded=5, title="", extra=[1]
            ),
            None,
            [],
        ),
        (
            make_post_json(tag_list=["a"], index="seven"),
            "bad_fields",
            ["index", "tag_list"],
        ),
        (make_post_json().replace("title", "Title"), "bad_fields", ["title"]),
        ("{}", "bad_fields", list(EVENT_FIELDS)),
        (None, "malformed", []),
    ]
    validated = validate_messages(
        make_dataframe(spark, [case[:1] for case in cases], "body string"), "body"
    )
    assert collect_rows(
        validated.select("body", "reason", "failing_fields")
    ) == sort_rows(cases)


def test_message_is_parsed_once_regardless_of_filters(spark):
    validated = validate_messages(
        spark.range(3).selectExpr("string(id) AS body"), "body"
    )
    plan = get_physical_plan(
        validated.where("reason IS NULL AND title != category").select("index")
    )
    assert (plan.count("RLIKE"), plan.count("json_tuple"), plan.count("Exchange")) == (
        1,
        1,
        0,
    )


STRATEGIES_BY_TYPE = {"string": st.text(), "bigint": st.integers(-(2**63), 2**63 - 1)}
EVENT_STRATEGY = st.fixed_dictionaries(
    {name: STRATEGIES_BY_TYPE[data_type] for name, data_type in EVENT_TYPES.items()}
)
JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
    | st.text('+-07." \\'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(), children, max_size=2),
    max_leaves=3,
)
JSON_OBJECT_STRATEGY = st.dictionaries(
    st.sampled_from(EVENT_FIELDS) | st.text(), JSON_VALUE_STRATEGY, max_size=6
)


@HYPOTHESIS_SETTINGS
@given(st.lists(EVENT_STRATEGY, min_size=15, max_size=30))
def test_encode_decode_round_trip(spark, events):
    messages = make_dataframe(spark, events, EVENT_SCHEMA).select(
        to_ascii_json(EVENT_FIELDS).alias("message")
    )
    texts = collect_values(messages, "message")
    assert all(text.isascii() and "\n" not in text for text in texts)
    assert all(tuple(json.loads(text)) == EVENT_FIELDS for text in texts)
    expected = sort_rows(
        tuple(event[name] for name in EVENT_FIELDS) for event in events
    )
    assert collect_rows(decode(messages, "message").select(*EVENT_FIELDS)) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(JSON_OBJECT_STRATEGY, min_size=30, max_size=60),
    st.booleans(),
    st.sampled_from([None, 2]),
)
def test_decoding_matches_python_reference(spark, overrides, ensure_ascii, indent):
    def coerce_value(value, data_type):
        if value is None or isinstance(value, list | dict):
            return None
        if data_type == "string":
            return value if isinstance(value, str) else json.dumps(value)
        if isinstance(value, str) and not re.fullmatch("[+-]?[0-9]+", value):
            return None
        number = int(Decimal(repr(value)) if isinstance(value, float) else value)
        return number if -(2**63) <= number < 2**63 else None

    objects = overrides + [make_post() | override for override in overrides]
    messages = [
        json.dumps(obj, ensure_ascii=ensure_ascii, indent=indent) for obj in objects
    ]
    assert decode_to_rows(spark, messages, *EVENT_FIELDS) == [
        tuple(
            coerce_value(obj.get(name), data_type)
            for name, data_type in EVENT_TYPES.items()
        )
        for obj in objects
    ]
