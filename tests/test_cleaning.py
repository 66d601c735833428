import math
import re
from fractions import Fraction
from itertools import product

import pytest

from postflow.functions.fields import fingerprint, tags
from postflow.functions.followers import exact_followers, legacy_followers
from postflow.operators.cleaning import (
    clean_events,
    nullify_placeholders,
    select_serving_columns,
)
from postflow.plans.inputs import InputTables
from postflow.schema import EVENT_SCHEMA, SERVING_TYPES
from tests.comparison import sort_rows, get_physical_plan, collect_rows
from tests.samples import make_dataframe, make_post

# (raw follower count, expected under the legacy rule, expected under the exact rule)
FOLLOWER_COUNT_CASES = [
    ("25k", 25_000, 25_000),
    ("3M", 3_000_000, 3_000_000),
    ("532", None, 532),
    ("0", None, 0),
    ("1.5k", 1, 1_500),
    ("2.25M", 2, 2_250_000),
    ("1.2345k", 1, 1_234),
    ("0." + "9" * 60 + "k", 0, 999),
    ("0" * 60 + "1k", 1_000, 1_000),
    ("3000M", None, 3_000_000_000),
    ("9223372036854.775807M", None, 2**63 - 1),
    ("9223372036854.775808M", None, None),
    ("25K", None, None),
    ("k", 0, None),
    (".5k", 0, None),
    ("1k1k", 10_001_000, None),
    ("-5k", -5_000, None),
    ("1e3k", None, None),
    ("1,200", None, None),
    (" 7k", 7_000, 7_000),
    ("7k ", None, 7_000),
    ("\t7k", 7_000, None),
    ("7k\n", None, None),
    ("", None, None),
    (None, None, None),
]


def get_cleaned_value(spark, field, value):
    return clean_events(
        make_dataframe(spark, [make_post(**{field: value})], EVENT_SCHEMA)
    ).first()[field]


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("title", "No Title Data Available"),
        ("description", "No description available"),
        ("description", "No description available Story format"),
        ("poster_name", "User Info Error"),
        ("follower_count", "User Info Error"),
        ("tag_list", "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"),
        ("image_src", "Image src error."),
    ],
)
def test_placeholder_becomes_null(spark, field, value):
    assert get_cleaned_value(spark, field, value) is None


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ("description", "No description available yet"),
        ("title", "no title data available"),
        ("title", "No Title Data Available "),
        ("title", "User Info Error"),
        ("image_src", "Image src error!"),
        ("poster_name", ""),
    ],
)
def test_inexact_placeholder_match_is_preserved(spark, field, value):
    assert get_cleaned_value(spark, field, value) == value


def test_custom_placeholders_override_defaults(spark):
    events = make_dataframe(
        spark,
        [make_post(category="n/a", title="No Title Data Available")],
        EVENT_SCHEMA,
    )
    result = nullify_placeholders(events, {"category": ["n/a"]})
    assert collect_rows(result.select("category", "title")) == [
        (None, "No Title Data Available")
    ]


def test_parses_follower_counts_with_legacy_and_exact_rules(spark):
    df = make_dataframe(
        spark, [case[:1] for case in FOLLOWER_COUNT_CASES], "text string"
    )
    result = df.select("text", legacy_followers("text"), exact_followers("text"))
    assert collect_rows(result) == sort_rows(FOLLOWER_COUNT_CASES)


def test_exact_followers_matches_python_reference_on_short_strings(spark):
    def parse_follower_count(text):
        match = re.fullmatch(r"([0-9]+(?:\.[0-9]+)?)([kM]?)", text.strip(" "))
        return match and math.floor(
            Fraction(match[1]) * {"": 1, "k": 10**3, "M": 10**6}[match[2]]
        )

    texts = ["".join(chars) for n in range(6) for chars in product("09.kM -", repeat=n)]
    result = make_dataframe(spark, zip(texts), "text string").select(
        "text", exact_followers("text")
    )
    assert dict(collect_rows(result)) == {
        text: parse_follower_count(text) for text in texts
    }


def test_int32_overflow_becomes_null(spark):
    boundary_values = [-(2**31) - 1, -(2**31), 2**31 - 1, 2**31]
    events = make_dataframe(
        spark, [make_post(index=n, downloaded=n) for n in boundary_values], EVENT_SCHEMA
    )
    expected = [(n, n) for n in (-(2**31), 2**31 - 1, None, None)]
    assert (
        collect_rows(clean_events(events).select("index_id", "downloaded")) == expected
    )


@pytest.mark.parametrize("rule", ["exact", "legacy"])
def test_cleaning_preserves_row_count_without_shuffle(spark, odd_dir, odd_rows, rule):
    serving = select_serving_columns(
        clean_events(InputTables(spark, odd_dir).raw_events(), rule)
    )
    assert serving.dtypes == list(SERVING_TYPES.items())
    assert len(collect_rows(serving)) == len(odd_rows["post_events"])
    assert not re.search("Exchange|Python", get_physical_plan(serving))


def test_unknown_follower_rule_is_rejected(spark):
    with pytest.raises(ValueError, match="follower_rule"):
        clean_events(make_dataframe(spark, [make_post()], EVENT_SCHEMA), "rounded")


def test_tags_are_trimmed_lowercased_and_deduplicated(spark):
    cases = [
        ("a,b", ["a", "b"]),
        ("  A ,a,  ,,Two  Words  , É", ["a", "two  words", "é"]),
        ("\ta,a ", ["\ta", "a "]),
        (" , ", []),
        (None, None),
    ]
    df = make_dataframe(spark, [case[:1] for case in cases], "text string")
    assert collect_rows(df.select("text", tags("text"))) == sort_rows(cases)


def test_fingerprints_distinguish_nulls_and_field_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "null"), (None, None)]
    fingerprints = make_dataframe(spark, rows, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert len(set(collect_rows(fingerprints))) == len(rows)
