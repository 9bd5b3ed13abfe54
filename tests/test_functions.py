"""Tests for column functions on hand-picked values. The malformed CSV and JSON is synthetic test data."""

from __future__ import annotations

import csv
import json
import random
from io import StringIO

from headroom.functions.credit import conversion_factor, utilization_band
from headroom.functions.dates import (
    first_full_day_from,
    last_full_day_until,
    parse_day_first,
)
from headroom.functions.text import parse_csv_fields, format_as_uuid, is_json_object
from headroom.plans.bureau.features import parse_feature_fields
from tests.support import assert_same_rows, at, create_df, on


def assert_column_cases(spark, ddl, column, cases):
    """Assert that ``column`` gives the expected value for each ``(*inputs, expected)`` case."""
    input_df = create_df(spark, ddl, [case[:-1] for case in cases])
    assert_same_rows(input_df.withColumn("result", column), cases)


def test_conversion_factor_branches(spark):
    cases = [
        (10000, 4000, 4000, 0.0),
        (10000, 4000, 100, 0.0),
        (10000, 4000, 7000, 0.5),
        (10000, 9499, 10501, 2.0),
        (10000, 9500, 10500, 1.05),
        (10020, 9519, 10020, 1.0),
        (10000, 12000, 13000, 1.3),
        (10000, -10000, 0, 0.5),
        (-100, -100, 50, -0.5),
    ]
    assert_column_cases(
        spark, "l long, b long, e long", conversion_factor("l", "b", "e", 0.05), cases
    )


def test_utilization_bands_are_exact_at_boundaries(spark):
    cases = [
        (-0.01, 100.0, 1),
        (0.0, 100.0, 1),
        (0.01, 100.0, 2),
        (24.99, 100.0, 2),
        (25.0, 100.0, 3),
        (50.0, 100.0, 4),
        (75.0, 100.0, 5),
        (95.18, 100.2, 5),
        (95.19, 100.2, 6),
        (1.33, 1.4, 6),
        (-30.0, -100.0, 3),
        (30.0, -100.0, 1),
    ]
    assert_column_cases(spark, "b double, l double", utilization_band("b", "l"), cases)


def test_first_and_last_full_day_at_day_boundaries(spark):
    midnight = at("2018-11-04")
    after_midnight = at("2018-11-04 00:00:00.000001")
    end_of_day = at("2018-11-04 23:59:59.999999")
    prev_day = on("2018-11-03")
    day = on("2018-11-04")
    next_day = on("2018-11-05")
    assert_column_cases(
        spark,
        "t timestamp_ntz",
        first_full_day_from("t"),
        [(midnight, day), (after_midnight, next_day), (end_of_day, next_day)],
    )
    assert_column_cases(
        spark,
        "t timestamp_ntz",
        last_full_day_until("t"),
        [(midnight, prev_day), (after_midnight, prev_day), (end_of_day, day)],
    )


def test_parses_day_first_dates(spark):
    valid = [
        ("1/2/2021", at("2021-02-01")),
        (" 29.02-2020 ", at("2020-02-29")),
        ("04/11/2018 0:30", at("2018-11-04 00:30")),
        ("31-12-2021 23:59:59", at("2021-12-31 23:59:59")),
    ]
    invalid = [
        "29/02/2021",
        "1/13/2021",
        "0/1/2021",
        "1/1/21",
        "1/1/0000",
        "2021-01-01",
        "",
        None,
        "١/١/٢٠٢١",
        "1/1/2021 24:00",
        "1/1/2021 1:60",
        "1/1/2021 1:00:60",
        "1/1/2021 1:5",
        "1/1/2021  1:05",
        "1/1/2021\n",
    ]
    assert_column_cases(
        spark,
        "text string",
        parse_day_first("text"),
        [*valid, *((text, None) for text in invalid)],
    )


def test_parses_csv_records(spark):
    valid = [
        ("a,b,c", ["a", "b", "c"]),
        (',"", ', [None, None, " "]),
        ('"a,b","say ""hi""","two\r\nlines"', ["a,b", 'say "hi"', "two\r\nlines"]),
        ('"""",\\,"分割\\"', ['"', "\\", "分割\\"]),
        ('a,b,"' + 'x""' * 50_000 + '"', ["a", "b", 'x"' * 50_000]),
    ]
    invalid = [
        "a,b",
        "a,b,c,",
        'a,b,"open',
        'a,b,c"',
        'a,b,"c"d',
        'a,b, "c"',
        "a,b\n,c",
        "",
        None,
    ]
    assert_column_cases(
        spark,
        "text string",
        parse_csv_fields("text", 3),
        [*valid, *((text, None) for text in invalid)],
    )


def test_is_json_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"a": 1e999}',
        '{"_corrupt_record": "x"}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        '{"a": 1',
        '{"a": 1,}',
        '{"a": [1}',
        '{"a" 1}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{},"a":1',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        '{"a": {"b": tru}}',
        '{"a": 1 /* note */}',
    ]
    assert_column_cases(
        spark,
        "text string",
        is_json_object("text"),
        [*((t, True) for t in valid), *((t, False) for t in invalid)],
    )


def damaged(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Return ``count`` distinct fuzzed variants of ``texts``, with up to two characters deleted, replaced or inserted."""
    rng, variants = random.Random(5), set()
    while len(variants) < count:
        text = rng.choice(texts)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def test_fuzzed_feature_json_matches_python_parser(spark):
    def value_if_type(value, expected_type):
        return value if type(value) is expected_type else None

    def parse_with_python(text):
        try:
            record = json.loads(text)
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return False, None, None, None
        entries = value_if_type(record.get("entries"), list)
        claim = value_if_type(record.get("claim"), dict) or {}
        entry_count = None if entries is None else len(entries)
        return (
            True,
            value_if_type(claim.get("cents"), int),
            entry_count,
            value_if_type(record.get("nachmeldegrund"), str),
        )

    valid_json = [
        '{"claim":{"cents":120},"entries":[{"no":1},[],2],"nachmeldegrund":"a\\nb"}',
        '{"nachmeldegrund":{"a":[true]},"entries":{},"claim":[{"cents":1}]}',
    ]
    texts = damaged(valid_json, '{}[],:"\\ 0.-e\n', 3000)
    log_df = create_df(
        spark,
        "bureau_log",
        [
            dict(log_id=i, kind="feature", feature_json=text)
            for i, text in enumerate(texts)
        ],
    )
    parsed_df = parse_feature_fields(log_df).select(
        "log_id", "readable", "claim_cents", "entry_count", "follow_up"
    )
    assert_same_rows(
        parsed_df, [(i, *parse_with_python(text)) for i, text in enumerate(texts)]
    )


def test_round_trips_python_csv_writer_output(spark):
    fields = damaged(["", "ab", "ü,\n"], '",\r\n \\', 150)
    cases = []
    for row in zip(fields, reversed(fields), fields[75:] + fields[:75]):
        csv.writer(buffer := StringIO()).writerow(row)
        cases.append(
            (buffer.getvalue().removesuffix("\r\n"), [field or None for field in row])
        )
    assert_column_cases(spark, "text string", parse_csv_fields("text", 3), cases)


def test_mistyped_feature_field_does_not_affect_other_fields(spark):
    cases = {
        '{"claim": [{"cents": 1}], "entries": [1, {"a": 1, "a": 2}], "nachmeldegrund": ""}': (
            None,
            None,
            2,
            "",
        ),
        '{"claim": {"cents": 1e2}, "entries": "[1]", "reported_on": "2020-02-29"}': (
            on("2020-02-29"),
            *[None] * 3,
        ),
        '{"nachmeldegrund": {"a": 1, "a": 2}, "claim": {"cents": -9223372036854775808}}': (
            None,
            -(2**63),
            None,
            None,
        ),
        '{"Claim": {"cents": 1}, "reported_on": "2020-02-29T00:00", "nachmeldegrund": "\\u00f6"}': (
            *[None] * 3,
            "ö",
        ),
        '{"claim": {"cents": {"cents": 4}}, "nachmeldegrund": true, "entries": [[], []]}': (
            None,
            None,
            2,
            None,
        ),
    }
    log_df = create_df(
        spark,
        "bureau_log",
        [
            dict(log_id=i, kind="feature", feature_json=text)
            for i, text in enumerate(cases)
        ],
    )
    parsed_df = parse_feature_fields(log_df).drop("user_id", "feature_code")
    assert_same_rows(
        parsed_df, [(i, True, *fields) for i, fields in enumerate(cases.values())]
    )


def test_formats_keys_as_uuid(spark):
    cases = [
        ("0123456789abcdef0123456789abcdef", "01234567-89ab-cdef-0123-456789abcdef"),
        ("short", "short----"),
    ]
    assert_column_cases(spark, "key string", format_as_uuid("key"), cases)
