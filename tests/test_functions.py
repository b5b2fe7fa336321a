"""Edge case tests for column expressions."""

import json
import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import array_size, col, parse_json
from pyspark.sql.types import StringType

from showlake.functions.dates import air_year, parse_iso_date, utc_month
from showlake.functions.json_values import (
    allow_duplicate_json_keys,
    is_valid_json,
    json_type,
    parse_json_array,
    cast_value,
    truncate_long_numbers,
)
from showlake.functions.numbers import interleave_bits, rounded_mean
from showlake.functions.text import normalize_name, fill_unknown, surrogate_key
from tests.support.settings import overridden


def evaluate(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, schema, expression, cases):
    assert dict(zip(cases, evaluate(spark, schema, cases, expression))) == cases


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "TBA",
        "2021-02-29",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T10",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        "day string",
        parse_iso_date("day"),
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )
    assert_maps(
        spark,
        "day string",
        air_year("day"),
        {"2020-02-29": 2020, **dict.fromkeys(invalid, 9999)},
    )


def test_utc_month_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 1, 31, 23, 59, 59, tzinfo=timezone.utc): date(2025, 1, 1),
        datetime(2025, 2, 1, tzinfo=timezone.utc): date(2025, 2, 1),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 1),
    }
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_maps(spark, "at timestamp", utc_month("at"), cases)


def test_mean_rounds_half_away_from_zero(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (57, 200): 0.29,
        (1_004_999_999_999_999_999, 10**18): 1.0,
        (10, 3): 3.33,
        (None, 0): None,
    }
    assert_maps(
        spark,
        "total bigint, count bigint",
        rounded_mean(col("total"), col("count")),
        cases,
    )


def test_interleave_bits_puts_first_column_in_higher_bits(spark):
    cases = {(0, 1): 0b01, (1, 0): 0b10, (0b11, 0b01): 0b1011, (1023, 1023): 2**20 - 1}
    assert_maps(spark, "a int, b int", interleave_bits(["a", "b"], 10), cases)


def test_surrogate_key_skips_nulls_but_keeps_empty_strings(spark):
    cases = {
        (5, "Bo"): "5_Bo",
        (5, None): "5",
        (None, "Bo"): "Bo",
        (5, ""): "5_",
        (None, None): "",
    }
    assert_maps(spark, "id bigint, name string", surrogate_key("id", "name"), cases)


def test_fills_only_nulls_and_normalizes_only_spaces_and_ascii_case(spark):
    assert_maps(
        spark, "text string", fill_unknown("text"), {None: "Unknown", "": "", "x": "x"}
    )
    assert_maps(
        spark,
        "text string",
        normalize_name("text"),
        {"  ANA   Vel ": "ana vel", "Á\tB": "Á\tb", None: None},
    )


def test_json_validation_matches_strict_parser(spark):
    # The malformed inputs are made up for this test.
    texts = [
        *(
            "[]",
            " [\n{}\r\n]\t",
            "null",
            "7",
            '"text"',
            '{"a": 1, "a": 2}',
            '["\\ud83d\\ude00"]',
            "[1e400]",
        ),
        *(
            "",
            " ",
            "[",
            "[{}",
            "[{},]",
            "[] []",
            "[],[]",
            "[]]",
            '[],"x"]',
            "[] x",
            "{'a': 1}",
            "{a: 1}",
        ),
        *(
            "[NaN]",
            "[01]",
            "[+1]",
            "[.5]",
            '["a\nb"]',
            '["\\x"]',
            "/* note */ []",
            "﻿[]",
            "<html></html>",
        ),
    ]
    rng = random.Random(1)
    tokens = [
        "[",
        "]",
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        '"a"',
        '"end":',
        "1",
        " ",
        "{}",
        '"',
    ]
    fuzz_inputs = [
        "".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(5_000)
    ]
    texts += [
        *fuzz_inputs,
        *(f"[{text}]" for text in fuzz_inputs),
        *(f'[{{"a":{text}}}]' for text in fuzz_inputs),
    ]

    def is_json(text):
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    allow_duplicate_json_keys(spark)
    assert_maps(
        spark,
        "text string",
        is_valid_json(col("text")),
        {text: is_json(text) for text in texts},
    )
    values = {text: json.loads(text) if is_json(text) else None for text in texts}
    sizes = {
        text: len(value) if isinstance(value, list) else None
        for text, value in values.items()
    }
    assert_maps(spark, "text string", array_size(parse_json_array(col("text"))), sizes)


def test_json_type_is_inferred_from_literal_syntax(spark):
    cases = {
        **dict.fromkeys(["1", "-0", str(2**63), str(10**30), str(-(10**50))], "bigint"),
        **dict.fromkeys(
            ["1.0", "10.0", "0.5", "1e2", "1E-2", f"{10**20}.0", f"0.{10**20}"],
            "double",
        ),
        **{
            '"1"': "string",
            "true": "boolean",
            "[1]": "array",
            "{}": "struct",
            "null": "null",
            None: None,
        },
    }
    assert_maps(
        spark,
        "text string",
        json_type(parse_json(truncate_long_numbers(col("text")))),
        cases,
    )
    cast_cases = {
        text: "1" if dtype == "string" else None for text, dtype in cases.items()
    }
    assert_maps(
        spark, "text string", cast_value(parse_json("text"), StringType()), cast_cases
    )
