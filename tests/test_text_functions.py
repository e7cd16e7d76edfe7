"""Check number, CSV and typed text functions against Python's parsers, using synthetic input."""

import csv
import io
import random
import struct
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, col, length, size, transform
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from meterline.functions import csv_text
from meterline.functions.number_text import is_number, shape, to_number
from meterline.functions.typed_text import format_value, parse_value
from meterline.schemas import MONEY
from tests.support import collect_column, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return collect_column(df, column_fn(col("value")))


def parse_float_or_none(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def generate_fuzz_strings(tokens, count, max_tokens):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_number_parsing_matches_python_float(spark):
    tokens = [
        *"01159..__eE+- \t\ndfx,",
        "inf",
        "Infinity",
        "nAn",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
    ]
    tokens += ["\N{ARABIC-INDIC DIGIT THREE}", "\N{MATHEMATICAL BOLD DIGIT SEVEN}"]
    texts = generate_fuzz_strings(tokens, 20_000, 6) + [
        None,
        "1e999",
        "-1e-999",
        "9" * 400,
        "1_0" * 20_000,
    ]
    texts += ["\N{LATIN SMALL LETTER DOTLESS I}nf", "0x1p3", "1e99999999999999999999"]
    texts += [chr(code) for code in range(0x20000) if chr(code).isnumeric()]
    expected = [parse_float_or_none(text) for text in texts]

    assert list(map(repr, evaluate(spark, to_number, texts))) == list(
        map(repr, expected)
    )
    assert evaluate(spark, is_number, texts) == [
        value is not None for value in expected
    ]


def test_shape_collapses_only_ascii_letter_and_digit_runs(spark):
    texts = ["$12.50", "N/A", " 1 EUR", "\N{EURO SIGN}5\N{SUPERSCRIPT TWO}", "", None]
    expected = ["$9.9", "a/a", " 9 a", "\N{EURO SIGN}9\N{SUPERSCRIPT TWO}", "", None]
    assert evaluate(spark, shape, texts) == expected


def test_csv_parsing_matches_python_csv_reader(spark):
    texts = generate_fuzz_strings(
        ["a", "b ", ",", ",", '"', '"', '""', "\n", "\\"], 5_000, 14
    )

    def parse(text):
        return transform(csv_text.split_records(text), csv_text.split_fields)

    expected = [
        [record for record in csv.reader(io.StringIO(text)) if record] for text in texts
    ]
    assert evaluate(spark, parse, texts) == expected


def test_large_fields_and_records_do_not_overflow_stack(spark):
    field = 'a"",\n' * 200_000
    texts = [f'1,"{field}"', '"x",' * 100_000]

    def get_field_count_and_length(text):
        fields = csv_text.split_fields(csv_text.split_records(text)[0])
        return array(size(fields), length(fields[1]))

    assert evaluate(spark, get_field_count_and_length, texts) == [
        [2, 800_000],
        [100_001, 1],
    ]


def test_duplicate_header_names_resolve_to_last_position(spark):
    headers = [["a", "b", "a", "", "A"], []]
    positions = evaluate(spark, csv_text.positions_by_name, headers, "array<string>")
    assert list(map(dict, positions)) == [{"a": 2, "b": 1, "": 3, "A": 4}, {}]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {"007": 7, "-0": 0, "+1": None, " 1": None, "1\n": None, "1.0": None},
        ),
        (
            DoubleType(),
            {"2.50": 2.5, "1e3": None, ".5": None, "nan": None, "9" * 400: None},
        ),
        (
            MONEY,
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 60: Decimal("0.00"),
                "0" * 60 + "1": Decimal("1.00"),
                "99999999.994": Decimal("99999999.99"),
                "99999999.995": None,
            },
        ),
        (
            TimestampNTZType(),
            {
                "2023-03-12 02:30:00.5": datetime(2023, 3, 12, 2, 30, 0, 500_000),
                "1582-10-10 00:00:00": datetime(1582, 10, 10),
                "2023-02-29 00:00:00": None,
                "0000-01-01 00:00:00": None,
                "2023-01-01 00:00:00.": None,
                "2023-01-01 00:00:00Z": None,
            },
        ),
    ],
)
def test_parse_value_enforces_format_for_each_type(spark, data_type, expected):
    values = evaluate(spark, lambda text: parse_value(text, data_type), expected)
    assert dict(zip(expected, values)) == expected


def test_doubles_are_formatted_in_shortest_positional_notation(spark):
    def format_doubles(numbers):
        return evaluate(
            spark, lambda value: format_value(value, DoubleType()), numbers, "double"
        )

    exact_cases = [
        0.3,
        12.0,
        100.0,
        -2.5,
        1e7,
        1.25e-5,
        2e23,
        1e300,
        5e-324,
        0.1 + 0.2,
        12345678.9,
    ]
    assert format_doubles(exact_cases) == [
        np.format_float_positional(value, trim="-") for value in exact_cases
    ]
    special_cases = [0.0, -0.0, float("nan"), float("inf"), float("-inf"), None]
    assert format_doubles(special_cases) == [
        "0",
        "0",
        "NaN",
        "Infinity",
        "-Infinity",
        None,
    ]

    random_doubles = struct.unpack("2000d", random.Random(3).randbytes(16_000))
    numbers = [number for number in random_doubles if np.isfinite(number)]
    for number, text in zip(numbers, format_doubles(numbers)):
        assert float(text) == number
        assert len(text) == len(np.format_float_positional(number, trim="-"))
