"""Tests for column expressions against expected values from plain Python."""

import json
import sys
import unicodedata
from datetime import date, datetime

import pytest

from hangarworks.functions import dates, drivers, numbers, parsing, text
from hangarworks.operators.frames import create_literal_df
from hangarworks.session import temporary_settings

SAMPLE_TIMESTAMP = datetime(2024, 3, 9, 7, 5)

PARSER_CASES = {
    parsing.parse_time: {
        "2024-03-09 07:05:00": SAMPLE_TIMESTAMP,
        "2024-3-9 7:5:0": SAMPLE_TIMESTAMP,
        "03/09/2024 07:05": SAMPLE_TIMESTAMP,
        "3/9/2024 7:5": SAMPLE_TIMESTAMP,
        "09-Mar-2024 07:05:00": SAMPLE_TIMESTAMP,
        "9-mAR-2024 7:5:0": SAMPLE_TIMESTAMP,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 00:00:00": datetime.min,
        "31-Dec-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                None,
                "",
                "2024-03-09",
                "2024-03-09T07:05:00",
                "2024-03-09 07:05:00 Z",
                "2024-03-09 07:05:00 Europe/Oslo",
                "2024-03-09 07:05:00.5",
                "2024-03-09 07:05",
                "03/09/2024 07:05:00",
                "2023-02-29 00:00:00",
                "2024-03-09 24:00:00",
                "2024-03-09 23:59:60",
                "13/01/2024 00:00",
                "09-Foo-2024 07:05:00",
                "09-March-2024 07:05:00",
                "24-03-09 07:05:00",
                "0000-01-01 00:00:00",
                "2024-03-09  07:05:00",
                "２０２４-03-09 07:05:00",
            ]
        ),
    },
    parsing.parse_date: {
        "2024-3-9": SAMPLE_TIMESTAMP.date(),
        "03/09/2024 23:59": SAMPLE_TIMESTAMP.date(),
        **dict.fromkeys(
            [
                "03/09/2024",
                "2024/3/09",
                "9-mAR-2024",
                "MARCH 9, 2024",
                "2024-03-09T7:05:00",
            ],
            SAMPLE_TIMESTAMP.date(),
        ),
        "13/09/2024": date(2024, 9, 13),
        **dict.fromkeys(
            [None, "2024", "2024-03", "13/13/2024", "2024-02-30", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2024/03-09", "Marsh 9, 2024", "9-Foo-2024", "2024-03-09T24:00:00"]
        ),
    },
    parsing.parse_us_date: {
        "3/9/2024": SAMPLE_TIMESTAMP.date(),
        "02/29/2024": date(2024, 2, 29),
        **dict.fromkeys(["", "02/29/2023", "3/9/24", "2024-03-09", "3/9/2024 1"]),
    },
    parsing.parse_number: {
        "12": 12.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-1.5E-2": -0.015,
        **dict.fromkeys([None, "", ".", "e", "1e", "--1", "1,204.5", "310 h"]),
        **dict.fromkeys(["1d", "0x1p3", "Infinity", "1e999"]),
    },
    parsing.parse_integer: {
        "+7": 7,
        "-2": -2,
        "0031": 31,
        "12.0": None,
        "": None,
        "1e3": None,
    },
    parsing.parse_flag: {"True": 1, "fALSE": 0, "1": None, "yes": None, None: None},
}


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_literal_df(
        spark, {"value": data_type}, ({"value": value} for value in values)
    )
    return [row[0] for row in df.selectExpr(expression("value")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_source_formats(spark, parser, ansi):
    cases = PARSER_CASES[parser]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate_expression(spark, parser, cases))) == cases


def test_whitespace_matches_unicode_definition():
    separators = {
        chr(n) for n in range(sys.maxunicode) if unicodedata.category(chr(n))[0] == "Z"
    }
    assert set(text.WHITESPACE) == separators | set("\t\n\v\f\r\x85")


def test_trimming_preserves_inner_whitespace(spark):
    padded = f"{text.WHITESPACE}a \tb{text.WHITESPACE}"
    assert evaluate_expression(spark, text.trimmed, [padded, text.WHITESPACE]) == [
        "a \tb",
        "",
    ]


def test_only_exact_missing_value_markers_become_null(spark):
    assert evaluate_expression(spark, text.present, ["", "N/A", " N/A", "Na"]) == [
        None,
        None,
        " N/A",
        "Na",
    ]


@pytest.mark.parametrize(
    "value", ["", "it's", "a\\", "\\n", "${env:HOME}", "%_", "two\nlines 🔧"]
)
def test_string_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value


def test_padding_counts_characters_and_never_truncates(spark):
    results = evaluate_expression(
        spark, lambda value: text.pad_to_width(value, 4), ["", "ö🔧", "longer"]
    )
    assert results == ["    ", "ö🔧  ", "longer"]


def test_hours_between_ignores_daylight_saving(spark):
    start = dates.time_literal(datetime(2024, 3, 10, 2, 30))
    end_times = [datetime(2024, 3, 10, 3, 30), datetime(2024, 3, 9, 2, 30)]
    hours = evaluate_expression(
        spark, lambda end: dates.hours_between(start, end), end_times, "timestamp_ntz"
    )
    assert hours == [1, -24]


def test_epoch_millis_convert_to_utc_date(spark):
    results = evaluate_expression(
        spark, dates.date_from_epoch_millis, [0, -1, 86_399_999, 2**62], "bigint"
    )
    assert results == [date(1970, 1, 1), date(1969, 12, 31), date(1970, 1, 1), None]


def test_flagged_count_rounds_up_exactly(spark):
    results = evaluate_expression(
        spark, lambda n: numbers.flagged_count(n, 7), [1, 100, 101], "bigint"
    )
    assert results == [1, 7, 8]


def test_driver_text_matches_python_float_rounding(spark):
    contributions = [n / 1000 for n in range(-2005, 2005, 10)]
    drivers_json = [
        json.dumps([{"feature": "x", "contribution": value}]) for value in contributions
    ]
    results = evaluate_expression(
        spark,
        lambda v: drivers.drivers_text(drivers.drivers_from_json(v)),
        [*drivers_json, "[]"],
    )
    assert results == [
        *(f"x ({value:+.2f})".replace("-", "−") for value in contributions),
        "—",
    ]


def test_top_drivers_are_ordered_by_magnitude_then_name(spark):
    contributions = {
        "e": 0.5,
        "d": -0.5,
        "c": 1e-9,
        "b": None,
        "a": 0.123456,
        "f": -2.0,
        "g": 0.1,
    }
    entries = [
        {"feature": name, "contribution": value}
        for name, value in contributions.items()
    ]
    full_result, negligible_result = evaluate_expression(
        spark, drivers.top_drivers, [entries, entries[2:4]], drivers.DRIVERS_TYPE
    )
    assert list(map(tuple, full_result)) == [
        ("f", -2.0),
        ("d", -0.5),
        ("e", 0.5),
        ("a", 0.1235),
    ]
    assert negligible_result == []
