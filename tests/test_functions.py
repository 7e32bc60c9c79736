"""Edge case tests for the column functions."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql.functions import lit

from pitchworks.functions import cleansing, dates, markup, scoring
from pitchworks.functions.columns import floor_div
from pitchworks.operators.reshape import create_literal_df
from pitchworks.schemas import ID, WHOLE_NUMBER


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column `v` for each input value."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = create_literal_df(spark, [(value,) for value in inputs], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_only_ascii_whitespace_counts_as_blank(evaluate):
    texts = [None, "", " \t\r\n\x0b\x0c", " pad ", "\N{NO-BREAK SPACE}", "\x01"]
    assert evaluate(cleansing.loaded_text("v"), texts) == [None, None, None, *texts[3:]]
    assert evaluate(cleansing.empty_as_null("v"), texts) == [None, None, *texts[2:]]


def test_truncate_bytes_does_not_split_multibyte_characters(evaluate):
    texts = [
        "x" * prefix_length + char * 3
        for prefix_length in range(250, 258)
        for char in "yé€😀"
    ]
    expected = [text.encode()[:256].decode(errors="ignore") for text in texts]
    assert evaluate(cleansing.truncate_bytes("v"), texts) == expected


def test_whole_number_rounds_half_away_from_zero(evaluate):
    cases = {
        1.73: 2,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        -0.0: 0,
        2.0**52 + 1: 2**52 + 1,
    }
    invalid = [1e18, 1e300, math.inf, math.nan, None]
    actual = evaluate(cleansing.whole_number("v"), [*cases, *invalid], "double")
    assert actual == [*cases.values(), *[None] * len(invalid)]


def test_parse_plain_number_accepts_only_plain_decimal_notation(evaluate):
    texts = [
        " +7 ",
        "-2.5",
        "7.0",
        "1e3",
        ".5",
        "9" * 18 + ".5",
        "9" * 19,
        "NA",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert evaluate(cleansing.parse_plain_number("v", ID), texts) == [7] + [None] * 8
    assert (
        evaluate(cleansing.parse_plain_number("v", WHOLE_NUMBER), texts)
        == [7, -3, 7] + [None] * 6
    )


def test_parse_day_reads_first_token_with_optional_zero_padding(evaluate):
    valid = ["2015-08-08 00:00:00", " 2015-8-8", "2015-8-08\tnoon"]
    invalid = [
        None,
        "",
        "TBD",
        "2015-02-30",
        "2015-08",
        "2015-08-08T00:00",
        "15-08-08",
        "2015-08-088",
    ]
    actual = evaluate(dates.parse_day("v"), valid + invalid)
    assert actual == [dt.date(2015, 8, 8)] * len(valid) + [None] * len(invalid)


def test_pre_epoch_seconds_truncate_towards_zero_but_hours_and_days_floor(evaluate):
    assert evaluate(dates.utc_second("v"), [-999], "bigint") == [
        dt.datetime(1970, 1, 1)
    ]
    assert evaluate(dates.utc_hour("v"), [-999], "bigint") == [
        dt.datetime(1969, 12, 31, 23)
    ]
    assert evaluate(dates.utc_day("v"), [-999], "bigint") == [dt.date(1969, 12, 31)]
    assert evaluate(floor_div("v", 10), [-1, 2**62 - 1], "bigint") == [
        -1,
        (2**62 - 1) // 10,
    ]


def test_weeks_run_from_monday_to_sunday(evaluate):
    sunday = dt.date(2018, 11, 4)
    monday = dt.date(2018, 11, 5)
    next_sunday = dt.date(2018, 11, 11)
    days = [sunday, monday, next_sunday]
    assert evaluate(dates.week_start("v"), days, "date") == [
        dt.date(2018, 10, 29),
        monday,
        monday,
    ]
    first, second, third = evaluate(dates.week_block("v"), days, "date")
    assert first + 1 == second == third


def test_null_outcome_scores_as_draw(evaluate):
    assert evaluate(scoring.outcome("v", lit(1)), [2, 1, 0, None], "int") == [
        "W",
        "D",
        "L",
        None,
    ]
    assert evaluate(scoring.points_for_outcome("v"), ["W", "D", "L", None]) == [
        3,
        1,
        0,
        1,
    ]


def test_extract_events_keeps_complete_events_from_truncated_markup(evaluate):
    # Synthetic input, deliberately malformed.
    texts = [
        "<goal><value>a</value><value>b\n</value><value>c</val",
        "<goal />",
        "no markup",
        None,
    ]
    assert evaluate(markup.extract_events("v"), texts) == [["a", "b\n"], [], [], []]


def test_extract_child_integer_returns_null_unless_valid_and_in_range(evaluate):
    events = [
        "<n>7</n><n>8</n>",
        "<n>4.5</n>",
        "<n></n>",
        "<n>99999999999</n>",
        "<m>1</m>",
    ]
    assert evaluate(markup.extract_child_integer("v", "n", "int"), events) == [
        7,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(markup.extract_child_text("v", "n"), events[2::2]) == ["", None]
