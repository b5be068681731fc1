"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from panhouse.functions import clock, csv_fields, names
from panhouse.functions.plant import ShiftTable, shift_of
from panhouse.schemas import DATE, DOUBLE, INT, TEXT, TIMESTAMP, build_schema
from tests.comparison import assert_same_rows
from tests.rows import day, make_timestamp, table


@pytest.fixture
def check(spark):
    def assert_outputs(expression, data_type, cases):
        rows = [
            {"case": case_id, "given": value} for case_id, value in enumerate(cases)
        ]
        input_df = table(spark, build_schema(case=INT, given=data_type), rows)
        actual_df = input_df.select("case", expression(F.col("given")))
        assert_same_rows(actual_df.collect(), list(enumerate(cases.values())))

    return assert_outputs


def test_gap_between_day_shifts_falls_back_to_night_shift(check):
    shifts = {
        "A": ["06:00", "14:00"],
        "B": ["14:01", "22:00"],
        "C": [
            "00:00",
            "05:59:59.999999",
            "14:00:00.000001",
            "14:00:59.999999",
            "22:00:00.000001",
        ],
    }
    cases = {
        make_timestamp(bound): shift
        for shift, bounds in shifts.items()
        for bound in bounds
    }
    check(shift_of, TIMESTAMP, cases | {None: "C"})


def test_shift_table_is_configurable(check):
    two_shifts = ShiftTable((("day", time(7), time(19)),), otherwise="night")
    cases = {make_timestamp("06:59"): "night", make_timestamp("14:00:30"): "day"}
    check(lambda col: shift_of(col, two_shifts), TIMESTAMP, cases)


def test_time_of_day_is_fixed_width_and_ignores_daylight_saving(check):
    cases = {
        datetime(2026, 3, 8, 2, 30): "02:30:00.000000",
        datetime(2026, 11, 1, 1, 30, 0, 250_000): "01:30:00.250000",
        datetime(1969, 12, 31, 23, 59, 59, 999_999): "23:59:59.999999",
    }
    check(clock.time_of_day, TIMESTAMP, cases)


def test_floor_time_rounds_down_before_and_after_epoch(check):
    cases = {
        datetime(2026, 3, 8, 2, 44, 59, 999_999): datetime(2026, 3, 8, 2, 30),
        datetime(1970, 1, 1): datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23, 45),
        datetime(1, 1, 2, 0, 20): datetime(1, 1, 2, 0, 15),
        datetime(9999, 12, 31, 23, 59): datetime(9999, 12, 31, 23, 45),
    }
    check(lambda col: clock.floor_time(col, timedelta(minutes=15)), TIMESTAMP, cases)


@pytest.mark.parametrize(
    ("start", "end", "inside"),
    [
        ("", None, {0, 1, 2}),
        (day(1), "", {1, 2}),
        (None, "2026-05-01", {0}),
        (day(1), day(1), {1}),
    ],
)
def test_date_bounds_are_inclusive_and_optional(check, start, end, inside):
    cases = {day(offset): offset in inside for offset in range(3)}
    check(lambda col: clock.in_date_range(col, start, end), DATE, cases)


def test_only_first_date_in_file_name_is_parsed(check):
    cases = {
        "a_2026-05-01_2026-05-02.csv": date(2026, 5, 1),
        "12026-05-019": date(2026, 5, 1),
        "a_2026-02-30_2026-05-02.csv": None,
        "a_0000-01-01_2026-05-02.csv": None,
        "a_2026-5-1.csv": None,
    }
    check(names.date_in_name, TEXT, cases)


def test_silver_file_names_are_sanitized_per_code_point(check):
    cases = {"dia 1 (ç😀).csv": "dia_1_____.parquet", "a.csv.csv": "a.parquet.parquet"}
    check(names.silver_name, TEXT, cases)


def test_fields_split_only_outside_quotes(check):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        'a;"never closed;b': ["a", '"never closed;b'],
        f'"{"x;" * 50_000}";end': ["x;" * 50_000, "end"],
    }
    check(csv_fields.split_fields, TEXT, cases)


def test_header_names_are_trimmed_lowercased_and_stripped_of_bom(check):
    cases = {'\N{BYTE ORDER MARK}" Data ";NÍVEL\t': ["data", "nível"], "": [], None: []}
    check(csv_fields.header_names, TEXT, cases)


def test_double_parsing_accepts_only_standard_notation(check):
    cases = {" 1.5 ": 1.5, "-.5E1": -5.0, "+INF": math.inf, "-infinity": -math.inf}
    cases |= {"-nan": math.nan} | dict.fromkeys(
        ["", "1,5", "1f", "2d", "0x1p3", "1 2", None]
    )
    check(lambda col: csv_fields.parse_field(col, DOUBLE), TEXT, cases)
