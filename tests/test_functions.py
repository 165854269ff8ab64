"""Edge-case tests for the column functions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, unix_micros

from tallymill.functions import dates, numbers, text
from tallymill.plans.sizing import session_settings
from tallymill.sources.tables import literal_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that checks a function on {input: expected} cases, with ANSI on and off."""

    def assert_cases(column_fn, cases, input_type="string"):
        input_df = literal_table(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        results = input_df.select(column_fn(col("value"))).collect()
        assert {value: row[0] for value, row in zip(cases, results)} == cases

    settings = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Europe/Oslo",
    }
    with session_settings(spark, settings):
        yield assert_cases


def test_split_on_space_drops_only_trailing_empty_tokens(check):
    cases = {
        "a b  c  ": ["a", "b", "", "c"],
        " a": ["", "a"],
        "": [""],
        "   ": [],
        "a\t ": ["a\t"],
    }
    check(text.space_pieces, cases)


def test_trim_strips_only_code_points_up_to_ascii_space(check):
    unchanged = "\xa0a\x7f"
    check(
        text.trimmed,
        {"\x00\t a b \x1f": "a b", unchanged: unchanged, " ": "", None: None},
    )


def test_split_variants_preserve_or_drop_empty_fields(check):
    check(lambda line: text.split_fields(line, "::"), {"a:::b::": ["a", ":b", ""]})
    check(
        lambda line: text.split_nonempty_fields(line, "|"),
        {"|a|| |b|": ["a", " ", "b"], "": []},
    )


def test_has_min_fields_ignores_trailing_empty_fields(check):
    cases = {
        "1::t::g": True,
        "1::t::": False,
        "1::t::::x": True,
        "1::t:::": True,
        "": False,
    }
    check(lambda line: text.has_min_fields(text.split_fields(line, "::"), 3), cases)


def test_last_field(check):
    check(
        lambda line: text.last_field(text.split_nonempty_fields(line, "|")),
        {"a|b|": "b", "|": None},
    )


def test_format_template_inserts_values_verbatim(check):
    cases = {"%s{}": "(%s{},2)", None: "(,2)"}
    check(lambda value: text.format_template("({},{})", value, lit(2)), cases)


def test_int32(check):
    valid_cases = {
        "+007": 7,
        " -5\t": -5,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        "2147483648",
        "5.0",
        "1e3",
        "",
        "+",
        "1 2",
        "5\x7f",
        "5\x85",
        "5\xa0",
    ]
    invalid_inputs.append("\N{ARABIC-INDIC DIGIT THREE}")
    check(numbers.int32, valid_cases | dict.fromkeys(invalid_inputs))
    check(lambda value: numbers.int32(value, padded=False), {"5": 5, " 5": None})


def test_digits(check):
    check(
        numbers.digits, {" 012 ": 12, "9" * 18: 10**18 - 1, "0" * 19: None, "+1": None}
    )


def test_finite_decimal(check):
    valid_cases = {" 3.5 ": 3.5, "-1": -1.0, ".5": 0.5, "5.": 5.0, "25e-1": 2.5}
    invalid_inputs = ["3,5", "NaN", "Infinity", "1e999", "4d", "0x1p3", ".", ""]
    check(numbers.finite_decimal, valid_cases | dict.fromkeys(invalid_inputs))


def test_narrowing_cast_raises_on_overflow(check):
    def square(value):
        return numbers.to_bigint_exact(numbers.wide_product(value, value))

    check(square, {3_000_000_000: 9 * 10**18}, "bigint")
    with pytest.raises(PySparkException, match="overflow"):
        check(square, {2**32: None}, "bigint")


def test_try_make_date_returns_null_for_invalid_dates(check):
    cases = {2024: date(2024, 2, 29), 2023: None, 1500: None, 0: None, 10_000: None}
    check(lambda year: dates.try_make_date(year, lit(2), lit(29)), cases, "int")


def test_lenient_date_parsing(check):
    cases = {
        "2/30/2015": date(2015, 3, 2),
        "13/45/2015": date(2016, 2, 14),
        "0/0/2015": date(2014, 11, 30),
        " 1/\t2/15 9:30": date(15, 1, 2),
    }
    check(
        dates.rolled_date,
        cases | dict.fromkeys(["1 /2/2015", "1/2/20155", "2015-01-02", ""]),
    )


def test_day_label(check):
    cases = {
        date(2015, 1, 1): "THR",
        date(2024, 1, 7): "SUN",
        date(2024, 1, 8): "MON",
        None: None,
    }
    check(dates.day_label, cases, "date")


def test_timestamp_ntz_conversions_ignore_session_time_zone(check):
    oslo_dst_gap_time = datetime(2023, 3, 26, 2, 30, 0, 5)
    micros_cases = {oslo_dst_gap_time: 1_679_797_800_000_005}
    check(lambda ts: unix_micros(dates.to_instant(ts)), micros_cases, "timestamp_ntz")
    round_trip_cases = {oslo_dst_gap_time: oslo_dst_gap_time}
    check(
        lambda ts: dates.to_utc_timestamp_ntz(dates.to_instant(ts)),
        round_trip_cases,
        "timestamp_ntz",
    )
    check(
        dates.from_epoch_seconds,
        {1_679_797_800: datetime(2023, 3, 26, 2, 30)},
        "bigint",
    )
