"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest

from rollbook.functions.calendar import decade, utc_date, utc_hour
from rollbook.functions.convert import to_date, to_float, to_integer
from rollbook.functions.missing import (
    all_present,
    finite_or_null,
    null_count,
    null_pattern,
)
from rollbook.functions.quoting import quote_identifier, quote_literal
from rollbook.functions.text import (
    fold_or_null,
    extract_json_fields,
    leading_year,
    pieces,
    shape,
)
from rollbook.runtime import create_small_df
from tests.support import assert_rows


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def assert_maps_values(spark, column_fn, cases: dict, dtype: str = "string"):
    input_df = create_small_df(spark, [(value,) for value in cases], f"value {dtype}")
    assert_rows(input_df.select("value", column_fn("value")), cases.items())


def test_to_integer(spark, either_mode):
    valid = {
        "7": 7,
        "7.0": 7,
        "7.9": 7,
        "7.": 7,
        " +007.5 ": 7,
        "-0.5": 0,
        "-2147483648": -(2**31),
    }
    invalid = [
        "",
        ".5",
        "1e2",
        "2147483648",
        "7\n",
        "\t7",
        "1.2.3",
        "٧",
        "NaN",
        "- 7",
        "1,5",
        None,
    ]
    assert_maps_values(spark, to_integer, valid | dict.fromkeys(invalid))


def test_to_float(spark, either_mode):
    valid = {
        "12.75": 12.75,
        " .5 ": 0.5,
        "5.": 5.0,
        "-2.5E+1": -25.0,
        "1e39": inf,
        "NaN": nan,
    }
    valid |= {"-Infinity": -inf, "+Infinity": inf}
    invalid = [
        "",
        ".",
        "nan",
        "-NaN",
        "inf",
        "1.5f",
        "0x1p3",
        "1e",
        "4.5 hrs",
        "1\n",
        None,
    ]
    assert_maps_values(spark, to_float, valid | dict.fromkeys(invalid))


def test_to_date(spark, either_mode):
    valid = {
        "1990": date(1990, 1, 1),
        " 1990-7 ": date(1990, 7, 1),
        "0001-1-1": date(1, 1, 1),
    }
    valid |= dict.fromkeys(
        ["2000-2-29", "2000-02-29T25:61", "2000-02-29 any\nthing", "2000-02-29T"],
        date(2000, 2, 29),
    )
    invalid = [
        "",
        "1900-02-29",
        "1990-13",
        "0000-01-01",
        "90-01-01",
        "19900-01-01",
        "1990-01T1",
    ]
    invalid += [
        "1990-01-011",
        "1990-01-01\n",
        "1990-",
        "+1990-01-01",
        "01/02/1990",
        None,
    ]
    assert_maps_values(spark, to_date, valid | dict.fromkeys(invalid))


def test_extract_json_fields(spark):
    valid = {
        '{"email": "a"}': "a",
        "{'email': 'a'}": "a",
        '{"x": {"email": "b"}, "email": "\\u00e9\\ud83d\\ude00\\n"}': "é😀\n",
        '{"email": 12}': "12",
        '{"email": ["a"]}': '["a"]',
        '{"email": "null"}': "null",
        '{"email": ""}': "",
    }
    missing = [
        '{"email": null}',
        '{"Email": "a"}',
        '[{"email": "a"}]',
        '{"email": "a", "b',
    ]
    cases = valid | dict.fromkeys([*missing, "", None])
    assert_maps_values(
        spark, lambda text: extract_json_fields(text, {"e": "email"}), cases
    )


def test_split_pads_missing_parts_and_drops_extra_parts(spark, either_mode):
    cases = {"a, b,c": " b", "a": "", "": "", ",,": "", None: None}
    assert_maps_values(
        spark, lambda text: pieces(text, ",", ["first", "second"])["second"], cases
    )


def test_leading_year_ignores_month_and_day(spark):
    assert_maps_values(
        spark, leading_year, {"1990-02-30": "1990", "n/a": "n/a", "-5": "", None: None}
    )


def test_case_folding_trims_only_leading_and_trailing_spaces(spark):
    assert_maps_values(
        spark, fold_or_null, {" ÉA  B ": "éa  b", "\tA": "\ta", "  ": None, None: None}
    )


def test_shape_masks_only_ascii_alphanumerics(spark):
    assert_maps_values(
        spark, shape, {" 1.5e-3 Hrs": " 9.9a-9 aaa", "é٧😀": "é٧😀", "": ""}
    )


def test_nan_counts_as_missing_only_in_numeric_columns(spark, either_mode):
    df = create_small_df(
        spark, [("NaN", 1.0), ("", nan), (None, inf)], "text string, number float"
    )
    assert_rows(
        df.select(
            all_present(df.schema),
            null_count(df.columns),
            null_pattern(df.columns),
            finite_or_null("number"),
        ),
        [(True, 0, "", 1.0), (False, 0, "", None), (False, 1, "text", None)],
    )


def test_timestamps_are_truncated_to_utc_day_and_hour(spark):
    end_of_day = datetime(2024, 3, 1, 23, 59, 59, 999_999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    assert_maps_values(
        spark, utc_date, {t: t.date() for t in (end_of_day, before_epoch)}, "timestamp"
    )
    hour_cases = {
        t: t.replace(minute=0, second=0, microsecond=0)
        for t in (end_of_day, before_epoch)
    }
    assert_maps_values(spark, utc_hour, hour_cases, "timestamp")


def test_decade(spark):
    assert_maps_values(
        spark, decade, {1999: 1990, 2000: 2000, -1: -10, None: None}, "int"
    )


def test_quoting_escapes_special_characters(spark):
    column_name = "a.`b' \\n"
    df = spark.range(1).toDF(column_name)
    assert_rows(
        df.selectExpr(
            quote_identifier(column_name), quote_literal(column_name) + " AS text"
        ),
        [(0, column_name)],
    )
