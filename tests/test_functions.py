"""Tests for the parsing, text and date functions. The malformed inputs are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spendtrail.functions.dates import (
    month_label,
    month_number,
    snapshot_date,
    year_week,
)
from spendtrail.functions.money import line_revenue
from spendtrail.functions.parsing import (
    QUANTITY_TYPE,
    to_count,
    to_decimal,
    to_double,
    to_exact_date,
    to_order_date,
)
from spendtrail.functions.text import csv_fields, fold_email
from spendtrail.workspace import create_local_dataframe

INVALID_NUMBERS = dict.fromkeys(
    [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "$12.00",
        "14,50",
        "1d",
        "0x1p3",
        "\u0661",
        "\t1",
        "1\n",
    ]
)


def parse_all(spark, parser, texts) -> dict:
    df = create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(2)
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_order_date_parses_date_prefix_without_timezone_conversion(spark):
    expected = {
        "2024-05-31": date(2024, 5, 31),
        "2024-05-31 23:30:00": date(2024, 5, 31),
        "2024-05-31T23:30:00-05:00": date(2024, 5, 31),
        "2024-02-29x": date(2024, 2, 29),
        **dict.fromkeys(
            [
                None,
                "",
                "2023-02-29",
                "2024-5-31",
                "2024",
                " 2024-05-31",
                "0000-01-01",
                "31/05/2024",
            ]
        ),
    }
    assert parse_all(spark, to_order_date, expected) == expected


def test_order_date_supports_custom_format(spark):
    expected = {
        "05/31/2024 23:30": date(2024, 5, 31),
        **dict.fromkeys(
            ["5/31/2024", "02/30/2024", "01/01/0000", "2024-05-31", "05/31/24"]
        ),
    }
    assert (
        parse_all(spark, lambda text: to_order_date(text, "MM/dd/yyyy"), expected)
        == expected
    )


def test_exact_date_rejects_trailing_characters(spark):
    expected = {
        "2024-05-31": date(2024, 5, 31),
        "2024-05-31 ": None,
        "2024-05-31\n": None,
        "2024-05-31T00": None,
    }
    assert parse_all(spark, to_exact_date, expected) == expected


def test_to_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    valid = {
        " 2 ": "2",
        "+.5": ".5",
        "2.": "2",
        "25E-1": "2.5",
        "0.0005": ".001",
        "-0.0005": "-.001",
        "0e99": "0",
    }
    expected = {
        **{text: Decimal(value) for text, value in valid.items()},
        "999999999.9994": Decimal("999999999.999"),
        "1e-999999999": Decimal(0),
        **dict.fromkeys(["999999999.9995", "1e9", "1e2147483647", "1e99999999999"]),
        **INVALID_NUMBERS,
    }
    assert (
        parse_all(spark, lambda text: to_decimal(text, QUANTITY_TYPE), expected)
        == expected
    )


def test_to_double_accepts_only_finite_values(spark):
    expected = {
        "71.21000000000001": 71.21000000000001,
        " -1e-5": -1e-5,
        "1e999": None,
        "9" * 400: None,
        **INVALID_NUMBERS,
    }
    assert parse_all(spark, to_double, expected) == expected


def test_to_count_accepts_only_32_bit_integers(spark):
    expected = {
        "2": 2,
        "2.0": 2,
        "2.000": 2,
        "-3": -3,
        "1e1": 10,
        "2147483647": 2**31 - 1,
    }
    expected |= (
        dict.fromkeys(["2.5", "2147483648", "2.00000000000000000001"]) | INVALID_NUMBERS
    )
    assert parse_all(spark, to_count, expected) == expected


@pytest.mark.parametrize(
    "strict_parse",
    [
        lambda text: to_order_date(text, strict=True),
        lambda text: line_revenue(text, text, strict=True),
    ],
)
def test_strict_parsing_fails_on_malformed_but_not_on_missing_values(
    spark, strict_parse
):
    assert parse_all(spark, strict_parse, [None, ""]) == {None: None, "": None}
    with pytest.raises(SparkRuntimeException, match="Malformed value: soon"):
        parse_all(spark, strict_parse, ["soon"])


def test_csv_fields(spark):
    long_note = 'say "hi", ' * 50_000
    expected = {
        "": [""],
        " a ,,b\\": [" a ", "", "b\\"],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a"b, "c"': ['a"b', ' "c"'],
        '"",': ["", ""],
        '"' + long_note.replace('"', '""') + '",x': [long_note, "x"],
        **dict.fromkeys(['"a', '"a"b,c', 'a,"b" ', '"a""', '"a"\n']),
    }
    assert parse_all(spark, csv_fields, expected) == expected


def test_email_normalization_only_lowercases_and_trims_spaces(spark):
    expected = {"  É@X ": "é@x", "É@x": "é@x", "\ta@x": "\ta@x"}
    assert parse_all(spark, fold_email, expected) == expected


def test_week_and_month_labels_match_strftime_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(28 * 366)]
    labels = create_local_dataframe(spark, [(day,) for day in days], "day date").select(
        year_week("day"), month_label(month_number("day"))
    )
    assert list(map(tuple, labels.collect())) == [
        (f"{day:%Y-%W}", f"{day:%Y-%m}") for day in days
    ]


def test_snapshot_date_is_day_before_run_date():
    assert snapshot_date(date(2024, 3, 1)) == date(2024, 2, 29)
