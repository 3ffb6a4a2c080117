"""Tests for column expressions on boundary values and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import geo, text, times, typed
from strata.functions.numbers import percentage
from strata.plans.shop.delivery import classify_delay
from tests.support import create_df, collect_records, utc

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Input strings and expected results for each cast function. The malformed inputs are synthetic.
CAST_CASES = {
    typed.as_int: {
        "7": 7,
        "+007": 7,
        f"\t-3{NO_BREAK_SPACE}\n": -3,
        "2147483647": 2147483647,
        **dict.fromkeys(
            [
                "2147483648",
                "1.0",
                "1e3",
                "3x",
                "1 2",
                "-",
                "",
                " ",
                "\N{ARABIC-INDIC DIGIT THREE}",
                None,
            ]
        ),
    },
    typed.as_bigint: {
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "true": None,
    },
    typed.as_double: {
        "1.5": 1.5,
        " -2E-1 ": -0.2,
        "12": 12.0,
        "1e308": 1e308,
        **dict.fromkeys(
            [
                "1e309",
                "-1e309",
                "NaN",
                "Infinity",
                "1,5",
                "1d",
                "0x10",
                ".5",
                "n/a",
                None,
            ]
        ),
    },
    typed.as_money: {
        "10.00005": Decimal("10.0001"),
        "-10.00005": Decimal("-10.0001"),
        " 1.5e2 ": Decimal("150"),
        "999999.9999": Decimal("999999.9999"),
        **dict.fromkeys(["999999.99995", "1e400", "12,50", "5 kg"]),
    },
    typed.as_flag: {
        "TRUE": True,
        " 1": True,
        "False": False,
        "0": False,
        **dict.fromkeys(["yes", "t", "2", "10"]),
    },
    typed.as_timestamp: {
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        " 2023-01-01 00:00:00\n": dt.datetime(2023, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29 00:00:00",
                "0000-00-00 00:00:00",
                "2023-01-01 24:00:00",
                "2023-01-01 00:00:60",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-01-01",
                "2023-1-1 00:00:00",
                "2023-01-01T00:00:00",
                "2023-01-01 00:00:00Z",
                "now",
            ]
        ),
    },
}


def evaluate(spark, data_type, values, expression):
    results = collect_records(
        create_df(spark, f"value {data_type}", [(value,) for value in values]).select(
            expression.alias("result")
        )
    )
    return [row["result"] for row in results]


def assert_maps(spark, data_type, expression, expected):
    assert (
        dict(
            zip(expected, evaluate(spark, data_type, expected, expression), strict=True)
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", CAST_CASES, ids=lambda cast_fn: cast_fn.__name__)
def test_casts_are_strict_and_return_null_for_invalid_input(
    spark, spark_conf, read, ansi
):
    spark_conf({"spark.sql.ansi.enabled": ansi})
    assert_maps(spark, "string", read("value"), CAST_CASES[read])


def test_normalize_name_treats_only_spaces_as_word_boundaries(spark):
    expected = {
        "  são   PAULO ": "São Paulo",
        "o'neil-smith": "O'neil-smith",
        "a\tb  <>": "A\tb <>",
    }
    assert_maps(
        spark, "string", text.normalize_name("value"), {**expected, " ": "", None: None}
    )


def test_join_parts_skips_nulls(spark):
    addresses = [("1 Main", None, "Rear"), (None, None, None), ("", "x", None)]
    parts_df = create_df(spark, "a string, b string, c string", addresses)
    assert [
        row[0] for row in parts_df.select(text.join_parts("a", "b", "c")).collect()
    ] == ["1 Main | Rear", "", " | x"]


def test_parse_coordinate_accepts_decimal_comma_and_returns_zero_when_out_of_range(
    spark,
):
    expected = {
        "45,5": 45.5,
        "-90": -90.0,
        "90.01": 0.0,
        "-95": 0.0,
        "1,234.5": None,
        "n/a": None,
        None: None,
    }
    assert_maps(
        spark, "string", geo.parse_coordinate("value", geo.MAX_LATITUDE), expected
    )


def test_great_circle_distance_handles_antimeridian_and_antipodal_points(spark):
    meters = geo.great_circle_meters(
        F.lit(0.0), F.lit(179.5), F.lit(0.0), F.col("value")
    )
    assert evaluate(spark, "double", [179.5, -179.5, -0.5], meters) == pytest.approx(
        [0, 111_194.93, 20_015_086.8]
    )


def test_percentages_round_half_up_exactly(spark):
    expected = {
        (1, 3): Decimal("33.33"),
        (2, 3): Decimal("66.67"),
        (1, 800): Decimal("0.13"),
        (-1, 800): Decimal("-0.13"),
        (201, 20_000): Decimal("1.01"),
        (10**15 * 201 - 1, 10**15 * 20_000 // 10): Decimal("10.05"),
        (5, 0): None,
    }
    percentages_df = create_df(spark, "part bigint, whole bigint", expected).select(
        percentage(F.col("part"), F.col("whole"))
    )
    assert [row[0] for row in percentages_df.collect()] == list(expected.values())


def test_from_epoch_preserves_microseconds(spark):
    expected = {
        1_700_000_000.000001: dt.datetime(2023, 11, 14, 22, 13, 20, 1),
        1e18: None,
        None: None,
    }
    assert_maps(spark, "double", times.from_epoch(F.col("value")), expected)


def test_dates_use_explicit_time_zone_instead_of_session_time_zone(spark):
    timestamps = [utc(2025, 3, 9, 23, 59), utc(2025, 3, 10, 2, 59), utc(2025, 3, 10, 3)]
    assert [
        date.day
        for date in evaluate(spark, "timestamp", timestamps, times.utc_date("value"))
    ] == [9, 10, 10]
    local_dates = evaluate(
        spark, "timestamp", timestamps, times.zone_date("value", "America/Sao_Paulo")
    )
    assert [date.day for date in local_dates] == [9, 9, 10]


def test_parses_only_first_date_in_file_name(spark):
    expected = {
        "a/2020_01_01/at_2025_03_04T10_00.json": dt.date(2025, 3, 4),
        "a/2025_02_30_2025_03_01.json": None,
        "2025_03_04/manual_copy.json": None,
    }
    assert_maps(spark, "string", times.date_in_file_name("value"), expected)


def test_every_delay_has_exactly_one_band(spark):
    delays = [-999, -13, -12, -6, -5, 0, 1, 3, 4, 7, 8, 14, 15, 28, 29, 999, None]
    labels = evaluate(spark, "int", delays, classify_delay("value"))
    assert (
        "".join(label[0] if label else "-" for label in labels) == "EEOOBBTTRRGGPPUU-"
    )
