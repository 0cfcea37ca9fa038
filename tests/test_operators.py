"""Tests for column functions and basic operators."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import DRINK, RICE_BALL, make_sale
from tillroll import operators
from tillroll.functions import dates, measures, text


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    cases = [
        (201, 200, 1.01),
        (-201, 200, -1.01),
        (201, -200, -1.01),
        (1, 3, 0.33),
        (-1, 1000, 0.0),
        (1005 * 10**15 - 1, 10**18, 1.0),
        (5, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a long, b long")
    assert_rows_equal(df.select("a", "b", measures.rounded_ratio("a", "b")), cases)


def test_wrap_int32_wraps_to_signed_range(spark):
    cases = [(0, 0), (2**31 - 1, 2**31 - 1), (2**31, -(2**31))]
    cases += [(-(2**31) - 1, 2**31 - 1), (2**40, 0)]
    df = spark.createDataFrame([case[:1] for case in cases], "value long")
    assert_rows_equal(df.select("value", measures.wrap_int32("value")), cases)


def test_barcode_error_returns_first_failed_check(spark):
    cases = {
        None: "missing",
        "": "missing",
        "2000000000008\n": "bad_characters",
        "２００００２０２": "bad_characters",
        "200000000000": "bad_length",
        "2000000000009": "bad_check_digit",
        "20000203": "bad_check_digit",
        "2000000000008": None,
        "20000202": None,
    }
    df = spark.createDataFrame([(code,) for code in cases], "code string")
    assert_rows_equal(df.select("code", text.barcode_error("code")), cases.items())


def test_normalise_nfkc_only_folds_width_and_trims_spaces(spark):
    cases = {
        None: None,
        "": "",
        " Ａb　": "Ab",
        "ﾄﾞ（１）": "ド(1)",
        "a  🍙\t": "a  🍙\t",
    }
    df = spark.createDataFrame([(name,) for name in cases], "name string")
    assert_rows_equal(df.select("name", text.normalise_nfkc("name")), cases.items())


def test_sale_time_in_dst_gap_is_preserved(table):
    lines = table(
        "receipt_lines",
        [make_sale(date(2024, 3, 10), hour=2, minute=30), make_sale(hour=25)],
    )
    times_df = lines.select(
        dates.from_epoch_seconds(dates.sale_epoch_seconds()).alias("time")
    )
    assert_rows_equal(times_df, [(datetime(2024, 3, 10, 2, 30),), (None,)])
    assert_rows_equal(
        times_df.select(dates.to_epoch_seconds("time")), [(1_710_037_800,), (None,)]
    )


def test_weekday_label_is_derived_from_weekday_column(table):
    lines = table(
        "receipt_lines", [make_sale(weekday=day) for day in (-1, 0, 1, 7, 8, None)]
    )
    labelled_df = operators.with_weekday_label(lines, "MTWRFSU").select(
        "weekday", "weekday_label"
    )
    assert_rows_equal(
        labelled_df,
        [(-1, None), (0, None), (1, "M"), (7, "U"), (8, None), (None, None)],
    )


def test_categories_and_locations_require_exact_match(table):
    names = [DRINK, f"{DRINK} ", RICE_BALL, None]
    lines = table(
        "receipt_lines",
        [make_sale(category_name=name, location=name) for name in names],
    )
    flagged_df = operators.with_target_flag(lines).select("category_name", "is_target")
    assert_rows_equal(flagged_df, [(name, name == DRINK) for name in names])
    assert operators.filter_categories(lines, RICE_BALL).count() == 1
    assert operators.filter_categories(lines, []).count() == 0
    assert operators.filter_locations(lines, [DRINK, RICE_BALL]).count() == 2


def test_mean_and_share_operators_accept_arbitrary_columns(spark):
    df = spark.createDataFrame(
        [
            ("x", 1, 10, 3),
            ("x", 1, 30, 1),
            ("x", 2, 60, 1),
            ("x", 2, None, 9),
            (None, 1, 0, 0),
        ],
        "outer string, inner int, value int, weight int",
    )
    is_small = F.col("value") < 20
    assert_rows_equal(
        operators.weighted_mean(df, ["outer"], "value", "weight"),
        [("x", 120, 5, 24.0), (None, 0, 0, None)],
    )
    assert_rows_equal(
        operators.share_of_total(df, ["outer"], "value", is_small),
        [("x", 10, 100, 0.1), (None, 0, 0, None)],
    )
    assert_rows_equal(
        operators.nested_share(df, ["outer"], ["inner"], "value", is_small),
        [
            ("x", 1, 10, 40, 0.25, 0.1),
            ("x", 2, 0, 60, 0.0, 0.1),
            (None, 1, 0, 0, None, None),
        ],
    )
