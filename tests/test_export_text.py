"""Tests for reading and parsing export files. All lines, including malformed ones, are synthetic."""

import gzip
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import BOM, DRINK, TINY_EXPORT, make_export_line, make_sale
from tillroll.schema import EXPORT_FIELDS, SALE_LINE, TABLES
from tillroll.sources import find_malformed, inspect_lines, parse_pos, read_pos
from tillroll.sources.export_files import read_export_lines

MALFORMED = {
    "": "wrong_field_count",
    make_export_line(item_name="a,b"): "wrong_field_count",
    make_export_line().rpartition(",")[0]: "wrong_field_count",
    make_export_line() + ",": "wrong_field_count",
    make_export_line(category_name="", day=99): "empty_category",
    make_export_line(category_name="") + "\r": "empty_category",
    ",".join(EXPORT_FIELDS.names): "bad_date",
    make_export_line(year=2023, month=2, day=29): "bad_date",
    make_export_line(year=1900, month=2, day=29): "bad_date",
    make_export_line(year=999): "bad_date",
    make_export_line(year=10_000): "bad_date",
    make_export_line(month=13, day=31, weekday=0): "bad_date",
    make_export_line(day=0): "bad_date",
    make_export_line(weekday=0, quantity="x"): "bad_weekday",
    make_export_line(weekday=8): "bad_weekday",
    make_export_line(weekday=""): "bad_weekday",
    make_export_line(quantity="abc"): "bad_measure",
    make_export_line(quantity="1.0"): "bad_measure",
    make_export_line(quantity=""): "bad_measure",
    make_export_line(quantity="-"): "bad_measure",
    make_export_line(quantity="１"): "bad_measure",
    make_export_line(unit_price=" 100"): "bad_measure",
    make_export_line(unit_price="100\r"): "bad_measure",
    make_export_line(line_total=2**31): "bad_measure",
    make_export_line(line_total=-(2**31) - 1): "bad_measure",
}


def make_raw_df(spark, raw_lines):
    return spark.range(1).select(F.explode(F.lit(list(raw_lines))).alias("value"))


def test_parses_line_into_sale_schema(spark):
    parsed_df = parse_pos(make_raw_df(spark, [make_export_line()]))
    assert parsed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SALE_LINE
    ]
    assert parsed_df.first().asDict() == make_sale()


@pytest.mark.parametrize("mode", ["fail", "drop"])
def test_preserves_valid_edge_case_values(spark, mode):
    strings = {
        "location": "",
        "receipt_id": " 01 ",
        "item_name": f'"a{BOM}\rb',
        "maker": "",
    }
    measures = {
        "unit_price": "+120",
        "quantity": "-0000000000002",
        "line_total": -(2**31),
    }
    times = {"hour": "--", "minute": 99, "second": " 5"}
    raw_line = (
        BOM + make_export_line(date(2000, 2, 29), **strings, **measures, **times) + "\r"
    )
    parsed_values = {"unit_price": 120, "quantity": -2, "hour": None, "second": None}
    expected = (
        make_sale(date(2000, 2, 29), **strings, **measures, **times) | parsed_values
    )
    assert parse_pos(make_raw_df(spark, [raw_line]), mode).first().asDict() == expected


def test_inspect_lines_reports_first_failed_check(spark):
    assert_rows_equal(
        inspect_lines(make_raw_df(spark, MALFORMED)).select("value", "reason"),
        MALFORMED.items(),
    )


def test_find_malformed_matches_inspect_lines(spark):
    line = make_export_line(
        date(2023, 2, 28), unit_price=999_999_999, category_name="x"
    )
    # Insert, replace or delete a single character at every position of a valid line.
    mutations = {
        line[:position] + character + line[position + num_deleted :]
        for position in range(len(line) + 1)
        for character in ["", *f"0389,-+ \r\n{BOM}"]
        for num_deleted in (0, 1)
    }
    raw_df = make_raw_df(spark, [*MALFORMED, *mutations])
    expected = (
        inspect_lines(raw_df)
        .select("value", "field_count", "reason")
        .dropna()
        .collect()
    )
    assert len(MALFORMED) < len(expected) < len(mutations)
    assert_rows_equal(find_malformed(raw_df), expected)


def test_null_line_is_malformed(spark):
    raw_df = spark.range(1).select(F.lit(None).cast("string").alias("value"))
    assert inspect_lines(raw_df).first().reason == "wrong_field_count"
    assert find_malformed(raw_df).count() == 1


def test_drop_mode_is_unaffected_by_column_pruning(spark):
    parsed_df = parse_pos(make_raw_df(spark, [*MALFORMED, make_export_line()]), "drop")
    assert parsed_df.count() == 1
    assert parsed_df.select("category_name").collect() == [(DRINK,)]


@pytest.mark.parametrize(
    "query",
    [
        lambda df: df.count(),
        lambda df: df.select("location").collect(),
        lambda df: df.filter("location = 'elsewhere'").collect(),
        lambda df: df.filter("quantity > 5").collect(),
    ],
    ids=["count", "projection", "filter on store", "filter on the faulty field"],
)
def test_fail_mode_raises_regardless_of_filters_and_projections(spark, tmp_path, query):
    (tmp_path / "export.csv").write_text(
        f"{make_export_line()}\n{make_export_line(quantity='x')}\n", "utf-8"
    )
    with pytest.raises(
        Exception, match=r"malformed sale line \(bad_measure\).*export\.csv"
    ):
        query(read_pos(spark, str(tmp_path)))


def test_rejects_unknown_parse_mode(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        parse_pos(make_raw_df(spark, TINY_EXPORT), "ignore")


def test_read_pos_handles_boms_line_endings_compression_and_multiple_files(
    spark, tmp_path
):
    (tmp_path / "year=2003").mkdir()
    (tmp_path / "a.csv").write_bytes(
        "".join(f"{BOM}{line}\r\n" for line in TINY_EXPORT[:4]).encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(TINY_EXPORT[4:8]).encode())
    )
    (tmp_path / "year=2003" / "c.csv").write_bytes("\n".join(TINY_EXPORT[8:]).encode())
    assert_rows_equal(
        read_pos(spark, str(tmp_path)),
        parse_pos(make_raw_df(spark, TINY_EXPORT)).collect(),
    )
    assert read_pos(spark, str(tmp_path / "a.csv")).count() == 4


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("0123456789+-. \t\x7fe٣", max_size=12), min_size=40, max_size=60)
)
def test_quantity_is_valid_iff_plain_int32(spark, quantities):
    integers = [int(text) for text in quantities if re.fullmatch("[+-]?[0-9]+", text)]
    parsed_df = parse_pos(
        make_raw_df(spark, [make_export_line(quantity=text) for text in quantities]),
        "drop",
    )
    assert_rows_equal(
        parsed_df.select("quantity"), [(n,) for n in integers if -(2**31) <= n < 2**31]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 700)
    setting("spark.sql.files.openCostInBytes", 0)
    contents = {
        "long.csv": [f"line {n}\r" * (n % 3) for n in range(500)],
        "short.csv": ["only"],
    }
    for name, raw_lines in contents.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\n" for line in raw_lines).encode()
        )
    lines_df = read_export_lines(spark, str(tmp_path))
    assert lines_df.schema.simpleString() == TABLES["export_lines"].simpleString()
    assert_rows_equal(
        lines_df.select(
            F.substring_index("file_name", "/", -1), "line_no", "line_text"
        ),
        [
            (name, *numbered)
            for name in contents
            for numbered in enumerate(contents[name], start=1)
        ],
    )
