"""Test Unicode audits against Python's normalisation, and jobs with many category sets."""

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal, physical_plan
from tests.made_up import (
    BOM,
    DRINK,
    SNACK,
    make_edge_case_tables,
    make_sale,
    write_tables,
)
from tillroll.plans.audits import jobs, spelling, timing
from tillroll.plans.sales.jobs import category_set_summary, daily_weekday_share_by_set
from tillroll.sql_statements import sql_for


def plain(text: str) -> str:
    return unicodedata.normalize("NFKC", text).strip(" ")


def test_near_misses_are_reported_per_set_excluding_exact_members(spark, awkward_dir):
    tables = make_edge_case_tables()
    members = {
        (row["set_name"], row["category_name"]) for row in tables["category_sets"]
    }
    amounts_by_category = defaultdict(list)
    for line in tables["receipt_lines"]:
        amounts_by_category[line["category_name"]].append(line["line_total"] or 0)
    expected = [
        (set_name, member, raw_category, len(amounts), sum(amounts))
        for set_name, member in members
        for raw_category, amounts in amounts_by_category.items()
        if raw_category is not None and plain(raw_category) == plain(member)
        if (set_name, raw_category) not in members
    ]
    assert len(expected) == 3
    assert_rows_equal(jobs.find_near_miss_categories(spark, awkward_dir), expected)


def test_location_variants_merge_into_canonical_name(table):
    full_width_space = "\N{IDEOGRAPHIC SPACE}"
    sales = {
        "駅前3": 1,
        "駅前３": 10,
        f"{full_width_space}駅{BOM}前3 ": 100,
        f"{BOM}駅前3": None,
        "ﾛｰﾄﾞｻｲﾄﾞ1": 5,
        "駅前3\t": 7,
        " ": 2,
        None: 1000,
    }
    lines = table(
        "receipt_lines", [make_sale(location=k, line_total=v) for k, v in sales.items()]
    )
    assert_rows_equal(
        spelling.merge_location_variants(lines),
        [
            ("駅前3", 4, 4, 111, 110),
            ("ロードサイド1", 1, 1, 5, 5),
            ("駅前3\t", 1, 1, 7, 0),
            ("", 1, 1, 2, 2),
        ],
    )


def test_missing_receipts_are_counted_per_canonical_location(table):
    lines = make_edge_case_tables()["receipt_lines"]
    receipt_ids = [*range(1, 130), 131, 0, -4, "x", 2**31]
    lines += [
        make_sale(location=f"{BOM * (len(str(n)) % 2)}long", receipt_id=str(n))
        for n in receipt_ids
    ]
    lines += [
        make_sale(location="whole1", receipt_id="01"),
        make_sale(location="whole１ ", receipt_id="2"),
    ]
    ids_by_location_day = defaultdict(set)
    for line in lines:
        location, day, receipt_id = (
            line[name] for name in ("location", "sale_date", "receipt_id")
        )
        if (
            None not in (location, day, receipt_id)
            and receipt_id.isdigit()
            and 0 < int(receipt_id) < 2**31
        ):
            ids_by_location_day[plain(location.replace(BOM, "")), day].add(
                int(receipt_id)
            )
    id_stats = {key: (len(ids), max(ids)) for key, ids in ids_by_location_day.items()}
    expected = [
        (*key, n, max_id, max_id - n)
        for key, (n, max_id) in id_stats.items()
        if max_id > n
    ]
    assert [row[2:] for row in expected if row[0] in ("long", "whole1")] == [
        (130, 131, 1)
    ]
    assert_rows_equal(timing.missing_receipts(table("receipt_lines", lines)), expected)


@pytest.mark.parametrize("job", [category_set_summary, daily_weekday_share_by_set])
def test_many_category_sets_are_distributed_across_partitions(
    spark, tmp_path, setting, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    sets = [
        {"set_name": str(n), "category_name": (DRINK, SNACK, "none")[n % 3]}
        for n in range(30)
    ]
    input_dir = write_tables(
        tmp_path, **make_edge_case_tables() | {"category_sets": sets}
    )
    result = job(spark, input_dir)
    assert_matches_sql(result, sql_for(job), input_dir)
    assert re.findall(r"Join \[(\w+)", physical_plan(result.select("*"))) == [
        "category_name"
    ]
    partition_sizes = [
        count for _, count in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
