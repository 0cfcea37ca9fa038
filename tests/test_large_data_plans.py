"""Test every job's physical plans with broadcasts disabled to simulate very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, physical_plan
from tests.made_up import make_skewed_tables, write_tables
from tillroll.catalog import all_jobs
from tillroll.operators import joins
from tillroll.sql_statements import sql_for

JOBS = all_jobs()
UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": "CartesianProduct|BroadcastNestedLoopJoin",
    "a broadcast without a check of size": "BroadcastExchange",
    "a window over all rows": r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition",
    "rows in Python": "EvalPython|InPandas|InArrow",
}


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("lopsided"), **make_skewed_tables())


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_with_scalable_plans_without_broadcasts(
    spark, lopsided_dir, setting, monkeypatch, written_plans, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    result_df = JOBS[name](spark, lopsided_dir)
    for plan in [*written_plans, physical_plan(result_df)]:
        for operation, pattern in UNSCALABLE_PLAN_PATTERNS.items():
            assert not re.search(pattern, plan), f"found {operation} in\n{plan}"
    if sql := sql_for(JOBS[name]):
        assert_matches_sql(result_df, sql, lopsided_dir)
    else:
        result_df.write.format("noop").save(mode="overwrite")


def test_solver_shuffles_only_vectors(spark, data_dir, setting, written_plans):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.sparkContext.setJobGroup("affinity", "counted by the test")
    JOBS["target_affinity_scores"](spark, data_dir("sf0.01")).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    iteration_plans = [
        plan for plan in written_plans if "ShuffledHashJoin [column" in plan
    ]
    assert len(iteration_plans) > 5
    for plan in iteration_plans:
        matrix_side = re.search(
            r"ShuffledHashJoin \[column.*?FileScan.*?\n", plan, re.DOTALL
        )[0]
        assert "Bucketed: true" in matrix_side and not re.search(
            "Exchange|Sort", matrix_side
        )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("affinity")) < 110
    assert not spark.catalog.listTables(pattern="tillroll*")


def test_return_matching_scans_receipt_lines_once(
    spark, awkward_dir, written_plans, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plans = [
        physical_plan(JOBS["match_returns_to_sales"](spark, awkward_dir)),
        *written_plans,
    ]
    assert sum(plan.count("receipt_lines.parquet") for plan in plans) == 1


def test_price_history_shuffles_twice_after_partial_aggregation(
    spark, awkward_dir, written_plans
):
    JOBS["build_price_history"](spark, awkward_dir)
    (plan,) = written_plans
    assert plan.count("Exchange") == 2
    period_stage, price_stage, scan_stage = plan.split("Exchange")
    assert "partial_sum(quantity" in scan_stage and "Sort [location" in price_stage
    assert period_stage.count("Sort [") == 1 and "HashAggregate" not in period_stage


def test_monthly_load_pushes_down_delivery_time_filter(
    spark, awkward_dir, written_plans, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    JOBS["load_monthly_table"](spark, awkward_dir)
    scans = re.findall(r"FileScan parquet \[[^]]*line_text.*", "".join(written_plans))
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(delivered_at" in scan for scan in scans
    )


def test_plan_patterns_detect_unscalable_operations(spark):
    df = spark.range(9)
    examples = {
        "a cross join": df.crossJoin(df),
        "a broadcast without a check of size": df.join(F.broadcast(df), "id"),
        "a window over all rows": df.selectExpr("row_number() OVER (ORDER BY id)"),
        "rows in Python": df.mapInArrow(lambda batches: batches, df.schema),
    }
    for operation, pattern in UNSCALABLE_PLAN_PATTERNS.items():
        assert re.search(pattern, physical_plan(examples[operation]))
