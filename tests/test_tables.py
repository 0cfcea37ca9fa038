"""Tests for jobs that read tables in production-style directory layouts."""

import pytest

from tests.comparing import assert_matches_sql
from tillroll.catalog import all_jobs
from tillroll.schema import TABLES
from tillroll.sources import read_table, table_path
from tillroll.sql_statements import sql_for


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory):
    """Write edge-case tables under a special-character path, partitioning receipt_lines by weekday."""
    base_dir = str(tmp_path_factory.mktemp("partitioned") / "sales 100%" / "year=1999")
    for name in TABLES:
        partition_cols = ["weekday"] if name == "receipt_lines" else []
        writer = read_table(spark, awkward_dir, name).write.partitionBy(partition_cols)
        writer.parquet(table_path(base_dir, name))
    return base_dir


@pytest.mark.parametrize(
    "name",
    [
        "all_reports_run",
        "deduplicate_receipt_lines",
        "load_monthly_table",
        "stream_daily_sales",
        "stream_export_ingest",
    ],
)
def test_partitioning_and_special_character_paths_do_not_affect_results(
    spark, awkward_dir, partitioned_dir, tmp_path, name
):
    job = all_jobs()[name]
    result = job(spark, partitioned_dir, str(tmp_path / "my output" / "label=mine"))
    assert_matches_sql(result, sql_for(job), awkward_dir)
