"""Compare report output against a baseline, such as a legacy report or the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import read_text_lines


def diff_reports(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return each ``report_line`` whose count differs between two directories, with both counts.

    The comparison ignores line order and how lines are split across files and subdirectories.
    """
    old_lines = read_text_lines(spark, old_path).withColumn("is_new", F.lit(False))
    new_lines = read_text_lines(spark, new_path).withColumn("is_new", F.lit(True))
    return (
        old_lines.union(new_lines)
        .groupBy(F.col("value").alias("report_line"))
        .agg(
            F.count_if(~F.col("is_new")).alias("in_old"),
            F.count_if("is_new").alias("in_new"),
        )
        .filter(F.col("in_old") != F.col("in_new"))
    )
