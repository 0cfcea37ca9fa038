"""Read export files as raw lines with source file metadata."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.export_text import read_text_lines
from tillroll.storage.scratch import materialize


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into the ``export_lines`` schema used by the ingestion jobs.

    ``file_name`` is the full file path and ``delivered_at`` is its modification time in the
    session time zone.

    Large files are read in parallel splits. Each task numbers its own lines, then the line counts
    of preceding splits are added. This avoids sorting the lines or reading a file in a single task.
    """
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        read_text_lines(spark, path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    running_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("length"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (running_count - F.col("last_serial")).alias("shift"))
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        "file_name", line_no, "delivered_at", "line_text"
    )
