"""Streaming ingestion and validation of raw export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.measures import sum_or_zero
from tillroll.schema import SALE_COLUMNS, SALE_LINE
from tillroll.sources.export_text import inspect_lines
from tillroll.streaming.live_table import stream_writer

_SOURCE_LINE_SCHEMA = "file_name string, line_no bigint"


def start_ingest(
    exports_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``<path>/lines/table=sale_lines``, and others to ``table=quarantine``.

    Both are partitions of one file sink, so each line is read and parsed once, and the sink's
    metadata log guarantees exactly-once output across restarts.
    """
    is_valid = F.col("reason").isNull()
    routed_df = inspect_lines(exports_df, "line_text").select(
        "file_name",
        "line_no",
        *(F.when(is_valid, F.col(name)).alias(name) for name in SALE_COLUMNS),
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("line_text", "field_count")
        ),
        "reason",
        F.when(is_valid, "sale_lines").otherwise("quarantine").alias("table"),
    )
    writer = stream_writer(routed_df, f"{path}/checkpoint/lines", interval)
    return writer.partitionBy("table").format("parquet").start(f"{path}/lines")


def read_ingested_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed sale lines ingested so far, with their source file and line number."""
    return _read(spark, path, "sale_lines", SALE_LINE.toDDL())


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the malformed lines, with their source file, line number and rejection reason."""
    return _read(
        spark, path, "quarantine", "line_text string, field_count int, reason string"
    )


def summarise_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Return loaded and quarantined line counts and total loaded sales for each file."""
    return (
        read_ingested_lines(spark, path)
        .unionByName(quarantined_lines(spark, path), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_lines"),
            F.count("reason").alias("quarantined_lines"),
            sum_or_zero("line_total").alias("total_sales"),
        )
    )


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    # Spark only uses the metadata log, which excludes uncommitted files, when reading the sink root.
    df = spark.read.schema(f"{_SOURCE_LINE_SCHEMA}, {schema}, table string").parquet(
        f"{path}/lines"
    )
    return df.filter(F.col("table") == table).drop("table")
