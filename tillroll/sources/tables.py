"""Readers for tables at ``<data_dir>/<name>.parquet``, each a file or a (partitioned) directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schema import TABLES
from tillroll.storage import files

BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    schema = TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .selectExpr(schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of ``batch_bytes``."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file stream source only accepts a single file as a glob pattern.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        # By default, Spark ignores new files with a timestamp over a week older than the latest.
        .option("maxFileAge", "100000d")
        .parquet(path)
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, paths: Sequence[str]
) -> DataFrame:
    """Read ``paths``. If there are none, return an empty DataFrame that the optimiser can prune."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).limit(0).select(*null_cols)
