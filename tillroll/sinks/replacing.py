"""Guarded overwrites that only replace the output of a previous run."""

from pyspark.sql import DataFrame, DataFrameWriter

from tillroll.storage import files


def overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None
) -> DataFrameWriter:
    """Return a writer that overwrites the entire directory, including stale partitions.

    Raises ``FileExistsError`` on unexpected entries, so a mistyped path does not cause data loss.
    """
    allowed_prefixes = ("_", f"{partition_by}=" if partition_by else "part-")
    for name in files.list_names(df.sparkSession, path):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"will not replace {path}: {name!r} is no earlier output"
            )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
