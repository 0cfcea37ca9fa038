"""Parquet tables that are fully overwritten on each run."""

from pyspark.sql import DataFrame

from tillroll.sinks.replacing import overwrite_writer


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back.

    If ``partition_by`` is set, output is partitioned into ``<column>=<value>`` directories.
    """
    overwrite_writer(rows, path, partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
