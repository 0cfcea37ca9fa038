from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for ``(doc_id, text)`` DataFrames with sequential IDs starting at 0."""
    return lambda texts: spark.createDataFrame(
        enumerate(texts), "doc_id long, text string"
    )
