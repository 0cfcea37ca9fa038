"""Helpers for reading shared test tables and query results as plain Python values."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from tests.comparing import physical_plan


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    return {row[key]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words from a seed. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**9)}" for _ in range(count)]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
