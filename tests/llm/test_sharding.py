from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.helpers import collect_by_id, read_table_rows
from tillroll.llm import jobs
from tillroll.llm.sharding import with_shards, write_shards


def reference_shard_split(rows, max_bytes, prefix=""):
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [(bits[:62], f"s{prefix}", len(prefix), total_bytes) for bits, _ in rows]
    rows_by_bit = {
        bit: [row for row in rows if row[0][len(prefix)] == bit] for bit in "01"
    }
    return [
        assignment
        for bit, child_rows in rows_by_bit.items()
        for assignment in reference_shard_split(child_rows, max_bytes, prefix + bit)
    ]


def test_shards_match_reference_hash_prefix_split(spark):
    rows = [(i, "é" * (i % 40)) for i in range(300)] + [
        (i, "x" * 900) for i in range(300, 360)
    ]
    rows += [
        (1000, "x" * 500_000),
        (None, None),
        (None, "a"),
        (7, "b"),
        *[(8, "x" * 600)] * 3,
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    actual = with_shards(
        df.withColumn("hash", F.xxhash64("doc_id", "text")), 1000
    ).collect()
    hashed_rows = [(f"{row.hash % 2**64:064b}"[:62], row) for row in actual]
    duplicate_counts = Counter(
        (bits, len((row.text or "").encode())) for bits, row in hashed_rows
    )
    sizes = [
        (bits + f"{occurrence:08b}"[::-1], size)
        for (bits, size), count in duplicate_counts.items()
        for occurrence in range(count)
    ]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert sorted(reference_shard_split(sizes, 1000)) == sorted(
        (bits, row.shard, row.shard_depth, row.shard_bytes) for bits, row in hashed_rows
    )
    assert {row.doc_id for row in actual if row.shard_bytes > 1000} == {1000}


def test_splits_duplicate_rows_across_shards_to_fit_size_limit(spark, tmp_path):
    duplicate_rows = (
        [(1, "x" * 100)] * 75
        + [(None, "y" * 300)] * 20
        + [(2, "z" * 1500)] * 2
        + [(3, "a")]
    )
    rows = [(*row, i // 2) for i, row in enumerate(duplicate_rows)]
    df = spark.createDataFrame(rows, "doc_id long, text string, part long")
    actual = write_shards(df, str(tmp_path / "shards"), 1000).collect()
    assert Counter((row.doc_id, row.text, row.part) for row in actual) == Counter(rows)
    for row in actual:
        sizes = [other.n_bytes for other in actual if other.shard == row.shard]
        assert row.shard_bytes == sum(sizes)
        assert sum(sizes) <= 1000 or sizes == [1500]


def test_adding_documents_only_splits_existing_shards(documents):
    before, after = (
        collect_by_id(with_shards(documents(["x" * 10] * n), 300)) for n in (200, 300)
    )
    assert all(
        after[doc_id].shard.startswith(row.shard) for doc_id, row in before.items()
    )


def test_sharding_job_writes_one_file_per_shard(spark, data_dir, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = tmp_path / "shards"
    manifest = jobs.shard_documents(
        spark, input_dir, str(output_dir), max_bytes=100_000
    ).collect()
    files = list(output_dir.glob("shard=*/*.parquet"))
    assert len(files) == len({row.shard for row in manifest}) > 4
    assert max(row.shard_bytes for row in manifest) <= 100_000
    written_texts = dict(
        spark.read.parquet(str(output_dir)).select("doc_id", "text").collect()
    )
    assert written_texts == {
        row["doc_id"]: row["text"] for row in read_table_rows(input_dir, "documents")
    }


def test_empty_input_has_no_shards_and_existing_output_is_not_overwritten(
    documents, tmp_path
):
    assert write_shards(documents([]), str(tmp_path / "shards"), 10).isEmpty()
    with pytest.raises(AnalysisException):
        write_shards(documents(["a"]), str(tmp_path / "shards"), 10)
