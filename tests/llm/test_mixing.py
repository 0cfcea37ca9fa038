from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import read_table_rows, split_words
from tillroll.llm import jobs
from tillroll.llm.mixing import (
    MixRecipe,
    mix_documents,
    weights_by_name,
    with_allocations,
)

SIZES_SCHEMA = "doc_id long, source string, n long"


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while weights:
        size_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * source_sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]
    return capped_targets


def assert_exact_mix(rows, source_sizes):
    targets = expected_targets(source_sizes)
    for source, size in source_sizes.items():
        source_rows = sorted(
            (row.offset, row.size, row) for row in rows if row.source == source
        )
        budget, expected_offset = int(targets[source] + 0.5), 0
        for offset, length, row in source_rows:
            assert (offset, row.source_size) == (expected_offset, size)
            assert row.target == pytest.approx(targets[source])
            assert row.taken == sum(
                min(max(budget - epoch * size - expected_offset, 0), length)
                for epoch in (0, 1)
            )
            expected_offset += length
        assert sum(row.taken for _, _, row in source_rows) == budget


def test_job_allocates_exact_budget_per_source(spark, data_dir):
    source_sizes = Counter()
    for row in read_table_rows(data_dir("sf0.01"), "documents"):
        source_sizes[row["source"]] += len(split_words(row["text"]))
    assert_exact_mix(
        jobs.allot_source_mix(spark, data_dir("sf0.01")).collect(), source_sizes
    )


def test_allocation_handles_edge_cases_skew_and_repartitioning(spark):
    rows = [(i, "hot", i % 7) for i in range(9000)] + [
        (-i, None, 900) for i in range(1, 20)
    ]
    rows += [
        (None, "Z", 50),
        (None, "Z", None),
        (1, "é", 0),
        *[(5, "😀", 700)] * 3,
        (6, "￿", 9),
    ]
    source_sizes = defaultdict(int)
    for _, source, size in rows:
        source_sizes[source] += size or 0
    df = spark.createDataFrame(rows, SIZES_SCHEMA).withColumns(
        {"key": F.lit(1), "TAKEN": F.lit("x")}
    )
    baseline, repartitioned = (
        with_allocations(input_df, jobs.MIX_RECIPE, F.col("n")).collect()
        for input_df in (df, df.repartition(5))
    )
    assert len(baseline) == len(rows) and Counter(baseline) == Counter(repartitioned)
    assert_exact_mix(baseline, source_sizes)


def test_mix_repeats_and_truncates_texts(spark):
    rows = [
        (1, "a", " one  two\nthree four "),
        (2, "b", "x y z w"),
        (3, "a", None),
        (4, "a", " "),
    ]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed_df = mix_documents(
        df, MixRecipe(weights_by_name({"a": 1}), scale=11 / 8, max_epochs=3)
    )
    assert sorted(mixed_df.collect()) == [
        (1, "a", " one  two\nthree"),
        rows[0],
        rows[0],
    ]


def test_truncates_long_text_at_word_boundary(documents):
    df = documents(["word " * 200_000]).withColumn("source", F.lit(None).cast("string"))
    (row,) = mix_documents(
        df, MixRecipe(weights_by_name({None: 1}), scale=0.75)
    ).collect()
    assert row.text == " ".join(["word"] * 150_000)


def test_exhausted_sources_cap_mix_size_and_seed_changes_sample(spark):
    df = spark.createDataFrame([(i, "a", 1) for i in range(40)], SIZES_SCHEMA)

    def collect_allocations(scale, seed):
        recipe = MixRecipe(weights_by_name({"a": 1}), scale, seed=seed)
        return dict(
            with_allocations(df, recipe, F.col("n")).select("doc_id", "taken").collect()
        )

    assert set(collect_allocations(9, 0).values()) == {2}
    assert collect_allocations(0.5, 0) != collect_allocations(0.5, 1)


def test_empty_input_produces_empty_mix(documents):
    assert mix_documents(
        documents([]).withColumn("source", F.lit("a")), jobs.MIX_RECIPE
    ).isEmpty()
