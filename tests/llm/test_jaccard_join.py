import random
import re
import time
from collections import Counter
from contextlib import suppress
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.helpers import random_words, read_table_rows
from tillroll.llm import crowds, jaccard_join, jobs
from tillroll.llm.jaccard_join import JaccardJoin


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and overlap >= threshold * (
            union_size := len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / union_size


def classes(shingle_sets, threshold=Fraction(4, 5)):
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, threshold):
        if right_id not in components[left_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(words, rng, num_edits, replacements):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.sample(
            replacements, rng.randint(0, 1)
        )
    return " ".join(words)


def test_job_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir("sf0.01"), "documents")
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    link_counts = Counter(
        doc_id
        for *pair, _ in brute_force_similar_pairs(shingle_sets)
        for doc_id in pair
    )
    expected = [(*row, link_counts[row[0]]) for row in classes(shingle_sets)]
    assert_rows_equal(jobs.group_near_duplicates(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(3, 4))]
)
def test_clusters_near_threshold_match_brute_force(documents, width, threshold):
    rng = random.Random(width)
    passage = random_words(0, 40)
    replacements = random_words(1, 4)
    base_docs = [
        passage[: rng.randint(0, 40)] + random_words(i, 4 * i) for i in range(2, 14)
    ]
    texts = [
        apply_random_edits(rng.choice(base_docs), rng, rng.randint(1, 5), replacements)
        for _ in range(500)
    ]
    chain_words = random_words(99, 200)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingle_sets.items())
    }

    join = JaccardJoin(
        documents(texts), width=width, threshold=threshold, block_bytes=20_000
    )
    assert_rows_equal(join.classes(), classes(shingle_sets, threshold))
    assert_rows_equal(
        join.copies(),
        [
            (doc_id, min_id_by_set[shingle_set])
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )
    assert_rows_equal(
        join.pairs(),
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
            threshold,
        ),
    )
    link_counts = Counter(
        doc_id
        for *pair, _ in brute_force_similar_pairs(shingle_sets, threshold)
        for doc_id in pair
    )
    assert_rows_equal(
        join.link_counts(), [(doc_id, link_counts[doc_id]) for doc_id in shingle_sets]
    )


def test_job_counts_all_links_within_cluster(spark, tmp_path):
    chain_words = random_words(7, 120)
    base_words = random_words(8, 44)
    texts = [" ".join(chain_words[start : start + 60]) for start in range(0, 30, 3)]
    # Variants with short suffixes match each other; those with long ones match only the base text.
    texts += [
        " ".join(base_words + random_words(20 + i, n))
        for i, n in enumerate([0, 1, 1, 1, 9, 9])
    ]
    rows = [*enumerate([*texts, None]), (3, texts[3]), (None, texts[10])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    shingle_sets = {
        row_index: shingles(text) for row_index, (_, text) in enumerate(rows)
    }
    link_counts = Counter(
        row_index
        for *pair, _ in brute_force_similar_pairs(shingle_sets)
        for row_index in pair
    )
    actual = jobs.group_near_duplicates(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.n_links) for row in actual) == Counter(
        (doc_id, link_counts[row_index]) for row_index, (doc_id, _) in enumerate(rows)
    )


def test_edge_case_texts_and_threshold_boundary(documents):
    long_doc = random_words(3, 60_000)
    texts = [None, None, "", " \n", "A b", "a\x0b\tB ", "a b c", "É", "é", "a b", "ab"]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "z y x w v u t",
        "z y x w v u t s",
    ]
    texts += [
        "q q q q q",
        "q q q q q q q",
        "q q q q",
        " ".join(long_doc),
        " ".join(long_doc[9000:]),
    ]
    expected = classes({doc_id: shingles(text) for doc_id, text in enumerate(texts)})
    assert [row[2] for row in expected[11:]] == [11, 11, 13, 14, 15, 15, 17, 18, 18]
    assert_rows_equal(JaccardJoin(documents(texts)).classes(), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, monkeypatch
):
    base_words = random_words(5, 150)
    texts = [
        " ".join([*base_words[: i % 150], f"own{i}", *base_words[i % 150 + 1 :]])
        for i in range(1500)
    ]
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert {
        row.component_id for row in JaccardJoin(documents(texts)).classes().collect()
    } == {0}
    assert sum(candidate_counts) < 10 * len(texts)


@pytest.mark.parametrize("tile_sets", [16, 1024])
def test_counts_links_in_large_clusters_without_enumerating_pairs(
    documents, monkeypatch, tile_sets
):
    rng = random.Random(3)
    replacements = random_words(1, 30)
    chain_words = random_words(2, 500)
    sparse_base = random_words(3, 150)
    dense_base = random_words(4, 400)
    texts = [
        apply_random_edits(sparse_base, rng, rng.randint(0, 5), replacements)
        for _ in range(500)
    ]
    texts += [apply_random_edits(dense_base, rng, 2, replacements) for _ in range(100)]
    texts += [
        " ".join(chain_words[start : start + 60]) for start in range(0, 440, 4)
    ] + texts[::10]
    candidate_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    for module in (crowds, jaccard_join):
        monkeypatch.setattr(module, "TILE_SETS", tile_sets)
    shingle_sets = {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    link_counts = Counter(
        doc_id
        for *pair, _ in brute_force_similar_pairs(shingle_sets)
        for doc_id in pair
    )
    assert_rows_equal(
        JaccardJoin(documents(texts)).link_counts(),
        [(doc_id, link_counts[doc_id]) for doc_id in shingle_sets],
    )
    assert sum(candidate_counts) < 10 * len(texts) < link_counts.total() / 2


def test_skewed_duplicate_clusters_are_spread_across_partitions(documents, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    duplicate_text, base_text = (" ".join(random_words(seed, 60)) for seed in (6, 7))
    join = JaccardJoin(
        documents(
            [duplicate_text] * 2000 + [f"{base_text} own{i}" for i in range(2000)]
        )
    )

    partition_assignments = (
        join.copies().select("representative", F.spark_partition_id()).collect()
    )
    assert max(Counter(partition_assignments).values()) < 400
    verified_df = join._verify(join._pairs_with_leaders()).select("set")
    assert len(verified_df.collect()) == 1999
    assert {"group", "other_set"} <= set(
        re.findall(r"skew=true\) \[(\w+)", physical_plan(verified_df))
    )


def test_indexing_cleans_up_large_shuffle_files(spark, documents):
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )

    def find_large_shuffle_files():
        paths = (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        )
        large_files = set()
        for path in paths:
            with suppress(FileNotFoundError):
                large_files.update([path] if path.stat().st_size > 10_000 else [])
        return large_files

    files_before = find_large_shuffle_files()
    JaccardJoin(
        documents([" ".join(random_words(seed // 2, 2000)) for seed in range(40)])
    )
    deadline = time.monotonic() + 5
    while find_large_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert find_large_shuffle_files() <= files_before


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    schema = "doc_id long, text string, key string, `set` int"
    expected = [
        (1, "a b", "x", 1),
        (1, "other", "y", 2),
        (None, "alone", None, None),
        (4, None, "", 4),
    ]
    duplicates = [expected[0], (2, "A B", "x", 1), (None, "a b", "z", 3)]
    deduplicated_df = JaccardJoin(
        spark.createDataFrame(expected + duplicates, schema)
    ).one_per_class()
    assert deduplicated_df.columns == ["doc_id", "text", "key", "set"]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_empty_input_produces_no_clusters(documents):
    assert JaccardJoin(documents([])).classes().isEmpty()
