from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.helpers import split_words
from tests.llm.test_jaccard_join import classes, shingles
from tillroll.llm import jobs


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    corpus_df = jobs.read_corpus_table(spark, data_dir("sf0.01"), "documents")
    words = corpus_df.filter("doc_id = 0").first().text.split()
    # Synthetic data: a text in an unknown language, a duplicated unlabelled row and a null text.
    unknown_lang_row = (-1, " ".join(f"слово{i}" for i in range(30)), None, "src0", 0)
    unlabelled_row = (-2, " ".join(reversed(words)), None, None, None)
    edge_case_df = spark.createDataFrame(
        [unknown_lang_row, unlabelled_row, unlabelled_row, (-3, *[None] * 4)],
        corpus_df.schema,
    )
    docs = corpus_df.union(edge_case_df).selectExpr("*", "'mine' AS size", "1 AS row")
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir("sf0.01")).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    passed_quality, passed_language, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )

    assert 700 < len(passed_quality) < 950 and -3 not in passed_quality
    assert (
        -1 in passed_quality - passed_language
        and len(passed_quality - passed_language) < 5
        and passed_language[-2] == 2
    )
    expected = classes({row.doc_id: shingles(row.text) for row in stage_outputs[1]})
    assert deduplicated == Counter({component_id for _, _, component_id in expected})
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stage_outputs[2:4]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=11)
        and max(mixed.values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert encoded == mixed and all(
        row.round_trips and row.size == "mine" for row in stage_outputs[4]
    )


def test_empty_corpus_produces_no_tokens(spark, data_dir, tmp_path):
    corpus_df = jobs.read_corpus_table(spark, data_dir("sf0.001"), "documents")
    corpus_df.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns
