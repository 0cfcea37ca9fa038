import re
from collections import Counter
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import collect_by_id, read_table_rows
from tillroll.llm import jobs, language
from tillroll.llm.kneser_ney import UNKNOWN_BITS, count_ngrams, estimate_models

LABELLED_SCHEMA = "text string, lang string"


def char_ngrams(text, order):
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = " " * (order - 1) + "".join(f"{word} " for word in words)
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_kneser_ney(counts, ngram):
    """Compute the textbook Kneser-Ney probability from counts of the same order as ``ngram``."""
    if not ngram:
        return 2**-UNKNOWN_BITS
    backoff_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def shared(spark, data_dir):
    return jobs.read_corpus_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def without_spanish(shared):
    return language.train_identifier(shared.filter("lang != 'es'"))


def test_cross_entropy_matches_reference_kneser_ney(spark):
    texts = [
        "The cat sat on the mat.",
        "That hat, THAT cat!",
        "1 thé  théâtre",
        "a",
    ] + ["aha"] * 2
    rows = [(text, "x") for text in texts] + [
        (None, "x"),
        ("unlabelled", None),
        ("42", "y"),
    ]
    identifier = language.train_identifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA), order=3
    )
    counts = Counter(ngram for text in texts for ngram in char_ngrams(text, 3))
    eval_texts = ["the mat that sat", "Zebra théâtre", "a"]
    expected = [
        np.mean(
            [
                -log2(reference_kneser_ney(counts, ngram))
                for ngram in char_ngrams(text, 3)
            ]
        )
        for text in eval_texts
    ]
    assert list(identifier.models) == ["x"]
    assert identifier.predict(pa.array(eval_texts))[2].to_pylist() == pytest.approx(
        expected
    )


def test_prunes_models_only_when_total_size_exceeds_max_entries(spark):
    texts = {
        "x": "the quick brown fox jumps over the lazy dog and then the cat",
        "y": "aha",
    }
    df = spark.createDataFrame(
        [(text, lang) for lang, text in texts.items()], LABELLED_SCHEMA
    )
    unpruned_size = sum(
        len({ngram[start:] for ngram in char_ngrams(text, 3) for start in range(3)})
        for text in texts.values()
    )

    def count_entries(max_entries):
        models = language.train_identifier(df, order=3, max_entries=max_entries).models
        return sum(len(model._weights[0]) for model in models.values())

    assert count_entries(unpruned_size) == unpruned_size
    assert 0 < count_entries(unpruned_size - 1) < unpruned_size


@pytest.mark.parametrize("max_entries", [10**6, 60])
def test_probabilities_sum_to_one_with_and_without_pruning(shared, max_entries):
    counts = count_ngrams(shared.filter("lang = 'de'"), ["lang"], 3)
    (model,) = estimate_models(counts, ["lang"], 3, max_entries).values()
    for context in ("ei", "  ", "qq"):
        ngrams = np.array([[*map(ord, context), 0]], np.uint32).repeat(2**17, axis=0)
        ngrams[:, 2] = np.arange(2**17) + 1
        assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(jobs.identify_languages(spark, data_dir("sf0.01")))
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(data_dir("sf0.01"), "documents")
    }
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 4 == 2]
    assert predictions.keys() == labels.keys()
    assert [doc_id for doc_id in labels if predictions[doc_id].held_out] == held_out_ids
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )
    assert np.mean([predictions[doc_id].rejected for doc_id in held_out_ids]) < 0.02
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_rejects_language_unseen_in_training(shared, without_spanish):
    predictions_df = language.with_language(
        shared.filter("n_chars > 300"), without_spanish
    )
    rejection_rates = dict(
        predictions_df.groupBy("lang")
        .agg(F.avg(F.col("rejected").cast("int")))
        .collect()
    )
    assert rejection_rates.pop("es") > 0.95 and max(rejection_rates.values()) < 0.01


def test_handles_edge_case_texts(documents, shared, without_spanish):
    french_text = shared.filter("lang = 'fr' AND n_chars > 1000").first().text
    texts = [
        None,
        "",
        "12 ... 😀 ́",
        "これは日本語です",
        french_text * 700,
        french_text.upper(),
        french_text,
    ]
    predictions = collect_by_id(
        language.with_language(documents(texts), without_spanish, drop=["text"])
    )
    assert [predictions[i][1:] for i in range(3)] == [
        ("und", 0.0, None, None, True)
    ] * 3
    assert (
        predictions[3].lang_pred in without_spanish.models and predictions[3].rejected
    )
    assert predictions[4].lang_pred == "fr" and predictions[4].score > 0.9
    assert predictions[5][1:] == predictions[6][1:]


def test_filter_preserves_conflicting_columns_and_duplicate_rows(
    spark, shared, without_spanish
):
    valid_row = (
        shared.filter("lang = 'en' AND n_chars > 1000").first().text,
        "mine",
        1,
    )
    df = spark.createDataFrame(
        [valid_row, valid_row, ("?", "", 2)], "text string, score string, row int"
    )
    assert language.drop_unidentified(df, without_spanish).collect() == [
        valid_row,
        valid_row,
    ]


def test_ties_break_alphabetically_and_untrained_identifier_predicts_und(spark):
    tied_df = spark.createDataFrame(
        [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    row = language.with_language(tied_df, language.train_identifier(tied_df)).first()
    assert row.lang_pred == "a" and row.score < 0.5
    untrained = language.train_identifier(tied_df.limit(0))
    assert language.with_language(tied_df, untrained).first().lang_pred == "und"
    assert language.with_language(tied_df.limit(0), untrained).isEmpty()
