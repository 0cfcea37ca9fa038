import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import (
    collect_by_id,
    random_words,
    uses_python_udf,
    read_table_rows,
    split_words,
)
from tillroll.llm import jobs, quality
from tillroll.llm.columns import extract_host

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GOOD_TEXT = " ".join(random_words(0, 30))


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return [
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


def build_quality_verdicts(spark, texts_by_host):
    rows = [(host, text) for host, texts in texts_by_host.items() for text in texts]
    df = spark.createDataFrame(rows, "source string, text string")
    return quality.with_verdicts(quality.with_signals(df))


def test_signals_match_reference_on_edge_case_texts(documents):
    # Synthetic test data.
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "a b c d e",
        "a a a a a a",
        "a b 😀 <#>\n\n \n \nx\nx\r\nx",
        "ab c d e f a bc d e f",
        " ".join(["a b c d e", *random_words(1, 40), "a b c d e"]),
        " ".join(["a b c d e", *random_words(1, 39), "a b c d e"]),
        " ".join(random_words(2, 30_000) * 2),
    ]
    actual = collect_by_id(quality.with_signals(documents(texts)).drop("text"))
    assert [[actual[i][name] for name in SIGNAL_COLUMNS] for i in range(10)] == list(
        map(measure, texts)
    )
    assert (actual[7].base_failed, actual[8].base_failed) == (False, True)


def test_quality_job_computes_all_signals_and_keeps_good_documents(spark, data_dir):
    input_dir = data_dir("sf0.01")
    actual = collect_by_id(jobs.judge_quality(spark, input_dir))
    expected = {
        row["doc_id"]: measure(row["text"])
        for row in read_table_rows(input_dir, "documents")
    }
    assert {
        doc_id: [row[name] for name in SIGNAL_COLUMNS] for doc_id, row in actual.items()
    } == expected
    good_rows = [
        actual[row["doc_id"]]
        for row in read_table_rows(input_dir, "labels")
        if row["quality"]
    ]
    assert all(row.kept != row.base_failed for row in good_rows)


def test_rejects_low_quality_host_unless_sample_is_small(spark):
    texts_by_host = {
        f"fine{i}": [GOOD_TEXT] * 38 + ["short"] * (i % 4) for i in range(30)
    }
    texts_by_host |= {
        "spam": [GOOD_TEXT] * 10 + ["short"] * 40,
        "tiny": [GOOD_TEXT, "short", "short"],
    }
    texts_by_host[None] = [GOOD_TEXT] + ["short"] * 40
    accepted_hosts = {
        row.source
        for row in build_quality_verdicts(spark, texts_by_host).filter("kept").collect()
    }
    assert accepted_hosts == texts_by_host.keys() - {"spam"}


def test_rejects_no_host_when_corpus_is_uniformly_low_quality(spark):
    texts_by_host = {host: [GOOD_TEXT] * 10 + ["short"] * 40 for host in "abc"}
    assert build_quality_verdicts(spark, texts_by_host).filter("kept").count() == 30


def test_host_failure_rates_recover_beta_prior(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(2, 8, 1500)
    rows = [
        (i, bool(rng.random() < rate))
        for i, rate in enumerate(rates)
        for _ in range(12)
    ]
    verdicts_df = quality.evaluate_hosts(
        spark.createDataFrame(rows, "host int, failed boolean")
    )
    for row in verdicts_df.collect():
        assert row.host_failure_rate == pytest.approx((row.failures + 2) / 22, abs=0.03)


def test_additional_rules_reject_symbols_and_duplicate_lines(spark):
    symbol_text = GOOD_TEXT.replace(" ", " | ")
    duplicate_line_text = GOOD_TEXT + "\nx\ny\nz\nx\nz\ny\ny\nx\nz"
    rows = build_quality_verdicts(
        spark, {"a": [symbol_text, duplicate_line_text]}
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False)] * 2


def test_filter_preserves_conflicting_columns_and_duplicate_rows(spark):
    schema = (
        "text string, source string, kept string, row int, `host.name` int, n_words int"
    )
    good_row = (GOOD_TEXT, None, "mine", 1, 2, 3)
    df = spark.createDataFrame([good_row, good_row, (None,) * 6], schema)
    result_df = quality.drop_low_quality_documents(df)
    assert (result_df.columns, result_df.collect()) == (
        df.columns,
        [good_row, good_row],
    )
    assert quality.drop_low_quality_documents(df.limit(0)).isEmpty()


def test_extracts_host_from_url(spark):
    host_by_url = {
        "HTTPS://user@WWW.Example.org:8080/a?b#c": "example.org",
        "//blog.example.org?x=//y": "blog.example.org",
        "not a url": None,
        None: None,
    }
    df = spark.createDataFrame([(url,) for url in host_by_url], "url string")
    assert dict(df.select("url", extract_host("url")).collect()) == host_by_url


def test_signals_use_no_python_udfs(spark):
    assert not uses_python_udf(
        quality.with_signals(spark.range(1).withColumn("text", F.lit("a")))
    )
