"""Check that corpus jobs with a SQL equivalent return the same rows as DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.helpers import random_words
from tillroll.llm import jobs
from tillroll.operators import joins
from tillroll.sql_statements import sql_for

pytestmark = pytest.mark.parametrize(
    "job", [jobs.judge_quality, jobs.group_near_duplicates]
)


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    # Synthetic corpus: good hosts, a spam host, a chain of near-duplicates, and edge-case texts.
    chain_words = random_words(0, 120)
    edge_case_texts = [
        None,
        "",
        " \n",
        "A b",
        "a\x0b\tB ",
        "É",
        "é",
        "q " * 12,
        "x\n \nx\r\nx <#> 😀",
    ]
    rows = [
        (f"fine{i % 9}", " ".join(random_words(i, 8 + i % 40))) for i in range(1, 300)
    ]
    rows += [
        ("spam", " ".join(chain_words[start : start + 60])) for start in range(0, 60, 5)
    ]
    rows += [("spam", "buy now")] * 50 + [(None, text) for text in edge_case_texts]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    df = spark.createDataFrame(rows_with_ids, "doc_id long, source string, text string")
    df.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_matches_sql_on_shared_tables(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql_for(job), data_dir("sf0.01"))


def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, awkward_corpus, setting, monkeypatch, job
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert_matches_sql(job(spark, awkward_corpus), sql_for(job), awkward_corpus)
