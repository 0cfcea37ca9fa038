import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import collect_by_id, read_table_rows
from tillroll.llm import jobs
from tillroll.llm.merge_dropout import is_merge_dropped
from tillroll.llm.pieces import with_decoded_text, with_piece_ids

# Synthetic test data.
EDGE_CASE_TEXTS = [
    " ",
    "  a  b\n\tc ",
    "<s></s><0x41>",
    "😀 梦ｆ\x00�",
    " " * 70,
    "a" * 300,
    "the" * 90,
]


@pytest.fixture(scope="module")
def codec():
    return jobs.load_production_codec()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return [row["text"] for row in read_table_rows(data_dir("sf0.001"), "documents")]


def encode(codec, texts, dropout):
    return codec.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


def reference_bpe_merge(model, text, key, dropout):
    """Encode ``text`` by repeatedly applying the highest-scoring merge not skipped by dropout."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        merges = [
            (-model.get_score(piece_id), i)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := model.piece_to_id(left + right))
            and not is_merge_dropped(key + offset, piece_id, dropout)
        ]
        if not merges:
            return [model.piece_to_id(symbol) for _, symbol in symbols]
        _, i = min(merges)
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_ids_match_sentencepiece_without_dropout(codec, model, texts):
    assert encode(codec, texts + EDGE_CASE_TEXTS, 0).to_pylist() == model.encode(
        texts + EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_bpe_for_short_and_long_runs(
    codec, model, texts, dropout
):
    lines = [text.split("\n")[0][:120] for text in texts[:40]] + EDGE_CASE_TEXTS[-3:]
    expected = [
        reference_bpe_merge(model, line, key, dropout) for key, line in enumerate(lines)
    ]
    assert encode(codec, lines, dropout).to_pylist() == expected


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁ath\n")), st.sampled_from([0, 0.3, 1])
)
def test_arbitrary_text_round_trips(codec, model, batch, dropout):
    ids = encode(codec, batch, dropout)
    assert codec.decode(ids).to_pylist() == batch
    assert [
        None if token_ids is None else model.decode(token_ids)
        for token_ids in ids.to_pylist()
    ] == batch


def test_job_output_round_trips_and_dropout_increases_token_count(
    spark, data_dir, model, texts
):
    rows = sorted(jobs.encode_documents(spark, data_dir("sf0.001")).collect())
    assert model.decode([row.ids for row in rows]) == texts
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)
    assert (
        1.05
        < sum(row.n_tokens for row in rows) / sum(map(len, model.encode(texts)))
        < 1.3
    )


def test_segmentation_depends_only_on_seed_and_document_identity(
    documents, codec, texts
):
    df = documents([max(texts, key=len)] * 6)
    baseline, duplicated, reseeded = (
        dict(
            with_piece_ids(input_df, codec, seed=seed).select("doc_id", "ids").collect()
        )
        for input_df, seed in ((df, 0), (df.union(df).coalesce(1), 0), (df, 1))
    )
    assert baseline == duplicated
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 12


def test_edge_case_rows_round_trip_through_dataframe_api(documents, codec):
    texts = [None, "", "▁", "long words " * 150_000, "x" * 50_000, *EDGE_CASE_TEXTS]
    df = (
        documents(texts)
        .withColumns({"IDS": F.lit(1), "column_0": F.lit("mine")})
        .coalesce(1)
    )
    decoded_df = with_decoded_text(
        with_piece_ids(df, codec, drop=["text"]), codec, drop=["ids"]
    )
    rows = sorted(decoded_df.collect())
    assert [(row.text, row.round_trips, row.column_0) for row in rows] == [
        (text, True, "mine") for text in texts
    ]
    assert with_piece_ids(documents([]), codec).isEmpty()


def test_invalid_ids_decode_to_replacement_characters(codec, model):
    ids = [
        model.bos_id(),
        *model.encode("a"),
        None,
        -5,
        10**6,
        model.piece_to_id("<0xFF>"),
    ]
    assert codec.decode(pa.array([ids])).to_pylist() == ["a" + "�" * 4]
