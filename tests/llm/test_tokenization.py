import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chargelake.llm import piece_codec
from chargelake.llm.queries import document_tokens
from chargelake.llm.tokenization import DEFAULT_MODEL, decode, encode, load_codec
from tests.llm.corpus import (
    make_documents_df,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\t\r\n\x00",
    "<s>not a control</s>",
    "日本語 😀 𠀀 Ａ",
    "the" * 200,
    " " * 150,
]


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def encode_to_ids(codec, texts, dropout, first_key=0):
    keys = pa.array(range(first_key, first_key + len(texts)), pa.int64())
    return codec.encode(pa.array(texts, pa.string()), keys, dropout)


def test_token_ids_match_sentencepiece_without_dropout(spark, codec, sample_dir):
    model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    texts = EDGE_CASE_TEXTS + [
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    ]
    encoded_df = encode(documents(spark, texts), codec, dropout=0)
    assert_rows(
        encoded_df.select("doc_id", "token_ids"), enumerate(model.encode(texts))
    )
    assert model.decode(encode_to_ids(codec, texts, 0.3).to_pylist()) == texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("the an▁é\n"), min_size=1), st.floats(0, 1)
)
def test_arbitrary_text_round_trips(codec, texts, dropout):
    assert codec.decode(encode_to_ids(codec, texts, dropout)).to_pylist() == texts


def test_vectorized_merge_matches_heap_merge(codec, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 2_000),
        "Internationalization notwithstanding, misunderstandings persist.",
    ]
    vectorized_ids = encode_to_ids(codec, texts, 0.2)
    monkeypatch.setattr(piece_codec, "_GROUP_WIDTHS", (1,))
    assert encode_to_ids(codec, texts, 0.2) == vectorized_ids


def test_dropout_skips_expected_fraction_of_merges(codec):
    n_unmerged = len(encode_to_ids(codec, [" ".join("a" * 20_000)], 0.1)[0]) - 20_000
    assert n_unmerged == pytest.approx(2_000, rel=0.1)
    assert len(encode_to_ids(codec, ["single letters"], 1)[0]) == len(" single letters")


def test_segmentation_depends_on_seed_and_id_but_not_on_partitioning(spark, codec):
    docs_df = documents(spark, [generate_prose(2, 200)] * 20)
    baseline_ids = values(encode(docs_df.coalesce(1), codec), "token_ids")
    assert baseline_ids == values(encode(docs_df.repartition(7), codec), "token_ids")
    assert (
        len(
            {
                *map(
                    tuple,
                    baseline_ids + values(encode(docs_df, codec, seed=1), "token_ids"),
                )
            }
        )
        == 40
    )


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_prose(3, 300_000)),
        (5, "a" * 50_000),
    ]
    encoded_df = encode(
        add_conflicting_columns(
            make_documents_df(spark, rows), "token_ids", "lossless"
        ),
        codec,
    )
    decoded_df = decode(encoded_df.drop("text"), codec)
    assert_rows(
        decoded_df.select("doc_id", "text", "lossless"), [(*row, True) for row in rows]
    )
    assert decode(encode(documents(spark, []), codec), codec).isEmpty()


def test_control_and_invalid_ids_decode_without_error(spark, codec):
    lead_byte_id = int(codec.byte_ids[0xC3])
    tokens_df = make_df(
        spark, "token_ids array<int>", [([1, 2],), ([-5, None, 10**6, lead_byte_id],)]
    )
    assert values(decode(tokens_df, codec), "text") == [
        "",
        "\N{REPLACEMENT CHARACTER}" * 4,
    ]


def test_sample_tokenization_is_lossless_and_has_no_shuffle(spark, sample_dir):
    tokens_df = document_tokens(spark, sample_dir)
    assert set(values(tokens_df, "lossless")) == {True}
    assert (
        "Exchange" not in get_physical_plan(tokens_df)
        and get_physical_plan(tokens_df).count("ArrowEvalPython") == 1
    )
