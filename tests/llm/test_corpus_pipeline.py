import pytest

import corpus_pipeline
from chargelake.llm.tokenization import decode, load_codec
from chargelake.runtime import materialize_to_scratch
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import make_df, values

# All texts are synthetic, including the email address in the last one.
BENCHMARK_ITEM = generate_prose(1, 40)
TEXTS = {
    1: generate_prose(2, 200),
    2: generate_prose(2, 200),
    3: generate_prose(2, 197),
    4: generate_prose(3, 100).upper(),
    5: None,
    6: "",
    7: f"{generate_prose(4, 80)} {BENCHMARK_ITEM}",
    8: generate_prose(5, 30_000),
    9: f"{generate_prose(6, 60)} Mr. Tobin, tobin@example.com",
}


def make_data_folder(spark, data_dir, texts) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    make_df(spark, schema, rows).write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_returns_expected_documents_and_preserves_schema(spark, tmp_path):
    data_dir = make_data_folder(spark, tmp_path, [*TEXTS.items(), (8, TEXTS[8])])
    docs_df = original_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = [[1, 2, 3, 7, 8, 8, 9], [1, 7, 8, 9], [1, 8, 9], [1, 8, 9]]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=False
    ):
        docs_df = materialize_to_scratch(stage(spark, docs_df, data_dir))
        assert (
            values(docs_df, "doc_id") == expected_ids
            and docs_df.dtypes == original_df.dtypes
        ), name
    assert docs_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [None, 3, 3]),
        (corpus_pipeline.deduplicate, [None, 1, 2, 3]),
        (corpus_pipeline.decontaminate, [None, 1, 2, 3, 3]),
        (corpus_pipeline.hide_personal_data, [None, 1, 2, 3, 3]),
        (corpus_pipeline.tokenize, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    data_dir = make_data_folder(
        spark,
        tmp_path,
        [(None, TEXTS[9]), (1, None), (2, ""), (3, TEXTS[9]), (3, TEXTS[9])],
    )
    docs_df = add_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "kept",
        "class_id",
        "matches",
        "token_ids",
    )
    assert (
        values(materialize_to_scratch(stage(spark, docs_df, data_dir)), "doc_id")
        == kept
    )


def test_tokens_decode_to_cleaned_documents(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, make_data_folder(spark, tmp_path, TEXTS.items())
    )
    texts = dict(decode(tokens_df, load_codec()).select("doc_id", "text").collect())
    pseudonymized_text = texts.pop(9)
    assert texts == {1: TEXTS[1], 8: TEXTS[8]}
    assert (
        pseudonymized_text.startswith(f"{generate_prose(6, 60)} Mr. ")
        and "tobin" not in pseudonymized_text.lower()
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, make_data_folder(spark, tmp_path, [])).isEmpty()
