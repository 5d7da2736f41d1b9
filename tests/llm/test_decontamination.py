import hashlib
from os.path import commonprefix

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelake.llm import decontamination
from chargelake.llm.batches import encode_words
from chargelake.llm.decontamination import drop_contaminated, find_contamination
from chargelake.llm.queries import benchmark_contamination
from chargelake.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    make_documents_df,
    documents,
    split_ascii_words,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, values

SHORT_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14).map(" ".join), min_size=1, max_size=4
)


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def report_by_brute_force(docs, items) -> list[tuple]:
    ngram_index = {}
    for item_id, words in (
        (item_id, split_ascii_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    ngram_sizes, rows = set(map(len, ngram_index)), []
    for doc_id, words in ((doc_id, split_ascii_words(text)) for doc_id, text in docs):
        spans = (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        matches = {
            span: ngram_index[ngram]
            for span in spans
            if (ngram := tuple(words[slice(*span)])) in ngram_index
        }
        matched_positions = {pos for span in matches for pos in range(*span)}
        item_ids = sorted(set().union(*matches.values()))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                bool(matched_positions),
            )
        )
    return rows


@settings(deadline=None, database=None, max_examples=300)
@given(SHORT_TEXTS_STRATEGY, SHORT_TEXTS_STRATEGY, st.integers(1, 4))
def test_suffix_array_finds_all_longest_matches(texts, items, window):
    def find_longest_matches(text, item):
        for text_pos, item_pos in (
            (text_pos, item_pos)
            for text_pos in range(len(text))
            for item_pos in range(len(item))
        ):
            length = len(commonprefix([text[text_pos:], item[item_pos:]]))
            if length >= min(window, len(item)) and not (
                text_pos and item_pos and text[text_pos - 1] == item[item_pos - 1]
            ):
                yield text_pos, item_pos, length

    suffix_array = SuffixArray(encode_words(pa.array(texts)))
    words = suffix_array.words.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )
    assert sorted(
        zip(
            *suffix_array.longest_matches(encode_words(pa.array(items)), window),
            strict=True,
        )
    ) == sorted(
        (text_index, text_pos, item_index, item_pos, length)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        for text_pos, item_pos, length in find_longest_matches(
            text.split(), item.split()
        )
    )


def test_report_matches_brute_force_without_a_shuffle(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = report_by_brute_force(
        docs, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    report_df = benchmark_contamination(spark, sample_dir)
    assert any(row[-1] for row in expected)
    assert_rows(report_df.select(report_df.columns[:6]), expected)
    assert "Exchange" not in get_physical_plan(report_df)


def test_reports_match_offsets_and_counts_overlaps_once(spark):
    words = [f"w{n}" for n in range(30)]
    items_df = benchmark(
        spark,
        [
            (9, " ".join(["x", *words[:14]])),
            (10, " ".join(words[8:20])),
            (11, "Ünï short"),
        ],
    )
    texts = [
        "so " + "-\n".join(words[:25]).upper(),
        " ".join(words[:9]),
        "Ünï SHORT ünï short",
        "Ünï",
    ]
    assert_rows(
        find_contamination(documents(spark, texts), items_df).selectExpr(
            "doc_id", "string(matches)", "n_hit", "item_ids"
        ),
        [
            (0, "[{1, 14, 9, 1}, {9, 12, 10, 0}]", 20, ["10", "9"]),
            (1, "[]", 0, []),
            (2, "[{0, 2, 11, 0}]", 2, ["11"]),
            (3, "[]", 0, []),
        ],
    )


def test_reads_large_benchmark_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_ITEM_BLOCK", 500)
    docs_df = documents(
        spark,
        [
            f"{generate_prose(100 + n, 20)} {generate_prose(n, 12 if n % 2 else 9)}"
            for n in range(60)
        ],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(n, generate_prose(n, 30)) for n in range(60)])
    )
    assert values(clean_df, "doc_id") == list(range(0, 60, 2))


def test_searches_long_texts_and_items_without_truncation(spark):
    item = generate_prose(1, 100_000)
    docs_df = documents(spark, [f"{generate_prose(2, 700_000)} {item}", "la " * 20_000])
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, item), (2, "la " * 100)])
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit"),
        [(0, 800_000, 100_000), (1, 20_000, 20_000)],
    )


def test_handles_edge_case_rows(spark):
    items_df = benchmark(
        spark,
        [
            (1, "leak one"),
            (1, "leak one"),
            (None, "leak two"),
            (2, None),
            (3, ""),
            (4, "?"),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "a leak one"),
        (3, "leak two"),
        (4, "clean?"),
        (4, "clean?"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "matches", "n_hit"
    )
    items_df = add_conflicting_columns(items_df, "doc_id")
    expected = [
        (1, 0, []),
        (2, 0, []),
        (None, 2, ["1"]),
        (3, 2, []),
        (4, 0, []),
        (4, 0, []),
    ]
    assert_rows(
        find_contamination(docs_df, items_df).select("doc_id", "n_hit", "item_ids"),
        expected,
    )
    assert values(drop_contaminated(docs_df, items_df), "doc_id") == [1, 2, 4, 4]
    assert_rows(drop_contaminated(docs_df, items_df.limit(0)), docs_df.collect())
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
