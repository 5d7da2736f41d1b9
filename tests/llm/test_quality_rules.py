import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from chargelake.llm import quality_rules
from chargelake.llm.quality_rules import (
    Rule,
    RuleProfile,
    assess_quality,
    order_rules_by_efficiency,
    drop_low_quality,
    profile_rules,
    get_rejection_reason,
)
from chargelake.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, values

GOOD_TEXT = generate_prose(1, 120)

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(2, 19),
    "repeated_passages": " ".join([generate_prose(3, 30)] * 2),
    "symbols": GOOD_TEXT.replace(" ", "## "),
    "odd_word_lengths": " ".join(word * 4 for word in GOOD_TEXT.split()),
    "stuttering": " ".join(f"{word} {word}" for word in GOOD_TEXT.split()),
    "shouting": GOOD_TEXT.upper(),
    "exclamations": GOOD_TEXT.replace(" ", "! "),
    "words_without_letters": " ".join(
        f"{word} {n}" for n, word in enumerate(GOOD_TEXT.split())
    ),
    "broken_encoding": GOOD_TEXT.replace("a", "\N{REPLACEMENT CHARACTER}"),
    "repeated_lines": "\nRead more\n".join(generate_prose(n, 20) for n in range(8)),
    "bullet_list": "\n".join("- " + generate_prose(n, 5) for n in range(20)),
    "cut_off_lines": "\n".join(generate_prose(n, 12) + "..." for n in range(6)),
    "placeholder_text": f"Lorem ipsum dolor sit amet. {GOOD_TEXT}",
}


def compute_expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark, sample_dir):
    edge_cases = [
        None,
        "",
        " \n\t\n",
        "a " * 8,
        "a " * 9,
        "x\r\nx\r\nx\n \n \nx",
        "é 😀 b\x0bc",
        *LOW_QUALITY_TEXTS.values(),
    ]
    texts = edge_cases + [
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    ]
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(assess_quality(documents(spark, texts)).drop("kept"), expected)


def test_base_rules_have_exact_boundaries(spark):
    repeated_text = f"{generate_prose(4, 15)} between {generate_prose(4, 15)}"
    texts = [
        generate_prose(5, 19),
        generate_prose(5, 20),
        f"{repeated_text} {generate_prose(6, 68)}",
        f"{repeated_text} {generate_prose(6, 69)}",
    ]
    assert values(assess_quality(documents(spark, texts)).filter("kept"), "doc_id") == [
        1,
        3,
    ]
    assert values(drop_low_quality(documents(spark, texts)), "doc_id") == [1, 3]


@pytest.mark.parametrize("rule", quality_rules.ALL_RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark, rule):
    reasons_df = documents(spark, [GOOD_TEXT, LOW_QUALITY_TEXTS[rule.name]]).select(
        "doc_id", get_rejection_reason([rule])
    )
    assert_rows(reasons_df, [(0, None), (1, rule.name)])


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("explosive", lambda text, _: raise_error(text).isNull())
    reasons_df = documents(spark, ["short"]).select(
        get_rejection_reason([quality_rules.BASE_RULES[0], raising_rule])
    )
    assert_rows(reasons_df, [("too_short",)])


def test_rules_are_ordered_by_rejections_per_cost():
    stats_by_rule = {
        "idle and dear": (0, 90),
        "strong": (0.5, 100),
        "idle": (0, 5),
        "cheap": (0.1, 10),
    }
    profiles = [
        RuleProfile(Rule(name, None), *stats) for name, stats in stats_by_rule.items()
    ]
    assert [rule.name for rule in order_rules_by_efficiency(profiles)] == [
        "cheap",
        "strong",
        "idle",
        "idle and dear",
    ]


def test_profile_measures_selectivity_and_cost(spark):
    docs_df = documents(
        spark, ["short"] * 50 + [generate_prose(n, 2_000) for n in range(150)]
    )
    length_profile, repetition_profile = profile_rules(
        docs_df, quality_rules.BASE_RULES
    )
    assert (length_profile.rejection_rate, repetition_profile.rejection_rate) == (
        0.25,
        0,
    )
    assert repetition_profile.nanoseconds > length_profile.nanoseconds


@pytest.mark.parametrize(("n_docs", "n_partitions"), [(8_000, 1), (400_000, 8)])
def test_profile_samples_entire_table(spark, n_docs, n_partitions):
    docs_df = spark.range(0, n_docs, 1, n_partitions).selectExpr(
        f"string(4 * id DIV {n_docs}) AS text"
    )
    quartile_rules = [
        Rule(quartile, lambda text, _, target=quartile: text == target)
        for quartile in "0123"
    ]
    assert [
        profile.rejection_rate for profile in profile_rules(docs_df, quartile_rules)
    ] == pytest.approx([0.25] * 4, abs=0.05)


def test_quality_results_match_labels(spark, sample_dir):
    labeled_df = document_quality(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labeled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()
    assert labeled_df.filter("quality = 0 AND kept").isEmpty()


def test_long_text_is_assessed_without_truncation(spark):
    text = (
        f"{generate_prose(7, 10)} {generate_prose(8, 200_000)} {generate_prose(7, 10)}"
    )
    assert_rows(
        assess_quality(documents(spark, [text])),
        [(0, *compute_expected_metrics(text), True)],
    )


def test_edge_case_rows_are_assessed_independently(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, GOOD_TEXT), (2, None), (3, "")],
        ),
        "kept",
        "words",
    )
    assert_rows(
        drop_low_quality(docs_df),
        [(doc_id, GOOD_TEXT, "clash", "clash", "clash") for doc_id in (1, 1, None)],
    )
    assert values(assess_quality(docs_df), "kept") == [False, False, True, True, True]
    assert (
        assess_quality(docs_df.limit(0)).isEmpty()
        and drop_low_quality(docs_df.limit(0)).isEmpty()
    )


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    assert_no_python_udfs(quality_df)
    assert "Exchange" not in get_physical_plan(quality_df)
