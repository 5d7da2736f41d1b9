"""Licence detection with prioritized signature rules, using only built-in Spark functions.

A keyword prefilter selects the signatures to evaluate for each text; most texts need none. A detection contained
in a longer one is suppressed, and other overlaps are resolved by priority. Runtime is linear in the text length,
and no shuffle is needed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chargelake.llm.expressions import distinct_sorted, let, matches_of, null_to_empty
from chargelake.llm.license_signatures import BASE_SIGNATURES, SIGNATURES, Signature

# Non-alphanumeric ASCII characters delimit words. Java matches an explicit list faster than the equivalent ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_RULE_SCHEMA = "rank: int, base: boolean, label: string, keywords: array<string>, pattern: string, confidence: double"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the licences detected anywhere in its ``text``.

    ``detections`` lists the matches left after overlap suppression, with zero-based first and last word indices.
    ``score`` is their maximum confidence, or 0 if there are none. The four base phrases are reported even when
    suppressed: ``n_base`` is their match count, ``first_word`` and ``last_word`` are their minimum and maximum start
    indices (null without a match), and ``base_labels`` holds their labels. ``labels`` is the sorted, comma-separated
    union of the base and detection labels.

    Null text is treated as empty and has no labels. For identical spans, the earlier signature takes precedence.
    Rows are scanned independently, so ids, duplicate rows and other columns do not affect a row's result.
    """
    rules = [
        {
            **signature._asdict(),
            "rank": rank,
            "base": rank >= len(signatures),
            "pattern": _to_indexed_pattern(signature.pattern),
        }
        for rank, signature in enumerate([*signatures, *BASE_SIGNATURES])
    ]
    all_rules = from_json(lit(json.dumps(rules)), f"array<struct<{_RULE_SCHEMA}>>")
    all_keywords = split(
        lit(" ".join(sorted({word for rule in rules for word in rule["keywords"]}))),
        " ",
    )

    def scan_words(words: Column) -> Column:
        candidate_rules = let(
            array_intersect(words, all_keywords),
            lambda hits: _filter_rules_by_keyword(all_rules, hits),
        )
        return let(
            candidate_rules,
            lambda candidates: let(
                _find_detections(words, candidates),
                lambda detections: _build_report(words, detections, size(candidates)),
            ),
        )

    return docs.select(
        "doc_id",
        inline(
            array(
                let(matches_of(lower(null_to_empty("text")), _WORD_PATTERN), scan_words)
            )
        ),
    )


def _to_indexed_pattern(pattern: str) -> str:
    """Rewrite a pattern for indexed text (``<0>word<1>word``), so each match includes its word positions."""
    body = pattern.replace(r"\w", "[^<>]").replace(" ", r"(?:<\d+>)")
    return rf"<\d+>(?:{body})(?![^<])"


def _filter_rules_by_keyword(rules: Column, keywords: Column) -> Column:
    candidates = F.filter(
        rules,
        lambda rule: exists(
            rule["keywords"], lambda word: array_contains(keywords, word)
        ),
    )
    return when(size(keywords) > 0, candidates).otherwise(array())


def _find_detections(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by start position."""

    def build_detection(rule: Column, match: Column) -> Column:
        return struct(
            regexp_extract(match, r"^<(\d+)", 1).cast("long").alias("first_word"),
            regexp_extract(match, r"(\d+)>[^<]*$", 1).cast("long").alias("last_word"),
            *(
                rule[name].alias(name)
                for name in ("rank", "base", "label", "confidence")
            ),
        )

    def match_all_rules(text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            return transform(
                matches_of(text, rule["pattern"]),
                lambda match: build_detection(rule, match),
            )

        return sort_array(flatten(transform(rules, match_rule)))

    indexed_text = concat_ws(
        "", transform(words, lambda word, i: concat(lit("<"), i, lit(">"), word))
    )
    return when(size(rules) > 0, let(indexed_text, match_all_rules)).otherwise(array())


def _suppress_overlaps(detections: Column, n_rules: Column) -> Column:
    """Drop detections contained in a longer one; for other overlaps, drop the lower-priority detection."""

    def is_contained(inner: Column, outer: Column) -> Column:
        return (inner["first_word"] >= outer["first_word"]) & (
            inner["last_word"] <= outer["last_word"]
        )

    def pick_suppressed_index(i: Column, j: Column) -> Column:
        left, right = detections[i], detections[j]
        is_nested = is_contained(left, right) != is_contained(right, left)
        suppress_left = when(is_nested, is_contained(left, right)).otherwise(
            left["rank"] > right["rank"]
        )
        return when(
            right["first_word"] <= left["last_word"],
            when(suppress_left, i).otherwise(j),
        )

    def find_suppressed(detection: Column, i: Column) -> Column:
        # Each rule starts at most one match per word, which bounds the lookahead needed to find overlaps.
        lookahead = (detection["last_word"] - detection["first_word"] + 1) * n_rules
        next_indices = array_remove(
            sequence(i, least(i + lookahead, size(detections) - 1).cast("int")), i
        )
        return transform(next_indices, lambda j: pick_suppressed_index(i, j))

    indices = transform(detections, lambda _, i: i)
    return transform(
        array_except(indices, flatten(transform(detections, find_suppressed))),
        lambda i: detections[i],
    )


def _build_report(words: Column, detections: Column, n_rules: Column) -> Column:
    def summarize(base: Column, retained: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            size(base).cast("long").alias("n_base"),
            array_min(base["first_word"]).alias("first_word"),
            array_max(base["first_word"]).alias("last_word"),
            concat_ws(",", distinct_sorted(base["label"])).alias("base_labels"),
            concat_ws(
                ",", distinct_sorted(concat(base["label"], retained["label"]))
            ).alias("labels"),
            coalesce(array_max(retained["confidence"]), lit(0.0)).alias("score"),
            transform(
                retained, lambda detection: detection.dropFields("rank", "base")
            ).alias("detections"),
        )

    labelled = F.filter(
        _suppress_overlaps(detections, n_rules),
        lambda detection: detection["label"].isNotNull(),
    )
    return let(
        F.filter(detections, lambda x: x["base"]),
        lambda base: let(labelled, lambda retained: summarize(base, retained)),
    )
