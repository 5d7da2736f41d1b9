"""Filter low-quality documents with a short-circuiting chain of rules, using only built-in Spark functions.

Rules are evaluated in order, stopping at the first one that rejects the document. They are first profiled on a
sample and then sorted by rejections per unit of time, which is the cheapest order for independent filters. The
order affects the cost and the reported rejection reason, but never whether a document is kept.

Words are split on ASCII whitespace. Null text is treated as empty and rejected as too short. Texts are not truncated,
and each row is evaluated independently, so ids, duplicate rows and other columns do not affect the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    reflect,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from chargelake.llm.expressions import let, matches_of, null_to_empty, total

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SAMPLE_SIZE = 2_000

_WORD_PATTERN = r"\S+"
# List the characters individually: Java regex uses a lookup table for those, but tests ranges sequentially.
_CONTROL_CHARACTERS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if not 0x09 <= code <= 0x0D
)


@dataclass(frozen=True)
class Rule:
    """A named predicate over a text and its word array that is true when the document should be rejected."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float

    @property
    def rejections_per_nanosecond(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1)


def _count_word_chars(words: Column) -> Column:
    return length(concat_ws("", words))


def _count_symbols(text: Column) -> Column:
    return _count(text, "[#*$%&|<>]")


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    The n-grams themselves are compared only if two of them have the same hash, so most texts skip that step.
    """

    def find_repeated_starts(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
        )
        return sort_array(let(sort_array(indexed), keep_adjacent_duplicates)["start"])

    def keep_adjacent_duplicates(sorted_ngrams: Column) -> Column:
        def equals_at(ngram: Column, i: Column) -> Column:
            return ngram["words"] == get(sorted_ngrams, i)["words"]

        return F.filter(
            sorted_ngrams,
            lambda ngram, i: equals_at(ngram, i - 1) | equals_at(ngram, i + 1),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    ngram_hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
    )
    may_repeat = (size(words) > REPEAT_WINDOW) & (
        let(ngram_hashes, _count_duplicates) > 0
    )
    return when(
        may_repeat, let(find_repeated_starts(ngrams), count_covered_words)
    ).otherwise(0)


def _exceeds_percent(percent: int, numerator: Column, denominator: Column) -> Column:
    return 100 * numerator.cast("long") > percent * denominator.cast("long")


def _has_excess_adjacent_repeats(_: Column, words: Column) -> Column:
    return _exceeds_percent(
        30,
        size(F.filter(words, lambda word, i: word == get(words, i + 1))),
        size(words),
    )


def _make_line_rule(
    name: str, percent: int, count_flagged: Callable[[Column], Column]
) -> Rule:
    """Build a rule that rejects a text if over ``percent`` of its non-blank lines, and at least three, are flagged."""

    def exceeds_threshold(lines: Column) -> Column:
        return let(
            count_flagged(lines),
            lambda n: (n >= 3) & _exceeds_percent(percent, n, size(lines)),
        )

    return Rule(
        name, lambda text, _: let(_split_nonblank_lines(text), exceeds_threshold)
    )


def _make_line_counter(
    predicate: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda lines: size(F.filter(lines, predicate))


def _make_pattern_rule(name: str, percent: int, pattern: str) -> Rule:
    """Build a rule that rejects a text with more than ``percent`` matches of ``pattern`` per hundred words."""
    return Rule(
        name,
        lambda text, words: _exceeds_percent(
            percent, _count(text, pattern), size(words)
        ),
    )


BASE_RULES = (
    Rule("too_short", lambda _, words: size(words) < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda _, words: _exceeds_percent(
            MAX_REPEAT_PERCENT, _count_repeated_ngram_words(words), size(words)
        ),
    ),
)

STYLE_RULES = (
    Rule(
        "symbols",
        lambda text, words: _exceeds_percent(10, _count_symbols(text), size(words)),
    ),
    Rule(
        "odd_word_lengths",
        lambda _, words: ~try_divide(_count_word_chars(words), size(words)).between(
            2.5, 15
        ),
    ),
    Rule("stuttering", _has_excess_adjacent_repeats),
    _make_pattern_rule("shouting", 60, r"\p{Lu}{2,}"),
    _make_pattern_rule("exclamations", 30, "!"),
    _make_pattern_rule("words_without_letters", 40, r"\s[^\s\p{L}]++(?!\S)"),
    _make_pattern_rule("broken_encoding", 5, rf"[{_CONTROL_CHARACTERS}\x{{FFFD}}]"),
    _make_line_rule("repeated_lines", 30, _count_duplicates),
    _make_line_rule(
        "bullet_list", 90, _make_line_counter(lambda line: line.rlike(r"^\s*[-•·‣▪]\s"))
    ),
    _make_line_rule(
        "cut_off_lines",
        30,
        _make_line_counter(
            lambda line: rtrim(line).endswith("...") | line.endswith("…")
        ),
    ),
    Rule("placeholder_text", lambda text, _: text.contains("orem ipsum dolor")),
)

ALL_RULES = (*BASE_RULES, *STYLE_RULES)


def _with_words(build_expr: Callable[[Column, Column], Column]) -> Column:
    return let(
        null_to_empty("text"),
        lambda text: let(
            matches_of(text, _WORD_PATTERN), lambda words: build_expr(text, words)
        ),
    )


def _first_rejection(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    reasons = (when(rule.rejects(text, words), rule.name) for rule in rules)
    return coalesce(*reasons, lit(None).cast("string"))


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_SIZE
) -> list[RuleProfile]:
    """Measure each rule's rejection rate and executor time on about ``sample_size`` random documents.

    A table may be ordered by source, so the sample is uniform, which requires a full scan of the texts.
    For empty input, both metrics are zero for every rule.
    """
    if not rules or not (n_docs := docs.count()):
        return [RuleProfile(rule, 0, 0) for rule in rules]

    def nano_time(name: str) -> Column:
        return (
            reflect(lit("java.lang.System"), lit("nanoTime")).cast("long").alias(name)
        )

    def time_rules(text: Column, words: Column) -> Column:
        predicates = (rule.rejects(text, words).alias("rejected") for rule in rules)
        return array(
            *(
                struct(nano_time("began"), predicate, nano_time("ended"))
                for predicate in predicates
            )
        )

    sample = (
        docs.sample(min(1.0, sample_size / n_docs), seed=0)
        .select(_with_words(time_rules))
        .collect()
    )
    results_by_rule = ([row[i] for (row,) in sample] for i in range(len(rules)))
    return [
        RuleProfile(
            rule,
            fmean([bool(r.rejected) for r in results] or [0]),
            fmean([r.ended - r.began for r in results] or [0]),
        )
        for rule, results in zip(rules, results_by_rule, strict=True)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejections per unit of time. Rules that rejected nothing are sorted cheapest first."""
    ranked = sorted(
        profiles,
        key=lambda profile: (-profile.rejections_per_nanosecond, profile.nanoseconds),
    )
    return [profile.rule for profile in ranked]


def get_rejection_reason(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the ``text`` column, or null. Later rules are not evaluated."""
    return _with_words(lambda text, words: _first_rejection(rules, text, words))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = ALL_RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, unchanged."""
    return docs.filter(
        get_rejection_reason(
            order_rules_by_efficiency(profile_rules(docs, rules, sample_size))
        ).isNull()
    )


def assess_quality(
    docs: DataFrame,
    style_rules: Sequence[Rule] = STYLE_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, its quality metrics and whether :func:`drop_low_quality` would keep it.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words``. They determine ``base_failed``, the result of the base rules. Only rows that
    pass the base rules are checked against ``style_rules``, and ``kept`` is true for rows that pass both.
    """
    ordered_rules = order_rules_by_efficiency(
        profile_rules(docs, style_rules, sample_size)
    )

    def build_report(text: Column, words: Column, n_repeat_words: Column) -> Column:
        base_failed = (size(words) < MIN_WORDS) | _exceeds_percent(
            MAX_REPEAT_PERCENT, n_repeat_words, size(words)
        )
        metrics = {
            "n_words": size(words),
            "word_chars": _count_word_chars(words),
            "n_symbols": _count_symbols(text),
            "n_dup_lines": let(_split_nonblank_lines(text), _count_duplicates),
            "n_repeat_words": n_repeat_words,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items()),
            base_failed.alias("base_failed"),
            (
                ~base_failed & _first_rejection(ordered_rules, text, words).isNull()
            ).alias("kept"),
        )

    reports = _with_words(
        lambda text, words: let(
            _count_repeated_ngram_words(words), lambda n: build_report(text, words, n)
        )
    )
    return docs.select("doc_id", inline(array(reports)))
