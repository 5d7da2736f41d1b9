"""Pseudonymisation of PII and secrets with keyed surrogates, using only built-in Spark functions.

1. Detect mentions in one pass over the texts. Mentions that differ only in case or spacing are the same entity.
2. Generate a surrogate of the same kind, script, gender and length for each entity, from a hash of the secret key.
3. Reject and regenerate any surrogate that collides with a real value or another entity's surrogate.
4. Format the surrogates to match each mention and substitute them into the texts.

The mapping from entities to surrogates is therefore one-to-one. For identifiers it is scoped to the corpus. For names
it is scoped to the document, since the same name elsewhere is treated as a different person. Once a person is
detected in a document, standalone mentions of their given or family name in that document are replaced too.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from chargelake.functions.hashing import row_digest
from chargelake.llm.expressions import distinct_sorted, let, matches_of
from chargelake.llm.pii_identifiers import IDENTIFIERS, IdentifierFormat, scramble
from chargelake.llm.pii_names import (
    INITIAL_PATTERN,
    NAME_WORD_PATTERN,
    PERSON_PATTERN,
    generate_name,
    name_parts,
)
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize_to_scratch

# Number of candidates generated per retry pass for an entity whose first surrogate was rejected.
_ATTEMPTS_PER_PASS = 12
# After this many passes a format's value space is assumed exhausted, and each further pass lengthens the surrogates.
_FORMAT_PRESERVING_PASSES = 3

_CORPUS_SCOPE = 0
_ENTITY_COLUMNS = ["scope", "kind", "identity"]
_SURROGATE_COLUMNS = ["scope", "kind", "surrogate"]


def _with_word_boundaries(*patterns: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(patterns)})(?![\p{{L}}\p{{N}}])"


_IDENTIFIER_PATTERNS = [f"(?:{fmt.lead})(?:{fmt.value})" for fmt in IDENTIFIERS]
# Every identifier has a digit or one of these markers in its first word, so the lookahead skips plain words early.
_ANY_IDENTIFIER_PATTERN = rf"""(?=\p{{L}}*+(?:[\d@+(:=_%"'-]|\.\S| [:=])|A[KS]IA|AIza)(?:{"|".join(_IDENTIFIER_PATTERNS)})"""
_MENTION_PATTERN = _with_word_boundaries(_ANY_IDENTIFIER_PATTERN)
_MENTION_OR_CAPITALIZED_PATTERN = _with_word_boundaries(
    _ANY_IDENTIFIER_PATTERN, NAME_WORD_PATTERN, INITIAL_PATTERN
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in each row's full ``text``, adding the mention count ``n_replaced`` and sorted ``replaced_kinds``.

    Deterministic for a given ``key`` and corpus. The key appears in the query plan, so treat event logs as secret too.

    Null, empty and PII-free texts are left unchanged. A null ``doc_id`` is treated like any other id, and duplicate
    rows are preserved. When surrogates collide, the entity that sorts first by attempt and identity wins. Other
    columns pass through, except that existing ``n_replaced`` and ``replaced_kinds`` columns are overwritten.
    """
    row_key = row_digest(col("doc_id"), col("text")).alias("row_key")
    findings = materialize_to_scratch(_detect_pii(docs.select(row_key, "text")))
    entities = (
        findings.filter("style IS NOT NULL")
        .groupBy(*_ENTITY_COLUMNS)
        .agg(F.min("style").alias("style"))
    )
    replacements = _build_replacements(
        findings.filter("place IS NOT NULL"),
        _assign_surrogates(materialize_to_scratch(entities), key),
    )

    text, pieces = col("row.text"), col("pieces")
    gaps = _apply_mention_pattern(split, text, col("has_people"))
    rewritten = zip_with(
        gaps, pieces, lambda gap, replacement: concat_ws("", gap, replacement)
    )
    row = (
        col("row")
        .withField(
            "text", when(pieces.isNull(), text).otherwise(concat_ws("", rewritten))
        )
        .withField("n_replaced", coalesce("n_replaced", lit(0)))
        .withField("replaced_kinds", coalesce("kinds", array()))
    )
    keyed_docs = docs.select(struct("*").alias("row"), row_key)
    return (
        keyed_docs.join(broadcast_if_small(replacements), "row_key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _detect_pii(texts: DataFrame) -> DataFrame:
    """Return a row per mention, with its index in ``place``, and a row per person name part, with a null ``place``.

    When ``has_people`` is true, every capitalised word is a mention, but is only replaced if it matches a name part.
    Rows that define an entity have ``style`` set to the style of surrogate to generate.
    """

    def extract_findings(people: Column) -> Column:
        has_people = size(people) > 0

        def build_finding(
            matched_text: Column,
            index: Column | None = None,
            style: Column | None = None,
        ) -> Column:
            schema = (
                "mention: string, place: int, name_style: string, has_people: boolean"
            )
            return struct(matched_text, lit(index), lit(style), has_people).cast(
                f"struct<{schema}>"
            )

        mentions = _apply_mention_pattern(matches_of, col("text"), has_people)
        names = flatten(transform(array_distinct(people), name_parts))
        return concat(
            transform(
                mentions,
                lambda matched_text, index: build_finding(matched_text, index=index),
            ),
            transform(
                names, lambda name: build_finding(name["word"], style=name["style"])
            ),
        )

    findings = texts.select(
        "row_key",
        inline(
            let(
                matches_of(col("text"), _with_word_boundaries(PERSON_PATTERN)),
                extract_findings,
            )
        ),
    )
    mention = col("mention")
    name_entity = _build_entity_struct(
        col("row_key.high"), "name", mention, col("name_style"), mention, ""
    )
    entity = coalesce(
        *(_parse_identifier(mention, fmt) for fmt in IDENTIFIERS), name_entity
    )
    return findings.select("*", inline(array(entity))).drop("name_style")


def _apply_mention_pattern(
    regex_fn: Callable[[Column, str], Column], text: Column, has_people: Column
) -> Column:
    return when(has_people, regex_fn(text, _MENTION_OR_CAPITALIZED_PATTERN)).otherwise(
        regex_fn(text, _MENTION_PATTERN)
    )


def _build_entity_struct(*fields: Column | str | int) -> Column:
    schema = "scope: long, kind: string, identity: string, style: string, value: string, spacing: string"
    return struct(*map(lit, fields)).cast(f"struct<{schema}>")


def _parse_identifier(mention: Column, fmt: IdentifierFormat) -> Column:
    anchored_pattern = f"^(?:{fmt.lead})({fmt.value})$"
    value = regexp_extract(mention, anchored_pattern, 1)
    identity = lower(translate(value, fmt.spacing, ""))
    style = when(fmt.is_valid(identity), fmt.kind)
    return when(
        mention.rlike(anchored_pattern),
        _build_entity_struct(
            _CORPUS_SCOPE, fmt.kind, identity, style, value, fmt.spacing
        ),
    )


def _generate_surrogate(key: str, extra_length: int) -> Column:
    """Generate a surrogate for an entity's ``attempt``, with ``extra_length`` additional characters or name parts."""
    kind, identity = col("kind"), col("identity")

    def generate_from_seed(seed: Column) -> Column:
        generators = {
            fmt.kind: fmt.draw for fmt in IDENTIFIERS if fmt.draw is not scramble
        }
        kind_cases = (
            when(kind == name, generate(identity, seed))
            for name, generate in generators.items()
        )
        surrogate = coalesce(*kind_cases, scramble(identity, seed))
        if extra_length:
            surrogate = concat(
                scramble(lit("0" * extra_length), reverse(seed)), surrogate
            )
        return when(
            kind == "name", generate_name(col("style"), seed, lit(1 + extra_length))
        ).otherwise(surrogate)

    inner_hash = sha2(concat_ws("\n", lit(key), kind, "attempt", identity), 256)
    return let(sha2(concat(lit(key), inner_hash), 256), generate_from_seed)


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each entity a surrogate that does not collide with a real value or another surrogate in its scope."""
    reserved = entities.select("scope", "kind", col("identity").alias("surrogate"))
    pending = entities
    assigned = []
    for pass_index in count():
        attempts = sequence(
            lit(max(0, (pass_index - 1) * _ATTEMPTS_PER_PASS + 1)),
            lit(pass_index * _ATTEMPTS_PER_PASS),
        )
        accepted = (
            pending.withColumn("attempt", explode(attempts))
            .withColumn(
                "surrogate",
                explode(
                    array(
                        _generate_surrogate(
                            key, max(0, pass_index + 1 - _FORMAT_PRESERVING_PASSES)
                        )
                    )
                ),
            )
            .groupBy(*_SURROGATE_COLUMNS)
            .agg(F.min(struct("attempt", "identity")).alias("first"))
            .join(reserved, _SURROGATE_COLUMNS, "anti")
            .groupBy("scope", "kind", "first.identity")
            .agg(min_by("surrogate", "first.attempt").alias("surrogate"))
        )
        assigned.append(materialize_to_scratch(accepted))
        reserved = reserved.union(assigned[-1].select(*_SURROGATE_COLUMNS))
        pending = materialize_to_scratch(
            pending.join(assigned[-1], _ENTITY_COLUMNS, "anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)


def _apply_original_format(
    surrogate: Column, value: Column, separators: Column
) -> Column:
    """Apply the original value's separators and letter case to a normalised surrogate."""

    def replace_character(piece: Column, character: Column) -> Column:
        cased = when(piece.rlike(r"\p{Lu}$"), upper(character)).otherwise(character)
        return concat_ws("", left(piece, length(piece) - 1), cased)

    piece_pattern = when(separators == "", "(?s).").otherwise(
        concat(lit("["), separators, lit("]*."))
    )
    return concat_ws(
        "",
        zip_with(
            matches_of(value, piece_pattern),
            matches_of(surrogate, "(?s)."),
            replace_character,
        ),
    )


def _build_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Return one row per text with findings, with its replacement strings in ``pieces``, in mention order."""
    mention = col("mention")
    value = col("value")
    surrogate = col("surrogate")
    prefix = left(mention, length(mention) - length(value))
    identifier = concat(
        prefix, _apply_original_format(surrogate, value, col("spacing"))
    )
    replacement = (
        when(surrogate.isNull(), mention)
        .when(col("kind") == "name", surrogate)
        .otherwise(identifier)
    )
    change = struct(
        "place",
        replacement.alias("piece"),
        when(surrogate.isNotNull(), col("kind")).alias("kind"),
    )
    return (
        mentions.join(surrogates, _ENTITY_COLUMNS, "left")
        .groupBy("row_key", "has_people")
        .agg(sort_array(collect_set(change)).alias("changes"))
        .select(
            "row_key",
            "has_people",
            col("changes.piece").alias("pieces"),
            size(array_compact("changes.kind")).cast("long").alias("n_replaced"),
            distinct_sorted(col("changes.kind")).alias("kinds"),
        )
    )
