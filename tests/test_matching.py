import random
from string import ascii_lowercase

import pytest

from chargelake.plans.matching import descriptions, duckdb_sql, families, peers
from tests.support import (
    assert_matches_sql,
    for_each_statement,
    make_df,
    run_sql,
    trigram_similarity,
)


@for_each_statement(
    {
        families.code_crosswalk_groups: duckdb_sql.CODE_FAMILIES_SQL,
        families.payer_alias_groups: duckdb_sql.PAYER_FAMILIES_SQL,
        descriptions.code_common_description: duckdb_sql.COMMON_DESCRIPTIONS_SQL,
        peers.hospital_peers: duckdb_sql.NEAREST_PEERS_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


@pytest.mark.parametrize(("certain", "tolerance"), [(True, 0), (False, 0.09)])
def test_uncoded_descriptions_match_within_tolerance_of_best_similarity(
    spark, odd_dir, certain, tolerance
):
    _, rows = run_sql(
        odd_dir,
        """SELECT lower(description), min(cpt_code), bool_or(cpt_code IS NULL) FROM stage_charges
        WHERE length(description) >= 3 GROUP BY ALL""",
    )
    codes = {text: code for text, code, _ in rows if code is not None}
    best_scores = {
        text: max(trigram_similarity(text, coded) for coded in codes)
        for text, _, uncoded in rows
        if uncoded
    }

    matches = descriptions.uncoded_description_match(spark, odd_dir, certain).collect()
    matchable = [
        text
        for text, similarity in best_scores.items()
        if similarity >= descriptions.MIN_SIMILARITY
    ]
    assert sorted(match.description for match in matches) == sorted(matchable) != []
    for text, matched_text, code, similarity in matches:
        assert code == codes[matched_text]
        assert (
            similarity
            == trigram_similarity(text, matched_text)
            >= best_scores[text] - tolerance
        )


@pytest.mark.parametrize(
    ("n_coded_letters", "n_uncoded_letters"),
    [(40, 40), (12, 58)],
    ids=["clear", "barely half"],
)
def test_finds_best_match_when_many_candidates_share_a_prefix(
    spark, n_coded_letters, n_uncoded_letters
):
    def random_letters(n: int) -> str:
        return "".join(rng.choices(ascii_lowercase, k=n))

    # The descriptions are synthetic. For nearly every uncoded one, only the prefix itself reaches 0.5 similarity.
    rng = random.Random(1)
    prefix = random_letters(62)
    codes = {prefix: "00001"} | {
        prefix + random_letters(n_coded_letters): "00002" for _ in range(3_000)
    }
    uncoded = dict.fromkeys(
        prefix + random_letters(n_uncoded_letters) for _ in range(100)
    )
    stage = make_df(
        spark, "description STRING, cpt_code STRING", (codes | uncoded).items()
    )

    matches = descriptions.match_uncoded_descriptions(stage).collect()
    best_scores = {
        text: max(trigram_similarity(text, coded) for coded in codes)
        for text in uncoded
    }
    assert {match.description: match.similarity for match in matches} == best_scores
    for text, matched_text, code, similarity in matches:
        assert (code, similarity) == (
            codes[matched_text],
            trigram_similarity(text, matched_text),
        )
