import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from chargelake.llm import jaccard_join
from chargelake.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from chargelake.llm.minhash import SimilarityConfig, prune_candidate_pairs, signatures
from chargelake.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    make_documents_df,
    documents,
    split_ascii_words,
    generate_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows, find_connected_components


def links_by_brute_force(rows, similarity=SimilarityConfig()) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = split_ascii_words(text)
        width = similarity.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }

    shingle_sets = sorted((doc_id, get_shingles(text)) for doc_id, text in rows)
    overlaps = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    )
    scored_pairs = (
        (a, b, n_shared / (total_size - n_shared))
        for a, b, n_shared, total_size in overlaps
    )
    return [pair for pair in scored_pairs if pair[2] >= similarity.threshold]


def classes_by_brute_force(rows) -> list[tuple]:
    edges = [pair[:2] for pair in links_by_brute_force(rows)]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(dict(rows), edges)
    return [(doc_id, components[doc_id], degrees[doc_id]) for doc_id, _ in rows]


def generate_near_duplicates(seed: int, count: int, n_words: int = 120) -> list[str]:
    rng, copies = random.Random(seed), []
    for _ in range(count):
        words = generate_prose(seed, n_words).split()
        for position in rng.sample(range(n_words), rng.randint(0, 3)):
            words[position] = f"edit{rng.randrange(1000)}"
        copies.append(" ".join(words))
    return copies


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    expected = classes_by_brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(near_duplicate_classes(spark, sample_dir), expected)


def test_skewed_buckets_are_split_into_tiles_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TEXTS_PER_BLOCK", 16)
    shared_prefix_texts = [
        f"{generate_prose(2, 60)} {generate_prose(100 + n, 10 + n % 30)}"
        for n in range(100)
    ]
    texts = (
        generate_near_duplicates(1, 300)
        + shared_prefix_texts
        + [generate_prose(3, 50)] * 200
    )
    assert_rows(
        cluster_near_duplicates(documents(spark, texts)),
        classes_by_brute_force(list(enumerate(texts))),
    )
    _, distinct_df = jaccard_join._deduplicate_texts(
        documents(spark, texts), SimilarityConfig()
    )
    assert (
        jaccard_join._build_candidate_tiles(distinct_df)
        .select(F.max(size("texts")))
        .first()[0]
        < 64
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=3, threshold=0.6)],
    ids=str,
)
def test_pairs_have_exact_jaccard_similarity(spark, nothing_fits_broadcast, similarity):
    texts = list(
        dict.fromkeys(
            generate_near_duplicates(4, 30, 40) + generate_near_duplicates(5, 30)
        )
    )
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*texts, texts[3]]), similarity
    )
    assert_rows(pairs_df, links_by_brute_force(enumerate(texts), similarity))
    assert_rows(members_df.filter("doc_id != text_id"), [(len(texts), 3)])


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    chain = [" ".join(words[start : start + 13]) for start in range(40)]
    below_threshold = [" ".join(words[start : start + 12]) for start in (100, 101)]
    expected = [(n, 0, 1 if n in (0, 39) else 2) for n in range(40)] + [
        (40, 40, 0),
        (41, 41, 0),
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, chain + below_threshold)), expected
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = generate_prose(6, 50_000)
    texts = [
        f"{prefix} {generate_prose(7, 50_000)}",
        f"{prefix} {generate_prose(8, 50_000)}",
        f"{prefix} {generate_prose(7, 49_000)}",
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, texts)),
        [(0, 0, 1), (1, 1, 0), (2, 0, 1)],
    )


def test_posterior_equals_beta_mass_above_threshold():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for n_equal, posterior in enumerate(SimilarityConfig().posteriors(32)):
        density = grid**n_equal * (1 - grid) ** (32 - n_equal)
        assert posterior == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    words = generate_prose(9, 400).split()
    texts = [" ".join(words[start : start + 184]) for start in (0, 20, 110)]
    bands = np.array(signatures(pa.array(texts), SimilarityConfig()).to_pylist())
    assert prune_candidate_pairs(
        bands, np.array([[0, 0], [1, 2]]), SimilarityConfig()
    ).tolist() == [[0], [1]]


def test_deduplication_handles_edge_case_rows(spark):
    text = generate_prose(10, 40)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
        (7, "?!"),
    ]
    rows += [(8, "two words"), (9, "Two, words")]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "class_id", "text_id", "row"
    )
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
        (8, 8, 1),
        (9, 8, 1),
    ]
    assert_rows(cluster_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, None, 3, 4, 5, 7, 8)],
    )


def test_duplicate_id_with_different_texts_is_one_document(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(11, 30)), (1, generate_prose(12, 30))]
    )
    assert_rows(cluster_near_duplicates(docs_df), [(1, 1, 0)])
    assert drop_near_duplicates(docs_df).count() == 1


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
