import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from chargelake.llm.queries import document_toxicity, read_table
from chargelake.llm.string_kernel import Nystroem, SubsequenceKernel, fit_svm
from chargelake.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.corpus import (
    make_documents_df,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows, make_df, values

# The insulting sentences in this file are synthetic test data.
INSULTS = ["nitwit", "blockhead", "scoundrel"]
FAST_TRAINING = TrainingConfig(n_passes=2)


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def predict_labels(spark, model, texts) -> list[int]:
    return [
        row.predicted
        for row in sorted(score_toxicity(documents(spark, texts), model).collect())
    ]


@pytest.fixture(scope="module")
def kernel():
    return SubsequenceKernel(0.6)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(n, 6)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_prose(-n - 999, 5)}"
        for n in range(600)
    ]
    return train_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(600)]),
        FAST_TRAINING,
    )


def test_kernel_and_nystroem_features_match_brute_force(kernel):
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for first, second, third in combinations(range(len(padded)), 3):
            weights[padded[first] + padded[second] + padded[third]] += 0.6 ** (
                third - first - 2
            )
        return weights

    def dot(left: str, right: str) -> float:
        right_features = extract_features(right)
        return sum(
            weight * right_features[subsequence]
            for subsequence, weight in extract_features(left).items()
        )

    texts = ["a", "banana", "bandana", "nitwit", "niitxwit", "aaaaaaaaaaaaaaab"]
    words = kernel.spell(pa.array(texts)).distinct
    expected = np.array(
        [[dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in texts] for a in texts]
    )
    nystroem = Nystroem(kernel, words)
    coefficients = np.arange(6.0)
    assert nystroem.similarities(words) == pytest.approx(expected, abs=1e-5)
    assert nystroem.coordinates(words) @ nystroem.coordinates(words).T == pytest.approx(
        expected, abs=1e-4
    )
    unseen_words = kernel.spell(pa.array(["nit bananas zzz"])).distinct
    scores = kernel.dot(unseen_words, nystroem.subsequence_weights(coefficients))
    assert scores == pytest.approx(
        nystroem.coordinates(unseen_words) @ coefficients, abs=1e-4
    )


def test_svm_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    costs = rng.uniform(1, 3, 300)
    targets = np.sign(features[:, 0] + 0.3 * rng.normal(size=300))
    coefficients, bias = fit_svm(features, targets, costs)
    dual_coefficients = (
        costs * targets * np.maximum(1 - targets * (features @ coefficients + bias), 0)
    )
    assert [*coefficients, bias] == pytest.approx(
        [*dual_coefficients @ features, dual_coefficients.sum()], abs=0.2
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = ["NITWIT!", "n.i.t.w.i.t", "n i t w i t", "n1tw1t"]
    obfuscated += ["blockxhead", "bloockhead", "scoun-drel", "scondrel"]
    assert (
        predict_labels(
            spark,
            model,
            [
                f"{generate_prose(1, 8)} {word} {generate_prose(2, 8)}"
                for word in obfuscated
            ],
        )
        == [1] * 8
    )
    assert not any(
        predict_labels(
            spark, model, [generate_prose(5_000 + n, 200) for n in range(50)]
        )
    )


def test_detects_insults_split_by_spaces(spark, model):
    split_insults = ["nit wit", "ni tw it", "bl oc kh ead", "sc ou ndr el"]
    assert (
        predict_labels(
            spark,
            model,
            [
                f"{generate_prose(1, 8)} {insult} {generate_prose(2, 8)}"
                for insult in split_insults
            ],
        )
        == [1] * 4
    )


def test_distinguishes_toxic_phrase_from_its_benign_words(spark):
    benign_phrases = [
        "go home",
        "kill time",
        "help yourself",
        "go kill weeds",
        "let go",
        "go by yourself",
    ]
    train_phrases = ["go kill yourself", "nitwit", *benign_phrases]
    texts = [
        f"{generate_prose(n, 6)} {train_phrases[n % 8]} {generate_prose(-n - 999, 5)}"
        for n in range(800)
    ]
    model = train_toxicity(
        documents(spark, texts),
        labels(spark, [(n, int(n % 8 < 2)) for n in range(800)]),
        FAST_TRAINING,
    )
    eval_phrases = [
        *train_phrases,
        "GO K1LL YOURSELF",
        "weeds to go kill. Yourself, rest",
    ]
    predictions = predict_labels(
        spark,
        model,
        [
            f"{generate_prose(7_000, 8)} {phrase} {generate_prose(7_001, 8)}"
            for phrase in eval_phrases
        ],
    )
    assert predictions == [1, 1, 0, 0, 0, 0, 0, 0, 1, 0]


def test_detects_single_insult_at_end_of_long_text(spark, model):
    texts = [
        f"{generate_prose(3, 800_000)} nitwit",
        "zu" * 100_000 + "scoundrel",
        "zu" * 100_000,
    ]
    assert predict_labels(spark, model, texts) == [1, 1, 0]


def test_held_out_labels_are_predicted_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_df = document_toxicity(spark, sample_dir)
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .selectExpr("avg(int(predicted = toxic))")
        .first()[0]
        > 0.93
    )

    flipped_df = labels_df.withColumn(
        "toxic", expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    retrained_scores = dict(
        document_toxicity(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=0.02
    )


def test_edge_case_rows_are_scored(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "nitwit"),
        (4, "nitwit"),
        (4, "nitwit"),
    ]
    scored_df = score_toxicity(
        add_conflicting_columns(
            make_documents_df(spark, rows), "score", "predicted", "toxic"
        ),
        model,
    )
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(1, 0), (2, 0), (3, 0), (None, 1), (4, 1), (4, 1)],
    )
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [(0, 0), (1, 0), (1, 0), (2, None), (None, 1), (3, 1)], [(0, 1), (1, 1)]],
)
def test_predicts_non_toxic_when_trained_without_discriminative_words(spark, rows):
    docs_df = add_conflicting_columns(
        documents(spark, ["nitwit", "", "fine", None]), "toxic"
    )
    model = train_toxicity(docs_df, labels(spark, rows), FAST_TRAINING)
    assert predict_labels(spark, model, ["nitwit", None]) == [0, 0]
