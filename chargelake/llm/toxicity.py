"""Toxicity scoring with a string-kernel support vector machine (SVM) that is robust to obfuscated spellings.

A sentence takes the maximum score of its words and phrases, and a text that of its sentences, so harmless text cannot
dilute an insult. Training is multiple-instance learning over sentences (Andrews et al., 2002): every sentence of a
clean text is labeled clean, and the few highest-scoring sentences of a toxic text are labeled toxic. In each pass,
Spark labels the sentences with the current SVM, which is then refitted on the top-scoring words of the toxic sentences
and of the highest-scoring clean ones (hard negatives). Only a bounded number of words is collected to the driver.

A second SVM is trained the same way on windows that span word boundaries within a sentence. It is seeded with the
first model's frequent toxic words, so that it detects them when split by spaces. It also learns toxic phrases made of
harmless words from the toxic texts in which the first model finds no clearly toxic word.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    percentile,
    split,
    transform,
    xxhash64,
)

from chargelake.llm.batches import byte_lengths, map_texts, runs
from chargelake.llm.string_kernel import (
    N_SUBSEQUENCES,
    SENTENCE_BOUNDARY_PATTERN,
    MAX_WORD_LENGTH,
    Nystroem,
    PhraseKernel,
    SubsequenceKernel,
    fit_svm,
)
from chargelake.operators.dedup import top_n_per_key
from chargelake.operators.joins import broadcast_if_small
from chargelake.runtime import materialize_to_scratch

# Maps a margin of 1, where the SVM places its least confident toxic examples, to a score of 0.95.
_LOGIT_PER_MARGIN = 3.0
_EMPTY_TEXT_MARGIN = -2.0
_CONFIDENT_MARGIN = 0.5

# At most this many sentences per toxic text are labeled toxic. Each must exceed the minimum margin, outscore this
# fraction of the clean texts, and have a top-scoring word that occurs mostly in toxic texts.
_TOXIC_SENTENCES_PER_TEXT = 3
_MIN_MARGIN = -0.3
_CLEAN_FRACTION = 0.95
_MIN_PURITY = 0.75

# Before the first fit, words are scored by how much more frequent they or their prefixes are in toxic texts.
# Frequency ratios and occurrence counts up to these values are attributed to chance.
_STEM_LENGTHS = (4, 5, 7, MAX_WORD_LENGTH)
_CHANCE_RATIO = 16
_CHANCE_OCCURRENCES = 3

WordScorer = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_texts_per_label`` caps the random sample of texts for each label. Each of the ``n_passes`` passes adds up to
    ``words_per_pass`` examples per label from that sample, and ``n_landmarks`` of the examples span the feature
    space. ``decay`` is the kernel's factor per skipped letter, and ``cost`` is the penalty for margin violations.
    """

    max_texts_per_label: int = 5_000
    n_landmarks: int = 512
    n_passes: int = 4
    words_per_pass: int = 1_500
    decay: float = 0.7
    cost: float = 10.0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class SvmModel:
    """A fitted SVM, stored as one weight per subsequence. It is picklable and about a megabyte in size."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        return self.kernel.dot(words, self.weights) + self.bias

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum word margin of each text, or NaN if it has no words."""
        max_margins = np.full(len(texts), np.nan)
        for rows in runs(byte_lengths(texts), self.kernel.bytes_per_slice):
            vocabulary, word_ids, offsets = self.kernel.spell(texts[rows])
            has_words = np.diff(offsets) > 0
            max_margins[rows][has_words] = np.maximum.reduceat(
                self.margins(vocabulary)[word_ids], offsets[:-1][has_words]
            )
        return max_margins


@dataclass(frozen=True)
class ToxicityModel:
    """The SVMs for single words and for windows that span word boundaries."""

    words: SvmModel
    phrases: SvmModel


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and ``predicted``, which is 1 if the score is at least 0.5.

    Null texts and texts without words score near 0. The score depends only on the text, so duplicates score the same.
    Existing ``score`` and ``predicted`` columns are overwritten. No shuffle is required.
    """
    margin = _max_margin(col("text"), model.words, model.phrases)
    score = F.round(1 / (1 + exp(-_LOGIT_PER_MARGIN * margin)), 3)
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and their 0/1 ``labels`` (``doc_id``, ``toxic``).

    A text may be one sentence or a whole document. Rows with a null id, text or label are dropped. Texts are
    deduplicated, and conflicting labels resolve to toxic. If no word or phrase separates the classes, for example
    when one class is missing, the model predicts clean for every text.
    """
    sample = _sample_labeled_texts(docs, labels, config.max_texts_per_label)
    word_model = _train_svm(
        sample, SubsequenceKernel(config.decay), _STEM_LENGTHS, Counter(), config
    )
    top_word = inline(
        array(_find_most_toxic_word(col("text"), word_model.kernel, word_model.margins))
    )
    scored = materialize_to_scratch(sample.filter("toxic = 1").select("*", top_word))
    phrase_sample = sample.filter("toxic = 0").union(
        scored.filter(col("margin") < _CONFIDENT_MARGIN).select(*sample.columns)
    )
    # Seed with frequent words only: a word labeled toxic by chance would match some of the many windows in clean texts.
    word_counts = (
        scored.filter(col("margin") >= _CONFIDENT_MARGIN).groupBy("word").count()
    )
    frequent_words = (
        word_counts.filter(col("count") > _CHANCE_OCCURRENCES).orderBy("word").collect()
    )
    seed_counts = Counter({bytes(word): n_texts for word, n_texts in frequent_words})
    phrase_model = _train_svm(
        phrase_sample,
        PhraseKernel(config.decay),
        (MAX_WORD_LENGTH,),
        seed_counts,
        config,
    )
    return ToxicityModel(word_model, phrase_model)


def _train_svm(
    sample: DataFrame,
    kernel: SubsequenceKernel,
    stem_lengths: Sequence[int],
    toxic_counts: Counter[bytes],
    config: TrainingConfig,
) -> SvmModel:
    """Train an SVM, seeded with ``toxic_counts``, which maps known toxic words to their document frequency."""
    sentences = sample.select(
        "toxic",
        "text_key",
        explode(split("text", SENTENCE_BOUNDARY_PATTERN)).alias("sentence"),
    )
    model, clean_words = SvmModel(kernel, np.zeros(N_SUBSEQUENCES, np.float32), -1), {}
    scorer = _build_stem_scorer(
        sample, kernel, stem_lengths, len(stem_lengths) * config.words_per_pass
    )
    for _ in range(config.n_passes):
        top_word = inline(array(_find_most_toxic_word(col("sentence"), kernel, scorer)))
        positives, hard_negatives = _select_training_words(
            sentences.select("toxic", "text_key", top_word), config.words_per_pass
        )
        toxic_counts, clean_words = (
            toxic_counts | positives,
            dict.fromkeys(hard_negatives) | clean_words,
        )
        if not toxic_counts or not clean_words:
            break
        model = _fit_nystroem_svm(
            kernel,
            dict(toxic_counts.most_common()),
            [word for word in clean_words if word not in positives],
            config,
        )
        scorer = model.margins
    return model


def _max_margin(text: Column, *models: SvmModel) -> Column:
    def compute_max_margins(texts: pa.Array) -> pa.Array:
        max_margins = np.fmax.reduce([model.worst_margins(texts) for model in models])
        return pa.array(np.nan_to_num(max_margins, nan=_EMPTY_TEXT_MARGIN))

    return map_texts(
        compute_max_margins, "double", text, max_bytes=SubsequenceKernel.bytes_per_slice
    )


def _to_binary_array(words: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(words.tobytes())]
    return pa.Array.from_buffers(pa.binary(MAX_WORD_LENGTH), len(words), buffers).cast(
        pa.binary()
    )


def _find_most_toxic_word(
    text: Column, kernel: SubsequenceKernel, scorer: WordScorer
) -> Column:
    """Return a text's top-scoring ``word`` and its ``margin``. Both are null if the text has no words."""

    def find_top_words(texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, offsets = kernel.spell(texts)
        margins = scorer(vocabulary)
        has_words = np.diff(offsets) > 0
        token_margins = margins[word_ids]
        starts = offsets[:-1][has_words]
        tied = np.flatnonzero(
            token_margins
            == np.repeat(
                np.maximum.reduceat(token_margins, starts), np.diff(offsets)[has_words]
            )
        )
        sort_order = np.lexsort(
            (
                *vocabulary[word_ids[tied]].view(np.int64).T,
                np.searchsorted(starts, tied, "right"),
            )
        )
        top_ids = word_ids[
            tied[sort_order[np.searchsorted(tied, offsets[1:][has_words]) - 1]]
        ]
        top_words = pa.StructArray.from_arrays(
            [margins[top_ids], _to_binary_array(vocabulary[top_ids])],
            ["margin", "word"],
        )
        return top_words.take(pa.array(np.cumsum(has_words) - 1, mask=~has_words))

    return map_texts(
        find_top_words,
        "struct<margin: double, word: binary>",
        text,
        max_bytes=kernel.bytes_per_slice,
    )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_texts_per_label: int
) -> DataFrame:
    hash_ordered = labels.select("doc_id", col("toxic").cast("int")).orderBy(
        xxhash64("doc_id")
    )
    clean, toxic = (
        hash_ordered.filter(col("toxic") == label).limit(max_texts_per_label)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_small(clean.union(toxic)), "doc_id")
    )
    deduplicated = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize_to_scratch(deduplicated.withColumn("text_key", xxhash64("text")))


def _build_stem_scorer(
    sample: DataFrame,
    kernel: SubsequenceKernel,
    stem_lengths: Sequence[int],
    n_stems: int,
) -> WordScorer:
    """Build the initial word scorer from the ``n_stems`` stems most strongly associated with toxic texts.

    Within a text, a stem is counted once per distinct word that has it, so rare variants of a word add up.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        vocabulary, word_ids, offsets = kernel.spell(texts)
        return pa.ListArray.from_arrays(
            offsets, _to_binary_array(vocabulary).cast(pa.string()).take(word_ids)
        )

    words = array_distinct(map_texts(tokenize, "array<string>", col("text")))
    stems = flatten(
        transform(
            words,
            lambda word: array(*(word.substr(1, length) for length in stem_lengths)),
        )
    )
    n_toxic, n_clean = (count_if(col("toxic") == label) for label in (1, 0))
    total_toxic, total_clean = sample.agg(n_toxic, n_clean).first()
    ratio = (
        (n_toxic - _CHANCE_OCCURRENCES)
        / (total_toxic + 1)
        / ((n_clean + 1) / (total_clean + 1))
    )
    occurrences = sample.select("toxic", explode(stems).alias("stem"))
    frequent_stems = (
        occurrences.filter("toxic = 1")
        .groupBy("stem")
        .count()
        .filter(col("count") > _CHANCE_OCCURRENCES)
    )
    predictive_stems = (
        occurrences.join(
            broadcast_if_small(frequent_stems.select("stem")), "stem", "semi"
        )
        .groupBy("stem")
        .agg(log(ratio / _CHANCE_RATIO).alias("margin"))
        .filter(col("margin") > _MIN_MARGIN)
    )
    margins = {
        stem.encode(): margin
        for stem, margin in predictive_stems.orderBy(desc("margin"), "stem").take(
            n_stems
        )
    }

    def score_words(words: np.ndarray) -> np.ndarray:
        word_bytes = _to_binary_array(words).to_pylist()
        return np.max(
            [
                [margins.get(word[:length], -1.0) for word in word_bytes]
                for length in stem_lengths
            ],
            axis=0,
        )

    return score_words


def _select_training_words(
    sentences: DataFrame, n_words: int
) -> tuple[Counter[bytes], list[bytes]]:
    """Label sentences by their top-scoring ``word`` and its ``margin``, and return up to ``n_words`` words per label.

    Toxic words are returned with their document frequency, most frequent first. Clean words are sorted by descending
    margin.
    """
    max_margin = F.round(F.max("margin"), 3).alias("margin")
    word_margins = materialize_to_scratch(
        sentences.dropna().groupBy("toxic", "text_key", "word").agg(max_margin)
    )
    negatives = word_margins.filter("toxic = 0")
    clean_threshold = (
        negatives.groupBy("text_key")
        .agg(max_margin)
        .select(percentile("margin", _CLEAN_FRACTION))
        .first()[0]
    )
    candidates = word_margins.filter("toxic = 1").filter(
        col("margin") > greatest(lit(clean_threshold), lit(_MIN_MARGIN))
    )
    positives = top_n_per_key(
        candidates,
        ["text_key"],
        [desc("margin"), "word"],
        _TOXIC_SENTENCES_PER_TEXT,
        "rank",
    )
    word_stats = (
        negatives.union(positives.drop("rank"))
        .groupBy("word")
        .agg(
            max_margin,
            count("*").alias("n_texts"),
            (avg("toxic") > _MIN_PURITY).alias("is_toxic"),
        )
    )
    toxic_rows = (
        word_stats.filter("is_toxic")
        .orderBy(desc("n_texts"), desc("margin"), "word")
        .take(n_words)
    )
    clean_rows = (
        word_stats.filter("NOT is_toxic")
        .orderBy(desc("margin"), desc("n_texts"), "word")
        .take(n_words)
    )
    return Counter({bytes(row.word): row.n_texts for row in toxic_rows}), [
        bytes(row.word) for row in clean_rows
    ]


def _fit_nystroem_svm(
    kernel: SubsequenceKernel,
    toxic_counts: dict[bytes, int],
    clean_words: list[bytes],
    config: TrainingConfig,
) -> SvmModel:
    """Fit the SVM, using the most frequent toxic words and the hardest negatives as landmarks."""

    def to_matrix(words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(words), np.uint8).reshape(-1, MAX_WORD_LENGTH)

    feature_map = Nystroem(
        kernel,
        to_matrix(
            [*list(toxic_counts)[: config.n_landmarks // 2], *clean_words][
                : config.n_landmarks
            ]
        ),
    )
    labels = np.repeat([1.0, -1.0], [len(toxic_counts), len(clean_words)])
    costs = config.cost * np.sqrt([*toxic_counts.values(), *[1] * len(clean_words)])
    coef, bias = fit_svm(
        feature_map.coordinates(to_matrix([*toxic_counts, *clean_words])), labels, costs
    )
    return SvmModel(kernel, feature_map.subsequence_weights(coef), bias)
