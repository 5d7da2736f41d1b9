"""Shingles, MinHash signatures and the two tests that a pair of texts must pass, on arrays inside a task.

A signature is a row of 16-bit MinHash values. Four of them, read as one 64-bit number, are a band; texts that
agree on any band are candidates. The pruning is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian
Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from chargelake.llm.batches import (
    mix64,
    factorize_rows,
    encode_words,
    sizes_to_offsets,
    concat_ranges,
)

VALUES_PER_BAND = 4
BANDS_PER_STEP = 8
VALUES_PER_STEP = VALUES_PER_BAND * BANDS_PER_STEP


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are linked: if their sets of ``shingle_words`` words in a row reach a Jaccard ``threshold``.

    ``tolerance`` bounds the chance that the bands miss a pair at the threshold, and is the posterior probability
    of reaching the threshold below which a candidate is dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "A shingle needs a word, and threshold and tolerance must lie strictly between 0 and 1"
            )

    @cached_property
    def n_steps(self) -> int:
        n_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**VALUES_PER_BAND)
        )
        return math.ceil(n_bands / BANDS_PER_STEP)

    def posteriors(self, n_compared: int) -> list[float]:
        """Give, for each number of equal values, the probability that the similarity reaches the threshold.

        Under a uniform prior, m equal values of n leave a Beta(m + 1, n - m + 1) posterior, whose mass above the
        threshold t is the chance of at most m successes in n + 1 trials of probability t.
        """
        trials = n_compared + 1
        hit = math.log(self.threshold)
        miss = math.log1p(-self.threshold)
        logs = (
            math.log(math.comb(trials, m)) + m * hit + (trials - m) * miss
            for m in range(trials)
        )
        return list(accumulate(map(math.exp, logs)))

    @cached_property
    def least_matches(self) -> list[int]:
        """Give the number of equal values that a pair needs after each step to stay a candidate."""
        compared = range(
            VALUES_PER_STEP, self.n_steps * VALUES_PER_STEP + 1, VALUES_PER_STEP
        )
        return [
            sum(chance < self.tolerance for chance in self.posteriors(n)[:-1])
            for n in compared
        ]


def _build_shingles(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Give a row of words per shingle, and each text's number of rows. A short text is one row, padded with zeros."""
    bounds = sizes_to_offsets(counts + width)
    padded = np.zeros(bounds[-1], words.dtype)
    padded[concat_ranges(bounds[:-1], counts)] = words
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return (
        sliding_window_view(padded, width)[concat_ranges(bounds[:-1], n_shingles)],
        n_shingles,
    )


def _generate_hash_multipliers(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Give each text's signature as a list of bands, which is empty for a text without words."""
    words = encode_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    shingles, counts = _build_shingles(
        word_hashes[words.ids], words.counts, similarity.shingle_words
    )
    hashes = (
        mix64(shingles @ _generate_hash_multipliers(similarity.shingle_words)) >> 32
    ).astype(np.uint32)

    starts = sizes_to_offsets(counts)[:-1][counts > 0]
    permuted = np.empty_like(hashes)
    factors = _generate_hash_multipliers(similarity.n_steps * VALUES_PER_STEP).astype(
        np.uint32
    )
    least = np.empty((len(starts), len(factors)), np.uint64)
    for place, factor in enumerate(factors):
        least[:, place] = np.minimum.reduceat(
            np.multiply(hashes, factor, out=permuted), starts
        )
    bands = mix64(least).astype(np.uint16).view(np.int64)
    return pa.ListArray.from_arrays(
        sizes_to_offsets((counts > 0) * bands.shape[1]), bands.ravel()
    )


def deduplicate_candidate_pairs(
    bands: np.ndarray, pairs: np.ndarray, band: int
) -> np.ndarray:
    """Keep the pairs (columns of two row numbers) that agree on no earlier band, so that each is examined once."""
    for earlier in bands.T[:band]:
        pairs = pairs[:, earlier[pairs[0]] != earlier[pairs[1]]]
        if not pairs.size:
            break
    return pairs


def prune_candidate_pairs(
    bands: np.ndarray, pairs: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Compare the pairs' MinHash values a step at a time, dropping pairs as soon as they are hopeless."""
    steps = (
        bands.view(np.uint16).reshape(len(bands), -1, VALUES_PER_STEP).swapaxes(0, 1)
    )
    n_equal = np.zeros(pairs.shape[1], np.int32)
    for values, least in zip(steps, similarity.least_matches, strict=True):
        if not pairs.size:
            break
        n_equal += (values[pairs[0]] == values[pairs[1]]).sum(axis=1, dtype=np.uint8)
        hopeful = n_equal >= least
        pairs = pairs[:, hopeful]
        n_equal = n_equal[hopeful]
    return pairs


def exact_jaccard(texts: pa.Array, pairs: np.ndarray, shingle_words: int) -> np.ndarray:
    """Compute the similarity of pairs of texts with words from the shingles themselves, not from hashes.

    Pairs with the same first text should stand together.
    """
    words = encode_words(texts)
    shingles, counts = _build_shingles(words.ids + 1, words.counts, shingle_words)
    distinct, numbers = factorize_rows(shingles)
    sets = [np.unique(own) for own in np.split(numbers, sizes_to_offsets(counts)[1:-1])]
    sizes = np.array([len(own) for own in sets])
    held = np.zeros(len(distinct), np.int32)
    n_shared = []
    for (first, *_), partners in np.split(
        pairs, np.flatnonzero(np.diff(pairs[0])) + 1, axis=1
    ):
        held[sets[first]] = 1
        hits = held[np.concatenate([sets[partner] for partner in partners.tolist()])]
        n_shared.append(np.add.reduceat(hits, sizes_to_offsets(sizes[partners])[:-1]))
        held[sets[first]] = 0
    shared = np.concatenate(n_shared)
    return shared / (sizes[pairs].sum(axis=0) - shared)
