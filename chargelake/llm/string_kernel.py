"""A gap-weighted subsequence kernel for words or phrases, and an SVM trained on its Nyström features.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): the similarity of two words is
based on their shared three-letter subsequences, each down-weighted by ``decay`` for every letter it skips. This keeps
"idxiot" close to "idiot". Word boundaries count as letters, and the kernel is normalized.

Words, and letter windows that span word boundaries, are encoded as zero-padded rows of ``MAX_WORD_LENGTH`` integers.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chargelake.llm.batches import (
    BYTES_PER_SLICE,
    code_points,
    factorize_rows,
    sizes_to_offsets,
    concat_ranges,
)

MAX_WORD_LENGTH = 16
ALPHABET_SIZE = 64
N_SUBSEQUENCES = ALPHABET_SIZE**3
SENTENCE_BOUNDARY_PATTERN = r"\s(?:(?<=\S\S[.!?]\s)\s*|(?<=\n))"

_BREAK, _IGNORED = 0, 255
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_WORDS_PER_BATCH = 512
_SKIPS_IN_WINDOW = 2


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the distinct words, each token's index into them, and each text's token offsets."""

    distinct: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def _encode_character(character: str) -> int:
    """Map a-z to unique codes, ignoring case and Unicode styling. Other letters and digits share the other codes."""
    if character.isspace():
        return _BREAK
    normalized = (
        unicodedata.normalize("NFKC", character).lower().translate(_LEETSPEAK_TABLE)[0]
    )
    if not normalized.isalnum():
        return _IGNORED
    return (
        ord(normalized) - ord("a") + 1
        if "a" <= normalized <= "z"
        else 27 + ord(normalized) % (ALPHABET_SIZE - 27)
    )


def _slice_to_matrix(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row per slice of ``letters``, truncated or zero-padded to ``MAX_WORD_LENGTH``."""
    masks = np.tri(MAX_WORD_LENGTH + 1, MAX_WORD_LENGTH, -1, np.uint8)
    rows = sliding_window_view(np.pad(letters, (0, MAX_WORD_LENGTH)), MAX_WORD_LENGTH)[
        starts
    ]
    return rows * masks.take(np.minimum(ends - starts, MAX_WORD_LENGTH), axis=0)


class SubsequenceKernel:
    # Each distinct word is scored once per slice, so larger slices avoid more duplicate work.
    bytes_per_slice = 4 * 1024 * 1024

    def __init__(self, decay: float):
        self.decay = decay
        self._letters = np.array(
            [_encode_character(chr(code_point)) for code_point in range(0x20000)],
            np.uint8,
        )
        self._triples = {
            n: np.array(list(combinations(range(n + 2), 3))).T
            for n in range(1, MAX_WORD_LENGTH + 1)
        }

    def spell(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on whitespace, ignoring punctuation and rejoining words that are spaced out l i k e this.

        Words longer than ``MAX_WORD_LENGTH`` are split into overlapping chunks so that no letters are lost.
        """
        letters, word_offsets, text_offsets = self._read(texts.to_pylist())
        stride = MAX_WORD_LENGTH // 2
        n_chunks = np.maximum((np.diff(word_offsets) - 1) // stride, 1)
        starts = np.repeat(word_offsets[:-1], n_chunks) + stride * concat_ranges(
            0, n_chunks
        )
        words = _slice_to_matrix(letters, starts, np.repeat(word_offsets[1:], n_chunks))
        return TokenizedTexts(
            *factorize_rows(words), np.searchsorted(starts, text_offsets)
        )

    def _read(
        self, texts: list[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated letter codes of all texts, and the word and text offsets into that array."""
        padded_texts = [(text or "") + " " for text in texts]
        letters = self._letters.take(code_points("".join(padded_texts)), mode="clip")
        positions = np.flatnonzero(letters != _IGNORED)
        edges = np.flatnonzero(np.diff(letters[positions] != _BREAK, prepend=False))
        lengths = edges[1::2] - edges[::2]
        first_words = np.searchsorted(
            positions[edges[::2]],
            sizes_to_offsets([len(text) for text in padded_texts]),
        )

        is_continuation = np.append((lengths == 1) & (np.roll(lengths, 1) == 1), False)
        is_continuation[first_words] = False
        word_offsets = sizes_to_offsets(lengths)
        return (
            letters[(letters != _BREAK) & (letters != _IGNORED)],
            word_offsets[~is_continuation],
            word_offsets[first_words],
        )

    def expand(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield subsequence features in batches of equal-length words.

        Each batch holds the words' row indices, their subsequence codes (one column per word), the weight of each
        subsequence, and each word's norm.
        """
        lengths = np.count_nonzero(words, axis=1)
        for length, (first, second, third) in self._triples.items():
            weights = (self.decay ** (third - first - 2)).astype(np.float32)
            matching_rows = np.flatnonzero(lengths == length)
            for start in range(0, len(matching_rows), _WORDS_PER_BATCH):
                rows = matching_rows[start : start + _WORDS_PER_BATCH]
                padded = np.zeros((length + 2, len(rows)), np.int32)
                padded[1:-1] = words[rows, :length].T
                codes = (
                    (padded * ALPHABET_SIZE**2)[first]
                    + (padded * ALPHABET_SIZE)[second]
                    + padded[third]
                )
                yield rows, codes, weights, self._norms(padded.T)

    def _norms(self, padded: np.ndarray) -> np.ndarray:
        """Compute each word's norm from its self-similarity. The kernel recursion extends matches letter by letter."""
        gaps = (
            np.subtract.outer(np.arange(padded.shape[1]), np.arange(padded.shape[1]))
            - 1
        )
        decay_matrix = np.tril(self.decay ** np.maximum(gaps, 0), -1).astype(np.float32)
        match_weights = letter_matches = (
            padded[:, :, None] == padded[:, None, :]
        ).astype(np.float32, order="C")
        for _ in range(2):
            match_weights = letter_matches * (
                decay_matrix @ match_weights @ decay_matrix.T.copy()
            )
        return np.sqrt(match_weights.sum(axis=(1, 2)))

    def dot(self, words: np.ndarray, subsequence_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's normalized features with a vector of ``N_SUBSEQUENCES`` weights."""
        products = np.empty(len(words))
        for rows, codes, weights, norms in self.expand(words):
            products[rows] = weights @ subsequence_weights.take(codes) / norms
        return products


class PhraseKernel(SubsequenceKernel):
    """A subsequence kernel over windows that span word boundaries. Spaces are ignored, so "id iot" equals "idiot".

    Windows outnumber words and rarely repeat. To limit the cost, a subsequence skips at most ``_SKIPS_IN_WINDOW``
    letters, and each window is normalized by its length.
    """

    bytes_per_slice = BYTES_PER_SLICE

    def __init__(self, decay: float):
        super().__init__(decay)
        self._triples = {
            n: idx[:, idx[2] - idx[0] - 2 <= _SKIPS_IN_WINDOW]
            for n, idx in self._triples.items()
        }
        self._length_norms = {
            n: np.linalg.norm(decay ** (idx[2] - idx[0] - 2))
            for n, idx in self._triples.items()
        }

    def spell(self, texts: pa.Array) -> TokenizedTexts:
        """Return a window from each word to every later word in its sentence that starts within ``MAX_WORD_LENGTH``.

        If two adjacent words do not fit, the window is placed around their boundary so that every boundary is covered.
        """
        sentences = [
            re.split(SENTENCE_BOUNDARY_PATTERN, text or "")
            for text in texts.to_pylist()
        ]
        letters, word_offsets, sentence_offsets = self._read(
            list(chain.from_iterable(sentences))
        )
        sentence_ends = sentence_offsets[
            np.searchsorted(sentence_offsets, word_offsets[1:])
        ]
        first_words = np.flatnonzero(word_offsets[1:] < sentence_ends)
        shifted_starts = np.minimum(
            word_offsets[first_words + 1] - MAX_WORD_LENGTH // 2,
            word_offsets[first_words + 2] - MAX_WORD_LENGTH,
        )
        starts = np.maximum(word_offsets[first_words], shifted_starts)
        n_windows = (
            np.searchsorted(
                word_offsets,
                np.minimum(starts + MAX_WORD_LENGTH, sentence_ends[first_words]),
            )
            - first_words
            - 1
        )
        starts = np.repeat(starts, n_windows)
        ends = word_offsets[concat_ranges(first_words + 2, n_windows)]
        text_offsets = sentence_offsets[
            sizes_to_offsets([len(text_sentences) for text_sentences in sentences])
        ]
        return TokenizedTexts(
            _slice_to_matrix(letters, starts, ends),
            np.arange(len(starts)),
            np.searchsorted(starts, text_offsets),
        )

    def _norms(self, padded: np.ndarray) -> np.ndarray:
        return np.full(len(padded), self._length_norms[padded.shape[1] - 2], np.float32)


class Nystroem:
    """A feature map onto the span of a set of landmark words, where dot products approximate the kernel."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: np.ndarray):
        self._kernel = kernel
        feature_batches = list(kernel.expand(landmarks))
        self._codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in feature_batches])
        )
        self._rows = np.full(N_SUBSEQUENCES, len(self._codes))
        self._rows[self._codes] = np.arange(len(self._codes))
        self._features = np.zeros((len(self._codes) + 1, len(landmarks)), np.float32)
        for rows, codes, weights, norms in feature_batches:
            np.add.at(
                self._features, (self._rows[codes], rows), weights[:, None] / norms
            )
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def similarities(self, words: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between ``words`` and the landmarks."""
        kernel_matrix = np.empty((len(words), self._features.shape[1]), np.float32)
        for rows, codes, weights, norms in self._kernel.expand(words):
            for row, feature_rows, norm in zip(
                rows, self._rows[codes.T], norms, strict=True
            ):
                kernel_matrix[row] = weights @ self._features[feature_rows] / norm
        return kernel_matrix

    def coordinates(self, words: np.ndarray) -> np.ndarray:
        return self.similarities(words) @ self._whitening

    def subsequence_weights(self, coef: np.ndarray) -> np.ndarray:
        """Convert linear coefficients to subsequence weights, making scoring cost independent of the landmark count."""
        weights = np.zeros(N_SUBSEQUENCES, np.float32)
        weights[self._codes] = self._features[:-1] @ (self._whitening @ coef).astype(
            np.float32
        )
        return weights


def fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients and bias that minimize ``|w|^2 + sum(cost * hinge^2)``, using damped Newton steps."""
    features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)

    def hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ coef.astype(features.dtype)), 0)

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ hinge_losses(coef) ** 2

    coef = np.zeros(features.shape[1])
    while True:
        support = hinge_losses(coef) > 0
        weighted = features[support].T * costs[support].astype(features.dtype)
        newton_coef = np.linalg.solve(
            weighted @ features[support] + np.eye(len(coef)), weighted @ labels[support]
        )
        next_coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(next_coef) > loss(coef) * (1 - 1e-5):
            return coef[:-1], float(coef[-1])
        coef = next_coef
