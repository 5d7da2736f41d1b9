"""A word-level suffix array over one shard of a corpus."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from chargelake.llm.batches import EncodedWords, sizes_to_offsets, concat_ranges, runs

_OCCURRENCES_PER_BATCH = 500_000

# Sentinel for the end of a query text and for words missing from the shard's vocabulary.
_NO_WORD = -1


class Matches(NamedTuple):
    """Matching word spans: the shard text and query item, the word offset in each, and the length in words."""

    text: np.ndarray
    text_word: np.ndarray
    item: np.ndarray
    item_word: np.ndarray
    n_words: np.ndarray


class SuffixArray:
    """The sorted suffixes of a shard's texts. Each text ends in a unique sentinel, so no match spans two texts."""

    def __init__(self, texts: EncodedWords):
        sentinels = len(texts.vocabulary) + np.arange(len(texts.counts))
        self.vocabulary = texts.vocabulary
        self.starts = sizes_to_offsets(texts.counts + 1)
        self.words = np.insert(texts.ids, np.cumsum(texts.counts), sentinels)
        self.order = _sort_suffixes(self.words)

    def longest_matches(self, items: EncodedWords, window_size: int) -> Matches:
        """Find all maximal matches of at least ``window_size`` words between the shard and the items.

        An item shorter than ``window_size`` must match in full.
        """
        shard_word_ids = (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        query = np.insert(shard_word_ids[items.ids], np.cumsum(items.counts), _NO_WORD)
        widths = np.repeat(np.clip(items.counts, 1, window_size), items.counts + 1)
        low, high = self._find(query, widths)

        # A maximal match is a chain of windows: the first cannot be extended left and the last cannot be extended right.
        match_starts, match_ends = [], []
        for batch in runs(high - low, _OCCURRENCES_PER_BATCH):
            query_positions = np.arange(batch.start, batch.stop)
            n_hits = high[batch] - low[batch]
            hit_starts = np.stack(
                [
                    np.repeat(query_positions, n_hits),
                    self.order[concat_ranges(low[batch], n_hits)],
                ]
            )
            hit_ends = hit_starts + widths[hit_starts[0]]
            match_starts.append(
                hit_starts[:, query[hit_starts[0] - 1] != self.words[hit_starts[1] - 1]]
            )
            match_ends.append(
                hit_ends[:, query[hit_ends[0]] != self.words[hit_ends[1]]]
            )
        (query_starts, shard_starts), (query_ends, _) = _sort_by_alignment(
            match_starts
        ), _sort_by_alignment(match_ends)
        return Matches(
            *_to_text_offsets(shard_starts, self.starts),
            *_to_text_offsets(query_starts, sizes_to_offsets(items.counts + 1)),
            query_ends - query_starts,
        )

    def _find(
        self, query: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query suffix, return the range of sorted suffixes that share its first ``widths`` words."""
        low = np.zeros(len(query), np.int64)
        high = np.full(len(query), len(self.order))
        for depth in range(widths.max()):
            active = np.flatnonzero((low < high) & (widths > depth))
            targets = query[active + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is not less than the target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied in each pass (Larsson and Sadakane)."""
    order = np.arange(len(words))
    tied = np.arange(len(words))
    rank = words.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * len(words) + rank.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        step = 2 * step
    return order


def _sort_by_alignment(batches: list[np.ndarray]) -> np.ndarray:
    """Sort (query, shard) positions by diagonal, then query position, so that match starts and ends line up."""
    positions = np.concatenate(batches, axis=1)
    return positions[:, np.lexsort((positions[0], positions[1] - positions[0]))]


def _to_text_offsets(
    positions: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices = np.searchsorted(starts, positions, "right") - 1
    return text_indices, positions - starts[text_indices]
