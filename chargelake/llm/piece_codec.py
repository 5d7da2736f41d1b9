"""Encoding and decoding with a merge-type (BPE) SentencePiece model, on arrays inside a task.

A text starts as characters. An agenda holds every pair of neighbours that together spell a piece; the pair with
the best score, the leftmost on a tie, is taken off and merged, and the new neighbours join the agenda. With
dropout (Provilkov et al., "BPE-Dropout", 2020) a pair that comes off the agenda is discarded instead if a hash of
the text's key, the pair's position and the pair itself says so.

No piece spans two characters that are never neighbours inside a piece. Cutting there gives short segments, about a
word each, whose agendas are independent and can be worked through side by side.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from chargelake.llm.batches import byte_lengths, code_points, mix64, sizes_to_offsets

# Segments are worked side by side in groups of up to these lengths. A longer one gets a heap of its own.
_GROUP_WIDTHS = (1, 4, 8, 16, 32, 64)
_OFFSET_BITS = 6
_NO_MERGE_RANK = 1 << 30
_NO_PAIR = _MERGED_AWAY = -1
_PROBE_TEXT = "  Unbelievably,\tthe 12 naïve ﬁsh swam  home. "


class PieceCodec:
    """The tables of a model that has byte fallback and leaves text unnormalised, so that decoding is lossless.

    Unlike SentencePiece itself, it spells a literal U+2581 in bytes, which keeps that apart from a space.
    """

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self.n_pieces = len(model)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        plain = (
            id_ for id_ in range(len(model)) if not any(test(id_) for test in special)
        )
        pieces = {model.id_to_piece(id_).replace("▁", " "): id_ for id_ in plain}

        spellings = {id_: piece.encode() for piece, id_ in pieces.items()}
        spellings |= {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        spellings[self.unknown] = "\N{REPLACEMENT CHARACTER}".encode()
        self.spellings = pa.array(
            [spellings.get(id_, b"") for id_ in range(len(model))], pa.large_binary()
        )

        characters = {
            ord(piece): id_ for piece, id_ in pieces.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(characters) + 2, self.unknown, np.int32)
        self.character_ids[list(characters)] = list(characters.values())
        self.lengths = np.ones(len(model), np.int32)
        self.lengths[list(pieces.values())] = [len(piece) for piece in pieces]
        self._index_pairs(
            pieces, np.array([model.get_score(id_) for id_ in range(len(model))])
        )

        if self.encode(pa.array([_PROBE_TEXT]), pa.array([0]), 0).to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                "The model must be of type BPE, with byte fallback and without normalisation"
            )

    def _index_pairs(self, pieces: dict[str, int], scores: np.ndarray) -> None:
        """Number the pairs that merge, and those of characters that are merely neighbours inside some piece."""
        results = {pair: _NO_PAIR for piece in pieces for pair in pairwise(piece)}
        results |= {
            (piece[:cut], piece[cut:]): id_
            for piece, id_ in pieces.items()
            for cut in range(1, len(piece))
        }
        results = {
            pair: id_
            for pair, id_ in results.items()
            if pair[0] in pieces and pair[1] in pieces
        }
        self.pairs = pd.Index(
            [pieces[left] * self.n_pieces + pieces[right] for left, right in results]
        )
        # The extra last entry answers for _NO_PAIR.
        self.results = np.array([*results.values(), _NO_PAIR], np.int32)
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.priorities = np.where(
            self.results == _NO_PAIR,
            _NO_MERGE_RANK,
            ranks[self.results] << _OFFSET_BITS,
        )

    @cached_property
    def pair_numbers(self) -> dict[tuple[int, int], int]:
        return {
            divmod(key, self.n_pieces): number
            for number, key in enumerate(self.pairs.tolist())
        }

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) * self.n_pieces + right)

    def encode(self, texts: pa.Array, keys: pa.Array, dropout: float) -> pa.Array:
        """Give each text's piece ids. The same text, 64-bit key and dropout always give the same ids."""
        prefixed = [" " + text if text else "" for text in texts.to_pylist()]
        characters = code_points("".join(prefixed))
        lengths = np.array([len(text) for text in prefixed])
        bounds = sizes_to_offsets(lengths)
        symbols = self.character_ids.take(characters, mode="clip")
        pairs = self.find_pairs(symbols, np.roll(symbols, -1))
        pairs[bounds[1:][lengths > 0] - 1] = _NO_PAIR
        salts = (
            np.repeat(keys.to_numpy() - bounds[:-1], lengths) + np.arange(len(symbols))
        ).view(np.uint64)
        _MergeState(self, symbols, pairs, salts, round(dropout * 2**32)).run()

        places = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols[places]
        bounds = np.searchsorted(places, bounds)
        if (unknown := np.flatnonzero(ids == self.unknown)).size:
            strangers = characters[places[unknown]]
            n_ids = np.ones(len(ids), np.int64)
            n_ids[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], strangers, "right"
            )
            ids = np.repeat(ids, n_ids)
            bounds = sizes_to_offsets(n_ids)[bounds]
            in_bytes = np.frombuffer(
                strangers.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self.unknown] = self.byte_ids[in_bytes]
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Give the texts of lists of ids. Control ids spell nothing; unknown ids and broken bytes spell U+FFFD."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        spelt = self.spellings.take(
            np.where((ids >= 0) & (ids < self.n_pieces), ids, self.unknown)
        )
        bounds = sizes_to_offsets(byte_lengths(spelt))[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        data = memoryview(spelt.buffers()[2])
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(" ")
            for start, end in pairwise(bounds)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


@dataclass
class _MergeState:
    """A batch being merged. By character: the piece that starts there, its pair with the next, and its hash salt."""

    codec: PieceCodec
    symbols: np.ndarray
    pairs: np.ndarray
    salts: np.ndarray
    cutoff: int

    def run(self) -> None:
        ends = np.flatnonzero(self.pairs == _NO_PAIR) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for shorter, width in pairwise(_GROUP_WIDTHS):
            group = (lengths > shorter) & (lengths <= width)
            self._merge_side_by_side(starts[group], ends[group], width)
        for segment in np.flatnonzero(lengths > _GROUP_WIDTHS[-1]):
            self._merge_with_heap(slice(starts[segment], ends[segment]))

    def _is_kept(
        self, salt: np.ndarray | int, pair: np.ndarray | int
    ) -> np.ndarray | bool:
        return mix64(salt ^ pair << 40) >> 32 >= self.cutoff

    def _merge_side_by_side(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> None:
        """Take one pair off every segment's agenda per pass. An agenda is a column, with an entry per offset."""
        codec = self.codec
        symbols = self.symbols
        pairs = self.pairs
        all_offsets = np.arange(width, dtype=np.int32)[:, None]
        agenda = (
            codec.priorities[pairs[np.minimum(starts + all_offsets, ends - 1)]]
            | all_offsets
        )
        previous = np.repeat(all_offsets.astype(np.int8) - 1, len(starts), axis=1)

        def propose(segments: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            first = starts[segments]
            pairs[first + left] = found = codec.find_pairs(
                symbols[first + left], symbols[first + right]
            )
            agenda[left, segments] = codec.priorities[found] | left

        while len(
            going := np.flatnonzero((best := agenda.min(axis=0)) < _NO_MERGE_RANK)
        ):
            offset = best[going] & (1 << _OFFSET_BITS) - 1
            agenda[offset, going] = _NO_MERGE_RANK
            at = starts[going] + offset
            kept = np.flatnonzero(
                self._is_kept(self.salts[at], pairs[at].view(np.uint64))
            )
            going = going[kept]
            offset = offset[kept]
            at = at[kept]

            step = codec.lengths[symbols[at]]
            symbols[at], symbols[at + step] = codec.results[pairs[at]], _MERGED_AWAY
            agenda[offset + step, going] = _NO_MERGE_RANK
            step = codec.lengths[symbols[at]]
            followed = np.flatnonzero(at + step < ends[going])
            preceded = np.flatnonzero(offset)
            segments, left, right = (
                going[followed],
                offset[followed],
                (offset + step)[followed],
            )
            previous[right, segments] = left
            propose(segments, left, right)
            segments, right = going[preceded], offset[preceded]
            propose(segments, previous[right, segments], right)

    def _merge_with_heap(self, segment: slice) -> None:
        codec = self.codec
        symbols = self.symbols[segment].tolist()
        salts = self.salts[segment]
        previous = list(range(-1, len(symbols)))
        agenda = []

        def pair_at(left: int) -> int:
            if left < 0 or (right := left + codec.lengths.item(symbols[left])) >= len(
                symbols
            ):
                return _NO_PAIR
            return codec.pair_numbers.get((symbols[left], symbols[right]), _NO_PAIR)

        def propose(left: int) -> None:
            if (
                priority := codec.priorities.item(pair := pair_at(left))
            ) < _NO_MERGE_RANK:
                heapq.heappush(agenda, (priority, left, pair))

        for left in range(len(symbols)):
            propose(left)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            if pair_at(left) == pair and self._is_kept(salts.item(left), pair):
                symbols[left + codec.lengths.item(symbols[left])] = _MERGED_AWAY
                symbols[left] = codec.results.item(pair)
                previous[left + codec.lengths.item(symbols[left])] = left
                propose(previous[left])
                propose(left)
        self.symbols[segment] = symbols
