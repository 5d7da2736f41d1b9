"""Helpers for operators that process Arrow batches of text on executors."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

BYTES_PER_SLICE = 512 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: a flat array of indices into ``vocabulary``, and the word count of each text."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    max_bytes: int = BYTES_PER_SLICE,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. The first column must contain the text.

    Each call receives at most ``max_bytes`` of text, or a single oversized text, regardless of Spark's batch size.
    The first column may also contain token lists, in which case each token counts as one byte.
    """

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.field(0)
            length_func = (
                pc.list_value_length
                if pa.types.is_list(texts.type)
                else pc.binary_length
            )
            for row_slice in runs(
                length_func(texts).fill_null(0).to_numpy(), max_bytes
            ):
                yield func(*batch[row_slice].flatten())
            # Python workers are reused across tasks, so Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    return apply_in_slices(
        struct(
            *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
        )
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def runs(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray | int) -> np.ndarray | int:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    values = (values ^ values >> 27) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return values ^ values >> 31


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def encode_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z, split on non-alphanumeric ASCII and dictionary-encode the words. Nulls produce no words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = sizes_to_offsets(byte_lengths(padded))
    normalized = (
        padded.buffers()[2][: offsets[-1]].to_pybytes().translate(_NORMALIZATION_TABLE)
    )
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return EncodedWords(
        words.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets)),
        words.dictionary,
    )


def factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that map each input row to them."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    encoded = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(matrix))
    return matrix[unique_indices], inverse_indices
