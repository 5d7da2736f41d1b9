"""Suffix-array detection and removal of training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every benchmark suffix. The corpus is never shuffled, so a passage shared by many documents cannot cause key skew.

Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts never
match, whether in the corpus or the benchmark. Text is never truncated. Each document row is evaluated independently
of its ID. Benchmark items are deduplicated; items with a null ID still match but are omitted from ``item_ids``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from chargelake.llm.batches import (
    byte_lengths,
    map_texts,
    encode_words,
    sizes_to_offsets,
    runs,
)
from chargelake.llm.expressions import distinct_sorted
from chargelake.llm.suffix_array import SuffixArray
from chargelake.runtime import materialize_to_scratch

WINDOW_WORDS = 10
BYTES_PER_SHARD = 4 * 1024 * 1024

# Benchmarks up to this size are broadcast. Larger ones are read from shared storage in blocks of this size.
BYTES_PER_ITEM_BLOCK = 4 * 1024 * 1024

_ITEMS_PER_READ = 4_096
_MATCH_TYPE = pa.struct(
    {
        "doc_word": pa.int64(),
        "n_words": pa.int64(),
        "item_id": pa.string(),
        "item_word": pa.int64(),
    }
)
_RESULT_TYPE = f"struct<n_words: long, matches: array<{from_arrow_type(_MATCH_TYPE).simpleString()}>>"


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and overlap with the benchmark items (``item_id``, ``text``).

    ``matches`` lists the longest exact matches of at least ``window_size`` words, or of an entire shorter item, with
    their zero-based word offsets in the document and the item. ``n_hit`` is the number of document words covered by
    any match, and ``item_ids`` contains the matched item IDs as sorted strings.
    """
    matches_df = docs_df.select(
        "doc_id", inline(array(_find_benchmark_matches(benchmark_df, window_size)))
    )
    return matches_df.withColumns(
        {
            "matches": sort_array("matches"),
            "n_hit": _count_covered_words(sort_array("matches")),
            "item_ids": distinct_sorted(col("matches.item_id")),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose ``text`` has a match in the benchmark, leaving the other rows unchanged."""
    return docs_df.where(
        size(_find_benchmark_matches(benchmark_df, window_size)["matches"]) == 0
    )


def _count_covered_words(sorted_matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc[1], match["doc_word"] + match["n_words"])
        return array(acc[0] + end - greatest(acc[1], match["doc_word"]), end)

    return aggregate(sorted_matches, lit([0, 0]).cast("array<long>"), merge_interval)[0]


def _make_benchmark_reader(
    benchmark_df: DataFrame,
) -> Callable[[], Iterable[pa.RecordBatch]]:
    """Return a function that tasks call to iterate over the benchmark in size-bounded batches."""
    items_df = (
        benchmark_df.select(col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_bytes = items_df.select(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    if (n_bytes or 0) <= BYTES_PER_ITEM_BLOCK:
        broadcast = benchmark_df.sparkSession.sparkContext.broadcast(
            items_df.toArrow().combine_chunks().to_batches()
        )
        return lambda: broadcast.value

    paths = materialize_to_scratch(items_df).inputFiles()

    def read_batches() -> Iterator[pa.RecordBatch]:
        for path in paths:
            with pq.ParquetFile(path) as parquet_file:
                for batch in parquet_file.iter_batches(_ITEMS_PER_READ):
                    yield from (
                        batch[row_slice]
                        for row_slice in runs(
                            byte_lengths(batch["text"]), BYTES_PER_ITEM_BLOCK
                        )
                    )

    return read_batches


def _find_benchmark_matches(benchmark_df: DataFrame, window_size: int) -> Column:
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    read_benchmark = _make_benchmark_reader(benchmark_df)

    def search_shard(texts: pa.Array) -> pa.Array:
        words = encode_words(texts)
        suffix_array = SuffixArray(words)
        index_chunks = [np.empty(0, np.int64)]
        match_chunks = [pa.array([], _MATCH_TYPE)]
        for items in filter(len, read_benchmark()):
            matches = suffix_array.longest_matches(
                encode_words(items["text"]), window_size
            )
            item_ids = items["item_id"].take(matches.item).cast(pa.string())
            fields = [
                pa.array(matches.text_word),
                pa.array(matches.n_words),
                item_ids,
                pa.array(matches.item_word),
            ]
            index_chunks.append(matches.text)
            match_chunks.append(pa.StructArray.from_arrays(fields, type=_MATCH_TYPE))
        doc_indices = np.concatenate(index_chunks)
        sorted_matches = pa.concat_arrays(match_chunks).take(np.argsort(doc_indices))
        matches_by_doc = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
            sorted_matches,
        )
        return pa.StructArray.from_arrays(
            [words.counts, matches_by_doc], ["n_words", "matches"]
        )

    return map_texts(search_shard, _RESULT_TYPE, col("text"), max_bytes=BYTES_PER_SHARD)
