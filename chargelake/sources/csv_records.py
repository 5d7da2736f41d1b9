"""Assemble CSV records from numbered lines without loading a whole file into one task.

A quoted field may span lines, so whether a line starts a record depends on all preceding lines. That is why
Spark's multiline CSV reader processes each file in a single task. However, a line that is a well-formed record
on its own has an even number of quotes and leaves the quote state unchanged. The state is therefore tracked only
across the few remaining lines, block by block, to find the line spans of multiline records. All lines are then
range-joined to those spans.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from chargelake.functions.csv_text import (
    ends_inside_quotes,
    has_malformed_quotes,
    split_fields,
)
from chargelake.functions.text import strip_bom
from chargelake.operators.dedup import top_n_per_key
from chargelake.operators.joins import broadcast_if_small

FILE_KEY = ("hospital_key", "file_id")

# A block has 2^16 lines. Line numbers are below 2^31, so a file has at most 2^15 blocks.
BLOCK_BITS = 16

# Bin size for the range join: a line is compared only with the spans that overlap its page.
LINES_PER_PAGE = 128

_BLOCK_KEY = (*FILE_KEY, "block")


def get_file_extents(lines: DataFrame) -> DataFrame:
    """Return each file's line count (``n_lines``) and last line number (``file_end``)."""
    return lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("n_lines"), F.max("line_no").alias("file_end")
    )


def read_records(
    lines: DataFrame, block_bits: int = BLOCK_BITS, extents: DataFrame | None = None
) -> DataFrame:
    """Assemble (hospital_key, file_id, line_no, line_text) rows into RFC 4180 records of any length.

    Each record has ``line_no``, ``last_line_no`` and ``text``. It is ``unclosed`` if a quote is still open at the
    end of the file. To stop a stray quote from collecting a whole file into one row, such a record holds only its
    first line, and each later line is emitted as a separate row flagged ``swallowed``. Byte-order marks and empty
    lines between records are dropped. Pass the files' ``extents`` if they have already been computed.
    """
    text = col("line_text")
    text_without_bom = when(col("line_no") == 1, strip_bom(text)).otherwise(text)
    # Spark would infer this filter for only one of the two branches below, which would prevent shuffle reuse.
    keys_not_null = (
        "hospital_key IS NOT NULL AND file_id IS NOT NULL AND line_no IS NOT NULL"
    )
    lines = lines.filter(keys_not_null).select(
        *FILE_KEY, "line_no", text_without_bom.alias("text")
    )

    pages = expr(
        f"explode(sequence(first_line div {LINES_PER_PAGE}, last_line div {LINES_PER_PAGE}))"
    )
    spans = _find_multiline_spans(
        lines, get_file_extents(lines) if extents is None else extents, block_bits
    )
    spans = broadcast_if_small(spans.withColumn("page", pages))
    in_span = expr(
        f"""line.hospital_key = span.hospital_key AND line.file_id = span.file_id
        AND line_no div {LINES_PER_PAGE} = page AND line_no BETWEEN first_line AND last_line"""
    )
    lines_with_spans = (
        lines.alias("line")
        .join(spans.alias("span"), in_span, "left")
        .select("line.*", "first_line", "last_line", "unclosed")
        .filter("text != '' OR first_line IS NOT NULL")
    )

    single_line_records = lines_with_spans.filter(
        "first_line IS NULL OR unclosed"
    ).selectExpr(
        *FILE_KEY,
        "line_no",
        "coalesce(last_line, line_no) AS last_line_no",
        "first_line IS NOT NULL AS unclosed",
        "coalesce(line_no > first_line, false) AS swallowed",
        "text",
    )
    multiline_records = (
        lines_with_spans.filter("NOT unclosed")
        .groupBy(*FILE_KEY, "first_line", "last_line", "unclosed")
        .agg(
            lit(False),
            array_join(sort_array(collect_list(struct("line_no", "text"))).text, "\n"),
        )
    )
    return single_line_records.union(multiline_records)


def get_leading_records(records: DataFrame, count: int) -> DataFrame:
    """Return each file's first ``count`` records with ``record_no`` and ``cells``, dropping any that are unclosed."""
    leading = top_n_per_key(records, FILE_KEY, ["line_no"], count, "record_no").filter(
        "NOT unclosed"
    )
    return leading.withColumn("cells", split_fields(col("text")))


def peek_lines(lines: DataFrame, count: int) -> DataFrame:
    """Return each file's first ``count`` raw lines, for manually inspecting a new hospital's file layout."""
    return top_n_per_key(lines, FILE_KEY, ["line_no"], count, "place").drop("place")


def _find_multiline_spans(
    lines: DataFrame, extents: DataFrame, block_bits: int
) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of every multiline or ``unclosed`` record.

    Two flags describe a line's effect on the quote state: ``flips`` if it ends inside quotes after starting outside
    them, and ``resets`` (applied first) if its end state is independent of its start state. The same two flags
    describe a whole block of lines.
    """
    open_if_closed = ends_inside_quotes(col("text"), starts_inside=False)
    open_if_open = ends_inside_quotes(col("text"), starts_inside=True)
    transitions = lines.filter(has_malformed_quotes(col("text"))).select(
        *FILE_KEY,
        "line_no",
        shiftright("line_no", block_bits).alias("block"),
        open_if_closed.alias("flips"),
        (open_if_closed == open_if_open).alias("resets"),
    )
    line_states = _track_quote_state(transitions, _BLOCK_KEY, "line_no")
    block_states = _propagate_block_state(line_states).join(extents, list(FILE_KEY))

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    return (
        line_states.join(block_states, list(_BLOCK_KEY), "left")
        .withColumn("is_open", expr("is_open != (starts_open AND n_resets = 0)"))
        .withColumn(
            "was_open", coalesce(lag("is_open").over(block_window), "starts_open")
        )
        .filter("is_open != was_open")
        .withColumn(
            "closing_line",
            coalesce(lead("line_no").over(block_window), "later_closing_line"),
        )
        .filter("is_open")
        .selectExpr(
            *FILE_KEY,
            "line_no AS first_line",
            "coalesce(closing_line, file_end) AS last_line",
            "closing_line IS NULL AS unclosed",
        )
    )


def _propagate_block_state(line_states: DataFrame) -> DataFrame:
    """Compute whether each block starts inside quotes, and which later line closes a field that it leaves open."""
    blocks = line_states.groupBy(*_BLOCK_KEY).agg(
        F.max("resets").alias("resets"),
        max_by("is_open", "line_no").alias("flips"),
        expr(
            "min(line_no) FILTER (WHERE is_open = (n_resets = 0)) AS closing_line_if_open"
        ),
    )
    file_window = Window.partitionBy(*FILE_KEY)
    later_blocks_window = file_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _track_quote_state(blocks, FILE_KEY, "block").select(
        *_BLOCK_KEY,
        lag("is_open", default=False)
        .over(file_window.orderBy("block"))
        .alias("starts_open"),
        F.min("closing_line_if_open")
        .over(later_blocks_window)
        .alias("later_closing_line"),
    )


def _track_quote_state(
    transitions: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``is_open``, the quote state after each transition, assuming that each key starts outside quotes."""
    running_window = Window.partitionBy(*keys).orderBy(order_by)
    since_reset_window = Window.partitionBy(*keys, "n_resets").orderBy(order_by)
    with_reset_counts = transitions.withColumn(
        "n_resets", count_if("resets").over(running_window)
    )
    return with_reset_counts.withColumn(
        "is_open", count_if("flips").over(since_reset_window) % 2 == 1
    )
