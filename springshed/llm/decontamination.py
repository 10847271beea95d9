"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and the text is split
into words on non-alphanumeric ASCII characters. Every sliding window of an item's words is a
pattern. Each document is scanned once, regardless of the number of patterns, and matches are mapped
back to offsets in the original text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.errors import DataError
from springshed.llm.arrays import list_array, struct_array
from springshed.llm.tables import unpack_row_with_fields
from springshed.llm.text import (
    ALNUM_WORD_PATTERN,
    TextBlock,
    block_slices,
    make_text_udf,
)
from springshed.llm.word_automaton import WordAutomaton

# The automaton is broadcast and uses about six times the benchmark's size in memory per task.
MAX_BENCHMARK_BYTES = 2**26

_POSITION_TYPE = "struct<word: bigint, char: bigint>"
_SCAN_RESULT_SCHEMA = f"n_words bigint, spans array<struct<start: {_POSITION_TYPE}, end: {_POSITION_TYPE}>>, items array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``items`` columns to every row of ``docs``.

    ``benchmark`` has an ``item_id`` and text ``fields``, such as a question and an answer. A field
    with fewer than ``window`` words becomes a single pattern, and one with no words is ignored.
    ``spans`` holds the merged match ranges ``[start, end)``, as both word and code point offsets
    into the original text. ``n_hit`` is the number of words they cover, and ``items`` holds the
    distinct matched item ids as sorted strings. Items with a null id are matched but not listed.

    Null or empty text has no words, and long text is never truncated. Rows are processed
    independently, so ids may be null or duplicated, and empty input gives empty output. Other
    columns pass through unless their names collide with the four output columns.

    The benchmark's size is checked before it is collected, and ``DataError`` is raised if it
    exceeds ``max_benchmark_bytes``. Windows never span items, so it can be applied in batches.
    """
    item_id = F.col("item_id").cast("string")
    text = F.explode(F.array(*fields)).alias("text")
    items = benchmark.select(item_id, text).filter("text != ''").distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", *items.columns)))).first()[0]
        or 0
    )
    if n_bytes > max_benchmark_bytes:
        raise DataError(
            f"the benchmark has {n_bytes} bytes; allow that many, or apply it in parts"
        )
    packed_docs = docs.select(F.struct("*").alias("row"), "text")
    scanned_docs = packed_docs.withColumn(
        "found", _scan_for_items(items, window)
    ).select("row", "found.*")
    n_hit = F.expr(
        "aggregate(spans, 0L, (sum, span) -> sum + span.end.word - span.start.word)"
    )
    return unpack_row_with_fields(
        scanned_docs,
        n_words=F.col("n_words"),
        n_hit=n_hit,
        spans=F.col("spans"),
        items=F.sort_array(F.array_distinct(F.array_compact("items"))),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` has no match."""
    packed_docs = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(packed_docs, benchmark, **options)
        .filter("size(spans) = 0")
        .select("row.*")
    )


def build_benchmark_automaton(texts: pa.Array, window: int) -> WordAutomaton:
    """Build an automaton over the word windows of ``texts``, identifying each text by its index."""
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for row_slice in block_slices(texts):
        words = TextBlock.of(texts[row_slice]).lower().words(ALNUM_WORD_PATTERN)
        hashes.append(words.hashes())
        counts.append(words.counts)
    return WordAutomaton.of(np.concatenate(hashes), np.concatenate(counts), window)


def _scan_for_items(items: DataFrame, window: int) -> Column:
    """Return a column of the matches in ``text``. ``items`` must be small enough to collect."""
    ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    # Broadcast plain arrays, because executors could not import the class of a broadcast value.
    broadcast = items.sparkSession.sparkContext.broadcast(
        (ids, *build_benchmark_automaton(texts, window))
    )

    def scan_block(block: TextBlock) -> pa.StructArray:
        item_ids, *automaton_arrays = broadcast.value
        return _scan(block, WordAutomaton(*automaton_arrays), item_ids)

    return make_text_udf(scan_block, _SCAN_RESULT_SCHEMA)("text")


def _scan(
    block: TextBlock, automaton: WordAutomaton, item_ids: pa.Array
) -> pa.StructArray:
    words = block.lower().words(ALNUM_WORD_PATTERN)
    starts, ends, patterns = automaton.matches(words.hashes(), words.bounds)

    text_idx, patterns = np.divmod(
        np.unique(words.text_of(starts) << 32 | patterns), 2**32
    )
    item_idx, counts = automaton.holders(patterns)
    text_idx, item_idx = np.divmod(
        np.unique(np.repeat(text_idx, counts) << 32 | item_idx), 2**32
    )
    items = list_array(item_ids.take(item_idx), text_idx, block.size)

    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_idx = words.text_of(starts)
    char_offsets = block.code_points(
        text_idx, np.stack([words.starts[starts], words.ends[ends - 1]])
    )
    spans = struct_array(
        start=struct_array(word=starts - words.bounds[text_idx], char=char_offsets[0]),
        end=struct_array(word=ends - words.bounds[text_idx], char=char_offsets[1]),
    )
    spans = list_array(spans, text_idx, block.size)
    return struct_array(n_words=words.counts, spans=spans, items=items)
