"""Count byte-pair encoding (BPE) tokens without materializing them.

A word starts as a linked list of symbols, with its adjacent pairs in a min-heap ordered by rank.
The lowest-ranked pair is popped and merged until none remain. Each merge replaces two symbols with
one, so the token count is the initial symbol count minus the merge count, and no ids are emitted.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import group_sums
from springshed.llm.chunks import Chunks, ChunkCache
from springshed.llm.text import block_slices
from springshed.llm.tokenizer_files import TokenizerFile

# Each task caches token counts for this many words, only from chunks of at most this many bytes.
_WORD_CACHE_SIZE = 2**19
_SHORT_CHUNK_LENGTH = 48

# A heap entry is packed into one integer: rank * _RANK_SCALE + index of the pair's left symbol.
_RANK_SCALE = 2**32

MergeTable = defaultdict[int, dict[int, tuple[int, int]]]


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add each text's UTF-8 size as ``n_bytes`` and its token count as ``n_tokens``.

    The count matches the tokenizer's own library, including its handling of special token strings,
    but excludes BOS and EOS tokens. A null or empty text has zero tokens. Texts and words are never
    truncated, and a word of n symbols takes O(n log n) time. Rows are counted independently, so ids
    may be null or duplicated and an empty table stays empty. Existing ``n_bytes`` and ``n_tokens``
    columns are overwritten; all other columns pass through.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count("text", tokenizer)}
    )


def token_count(text: Column | str, tokenizer: TokenizerFile) -> Column:
    """Return the number of tokens in each value of a text column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_chunk = make_chunk_counter(tokenizer)
        count_cache = ChunkCache(lambda chunks: map(count_chunk, chunks))
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for rows in block_slices(texts):
                chunks = Chunks.of(texts[rows])
                chunk_counts = np.array(count_cache(chunks.distinct), np.int64)
                totals[rows] = group_sums(chunk_counts[chunks.uses], chunks.bounds)
            yield pa.array(totals)

    if tokenizer.adds_blank:
        text = F.concat(F.lit(" "), F.nullif(text, F.lit("")))
    return F.arrow_udf(process_batches, "bigint")(text)


def make_chunk_counter(tokenizer: TokenizerFile) -> Callable[[bytes], int]:
    """Return a function that counts the tokens in a chunk of UTF-8 text."""
    split = tokenizer.splitter()
    merge_table = build_merge_table(tokenizer.merges())

    def count_word(word: Sequence[int]) -> int:
        return len(word) - count_merges(word, merge_table)

    count_word_cached = lru_cache(_WORD_CACHE_SIZE)(count_word)

    def count_chunk(chunk: bytes) -> int:
        words = split(chunk.decode(errors="replace"))
        return sum(
            map(
                count_word if len(chunk) > _SHORT_CHUNK_LENGTH else count_word_cached,
                words,
            )
        )

    return count_chunk


def build_merge_table(merges: Iterable[tuple[int, int, int, int]]) -> MergeTable:
    """Map each left and right symbol to their merge rank, scaled for the heap, and merged symbol."""
    merge_table = defaultdict(dict)
    for left, right, rank, merged_symbol in merges:
        merge_table[left][right] = rank * _RANK_SCALE, merged_symbol
    return merge_table


def count_merges(word: Sequence[int], merge_table: MergeTable) -> int:
    """Count the BPE merges applied to a word, breaking rank ties in favour of the leftmost pair."""
    # Sentinel symbols that never merge follow the word and, via index -1, precede it.
    symbols = [*word, -1, -1]
    next_indices = list(range(1, len(word) + 1))
    prev_indices = list(range(-1, len(word)))
    candidates = [merge_table[left].get(right) for left, right in pairwise(symbols)]
    heap = [
        candidate[0] + index for index, candidate in enumerate(candidates) if candidate
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        entry = heappop(heap)
        candidate = candidates[left := entry % _RANK_SCALE]
        # An entry is stale if either of its symbols has been merged since it was pushed.
        if not candidate or candidate[0] + left != entry:
            continue
        merged_symbol = symbols[left] = candidate[1]
        prev_index, right = prev_indices[left], next_indices[left]
        next_index = next_indices[left] = next_indices[right]
        prev_indices[next_index], candidates[right] = left, None
        candidate = candidates[prev_index] = merge_table[symbols[prev_index]].get(
            merged_symbol
        )
        if candidate:
            heappush(heap, candidate[0] + prev_index)
        candidate = candidates[left] = merge_table[merged_symbol].get(
            symbols[next_index]
        )
        if candidate:
            heappush(heap, candidate[0] + left)
        n_merges += 1
    return n_merges
