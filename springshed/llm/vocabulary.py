"""Encode documents as blocks of token ids by joining against a vocabulary table.

Text is split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended. Each
block of documents is dictionary-encoded, so a frequent word adds one row to the join per block
rather than one per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import compress_binary_array, decompress_binary_array
from springshed.llm.ngram_tables import group_round_robin
from springshed.llm.tables import Workspace, prevent_broadcast, store_result
from springshed.llm.text import TextBlock, block_slices
from springshed.operators.ids import (
    assign_sequential_ids,
    assign_sparse_ids,
    to_sequential_ids,
)

# A block is flushed at a document boundary once it has at least this many tokens.
BLOCK_TOKENS = 2**20

UNKNOWN_TOKEN = 0


class WordCounts(NamedTuple):
    """Run-length encoded training counts of all tokens, small enough to send to every task.

    Token ids are assigned by ascending count, so the ``sizes[i]`` tokens in frequency class ``i``
    all have count ``counts[i]``. A corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    Class 0 is the unknown token.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def n_distinct(self) -> int:
        return int(self.sizes.sum()) - 1

    def class_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            np.cumsum(self.sizes).astype(tokens.dtype), tokens, "right"
        )

    @property
    def start(self) -> int:
        """The id of the start-of-text token."""
        return self.n_distinct + 1

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.start)


@dataclass(frozen=True)
class Vocabulary:
    """A ``table`` of ``word`` (UTF-8, empty for end-of-text), ``count`` and ``token``."""

    table: DataFrame
    counts: WordCounts


@dataclass(frozen=True)
class EncodedCorpus:
    """Documents encoded as token ids.

    ``blocks`` has one row per zero-based ``block`` id, with arrays of ``doc_ids``, ``lengths`` and
    ``learn`` flags (true for training documents), and all ``tokens`` packed into one binary value.
    """

    blocks: DataFrame
    vocabulary: Vocabulary
    n_tokens: int


def encode(
    docs: DataFrame, learn: Column | bool = True, vocabulary: Vocabulary | None = None
) -> EncodedCorpus:
    """Encode every row of ``docs`` as token ids, treating null text as empty.

    If no ``vocabulary`` is given, one is built from the rows where ``learn`` is true. Texts are
    never truncated, and empty input gives an empty corpus. Ids must be integers, and may be null or
    duplicated. All other columns are dropped.
    """
    learn = F.coalesce(F.lit(learn), F.lit(False)).alias("learn")
    rows = docs.select(F.col("doc_id").cast("bigint"), learn, "text")
    doc_schema = "doc_ids array<bigint>, learn array<boolean>, lengths array<bigint>, tokens binary"
    with Workspace() as workspace:
        schema = f"{doc_schema}, words array<binary>, counts array<bigint>"
        blocks = workspace.store(
            assign_sparse_ids(rows.mapInArrow(_encode_local_blocks, schema), "block", 0)
        )
        blocks = blocks.withColumn("block", to_sequential_ids(blocks, "block", start=0))
        n_tokens = blocks.select(F.explode("lengths")).agg(F.sum("col")).first()[0] or 0
        vocabulary = vocabulary or _build_vocabulary(blocks, workspace)
        block_words = blocks.select(
            "block", F.posexplode("words").alias("code", "word")
        )
        mapping = block_words.join(prevent_broadcast(vocabulary.table), "word").select(
            "block", "code", "token"
        )
        mapping = workspace.store(mapping)
        dtype = vocabulary.counts.dtype

        def remap_codes(block: pa.Table, mapping: pa.Table) -> pa.Table:
            codes, bounds = decompress_binary_array(block["tokens"], np.int32)
            code_to_token = np.full(codes.max() + 1, UNKNOWN_TOKEN, dtype)
            code_to_token[mapping["code"].to_numpy()] = mapping["token"].to_numpy()
            packed = compress_binary_array(code_to_token[codes], bounds)
            return block.drop_columns("tokens").append_column("tokens", packed)

        inputs = blocks.drop("words", "counts"), mapping
        block_groups, mapping_groups = (
            group_round_robin(df, "block", n_tokens / BLOCK_TOKENS) for df in inputs
        )
        encoded = block_groups.cogroup(mapping_groups).applyInArrow(
            remap_codes, f"block int, {doc_schema}"
        )
        return EncodedCorpus(store_result(encoded), vocabulary, n_tokens)


def _build_vocabulary(blocks: DataFrame, workspace: Workspace) -> Vocabulary:
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    totals = block_counts.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    totals = workspace.store(totals)
    histogram = np.array(
        [(0, 1), *sorted(totals.groupBy("count").agg(F.count("*")).collect())]
    )
    return Vocabulary(
        assign_sequential_ids(totals, ["count", "word"], "token"),
        WordCounts(*histogram.T),
    )


def _encode_local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose tokens index into a block-local ``words`` list, with training counts."""
    pending, n_tokens = [], 0
    for batch in batches:
        for rows in block_slices(batch["text"]):
            words = TextBlock.of(batch["text"][rows]).lower().words()
            documents = batch.drop_columns("text").take(
                np.arange(rows.start, rows.stop)
            )
            documents = documents.append_column("n_words", pa.array(words.counts))
            pending.append((documents, words.to_arrow()))
            n_tokens += len(words.starts) + len(documents)
            if n_tokens >= BLOCK_TOKENS:
                yield _encode_local_block(*zip(*pending))
                pending, n_tokens = [], 0
    if pending:
        yield _encode_local_block(*zip(*pending))


def _encode_local_block(
    documents: tuple[pa.RecordBatch], words: tuple[pa.Array]
) -> pa.RecordBatch:
    documents = pa.concat_batches(documents)
    encoded = pa.concat_arrays(words).dictionary_encode()
    n_words = documents["n_words"].to_numpy()
    end_code = len(encoded.dictionary)
    codes = np.insert(encoded.indices.to_numpy(), np.cumsum(n_words), end_code)
    training_codes = codes[np.repeat(documents["learn"].to_numpy(False), n_words + 1)]

    def to_single_row(values: pa.Array | np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "doc_ids": to_single_row(documents["doc_id"]),
            "learn": to_single_row(documents["learn"]),
            "lengths": to_single_row(n_words + 1),
            "tokens": compress_binary_array(codes, np.array([0, len(codes)])),
            "words": to_single_row(
                pa.concat_arrays([encoded.dictionary, pa.array([b""])])
            ),
            "counts": to_single_row(
                np.bincount(training_codes, minlength=end_code + 1)
            ),
        }
    )
