"""Token alignment between two tokenizers, using an inverted index of token id pairs.

Each task numbers its documents within segments of bounded size. For every pair of linked ids it
keeps a compressed bitmap of the segment's documents that contain the pair, with bit planes for the
occurrence counts; the bitmaps of successive blocks are OR-merged. A pair's corpus-wide bitmap is
the union of its segment bitmaps. Segments are disjoint, so Spark sums their popcounts, and no task
ever holds the full bitmap of a frequent pair. The postings then map each pair's statistics back to
its documents, so the texts are read and tokenized only once and are never shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from springshed.llm.bitmaps import SEGMENT_SLOTS, Bitmaps
from springshed.llm.tables import prevent_broadcast, store_result
from springshed.llm.text import block_slices
from springshed.llm.token_groups import ID_BITS, TokenAligner
from springshed.llm.tokenizer_files import TokenizerFile

# A segment ends once it has this many bytes of text or runs out of slots, which bounds task memory.
SEGMENT_BYTES = 2**23

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_PAIR_COLUMNS = ["a", "b"]


@dataclass(frozen=True)
class PairIndex:
    """The materialized token alignment of a corpus.

    - ``documents``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, plus
      the ``segment`` and ``slot`` that identify the document in the bitmaps.
    - ``bitmaps``: the ``cells`` of each id pair ``a``, ``b`` in each ``segment`` that contains it.
    - ``pairs``: each pair's document frequency (``n_documents``), total link count (``n_links``)
      and ``is_best``, which is true if no pair with the same ``a`` occurs in more documents.
    """

    documents: DataFrame
    bitmaps: DataFrame
    pairs: DataFrame

    def scores(self) -> DataFrame:
        """Return each document with its ``n_best`` and ``count_sum`` scores.

        ``n_best`` counts its links that are best pairs, and ``count_sum`` sums ``n_documents`` over
        its links. Both are high when a text's tokenization is typical of the corpus.
        """
        pair_stats = self.bitmaps.drop("cells").join(
            prevent_broadcast(self.pairs.drop("n_links")), _PAIR_COLUMNS
        )
        # Both sides derive from the same table, so re-alias the columns to disambiguate the cogroup.
        bitmaps_df, stats_df = (
            df.toDF(*df.columns) for df in (self.bitmaps, pair_stats)
        )
        by_segment = bitmaps_df.groupBy("segment").cogroup(stats_df.groupBy("segment"))
        sums = by_segment.applyInArrow(
            _score_segment,
            "segment bigint, slot bigint, n_best bigint, count_sum bigint",
        )
        scored = self.documents.join(
            prevent_broadcast(sums), ["segment", "slot"], "left"
        )
        totals = (F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum"))
        return scored.select("doc_id", *_COUNT_COLUMNS, *totals, "groups")

    def postings(self, condition: Column) -> DataFrame:
        """Return ``a``, ``b``, ``doc_id`` and ``n_links`` for the id pairs matching ``condition``."""
        set_bits = self.bitmaps.where(condition).mapInArrow(
            _expand_postings, "segment bigint, a int, b int, slot bigint, worth bigint"
        )
        link_counts = set_bits.groupBy("segment", "slot", *_PAIR_COLUMNS).agg(
            F.sum("worth").alias("n_links")
        )
        joined = link_counts.join(
            prevent_broadcast(self.documents.drop("n_links")), ["segment", "slot"]
        )
        return joined.select(*_PAIR_COLUMNS, "doc_id", "n_links")


def align_tokenizers(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    keep: Callable[[Column], Column] | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> PairIndex:
    """Encode each text, prefixed with a space, with both tokenizers and index the linked id pairs.

    Special token strings are treated as plain text. ``groups`` serializes a text's ids as
    ``a1,a2|b1;a3|b2,b3``, which is about twice the size of the text; ``keep`` can transform it into
    something smaller before it is stored.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte
    for byte. Long texts are never truncated. Every row is a separate document, so ids may be null
    or duplicated, and an empty table produces an empty index. Only ``doc_id`` and ``text`` are
    read. A tokenizer that drops whitespace has no offsets to align on and raises ``ValueError``.
    """
    if not (a.keeps_text and b.keeps_text):
        raise ValueError("only tokenizers whose tokens spell the text can be aligned")
    schema = StructType.fromDDL(f"""
        segment bigint, slot bigint, doc_id {docs.schema["doc_id"].dataType.simpleString()},
        n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,
        a int, b int, n_documents bigint, cells binary
    """)
    arrow_schema = to_arrow_schema(schema)

    def build_batch(segment: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        n_rows = len(columns["n_links"])
        columns["segment"] = np.full(n_rows, segment)
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, arrow_schema.names).cast(arrow_schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(a, b)
        for segment, blocks in groupby(
            _assign_segments(batches, segment_bytes), lambda block: block[0]
        ):
            block_bitmaps = []
            for _, slots, rows in blocks:
                groups = aligner.groups(rows["text"])
                pairs, text_indices, n_links = groups.links()
                block_bitmaps.append(Bitmaps.of(pairs, slots[text_indices], n_links))
                doc_columns = {
                    "doc_id": rows["doc_id"],
                    "groups": groups.listed(),
                    **groups.counts(),
                }
                yield build_batch(segment, slot=slots, **doc_columns)
            pairs, n_documents, n_links, cells = Bitmaps.union(block_bitmaps).by_key()
            ids = dict(zip(_PAIR_COLUMNS, np.divmod(pairs, 1 << ID_BITS)))
            yield build_batch(
                segment, n_documents=n_documents, n_links=n_links, cells=cells, **ids
            )

    # The same task writes documents and bitmaps, so their numbering stays consistent on a retry.
    texts = docs.select(
        "doc_id", F.concat(F.lit(" "), F.nullif("text", F.lit(""))).alias("text")
    )
    indexed = texts.mapInArrow(index_partition, schema)
    stored = store_result(
        indexed.withColumn("groups", keep(F.col("groups"))) if keep else indexed
    )
    bitmaps = stored.where("a IS NOT NULL")
    totals = (F.sum(name).alias(name) for name in ("n_documents", "n_links"))
    # Each window partition has at most one row per token id of tokenizer B.
    is_best = F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a"))
    return PairIndex(
        stored.where("slot IS NOT NULL").select(
            "segment", "slot", "doc_id", *_COUNT_COLUMNS, "groups"
        ),
        bitmaps.select("segment", *_PAIR_COLUMNS, "cells"),
        store_result(
            bitmaps.groupBy(_PAIR_COLUMNS).agg(*totals).withColumn("is_best", is_best)
        ),
    )


def _assign_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Split a partition into blocks and yield each block's segment id, document slots and rows."""
    segment = TaskContext.get().partitionId() << 32
    n_slots = 0
    n_bytes = 0
    for batch in batches:
        for block in block_slices(batch["text"]):
            rows = batch[block]
            if n_slots + len(rows) > SEGMENT_SLOTS or n_bytes >= segment_bytes:
                segment, n_slots, n_bytes = segment + 1, 0, 0
            yield segment, n_slots + np.arange(len(rows)), rows
            n_slots = n_slots + len(rows)
            n_bytes = n_bytes + rows["text"].nbytes


def _score_segment(bitmaps: pa.Table, figures: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in _PAIR_COLUMNS]
    bitmaps, figures = bitmaps.sort_by(sort_keys), figures.sort_by(sort_keys)
    source_columns = {"n_best": "is_best", "count_sum": "n_documents"}
    values = {
        name: figures[column].to_numpy() for name, column in source_columns.items()
    }
    sums = {name: np.zeros(SEGMENT_SLOTS, np.int64) for name in values}
    for pair_indices, slots, weights in Bitmaps.from_cells(bitmaps["cells"]).postings():
        for name, pair_values in values.items():
            np.add.at(sums[name], slots, weights * pair_values[pair_indices])
    slots = np.flatnonzero(sums["count_sum"])
    keys = {
        "segment": np.full(len(slots), bitmaps["segment"][0].as_py()),
        "slot": slots,
    }
    return pa.table(keys | {name: slot_sums[slots] for name, slot_sums in sums.items()})


def _expand_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, slots, weights in Bitmaps.from_cells(
            batch["cells"]
        ).postings():
            keys = {
                name: batch[name].take(row_indices)
                for name in ("segment", *_PAIR_COLUMNS)
            }
            yield pa.record_batch(keys | {"slot": slots, "worth": weights})
