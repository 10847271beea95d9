"""Substring deduplication: remove long passages that already appear in an earlier document.

A compacted de Bruijn graph locates the segments that documents share. Contiguous segments from the
same source are merged into longer candidate spans. A span is removed only after the SHA-256 digest
of its words has been verified against that of the words at its source offsets.
"""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    group_sums,
    list_array,
    pack_binary_array,
    struct_array,
)
from springshed.llm.de_bruijn import find_repeated_walks
from springshed.llm.tables import (
    Workspace,
    prevent_broadcast,
    merge_spans,
    deduplicate_by_id,
    store_result,
    unpack_row_with_fields,
)
from springshed.llm.text import TextBlock, Words, map_blocks, make_text_udf
from springshed.operators.joins import join_skewed

# Sources with more distinct spans than this are salted so that several tasks verify them.
_SPANS_PER_ROW = 4096

_SOURCE_COLUMNS = ["source_id", "source_start", "source_end"]
_RESULT_SCHEMA = """text string, n_words bigint, n_removed bigint,
    spans array<struct<start: int, end: int, source_id: bigint, source_start: int>>"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` each run of ``window`` words that appears in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a single document are kept. Removing a word also removes its
    trailing whitespace.

    Adds ``n_words``, ``n_removed`` and the verified ``spans``. Each span covers the words from
    ``start`` up to ``end`` and gives the ``source_id`` and ``source_start`` of an earlier copy;
    spans may overlap. Other columns pass through unless they share an output column's name. Null
    text stays null and has no words. Rows are deduplicated by id, keeping the one whose text sorts
    last. Rows with a null id are left unchanged. Ids must be integers. Long text is never truncated,
    and empty input gives empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    docs = deduplicate_by_id(docs)
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    with Workspace() as workspace:
        grouped_walks = find_repeated_walks(texts, window, workspace).groupBy(
            "doc_id", "source_id", "shift"
        )
        segments = grouped_walks.agg(
            F.collect_list(F.struct("start", "end")).alias("pieces")
        )
        spans = segments.select("*", F.inline(merge_spans(F.col("pieces")))).selectExpr(
            "doc_id",
            "start",
            "end",
            "source_id",
            "start + shift AS source_start",
            "end + shift AS source_end",
        )
        spans = workspace.store(spans)
        digests = workspace.store(
            _add_source_digests(texts, spans.select(*_SOURCE_COLUMNS).distinct())
        )
        candidate = F.struct("start", "end", "source_id", "source_start", "digest")
        candidates = spans.join(prevent_broadcast(digests), _SOURCE_COLUMNS).groupBy(
            "doc_id"
        )
        candidates = store_result(
            candidates.agg(F.sort_array(F.collect_list(candidate)).alias("claims"))
        )

    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        prevent_broadcast(candidates), "doc_id", "left"
    )
    result = make_text_udf(_verify_and_remove_spans, _RESULT_SCHEMA)(
        "row.text", "claims"
    )
    new_columns = {name: result[name] for name in ("n_words", "n_removed", "spans")}
    return unpack_row_with_fields(
        joined, text=F.coalesce(result["text"], "row.text"), **new_columns
    )


def _add_source_digests(texts: DataFrame, source_spans: DataFrame) -> DataFrame:
    """Add a ``digest`` column with the SHA-256 of the words in each distinct source span."""
    spans_with_counts = join_skewed(
        source_spans, source_spans.groupBy("source_id").count(), ["source_id"]
    )
    salt = F.pmod(F.xxhash64(*_SOURCE_COLUMNS), F.ceil(F.col("count") / _SPANS_PER_ROW))
    requests = spans_with_counts.groupBy(
        F.col("source_id").alias("doc_id"), salt.alias("part")
    ).agg(F.collect_list(F.struct(*_SOURCE_COLUMNS)).alias("wanted"))

    def compute_digests(batch: pa.RecordBatch, block: TextBlock) -> dict:
        words = block.words()
        doc_offsets = words.bounds[batch["wanted"].value_parent_indices().to_numpy()]
        span_columns = dict(zip(_SOURCE_COLUMNS, batch["wanted"].flatten().flatten()))
        starts, ends = (
            doc_offsets + span_columns[name].to_numpy() for name in _SOURCE_COLUMNS[1:]
        )
        return {**span_columns, "digest": _hash_spans(words, starts, ends)}

    schema = "source_id bigint, source_start int, source_end int, digest binary"
    return map_blocks(
        texts.join(prevent_broadcast(requests), "doc_id"), compute_digests, schema
    )


def _hash_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    joined, offsets = words.joined()
    spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
    return pa.array(
        [sha256(joined[start:end]).digest() for start, end in spans], pa.binary()
    )


def _verify_and_remove_spans(block: TextBlock, claims: pa.ListArray) -> pa.StructArray:
    """Remove the candidate spans in ``claims`` whose digests match; ``text`` is null if unchanged."""
    words = block.words()
    text_ids, claims = claims.value_parent_indices().to_numpy(), claims.flatten()
    starts, ends = (
        words.bounds[text_ids] + claims.field(name).to_numpy()
        for name in ("start", "end")
    )
    is_match = _hash_spans(words, starts, ends).to_numpy(False) == claims.field(
        "digest"
    ).to_numpy(False)
    text_ids, starts, ends, claims = (
        text_ids[is_match],
        starts[is_match],
        ends[is_match],
        claims.filter(is_match),
    )

    # Spans are sorted by start, so each contributes only the words past all earlier spans' ends.
    max_ends = np.maximum.accumulate(ends)
    starts = np.maximum(starts, np.append(0, max_ends)[:-1])
    n_removed = group_sums(
        max_ends - starts, np.searchsorted(text_ids, np.arange(block.size + 1))
    )

    line_feeds = block.bounds[1:] - 1
    word_offsets = np.append(words.starts, len(block.data))
    byte_starts, byte_ends = (
        np.minimum(word_offsets[indices], line_feeds[text_ids])
        for indices in (starts, max_ends)
    )
    retained = np.repeat(n_removed > 0, np.diff(block.bounds))
    retained[line_feeds] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        retained[start:end] = False
    retained = np.flatnonzero(retained)
    remaining_text = np.frombuffer(block.data, np.uint8)[retained]
    remaining_text = pack_binary_array(
        remaining_text, np.searchsorted(retained, block.bounds)
    ).view(pa.string())

    spans = {
        name: claims.field(name)
        for name in ("start", "end", "source_id", "source_start")
    }
    return struct_array(
        text=remaining_text.take(pa.array(np.arange(block.size), mask=n_removed == 0)),
        n_words=words.counts,
        n_removed=n_removed,
        spans=list_array(struct_array(**spans), text_ids, block.size),
    )
