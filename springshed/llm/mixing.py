"""Weighted data mixing by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of slots (``seat``), each holding one block with a fixed number of words. Each
source's target is divided by 1, 3, 5 and so on, and the slots are allocated to the highest
quotients. Consecutive slots form a shard, so every shard has a whole number of blocks from each
source, and any prefix of the shards is mixed in proportion. To fill the slots, a source's documents
are concatenated in a seeded order, once per epoch, and its n-th slot gets the n-th block of that
stream.

Sources with a target below one block are excluded from apportionment: they would lose their share
to rounding, and a long tail of them would inflate the large sources. These sources, and any whose
whole-block allocation misses its target by more than a tolerance, get their target as their quota.
Slots beyond the quota are dropped, and missing blocks are appended after all other slots.

Words are separated by ASCII whitespace, and null text has no words. A null source is treated like
any other source. For duplicate ``doc_id`` values the row with the greatest text is used, and rows
with a null id are ignored. Neither documents nor sources are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.tables import (
    prevent_broadcast,
    deduplicate_by_id,
    store_result,
    unpack_row_with_fields,
)
from springshed.llm.text import WHITESPACE_WORD_PATTERN
from springshed.operators.ids import assign_sequential_ids
from springshed.operators.joins import join_null_safe
from springshed.sources.scratch import materialize_lookup

# Approximate documents per slice of a large source, and the batch size for generating quotients.
_SLICE_ROWS = 4096

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixPlan:
    """The allocation of sources and documents to the slots and shards of a mix.

    - ``sizes``: ``doc_id``, ``source`` and ``size`` in words.
    - ``sources``: ``source``, ``n_docs``, ``source_size``, ``weight`` and ``target`` in words.
    - ``seats``: each slot (``seat``), its ``shard``, and its assigned ``source`` and ``block``.
    - ``pieces``: the document spans in each ``shard`` and ``seat``, given by ``doc_id``, ``epoch``,
      ``first_word`` and ``n_words``.
    """

    sizes: DataFrame
    sources: DataFrame
    seats: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def usage(self) -> DataFrame:
        """Return each document's size, its source's size and target, and the words ``taken``."""
        words_taken = self.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        docs = join_null_safe(self.sizes, self.sources, ["source"]).join(
            words_taken, "doc_id", "left"
        )
        return docs.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, repeated once for each ``epoch`` that samples them.

        ``shard`` and ``seat`` give the start position of each copy and ``taken`` its word count.
        Existing columns with these names are replaced. The last text of a source is truncated at
        the end of the source's last block.
        """
        doc_epochs = self.pieces.groupBy("doc_id", "epoch", "size").agg(
            F.min("shard").alias("shard"),
            F.min("seat").alias("seat"),
            F.sum("n_words").alias("taken"),
        )
        rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        prefix_words = F.slice(
            F.split("row.text", _WORD_END_PATTERN), 1, F.col("taken").cast("int")
        )
        text = F.when(F.expr("taken < size"), F.concat_ws("", prefix_words)).otherwise(
            F.col("row.text")
        )
        mix_columns = {
            name: F.col(name) for name in ("epoch", "shard", "seat", "taken")
        }
        return unpack_row_with_fields(
            rows.join(prevent_broadcast(doc_epochs), "doc_id"), text=text, **mix_columns
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
    tolerance: float = 0.03,
) -> MixPlan:
    """Plan a mix whose word count is ``share`` times that of ``docs``.

    ``weights`` has ``source`` and ``weight`` columns. Multiple weights for a source are summed, and
    sources without a positive weight are excluded. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. A source ends
    in a partial block only if it is exhausted, or if whole blocks would miss its target by more
    than the relative ``tolerance``.

    The mix is deterministic for the same documents and ``seed``, regardless of partitioning.
    Documents can be any length and may span many blocks. Empty input gives an empty mix.
    """
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(WHITESPACE_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    valid_docs = deduplicate_by_id(docs).filter("doc_id IS NOT NULL")
    sizes = store_result(
        valid_docs.select("doc_id", "source", word_count.alias("size"))
    )
    sources = materialize_lookup(
        _compute_source_targets(sizes, weights, share, max_epochs)
    )
    slots = _apportion_blocks(sources, max_epochs, block_words)
    source_quotas = materialize_lookup(
        _add_quotas(sources, slots, block_words, tolerance)
    )
    slots = _fit_blocks_to_quotas(slots, source_quotas, block_words)
    slots = slots.selectExpr(
        "seat", f"seat DIV {shard_blocks} AS shard", "source", "block"
    )
    doc_offsets = _assign_offsets(
        join_null_safe(sizes.filter("size > 0"), source_quotas, ["source"]), seed
    )
    blocks = _split_into_blocks(doc_offsets, max_epochs, block_words)
    doc_spans = join_null_safe(blocks, slots, ["source", "block"]).select(
        "shard", "seat", "doc_id", "size", "epoch", "first_word", "n_words"
    )
    return MixPlan(sizes, sources, slots, doc_spans)


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    sources = docs.selectExpr("source", "source IS NULL AS unnamed").distinct()
    indexed_sources = assign_sequential_ids(
        sources, ["unnamed", "source"], "number", start=0
    )
    weight = F.get(
        F.lit([*map(float, pattern)]), (F.col("number") % len(pattern)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources cover the remaining budget.
    """
    source_totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        "source"
    )
    source_weights = positive_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store_result(
        join_null_safe(source_totals, source_weights, ["source"], "left").fillna(
            {"weight": 0}
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = remaining_words / uncapped_weight


def _apportion_blocks(
    sources: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Allocate slots to the highest quotients, breaking ties by ascending source.

    Returns ``source``, ``block`` and ``seat``.
    """
    eligible_sources = sources.filter(F.col("target") >= block_words)
    total_target, n_sources = eligible_sources.agg(
        F.sum("target"), F.count("*")
    ).first()
    n_slots = ceil(round(total_target or 0) / block_words)
    # Rounding costs each source at most one slot, which bounds the quotients any source needs.
    quotients_per_word = (n_slots + n_sources) / (total_target or 1)
    n_quotients = F.least(
        F.ceil(F.col("target") * quotients_per_word),
        F.ceil(F.col("source_size") * max_epochs / block_words),
    )
    batches = (
        eligible_sources.select("source", "target", n_quotients.alias("n_bids"))
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, n_bids - 1, {_SLICE_ROWS}L))")
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "first"
        )
    )
    quotients = batches.withColumn(
        "block",
        F.expr(f"explode(sequence(first, least(first + {_SLICE_ROWS}, n_bids) - 1))"),
    ).selectExpr("source", "block", "-target / (2 * block + 1) AS negated_quotient")
    ranked = assign_sequential_ids(
        quotients, ["negated_quotient", "source", "block"], "seat", start=0
    )
    return ranked.filter(F.col("seat") < n_slots).select("source", "block", "seat")


def _add_quotas(
    sources: DataFrame, slots: DataFrame, block_words: int, tolerance: float
) -> DataFrame:
    """Add each source's allocated block count (``n_blocks``) and its ``quota`` in words."""
    block_counts = slots.groupBy("source").agg(F.count("*").alias("n_blocks"))
    allocated_words = F.col("n_blocks") * block_words
    target = F.col("target")
    quota = F.when(
        F.abs(allocated_words - target) <= tolerance * target, allocated_words
    ).otherwise(F.round(target))
    allocations = join_null_safe(sources, block_counts, ["source"], "left").fillna(
        {"n_blocks": 0}
    )
    return allocations.withColumn("quota", quota.cast("bigint"))


def _fit_blocks_to_quotas(
    slots: DataFrame, sources: DataFrame, block_words: int
) -> DataFrame:
    """Drop slots beyond each source's quota and append slots for any missing blocks."""
    required_blocks = sources.selectExpr(
        "source", "n_blocks", f"ceil(quota / {block_words}) AS needed"
    )
    missing_blocks = required_blocks.filter("needed > n_blocks").selectExpr(
        "source", "explode(sequence(n_blocks, needed - 1)) AS block"
    )
    extra_slots = assign_sequential_ids(
        missing_blocks, ["block", "source"], "seat", start=slots.count()
    )
    retained_slots = join_null_safe(slots, required_blocks, ["source"]).filter(
        "block < needed"
    )
    return retained_slots.select(extra_slots.columns).union(extra_slots)


def _assign_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` in the seeded order of its source.

    The cumulative sum is computed in two stages: within each slice of a source, then across the
    slice totals.
    """
    n_slices = F.ceil(F.least(F.col("n_docs") / _SLICE_ROWS, F.sqrt("n_docs")))
    sliced_docs = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    sliced_docs = sliced_docs.withColumn("slice", F.pmod("draw", n_slices))
    slices = sliced_docs.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    slice_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("words")
    slices = slices.select("source", "slice", slice_offset.alias("before"))
    running_size = F.sum("size").over(
        Window.partitionBy("source", "slice").orderBy("draw", "doc_id")
    )
    joined = join_null_safe(
        sliced_docs.withColumn("within", running_size), slices, ["source", "slice"]
    )
    return joined.withColumn("offset", F.expr("before + within - size"))


def _split_into_blocks(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split documents into one span per epoch and block, up to their source's quota."""
    doc_epochs = (
        doc_offsets.withColumn(
            "epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))")
        )
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .filter("start < quota")
    )
    block_range_sql = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return doc_epochs.withColumn(
        "block", F.explode(F.expr(block_range_sql))
    ).selectExpr(
        "source",
        "block",
        "doc_id",
        "size",
        "epoch",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least((block + 1) * {block_words} - start, quota - start, size) - first_word AS n_words",
    )
