"""Distributed suffix array and LCP array construction, and repeat detection, using DataFrames.

The input has one row per ``doc_id`` and ``pos`` with an integer ``symbol``. A suffix extends to the
end of its run of consecutive positions: the end of the document or the next missing position.
Sorts distribute equal suffixes across tasks, and no window or group is larger than one document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.tables import Workspace, bind_once, prevent_broadcast
from springshed.operators.ids import assign_sequential_ids, assign_sparse_ids
from springshed.operators.joins import union_all
from springshed.sources.layout import range_partition_and_sort

# Number of adjacent suffix array blocks merged at a time when searching for earlier matches.
_FAN_IN = 32


def with_run_ids(positions: DataFrame) -> DataFrame:
    """Add ``stretch``, an id for each run of consecutive positions within a document."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("pos"))
    return positions.withColumn("stretch", F.col("pos") - row_number)


def assign_ordered_ids(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add increasing, non-consecutive ids in sort order. Materialize the result immediately."""
    return assign_sparse_ids(range_partition_and_sort(df, order_by), name)


def build_suffix_array(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``doc_id``, ``pos``, ``length``, ``ranks`` and ``slot``, the suffix array index.

    Uses prefix doubling: ``ranks[k]`` orders the first ``2**k`` symbols, and is computed by sorting
    the distinct pairs of a suffix's rank and the rank of the suffix ``2**(k-1)`` positions later. A
    suffix is resolved once its rank is unique or covers its full length, and fully resolved runs
    are excluded from later iterations. Equal suffixes are ordered by position.
    """
    run_window = Window.partitionBy("doc_id", "stretch")
    length = (F.max("pos").over(run_window) - F.col("pos") + 1).alias("length")
    ranks = F.array("symbol").alias("ranks")
    state = with_run_ids(symbols).select("doc_id", "stretch", "pos", length, ranks)
    state = state.withColumn("open", F.col("length") > 1)
    resolved_dfs, prefix_len = [], 1
    while True:
        next_rank = F.when(
            F.col("open"), F.lead("ranks", prefix_len).over(run_window.orderBy("pos"))
        )
        state = workspace.store(
            state.withColumns(
                {"ahead": next_rank, "needed": F.max("open").over(run_window)}
            )
        )
        resolved_dfs.append(
            state.filter("NOT needed").select("doc_id", "pos", "length", "ranks")
        )
        pairs = state.filter("open").withColumn("rank", F.element_at("ranks", -1))
        if pairs.isEmpty():
            return assign_sequential_ids(
                union_all(resolved_dfs), ["ranks", "doc_id", "pos"], "slot", start=0
            )
        pair_counts = pairs.groupBy("rank", "ahead").count()
        new_ranks = workspace.store(
            assign_ordered_ids(pair_counts, ["rank", "ahead"], "new_rank")
        )
        prefix_len *= 2
        reranked = pairs.join(
            prevent_broadcast(new_ranks), ["rank", "ahead"]
        ).selectExpr(
            "doc_id",
            "stretch",
            "pos",
            "length",
            "array_append(ranks, new_rank) AS ranks",
            f"count > 1 AND length > {prefix_len} AS open",
        )
        state = reranked.union(
            state.filter("needed AND NOT open").select(*reranked.columns)
        )


def build_lcp_array(
    suffixes: DataFrame, symbols: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``slot``, ``doc_id``, ``pos``, ``length`` and the ``lcp`` with the previous slot.

    The ranks that two suffixes share bound their longest common prefix (LCP) between two powers of
    two, so only the symbols in that range are compared. If two adjacent suffixes are still adjacent
    one symbol later, their LCP is one more than the later pair's, so each chain of such pairs needs
    only one comparison, at its end.
    """
    previous = suffixes.selectExpr(
        "slot + 1 AS slot", "struct(doc_id, pos, length, ranks) AS previous"
    )
    n_shared_ranks = (
        "size(filter(zip_with(ranks, previous.ranks, (a, b) -> a = b), same -> same))"
    )
    pairs = suffixes.join(previous, "slot", "left").selectExpr(
        "slot",
        "doc_id",
        "pos",
        "length",
        "previous.doc_id AS other_doc",
        "previous.pos - pos AS shift",
        f"shiftleft(1L, IF(previous IS NULL, 0, {n_shared_ranks})) AS beyond",
        "int(least(beyond - 1, length, previous.length)) AS at_most",
    )
    doc_window = Window.partitionBy("doc_id")
    continues_chain = (F.col("at_most") > 0) & (
        F.lead(F.struct("pos", "other_doc", "shift")).over(doc_window.orderBy("pos"))
        == F.struct((F.col("pos") + 1).alias("pos"), "other_doc", "shift")
    )
    chain_end = F.when(continues_chain, None).otherwise(F.struct("pos", "at_most"))
    desc_window = doc_window.orderBy(F.col("pos").desc())
    chains = pairs.withColumn("last", chain_end).withColumn(
        "last", F.min("last").over(desc_window)
    )
    chains = workspace.store(chains.selectExpr("*", "last.pos AS last_pos"))

    probes = chains.filter("pos = last_pos AND at_most > beyond DIV 2").withColumn(
        "offset", F.expr("explode(sequence(int(beyond DIV 2), at_most - 1))")
    )
    current_symbols = symbols.selectExpr("doc_id", "pos AS here", "symbol AS ours")
    other_symbols = symbols.selectExpr(
        "doc_id AS other_doc", "pos AS there", "symbol AS theirs"
    )
    mismatches = (
        probes.selectExpr("*", "pos + offset AS here", "pos + offset + shift AS there")
        .join(current_symbols, ["doc_id", "here"])
        .join(other_symbols, ["other_doc", "there"])
        .filter("ours != theirs")
        .groupBy("doc_id", "last_pos")
        .agg(F.min("offset").alias("mismatch"))
    )
    lcp = "last_pos - pos + coalesce(mismatch, last.at_most) AS lcp"
    joined = chains.join(mismatches, ["doc_id", "last_pos"], "left")
    return joined.selectExpr("slot", "doc_id", "pos", "length", lcp)


def find_longest_earlier_matches(
    lcps: DataFrame, n_slots: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id``, ``pos``, ``length`` and ``source`` of each suffix's longest earlier match.

    The length is the depth of the deepest LCP interval in which the suffix is not the earliest.
    Blocks of the suffix array are merged bottom-up. A block propagates only the earliest suffix of
    each interval that crosses one of its boundaries, so its size is bounded by the longest repeat,
    regardless of the number of copies. Suffixes whose first symbol has not occurred before are
    omitted.
    """
    blocks = lcps.selectExpr(
        "slot AS block",
        "lcp AS lowest",
        """array(named_struct('start', struct(doc_id, pos), 'before', lcp, 'after', length,
                              'best', named_struct('length', 0, 'source', struct(doc_id, pos))))
           AS entries""",
    )
    match_dfs, n_blocks = [], n_slots
    while True:
        n_blocks = -(-n_blocks // _FAN_IN)
        merged = blocks.groupBy(F.expr(f"block DIV {_FAN_IN}").alias("parent")).agg(
            F.sort_array(F.collect_list(F.struct("block", "lowest", "entries"))).alias(
                "parts"
            )
        )
        merged = merged.select(
            F.col("parent").alias("block"),
            F.array_min("parts.lowest").alias("lowest"),
            _merge_block_matches(F.col("parts")).alias("matched"),
        )
        is_unresolved = f"{n_blocks > 1} AND entry.best.length < greatest(entry.before, entry.after)"
        blocks = workspace.store(
            merged.selectExpr(
                "block",
                "lowest",
                f"filter(matched, entry -> {is_unresolved}) AS entries",
                f"filter(matched, entry -> NOT ({is_unresolved}) AND entry.best.length > 0) AS settled",
            )
        )
        match_dfs.append(
            blocks.selectExpr("inline(settled)").select("start.*", "best.*")
        )
        if n_blocks <= 1:
            return union_all(match_dfs)


def _merge_block_matches(blocks: Column) -> Column:
    """Merge the entries of adjacent blocks, updating each with its best earlier match among them.

    An entry's ``before`` is its LCP with the last suffix before its block, and ``after`` is its LCP
    with the last suffix in its block. A block's ``lowest`` is the LCP between those two suffixes.
    """

    def scan_blocks(
        entry: Column, neighbours: Column, entry_field: str, candidate_field: str
    ) -> Column:
        def accumulate(acc: Column, block: Column) -> Column:
            def match_candidate(candidate: Column) -> Column:
                length = F.least(acc["reach"], candidate[candidate_field]).alias(
                    "length"
                )
                match = F.struct(length, candidate["start"].alias("source"))
                return F.when(candidate["start"] < entry["start"], match)

            best = F.greatest(
                acc["best"], F.array_max(F.transform(block["entries"], match_candidate))
            )
            min_lcp = F.least(acc["reach"], block["lowest"])
            updated = F.struct(min_lcp.alias("reach"), best.alias("best"))
            return F.when(acc["reach"] > 0, updated).otherwise(acc)

        initial = F.struct(
            entry[entry_field].alias("reach"), entry["best"].alias("best")
        )
        return F.aggregate(neighbours, initial, accumulate)

    def match_entry(entry: Column, block_index: Column) -> Column:
        scans = F.struct(
            scan_blocks(
                entry, F.reverse(F.slice(blocks, 1, block_index)), "before", "after"
            ).alias("left"),
            scan_blocks(
                entry, F.slice(blocks, block_index + 2, _FAN_IN), "after", "before"
            ).alias("right"),
        )
        return bind_once(
            scans,
            lambda results: F.struct(
                entry["start"].alias("start"),
                results["left"]["reach"].alias("before"),
                results["right"]["reach"].alias("after"),
                F.greatest(results["left"]["best"], results["right"]["best"]).alias(
                    "best"
                ),
            ),
        )

    def match_block(block: Column, block_index: Column) -> Column:
        return F.transform(
            block["entries"], lambda entry: match_entry(entry, block_index)
        )

    return F.flatten(F.transform(blocks, match_block))
