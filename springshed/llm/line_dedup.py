"""Line-level deduplication: find repeated runs of lines with a suffix array and keep the first.

Uses only DataFrame operations, so no Python runs on the executors.
"""

from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.suffix_array import (
    build_lcp_array,
    find_longest_earlier_matches,
    assign_ordered_ids,
    build_suffix_array,
    with_run_ids,
)
from springshed.llm.tables import (
    Workspace,
    bind_once,
    prevent_broadcast,
    merge_spans,
    deduplicate_by_id,
    store_result,
    unpack_row_with_fields,
)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    Earlier means in a document with a lower ``doc_id``, or at a lower position in the same one. A
    run is removed only if it has at least ``min_lines`` lines and ``min_chars`` characters,
    excluding each line's leading and trailing ASCII whitespace. By default any non-blank run
    qualifies, however short; a blank line is removed only as part of a longer duplicate run. Lines
    are split on line feeds and compared exactly.

    Adds ``n_lines``, ``n_removed`` and the maximal duplicate ``runs``, each spanning lines
    ``start`` to ``end`` (exclusive) with the ``source`` (``doc_id``, ``pos``) of an earlier
    occurrence. Existing columns with these names are replaced; other columns pass through.

    Null text stays null and has no lines, and text with all lines removed becomes empty. For
    duplicate ids, the row with the greatest text is kept. Rows with a null id keep their text
    unchanged. Long text is never truncated, and empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    with Workspace() as workspace:
        symbols = workspace.store(
            _assign_line_ids(docs, min_lines, min_chars, workspace)
        )
        lcp_array = build_lcp_array(
            build_suffix_array(symbols, workspace), symbols, workspace
        )
        matches = find_longest_earlier_matches(lcp_array, symbols.count(), workspace)
        maximal_runs = matches.groupBy(
            "doc_id", F.expr("pos + length").alias("end")
        ).agg(F.min("pos").alias("start"), F.min_by("source", "pos").alias("source"))
        sorted_runs = F.sort_array(F.collect_list(F.struct("start", "end", "source")))
        runs = store_result(
            maximal_runs.groupBy("doc_id").agg(sorted_runs.alias("repeats"))
        )

    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        prevent_broadcast(runs), "doc_id", "left"
    )
    dedup_result = bind_once(
        F.split("row.text", "\n"),
        lambda lines: _delete_repeats(
            lines, F.coalesce("repeats", F.array()), min_lines, min_chars
        ),
    )
    rows = rows.select("row", F.inline(F.array(dedup_result)))
    return unpack_row_with_fields(
        rows, **{name: rows[name] for name in rows.columns[1:]}
    )


def _trimmed_length(line: Column) -> Column:
    return F.length(F.btrim(line, F.lit(whitespace)))


def _assign_line_ids(
    docs: DataFrame, min_lines: int, min_chars: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id``, ``pos`` and ``symbol`` for lines that could be in a removable run.

    Lines are identified by a 128-bit hash. A unique line cannot be part of a duplicate run, so it
    needs no id.
    """
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(F.split("text", "\n"))
    )
    lines = lines.withColumn("chars", _trimmed_length(F.col("col")))
    hash_exprs = ("xxhash64(col) AS high", "xxhash64(1, col) AS low")
    lines = workspace.store(lines.selectExpr("doc_id", "pos", "chars", *hash_exprs))
    duplicate_hashes = (
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    line_ids = workspace.store(
        assign_ordered_ids(duplicate_hashes, ["high", "low"], "symbol")
    )

    run_window = Window.partitionBy("doc_id", "stretch")
    n_lines = F.count("*").over(run_window)
    n_chars = F.sum("chars").over(run_window)
    run_lines = with_run_ids(lines.join(prevent_broadcast(line_ids), ["high", "low"]))
    flagged_lines = run_lines.withColumn(
        "is_long", (n_lines >= min_lines) & (n_chars >= min_chars)
    )
    return flagged_lines.filter("is_long").select("doc_id", "pos", "symbol")


def _delete_repeats(
    lines: Column, repeats: Column, min_lines: int, min_chars: int
) -> Column:
    """Remove runs that meet the size thresholds.

    Returns a struct of the remaining text, the line counts and the removed runs.
    """

    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, end - start)

    def meets_thresholds(run: Column) -> Column:
        run_lines = slice_lines(run["start"], run["end"])
        n_chars = F.aggregate(
            run_lines, F.lit(0), lambda acc, line: acc + _trimmed_length(line)
        )
        return (run["end"] - run["start"] >= min_lines) & (n_chars >= min_chars)

    def exclude_spans(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], n_lines)
        return F.flatten(F.zip_with(starts, ends, slice_lines))

    def build_result(runs: Column, kept_lines: Column) -> Column:
        n_removed = F.coalesce(n_lines - F.array_size(kept_lines), F.lit(0))
        return F.struct(
            F.array_join(kept_lines, "\n").alias("text"),
            F.coalesce(n_lines, F.lit(0)).cast("bigint").alias("n_lines"),
            n_removed.cast("bigint").alias("n_removed"),
            runs.alias("runs"),
        )

    n_lines = F.array_size(lines)
    return bind_once(
        F.filter(repeats, meets_thresholds),
        lambda runs: bind_once(
            bind_once(merge_spans(runs), exclude_spans),
            lambda kept_lines: build_result(runs, kept_lines),
        ),
    )
