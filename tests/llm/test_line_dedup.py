"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from os.path import commonprefix
from string import whitespace

import pytest

from springshed.llm import queries
from springshed.llm import suffix_array as suffixes
from springshed.llm.line_dedup import remove_repeated_lines
from springshed.llm.tables import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_df


def reference_line_dedup(texts: list, min_lines: int, min_chars: int) -> list:
    seen_suffixes, results = [], []
    for text in texts:
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            n_chars = sum(len(line.strip(whitespace)) for line in run)
            if len(run) >= min_lines and n_chars >= min_chars:
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append(
            (
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(removed_indices),
            )
        )
    return results


def test_suffix_order_lcp_array_and_longest_earlier_matches(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_FAN_IN", 6)
    rng = random.Random(1)
    sequences = [rng.choices([1, 2, 3], k=rng.randint(1, 14)) for _ in range(20)]
    sequences += [[2] * 15, sequences[0], [1, 2] * 7 + [3], [3] + [1, 2] * 7 + [1]]
    suffix_by_start = {
        (doc_id, pos): seq[pos:]
        for doc_id, seq in enumerate(sequences)
        for pos in range(len(seq))
    }
    rows = [(*start, suffix[0]) for start, suffix in suffix_by_start.items()]
    symbols_df = make_df(spark, "doc_id bigint, pos int, symbol bigint", rows)
    with Workspace() as workspace:
        lcp_df = suffixes.build_lcp_array(
            suffixes.build_suffix_array(symbols_df, workspace), symbols_df, workspace
        )
        lcp_rows = sorted(lcp_df.collect())
        matches = suffixes.find_longest_earlier_matches(
            lcp_df, len(rows), workspace
        ).collect()

    def lcp_length(a, b):
        return len(commonprefix([suffix_by_start[a], suffix_by_start[b]]))

    expected_order = sorted(
        suffix_by_start, key=lambda start: (suffix_by_start[start], start)
    )
    assert [(row.doc_id, row.pos) for row in lcp_rows] == expected_order
    assert [row.lcp for row in lcp_rows] == [
        0,
        *map(lcp_length, expected_order, expected_order[1:]),
    ]
    expected_lengths = {
        a: max((lcp_length(a, b) for b in suffix_by_start if b < a), default=0)
        for a in suffix_by_start
    }
    assert {row[:2]: row.length for row in matches} == {
        a: n for a, n in expected_lengths.items() if n
    }
    assert all(
        row.source < row[:2] and lcp_length(row[:2], row.source) == row.length
        for row in matches
    )


@pytest.mark.parametrize("options, min_chars", [({}, 1), ({"min_chars": 10}, 10)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, options, min_chars):
    rng = random.Random(2)
    line_pool = [
        "",
        "}",
        "end",
        " menu ",
        "Subscribe to our letter",
        "é" * 9,
        random_text(1, 5),
    ]
    texts = [
        "\n".join(
            rng.choices([*line_pool, random_text(i + 10, 4)], k=rng.randint(1, 8))
        )
        for i in range(50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[texts[3]] * 30,
        make_multi_block_text(),
        make_multi_block_text() + "\nz",
    ]
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), **options)
    )
    assert [row[1:4] for row in actual] == reference_line_dedup(texts, 1, min_chars)
    for row in actual:
        for start, end, (source_id, source_start) in row.runs:
            duplicate_lines = texts[row.doc_id].split("\n")[start:end]
            assert (
                duplicate_lines
                == texts[source_id].split("\n")[
                    source_start : source_start + end - start
                ]
            )


def test_removes_short_duplicate_lines_and_keeps_isolated_blank_lines(spark):
    short_lines = ["Reply", "é", "}"]
    blank_lines = ["", "  ", "\t", "\r"]
    texts = [
        "\n".join(
            f"{line}\nunique {n} {i}"
            for i, line in enumerate(short_lines + blank_lines)
        )
        for n in range(40)
    ]
    first_row, *later_rows = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts))
    )
    assert (first_row.text, first_row.n_removed) == (texts[0], 0)
    assert [row.n_removed for row in later_rows] == [len(short_lines)] * 39
    assert [row.text.split("\n") for row in later_rows] == [
        [line for line in text.split("\n") if line not in short_lines]
        for text in texts[1:]
    ]


def test_min_lines_with_null_and_duplicate_ids_and_column_conflicts(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a"), (2, "c\na\nb"), (None, "a\nb")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["row", "pos", "runs"]
    )
    result_df = remove_repeated_lines(docs, min_lines=2, min_chars=0)
    assert result_df.columns == [*docs.columns, "n_lines", "n_removed"]
    assert [
        (row.doc_id, row.text, row.row, row.runs)
        for row in collect_sorted_by_id(result_df)
    ] == [
        (None, "a\nb", "mine", []),
        (1, "a\nb\nc", "mine", []),
        (2, "c", "mine", [(1, 3, (1, 0))]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_report_returns_deduplicated_texts(spark, tmp_path):
    texts = ["a\nb\nc", None, "x\nb\nc\n\ny", "c\n\nz"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(queries.line_dedup(spark, str(tmp_path)))
    assert [
        (row.text, row.n_lines, row.n_removed) for row in rows
    ] == reference_line_dedup(texts, 1, 1)
