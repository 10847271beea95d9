"""Tests for license template matching against a reference regex and known license notices."""

import random
import re

import pytest

from springshed.llm import queries
from springshed.llm.licenses import LicenseTemplate, compile_template, find_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_df, read_rows

# The standard MIT license text as a source comment, with a fictitious copyright holder.
MIT_HEADER = """# Copyright (c) 2019 Émile Example
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
# associated documentation files (the "Software"), to deal in the Software without restriction,
# including without limitation the rights to use, copy, modify, merge, publish, distribute,
# sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies or
# substantial portions of the Software."""


def test_automaton_matches_equivalent_regex(spark):
    markup = """<<beginOptional>>A <<beginOptional>>b<<endOptional>><<endOptional>> c
        <<var;name="any";match=".{1,3}">> <<var;name="choice";match="a|b, c">>
        <<beginOptional>>a a<<endOptional>>"""
    regex = re.compile("(ab?)?c.{1,3}(a|bc)(aa)?")
    rng = random.Random(0)
    strings = ["".join(rng.choices("abcd", k=n % 15)) for n in range(400)]
    result_df = find_licenses(
        documents(spark, map(" ".join, strings)), [LicenseTemplate("x", "y", markup)]
    )
    for row, letters in zip(collect_sorted_by_id(result_df), strings, strict=True):
        offsets = range(len(letters) + 1)
        longest_matches = {
            start: end
            for start in offsets
            for end in offsets
            if start < end and regex.fullmatch(letters, start, end)
        }
        assert [(match.start_word, match.end_word) for match in row.matches] == list(
            longest_matches.items()
        )


def test_required_text_must_match_exactly(spark):
    expected = {
        MIT_HEADER: {"mit"},
        MIT_HEADER.replace(
            "notice shall", "notice (including the next paragraph) shall"
        ): {"mit"},
        MIT_HEADER.replace("and/or sell", "but not sell"): set(),
        "Distributed under the terms of the GNU General Public License, version 3.": {
            "gpl-3"
        },
        "under the GNU Lesser General Public License": {"lgpl"},
        "under the MIT licenses": set(),
        "// SPDX-License-Identifier: GPL-3.0-only": {"gpl-3"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "SPDX-License-Identifier: LGPL-3.0-or-later": {"lgpl"},
        "Dual licensed, GPLv3 or AGPLv3.": {"gpl-3", "agpl"},
        "Photo: CC BY-ND 4.0": {"cc-by-nd"},
        "Creative Commons Attribution-NonCommercial 4.0": {"cc-by-nc"},
        "CC BY-NC-SA": {"cc-by-nc", "cc-by-nc-sa"},
        "The GPL 3 times, and BSD in 3 clauses": set(),
        make_multi_block_text()
        + " (CC BY-SA 4.0) ALL RIGHTS RESERVED": {"cc-by-sa", "all-rights-reserved"},
        "All rights": set(),
        "reserved": set(),
        **{text: set() for text in EDGE_CASE_TEXTS},
    }
    rows = collect_sorted_by_id(
        find_licenses(
            documents(spark, expected).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert [{match.label for match in row.matches} for row in rows] == list(
        expected.values()
    )
    mit_match = rows[0].matches[0]
    assert MIT_HEADER[mit_match.start : mit_match.end] == MIT_HEADER[2:-1]


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>>b",
        "a<<endOptional>>",
        '<<var;match=".{0,3}">>',
        'a <<var;match=".+">>',
        "",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_template(markup, {})


def test_handles_null_and_duplicate_ids_column_conflicts_and_empty_input(spark):
    rows = [(None, "cc by nc"), (1, None), (1, None)]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["n_words", "label"]
    )
    actual = [
        (row.n_words, row.label, len(row.matches))
        for row in collect_sorted_by_id(find_licenses(docs))
    ]
    assert actual == [(3, "mine", 1), (0, "mine", 0), (0, "mine", 0)]
    assert find_licenses(docs.limit(0)).collect() == []


def test_report_counts_all_license_mentions(spark, medium):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium, "documents")}
    rows = collect_sorted_by_id(queries.license_scan(spark, medium))
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = plain_words(texts[row.doc_id])
        normalized_text = f" {b' '.join(words).decode()} "
        mentions = {
            normalized_text.count(" ", 0, match.start()): label_by_phrase[match[1]]
            for match in re.finditer(
                f"(?= ({'|'.join(label_by_phrase)}) )", normalized_text
            )
        }
        mention_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert row[1:6] == (
            len(words),
            *mention_stats,
            ",".join(sorted(set(mentions.values()))),
        )
        assert set(mentions.values()) <= set(row.labels.split(","))
        assert (0 < row.score < 1) if row.labels else row.score == 0
