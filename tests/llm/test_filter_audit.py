"""Test the filter audit against a pure-Python reference that applies filters sequentially."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from springshed.llm import queries
from springshed.llm.filter_audit import (
    Filter,
    audit_filters,
    find_failures,
    exact_duplicate_filter,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_text,
    spaced_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, get_executed_plan, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def failed_filters(doc_id: int | None, text: str, docs: list) -> set[str]:
    words = spaced_words(text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if (other_text or "") == text and other_id is not None
    ]
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in checks.items() if failed}


def expected_audit(docs: list, labels: list) -> list[tuple]:
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    doc_failures = [
        (i, failed_filters(i, text or "", docs), source or "")
        for i, text, source in docs
    ]
    rows, shapley = [], Counter()
    for source_name in {source for _, _, source in doc_failures}:
        source_docs = [
            (doc_id, failures)
            for doc_id, failures, source in doc_failures
            if source == source_name
        ]
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(
                    name in failures for _, failures in source_docs
                ) - len(removed_ids)
                n_unique = sum(failures == {name} for _, failures in source_docs)
                removed_per_label = (
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed_ids),
                    n_redundant,
                    n_unique,
                    *removed_per_label,
                )
                rows.append((source_name, "".join(order), step, *counts, name))
                shapley[source_name, name] += len(removed_ids)
    return sorted((*row, shapley[row[0], name], name) for *row, name in rows)


def run_report(spark, folder, docs: list, labels: list) -> list[tuple]:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), folder / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), folder / "labels.parquet")
    return sorted(map(tuple, queries.filter_interactions(spark, str(folder)).collect()))


def test_report_matches_sequential_filtering(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        (
            random_text(seed % 40, rng.choice([20, 49, 50]))
            + rng.choice(["", " #", " " + "Q" * 40])
        )
        * rng.choice([1, 1, 2])
        for seed in range(150)
    ]
    boundary_texts = [
        " ".join(f"w{n % n_distinct}" for n in range(100)) for n_distinct in (64, 65)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "A" + "é" * 18,
        "A" + "é" * 19,
        make_multi_block_text(),
    ]
    docs = [
        (n, text, rng.choice(["web", "books", "", None]))
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[0],
        (1, "other", "web"),
        (None, texts[2], "web"),
        (900, random_text(77, 60), "ok"),
    ]
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 200, 2)
    ]
    labels += [labels[0], (2, 1, 1), (None, 1, 1)]
    assert run_report(spark, tmp_path, docs, labels) == expected_audit(docs, labels)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert run_report(spark, tmp_path, [], []) == []


def test_report_matches_equivalent_sql_without_broadcast_joins(spark, medium):
    report_df = queries.filter_interactions(spark, medium)
    expected = run_corpus_sql(
        medium, queries.equivalent_sql(queries.filter_interactions)
    )
    assert report_df.columns == expected.column_names
    assert_same_rows(report_df, expected)
    plan = get_executed_plan(report_df)
    assert "LeftAnti" in plan and "LeftSemi" in plan and "Broadcast" not in plan


def test_custom_filters_and_orders_with_conflicting_columns(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "x", "s"), (2, "x", "s"), (3, "yy", "s"), (4, "yy", "s")],
    )
    filters = {"short": Filter(F.length("text") < 2), "copy": exact_duplicate_filter()}
    failures = find_failures(
        with_conflicting_columns(docs_df, ["row", "part", "measure_0"]), filters
    )
    assert sorted(row.doc_id for row in failures.failing["copy"].collect()) == [2, 4]
    assert [row.doc_id for row in failures.survivors(filters).collect()] == [3]
    labels_df = make_df(spark, LABELS_SCHEMA, [(4, 1, 0)])
    assert sorted(
        audit_filters(failures, labels_df, [("short", "copy")], ">").collect()
    ) == [
        ("s", "short>copy", 1, 2, 2, 0, 1, 0, 0, 2, "short"),
        ("s", "short>copy", 2, 1, 1, 1, 1, 1, 0, 1, "copy"),
    ]
    with pytest.raises(ValueError, match="twice"):
        audit_filters(failures, labels_df, [("short", "short")])
