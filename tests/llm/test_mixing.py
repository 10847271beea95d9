"""Tests for source mixing against a sequential Sainte-Lague seat apportionment."""

import random
from collections import Counter, defaultdict
from math import ceil

import pytest

from springshed.llm import mixing, queries
from springshed.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_text,
    spaced_words,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
BLOCK_SIZE = 10
FULL_SOURCES = ("small", "twin a", "twin b")


def make_weights_df(spark, weights: dict):
    return make_df(spark, "source string, weight double", weights.items())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["big"] * 60 + ["small"] * 2 + ["twin a", "twin b", None, "unweighted"] * 9
    )
    texts = [
        random_text(n, rng.randint(1, 40)).replace(" ", " \n", 2)
        for n in range(len(sources))
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate(
            zip([*EDGE_CASE_TEXTS, *texts], ["big"] * 8 + sources)
        )
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    weights_df = make_weights_df(
        spark, {"big": 1, "small": 9, "twin a": 2, "twin b": 2, None: 1, "absent": 5}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_SLICE_ROWS", 7)
        return plan_mix(
            make_df(spark, DOCUMENTS_SCHEMA, rows),
            weights_df,
            block_words=BLOCK_SIZE,
            shard_blocks=25,
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(mix):
    sizes = {row.source: row.source_size for row in mix.sources.collect()}
    capped_targets = {source: 3 * sizes[source] for source in FULL_SOURCES}
    uncapped_target = (sum(sizes.values()) - sum(capped_targets.values())) / 2
    expected = capped_targets | {
        "big": uncapped_target,
        None: uncapped_target,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        expected
    )


def test_seats_match_sequential_highest_quotient_apportionment(mix):
    sources = sorted(mix.sources.collect(), key=lambda row: row.source or "")
    seat_counts, expected = Counter(), []
    for seat in range(ceil(sum(row.source_size for row in sources) / BLOCK_SIZE)):
        eligible = [
            row
            for row in sources
            if seat_counts[row.source] * BLOCK_SIZE < 3 * row.source_size
        ]
        selected_source = max(
            eligible, key=lambda row: row.target / (2 * seat_counts[row.source] + 1)
        ).source
        expected.append(
            (seat, seat // 25, selected_source, seat_counts[selected_source])
        )
        seat_counts[selected_source] += 1
    assert to_sorted_tuples(mix.seats) == expected
    assert {row[:2]: row.blocks for row in mix.quotas().collect()} == Counter(
        assignment[1:3] for assignment in expected
    )


def test_blocks_are_full_and_words_are_not_reused_within_an_epoch(mix):
    pieces = mix.pieces.collect()
    usage = mix.usage().collect()
    word_keys = [
        (p.doc_id, p.epoch, p.first_word + i) for p in pieces for i in range(p.n_words)
    ]
    assert len(word_keys) == len(set(word_keys))
    words_per_seat = Counter(
        piece.seat for piece in pieces for _ in range(piece.n_words)
    )
    last_seats = {source: seat for seat, _, source, _ in to_sorted_tuples(mix.seats)}
    partial_seats = {
        seat for seat, size in words_per_seat.items() if size != BLOCK_SIZE
    }
    assert partial_seats <= {last_seats[source] for source in FULL_SOURCES}
    usage_by_source = defaultdict(list)
    for row in usage:
        usage_by_source[row.source].append(row)
    for source_rows in usage_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= BLOCK_SIZE
        )
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert max(epochs) <= min(min(epochs) + 1, 3)


def test_output_documents_contain_sampled_words(spark, rows, mix):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), ["taken", "size"]
    )
    words_per_doc = Counter()
    for sampled_doc in mix.documents(docs).collect():
        assert (
            rows[sampled_doc.doc_id][1].startswith(sampled_doc.text)
            and sampled_doc["size"] == "mine"
        )
        assert len(spaced_words(sampled_doc.text)) == sampled_doc.taken
        words_per_doc[sampled_doc.doc_id] += sampled_doc.taken
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def sample_pieces(n_partitions: int, seed: int) -> list:
        docs = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(n_partitions)
        plan = plan_mix(
            docs,
            make_weights_df(spark, {"big": 1}),
            share=0.3,
            block_words=BLOCK_SIZE,
            seed=seed,
        )
        return to_sorted_tuples(plan.pieces)

    assert (
        sample_pieces(1, seed=1) == sample_pieces(5, seed=1) != sample_pieces(1, seed=2)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, "", source) for source in (None, "é", "b", "B", "", "b")],
    )
    expected = {"": 5, "B": 2, "b": 1, "é": 5, None: 2}
    assert dict(cyclic_weights(docs, queries.SOURCE_WEIGHTS).collect()) == expected


@pytest.mark.parametrize(
    "given, sizes",
    [
        ([], []),
        ([(1, None, None), (2, " ", "a")], [0, 0]),
        (
            [
                (1, "a", "s"),
                (1, "b c", "s"),
                (None, "d", "s"),
                (2, make_multi_block_text(), "s"),
            ],
            [2, 74898],
        ),
    ],
    ids=["empty", "without words", "odd ids and a long text"],
)
def test_handles_edge_case_inputs(spark, given, sizes):
    docs = make_df(spark, DOCUMENTS_SCHEMA, given)
    usage = collect_sorted_by_id(
        plan_mix(docs, cyclic_weights(docs, [1]), block_words=100).usage()
    )
    assert [row.size for row in usage] == [row.taken for row in usage] == sizes


def test_long_tail_sources_smaller_than_one_block_keep_their_share(spark):
    rows = [
        (n, "word " * 10, "large" if n < 100 else f"small {n // 2}") for n in range(200)
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    mix = plan_mix(docs, docs.selectExpr("source", "1D AS weight"), share=1.25)
    words_per_source = dict(mix.usage().groupBy("source").sum("taken").collect())
    assert words_per_source.pop("large") == 1280
    assert list(words_per_source.values()) == [25] * 50
    assert sorted(row.seat for row in mix.seats.collect()) == list(range(60))
    assert (
        sum(len(row.text.split()) for row in mix.documents(docs).collect())
        == 1280 + 25 * 50
    )


def test_report_meets_targets_for_300_small_sources(spark, tmp_path):
    rows = [(n, "word " * 50, f"source {n % 300}") for n in range(1500)]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.source_mix(spark, str(tmp_path))
    source_totals = report_df.groupBy("source", "target").sum("taken").collect()
    assert {round(target, 2) for _, target, _ in source_totals} == {
        468.75,
        187.5,
        93.75,
    }
    assert all(
        n_words == pytest.approx(target, rel=0.03)
        for _, target, n_words in source_totals
    )
    assert report_df.filter("taken <= 3 * size AND source_size = 250").count() == len(
        rows
    )
