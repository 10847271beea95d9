"""Test locally consistent parsing and the fingerprints derived from it."""

import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from springshed.llm import fingerprints
from springshed.llm.arrays import GOLDEN_GAMMA, mix64
from springshed.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    extract_phrase_hashes,
    with_fingerprints,
)
from springshed.llm.text import TextBlock
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    make_multi_block_text,
    with_conflicting_columns,
)
from tests.support import make_df


def reference_merge_round(colours: list[int]) -> list[int]:
    for _ in range(4):
        bit_positions = [0] + [
            ((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in zip(colours, colours[1:])
        ]
        colours = [
            2 * pos + (colour >> pos & 1) for colour, pos in zip(colours, bit_positions)
        ]
    return colours


def reference_fingerprints(text: str | None) -> tuple[int, set[int]]:
    """Compute the root hash and the upper 32 bits of each eligible hash, one phrase at a time."""

    def hash_phrase(runs: list[tuple]) -> tuple[int, int]:
        seeds = [
            symbol + (n << 8 | pos) * int(GOLDEN_GAMMA)
            for pos, (symbol, n, _) in enumerate(runs)
        ]
        phrase_hash = int(
            mix64(np.array([seed % 2**64 for seed in seeds], np.uint64)).sum()
        )
        return phrase_hash, sum(size for _, _, size in runs)

    phrases, hashes = [(byte, 1) for byte in (text or "").encode() + b"\n"], set()
    while True:
        groups = (list(group) for _, group in groupby(phrases))
        runs = [(group[0][0], len(group), len(group) * group[0][1]) for group in groups]
        colours = reference_merge_round([symbol for symbol, _, _ in runs])
        local_maxima = [
            n
            for n in range(2, len(runs) - 1)
            if colours[n - 1] < colours[n] > colours[n + 1]
        ]
        phrases = [
            hash_phrase(runs[start:end])
            for start, end in pairwise([0, *local_maxima, len(runs)])
        ]
        hashes |= {
            phrase_hash >> 32
            for phrase_hash, size in phrases
            if size >= 12 or len(phrases) == 1
        }
        if len(phrases) == 1:
            return phrases[0][0], hashes


def test_fingerprints_and_jaccard_estimates_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 99,
        *(f"{random_text(n, 20 * n)} {random_text(9, 200)}" for n in range(5)),
    ]
    docs_df = with_fingerprints(documents(spark, texts))
    docs_df = docs_df.withColumn("last", fingerprint(F.lit(texts[-1])))
    _, last_hashes = reference_fingerprints(texts[-1])
    for row, text in zip(
        collect_sorted_by_id(
            docs_df.withColumn("near", estimate_jaccard("fingerprint", "last"))
        ),
        texts,
    ):
        root_hash, hashes = reference_fingerprints(text)
        assert row.fingerprint == f"{root_hash:016x}:" + "-".join(
            f"{h:08x}" for h in sorted(hashes)[:64]
        )
        assert row.near == np.mean(
            [h in hashes & last_hashes for h in sorted(hashes | last_hashes)[:64]]
        )


def test_coin_tossing_produces_proper_six_colouring():
    rng = random.Random(0)
    hashes = list(
        dict.fromkeys(rng.getrandbits(8) << rng.randrange(57) for _ in range(999))
    )
    colours = fingerprints._coin_toss_colours(
        np.array(hashes, np.uint64), np.arange(len(hashes)) == 0
    )
    assert colours.tolist() == reference_merge_round(hashes)
    assert colours.max() < 6 and (colours[1:] != colours[:-1]).all()


@pytest.mark.parametrize("text", [random_text(1, 400), "ab" * 999, "a" * 999 + "b", ""])
def test_each_level_covers_text_and_at_least_halves_phrase_count(text):
    data = text.encode() + b"\n"
    n_phrases, phrase_by_hash = len(data), {}
    for level in fingerprints._parse_levels(TextBlock.of(pa.array([text]))):
        phrases = [data[start:end] for start, end in zip(level.starts, level.ends)]
        assert b"".join(phrases) == data and len(phrases) <= max(n_phrases // 2, 1)
        assert all(
            phrase_by_hash.setdefault(phrase_hash, phrase) == phrase
            for phrase_hash, phrase in zip(level.names, phrases)
        )
        n_phrases = len(phrases)
    assert level.is_root.tolist() == [True]


def test_interior_phrases_are_shift_invariant(spark):
    passage = random_text(1, 400)
    prefixes = [random_text(seed, 30)[:seed] for seed in range(12)]
    docs_df = documents(spark, [prefix + passage + prefix[::-1] for prefix in prefixes])
    interior_phrases = [set() for _ in prefixes]
    for doc_id, level, phrase_hash, start, end in extract_phrase_hashes(
        docs_df, min_bytes=1
    ).collect():
        start, end = (
            offset - len(prefixes[doc_id].encode()) for offset in (start, end)
        )
        if level <= 3 and 400 < start and end < len(passage) - 400:
            interior_phrases[doc_id].add((level, phrase_hash, start, end))
    assert len(interior_phrases[0]) > 900 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )


def test_jaccard_estimate_reflects_text_overlap(spark):
    a, b, c, d = (random_text(seed, 300) for seed in range(4))
    pairs = [
        (a + b, a + b),
        (a + b, b + a),
        (a + b + c, "x" + a + b + d),
        (a, d),
        (None, ""),
        ("a", "b"),
    ]
    pairs_df = make_df(spark, "one string, other string", pairs)
    similarities = [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]
    assert similarities == [
        1,
        pytest.approx(0.95, abs=0.1),
        pytest.approx(0.5, abs=0.15),
        0,
        1,
        0,
    ]


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 71,
        make_multi_block_text(),
        make_multi_block_text() + ".",
    ] * 2
    rows = [(None if n == 0 else n // 2, text) for n, text in enumerate(texts)]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), ["fingerprint"]
    )
    distinct_pairs = {
        (row.text or "", row.fingerprint)
        for row in collect_sorted_by_id(with_fingerprints(docs_df.repartition(3)))
    }
    assert (
        len(distinct_pairs)
        == len({fp for _, fp in distinct_pairs})
        == len({text or "" for text in texts})
    )
    assert (
        with_fingerprints(docs_df.limit(0)).collect()
        == extract_phrase_hashes(docs_df.limit(0)).collect()
        == []
    )
