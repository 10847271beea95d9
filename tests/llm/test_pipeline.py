"""Tests for the corpus pipeline on synthetic data with known defects."""

import pyarrow.parquet as pq

import corpus_pipeline
from springshed.llm import queries
from springshed.llm.tables import store_result
from tests.llm.corpus import (
    collect_sorted_by_id,
    run_corpus_sql,
    random_text,
    text_of,
    make_multi_block_text,
)
from tests.support import make_arrow_table, read_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, score string, runs string"
BOILERPLATE = "Subscribe to our made-up newsletter"
LEAK = random_text(1, 12)


def write_corpus(data_dir, document_rows: list, label_rows: list) -> str:
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        "labels": make_arrow_table("doc_id bigint, toxic int", label_rows),
        "benchmark": make_arrow_table("item_id bigint, text string", [(1, LEAK)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: text_of(n, 150, toxic=n < 25) for n in range(90)}
    texts[30] += "\n" + BOILERPLATE
    texts |= {
        100: texts[40],
        101: random_text(2, 30) + "\n" + BOILERPLATE,
        102: texts[41] + " and more",
        103: f"{random_text(3, 30)} {LEAK.replace(' ', ', ')}",
        104: None,
        105: "",
        106: make_multi_block_text(),
        None: random_text(4, 30),
    }
    rows = [
        (n, text, (None, "a", "b")[(n or 0) % 3], 0, "x", "y")
        for n, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, [*rows, rows[50]], [(n, int(n < 25)) for n in range(90)]
    )

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, store_result(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = {row.doc_id for row in input_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert dropped_ids == {
        "toxicity": set(range(25)),
        "line_dedup": {100},
        "near_dedup": {102, 105},
        "decontamination": {103},
    }
    retained_by_id = {row.doc_id: row for row in collect_sorted_by_id(docs)}
    assert (
        retained_by_id[30].text,
        retained_by_id[101].text,
        retained_by_id[101].n_chars,
    ) == (texts[30], random_text(2, 30), len(random_text(2, 30)))

    mixed_rows = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= retained_by_id.keys() - {None, 104}
    assert {
        (row.score, row.runs, row.n_chars - len(row.text)) for row in mixed_rows
    } == {("x", "y", 0)}
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}


def test_line_dedup_stage_removes_short_boilerplate(spark, tmp_path):
    texts = [*(f"{random_text(n, 8)}\nReply" for n in range(30)), "Reply"]
    rows = [(n, text, "a", len(text), "x", "y") for n, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, rows, [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduped_rows = collect_sorted_by_id(
        corpus_pipeline.dedup_lines(spark, docs, data_dir)
    )
    assert [row.text for row in deduped_rows] == [
        texts[0],
        *(random_text(n, 8) for n in range(1, 30)),
    ]


def test_end_to_end_run_removes_duplicate_lines_and_benchmark_contamination(
    spark, small, tmp_path
):
    mix = corpus_pipeline.run(spark, small).filter("epoch = 0").toArrow()
    lines = [
        line
        for text in mix["text"].to_pylist()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert 0.6 < mix.num_rows / len(read_rows(small, "documents")) < 1
    pq.write_table(mix, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    contamination_sql = f"FROM ({queries.equivalent_sql(queries.benchmark_contamination)}) WHERE contaminated"
    assert (
        run_corpus_sql(small, contamination_sql).num_rows
        > 0
        == run_corpus_sql(str(tmp_path), contamination_sql).num_rows
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
