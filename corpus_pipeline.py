"""Build a training mix from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, including
any extra ones. Null text is treated as empty, text is never truncated for evaluation, and empty
input yields empty output. From the second stage on, rows with the same ``doc_id`` count as one
document; rows with a null ``doc_id`` are retained until the mixing stage, which drops them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.llm.decontamination import drop_contaminated
from springshed.llm.line_dedup import remove_repeated_lines
from springshed.llm.mixing import cyclic_weights, plan_mix
from springshed.llm.near_duplicates import drop_near_duplicates
from springshed.llm.queries import SOURCE_WEIGHTS
from springshed.llm.tables import (
    Workspace,
    read_table,
    store_result,
    unpack_row_with_fields,
)
from springshed.llm.toxicity import drop_toxic, train_toxicity
from springshed.session import build_session
from springshed.sources.scratch import scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those it predicts to be toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents that lose every line."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return _refresh_char_counts(unpack_row_with_fields(retained_df, text=F.col("text")))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with ``epoch``, ``shard``, ``seat`` and ``taken``.

    Input columns with any of these names are overwritten.
    """
    return _refresh_char_counts(
        plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).documents(docs)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared storage."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with Workspace() as workspace:
        docs = workspace.store(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.drop(previous_docs)
        return store_result(last_stage(spark, docs, sf_dir))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
