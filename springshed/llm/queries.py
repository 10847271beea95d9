"""Reports that each apply one operator to the tables in a corpus folder.

The folder contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Every report except
``filter_interactions`` returns one row per document. Tokenizer files are read from the directory
set in ``TOKENIZER_DIR``.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.llm import filter_audit
from springshed.llm.decontamination import find_contamination
from springshed.llm.katz import score_katz, train_katz
from springshed.llm.licenses import find_licenses
from springshed.llm.line_dedup import remove_repeated_lines
from springshed.llm.mixing import cyclic_weights, plan_mix
from springshed.llm.near_duplicates import cluster_near_duplicates
from springshed.llm.quality import score_quality, train_quality
from springshed.llm.substring_dedup import remove_repeated_passages
from springshed.llm.tables import read_table
from springshed.llm.token_alignment import align_tokenizers
from springshed.llm.token_counts import count_tokens
from springshed.llm.tokenizer_files import load_tokenizer
from springshed.llm.toxicity import score_toxicity, train_toxicity
from springshed.llm.training import in_fold
from springshed.llm.vocabulary import encode

SOURCE_WEIGHTS = (5, 2, 1)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and list the removed runs."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out one of five folds from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = in_fold(5, 0)
    model = train_toxicity(docs, labels.filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Katz model, holding out one of seven folds from training."""
    held_out = in_fold(7, 2)
    corpus = encode(read_table(spark, folder, "documents"), learn=~held_out)
    train_tokens = F.lit(corpus.vocabulary.counts.n_tokens).cast("bigint")
    return score_katz(corpus, train_katz(corpus)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses that each document mentions (the base columns) or states in full.

    ``score`` is 0 if there is no match. Its distance from 1 halves for every four exactly matched
    words in the longest match.
    """

    def label_list_sql(column: str) -> str:
        return f"array_join(sort_array(array_distinct({column}.label)), ',')"

    scanned = find_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    mentions = F.filter("matches", lambda match: match["template"] == "mention")
    return scanned.withColumn("base", mentions).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start_word) AS first_word",
        "array_max(base.start_word) AS last_word",
        f"{label_list_sql('base')} AS base_labels",
        f"{label_list_sql('matches')} AS labels",
        "1 - pow(0.5, coalesce(array_max(matches.exact_words), 0) / 4) AS score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out one of four folds from training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = in_fold(4, 2)
    model = train_quality(docs, labels.filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.7)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count kept and removed documents by source at each step of every ordering of five filters."""
    filters = {
        "A": filter_audit.min_words_filter(at_least=50),
        "B": filter_audit.distinct_words_filter(percent=65),
        "C": filter_audit.uppercase_ratio_filter(percent=5),
        "D": filter_audit.regex_filter("[#$%&*|]"),
        "E": filter_audit.exact_duplicate_filter(),
    }
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(filter_audit.find_failures(docs, filters), labels)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score how frequent its links are."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    tokenizers = map(load_tokenizer, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    index = align_tokenizers(
        read_table(spark, folder, "documents"), *tokenizers, keep=hash_groups
    )
    return index.scores().withColumnRenamed("groups", "groups_sha256")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), load_tokenizer(BYTE_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def equivalent_sql(report: Callable) -> str | None:
    """Return the DuckDB query that reproduces the report from the corpus tables, if one exists."""
    sql_file = files(__package__) / f"{report.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
