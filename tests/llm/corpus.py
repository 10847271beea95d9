"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from springshed.llm.text import BLOCK_BYTES
from tests.support import make_df

# Covers null, empty, blank and non-ASCII text, and text with missing or unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "?!",
    "x",
    "Ünï ÇODE 文字 😀 a b \x00 \x1c",
    "a" * 70,
]

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["zorch", "Wyx", "quazzhjob"]


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdfgklmnprstaeiouü", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def text_of(seed: int, n_words: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(random_words(0, 300), k=n_words)
    for i in range(0, n_words if toxic else 0, 40):
        words[i] = rng.choice(TOXIC_WORDS) + rng.choice(["", "!"])
    return " ".join(words)


def make_multi_block_text(seed: int = 99) -> str:
    """Generate a text longer than one processing block (``BLOCK_BYTES``)."""
    return random_text(seed, BLOCK_BYTES // 7)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(
    docs_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    return docs_df.withColumns({name: F.lit("mine") for name in column_names})


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows sorted by ``doc_id``, nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def held_out_positive_rates(
    spark: SparkSession, scores_df: DataFrame, folder: str, label_col: str
) -> dict:
    """Return the fraction of held-out documents predicted positive for each label value."""
    labelled_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    return dict(labelled_df.groupBy(label_col).avg("predicted").collect())
