"""Audit filter overlap and per-step data loss for any filter order, using tables of failing ids.

The texts are scanned once to build one table per filter; the rest is joins on ids. A document
survives a prefix of filters if it is in none of their tables (left-anti join), and a later filter
is redundant for it if it is in any of them (left-semi join). Survivors do not depend on the order
within a prefix, so each set of filters is encoded as a bitmask and evaluated once, and every order
looks up its steps in those results.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.llm.tables import prevent_broadcast, store_result
from springshed.operators.ids import assign_sparse_ids
from springshed.operators.joins import join_skewed, union_all

# Above this limit there are too many permutations to enumerate, so the caller must pass the orders.
MAX_PERMUTED_FILTERS = 7

_STEP_SCHEMA = "filter_order string, step int, filter string, prefix bigint, bit bigint"
_COUNT_COLUMNS = ("kept", "removed", "redundant", "good_lost", "toxic_lost")


def _select_flagged(measured: DataFrame) -> DataFrame:
    return measured.filter("measure")


@dataclass(frozen=True)
class Filter:
    """A per-document measure and a function that selects the documents that fail on it.

    ``failing`` takes a DataFrame with the ``row``, ``doc_id`` and ``measure`` of all documents and
    returns the failing rows. By default, a document fails if its measure is true.
    """

    measure: Column
    failing: Callable[[DataFrame], DataFrame] = _select_flagged


def min_words_filter(at_least: int) -> Filter:
    return Filter(F.size(_words()) < at_least)


def distinct_words_filter(percent: int) -> Filter:
    n_distinct, n_words = (
        F.size(w).cast("bigint") for w in (F.array_distinct(_words()), _words())
    )
    return Filter(100 * n_distinct < percent * n_words)


def uppercase_ratio_filter(percent: int) -> Filter:
    n_uppercase = F.regexp_count(_text_or_empty(), F.lit("[A-Z]")).cast("bigint")
    return Filter(
        100 * n_uppercase > percent * F.length(_text_or_empty()).cast("bigint")
    )


def regex_filter(pattern: str) -> Filter:
    return Filter(_text_or_empty().rlike(pattern))


def exact_duplicate_filter() -> Filter:
    """Reject exact duplicates of a text with a lower ``doc_id``, even if other filters reject it."""

    def find_duplicates(measured: DataFrame) -> DataFrame:
        id_ranges = measured.groupBy("measure").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicate_hashes = prevent_broadcast(id_ranges.filter("first < last"))
        return join_skewed(measured, duplicate_hashes, ["measure"]).filter(
            "doc_id > first"
        )

    return Filter(F.unhex(F.sha2(_text_or_empty(), 256)), find_duplicates)


@dataclass(frozen=True)
class FilterFailures:
    """The ``row``, ``doc_id`` and ``part`` of all documents, plus the failing ids per filter."""

    documents: DataFrame
    failing: Mapping[str, DataFrame]

    def survivors(self, filters: Iterable[str]) -> DataFrame:
        """Return the documents that pass all of the named filters."""
        remaining = self.documents
        for name in filters:
            remaining = remaining.join(
                prevent_broadcast(self.failing[name]), "row", "left_anti"
            )
        return remaining


def find_failures(
    docs: DataFrame, filters: Mapping[str, Filter], part: str = "source"
) -> FilterFailures:
    """Compute all measures in a single scan and materialize a table of failing ids per filter.

    Each row is a separate document with a surrogate key ``row``, so ids may be null or duplicated.
    Rows with a null id are excluded from duplicate detection. Null text and a null ``part`` are
    treated as empty strings, and long text is never truncated. Other columns are read only by the
    measures.
    """
    measures = (
        doc_filter.measure.alias(f"measure_{i}")
        for i, doc_filter in enumerate(filters.values())
    )
    part_name = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    measured = store_result(
        assign_sparse_ids(docs.select("doc_id", part_name, *measures), "row")
    )
    failing_ids = {}
    for i, (name, doc_filter) in enumerate(filters.items()):
        filter_input = measured.selectExpr("row", "doc_id", f"measure_{i} AS measure")
        failing_ids[name] = store_result(
            doc_filter.failing(filter_input).select("row", "doc_id")
        )
    return FilterFailures(measured.select("row", "doc_id", "part"), failing_ids)


def audit_filters(
    failures: FilterFailures,
    labels: DataFrame,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, for all orders by default.

    Each metric counts documents within the part:

    - ``kept``: remaining after the step. ``removed``: removed by the step's ``filter``.
    - ``redundant``: failing that filter, but already removed by an earlier step.
    - ``unique_fails``: failing only that filter.
    - ``good_lost``, ``toxic_lost``: removed by the step, with ``quality`` or ``toxic`` equal to 1
      in any of their ``labels``.
    - ``shapley``: removed by the filter, summed over the orders. With all permutations, this is the
      number of orders times the filter's Shapley value for the removed document count.

    Zero counts are included. Empty input has no parts and returns no rows.
    """
    filter_bits = {name: 1 << i for i, name in enumerate(failures.failing)}
    if orders is None and len(filter_bits) > MAX_PERMUTED_FILTERS:
        raise ValueError(
            f"name the orders to audit; {len(filter_bits)} filters have too many"
        )
    steps = [
        {
            "filter_order": separator.join(order),
            "step": position + 1,
            "filter": name,
            "prefix": sum(filter_bits[earlier] for earlier in order[:position]),
            "bit": filter_bits[name],
        }
        for order in (permutations(filter_bits) if orders is None else orders)
        for position, name in enumerate(order)
    ]
    if any(step["prefix"] & step["bit"] for step in steps):
        raise ValueError("an order names a filter twice")
    full_mask = sum(filter_bits.values())
    step_keys = {(step["prefix"], step["bit"]) for step in steps}
    step_keys |= {(full_mask - bit, bit) for bit in filter_bits.values()}

    counts = _count_step_outcomes(failures, labels, filter_bits, sorted(step_keys))
    entries = F.collect_list(
        F.struct(F.struct("prefix", "bit"), F.struct(*_COUNT_COLUMNS))
    )
    counts_by_part = counts.groupBy("part").agg(
        F.map_from_entries(entries).alias("counts")
    )
    steps_array = F.from_json(
        F.lit(json.dumps(steps)), f"array<struct<{_STEP_SCHEMA}>>"
    )

    def lookup_sql(metric: str, prefix: str = "prefix", bit: str = "bit") -> str:
        key = f"named_struct('prefix', bigint({prefix}), 'bit', bigint({bit}))"
        return f"coalesce(try_element_at(counts, {key}).{metric}, 0L)"

    report = counts_by_part.select("*", F.inline(steps_array)).selectExpr(
        "part",
        "filter_order",
        "step",
        f"{lookup_sql('kept', 'NULL', '0')} + {lookup_sql('kept', 'prefix + bit', '0')} AS kept",
        f"{lookup_sql('removed')} AS removed",
        f"{lookup_sql('redundant')} AS redundant",
        f"{lookup_sql('removed', f'{full_mask} - bit')} AS unique_fails",
        f"{lookup_sql('good_lost')} AS good_lost",
        f"{lookup_sql('toxic_lost')} AS toxic_lost",
        "filter",
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return report.select(*report.columns[:-1], shapley.alias("shapley"), "filter")


def _count_step_outcomes(
    failures: FilterFailures,
    labels: DataFrame,
    filter_bits: Mapping[str, int],
    step_keys: Sequence[tuple[int, int]],
) -> DataFrame:
    """Count, per ``part``, the outcomes of applying filter ``bit`` after the filters in ``prefix``.

    Survivors are counted under bit 0. Documents that pass every filter survive every prefix, so
    they are counted once, under a null prefix. The rest are shuffled before exploding by prefix.
    """
    failed = union_all(
        ids.selectExpr("row AS failed_row", f"{filter_bits[name]}L AS failed_bit")
        for name, ids in failures.failing.items()
    )
    failed, same_row = prevent_broadcast(failed.repartition("failed_row")), F.expr(
        "row = failed_row"
    )
    fails_prefix = same_row & F.expr("prefix & failed_bit != 0")
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    clean_docs = failures.documents.join(failed, same_row, "left_anti")
    flagged_docs = failures.documents.join(failed, same_row, "left_semi")
    flagged_docs = store_result(
        flagged_docs.join(prevent_broadcast(doc_labels), "doc_id", "left").drop(
            "doc_id"
        )
    )

    def explode_prefixes(prefixes: Iterable[int]) -> Column:
        return F.explode(F.lit(sorted(prefixes)).cast("array<bigint>")).alias("prefix")

    prefix_after_step = explode_prefixes({prefix + bit for prefix, bit in step_keys})
    survivors = flagged_docs.repartition("row").select("*", prefix_after_step)
    survivors = survivors.join(failed, fails_prefix, "left_anti")
    doc_failures = union_all(
        flagged_docs.join(prevent_broadcast(ids), "row", "left_semi").selectExpr(
            "*", f"{filter_bits[name]}L AS bit"
        )
        for name, ids in failures.failing.items()
    )
    candidates = doc_failures.repartition("row").select(
        "*", explode_prefixes({prefix for prefix, _ in step_keys})
    )
    candidates = candidates.filter("prefix & bit = 0")
    removed, redundant = (
        candidates.join(failed, fails_prefix, how) for how in ("anti", "semi")
    )
    group_keys = ("part", "prefix", "bit")
    loss_exprs = ("good AS good_lost", "toxic AS toxic_lost")
    outcomes = (
        clean_docs.selectExpr("part", "0L AS bit", "true AS kept"),
        survivors.selectExpr("part", "prefix", "0L AS bit", "true AS kept"),
        removed.selectExpr(*group_keys, "true AS removed", *loss_exprs),
        redundant.selectExpr(*group_keys, "true AS redundant"),
    )
    totals = (F.count_if(name).alias(name) for name in _COUNT_COLUMNS)
    return union_all(outcomes, fill=True).groupBy(*group_keys).agg(*totals)


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _words() -> Column:
    return F.array_remove(F.split(_text_or_empty(), r"[\x20\x09-\x0D]"), "")
