"""SQL predicates that partition a table into ranges of similar row count, even with skewed keys.

Rows are ordered by their integer key columns, nulls first. The source engine computes a histogram
of the first column, and oversized bins are subdivided recursively. A single value with too many
rows is split on the next column. Only aggregates are fetched from the source, and the queries need
no SQL features beyond FLOOR and GROUP BY.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

# A stratum holds at most 1/_STRATA_PER_RANGE of a range's rows, which bounds skew between ranges.
_STRATA_PER_RANGE = 4
_BINS_PER_STRATUM = 4

QueryRunner = Callable[[str], Sequence[Sequence]]
Key = tuple[int | None, ...]


class KeyRange(NamedTuple):
    condition: str
    row_count: int


def compute_key_ranges(
    run_query: QueryRunner, table: str, columns: Sequence[str], count: int
) -> list[KeyRange]:
    """Return at most ``count`` key ranges. Every row, even one inserted later, matches exactly one.

    ``run_query`` executes a SQL query and returns its rows. Rows with equal values in all
    ``columns`` fall in the same range.
    """
    ((total_rows,),) = _to_integer_keys(
        run_query(f"SELECT COUNT(*) AS n_rows FROM {table}")
    )
    max_stratum_rows = max(total_rows / count / _STRATA_PER_RANGE, 1)
    start_keys, row_counts = {}, Counter()
    for start_key, n_rows in (
        _iter_strata(run_query, table, columns, max_stratum_rows, ())
        if total_rows
        else ()
    ):
        range_index = min(
            int((row_counts.total() + n_rows / 2) * count / total_rows), count - 1
        )
        start_keys.setdefault(range_index, start_key)
        row_counts[range_index] += n_rows
    boundaries = [
        "1 = 0",
        *(
            _before_key_predicate(columns, start_key)
            for start_key in [*start_keys.values()][1:]
        ),
        "1 = 1",
    ]
    conditions = (
        f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(boundaries)
    )
    return list(map(KeyRange, conditions, row_counts.values() or [0]))


def _iter_strata(
    run_query: QueryRunner,
    table: str,
    columns: Sequence[str],
    max_rows: float,
    key_prefix: Key,
) -> Iterator[tuple[Key, int]]:
    """Yield the start key and row count of each stratum under ``key_prefix``, in key order."""
    column = columns[len(key_prefix)]
    from_where = f"FROM {table} WHERE {' AND '.join(['1 = 1', *map(_null_safe_equal_predicate, columns, key_prefix)])}"
    aggregates = (
        f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT({column}) AS n_keys"
    )
    ((*non_null_stats, n_rows),) = _to_integer_keys(
        run_query(f"SELECT {aggregates}, COUNT(*) AS n_rows {from_where}")
    )
    pending_bins = [non_null_stats, (None, None, n_rows - non_null_stats[2])]
    while pending_bins:
        min_key, max_key, n_rows = pending_bins.pop()
        if n_rows > max_rows and min_key != max_key:
            bin_width = (max_key - min_key) // ceil(
                _BINS_PER_STRATUM * n_rows / max_rows
            ) + 1
            # Compute offsets from the midpoint so that the subtraction cannot overflow.
            bin_expr = f"FLOOR(({column} - ({(min_key + max_key + 1) // 2})) / {bin_width}) AS bin_no"
            subquery = f"SELECT {column}, {bin_expr} {from_where} AND {column} BETWEEN {min_key} AND {max_key}"
            bins = run_query(
                f"SELECT {aggregates} FROM ({subquery}) binned GROUP BY bin_no"
            )
            pending_bins += sorted(_to_integer_keys(bins), reverse=True)
        elif n_rows > max_rows and column != columns[-1]:
            yield from _iter_strata(
                run_query, table, columns, max_rows, (*key_prefix, min_key)
            )
        elif n_rows:
            yield (*key_prefix, min_key), n_rows


def _before_key_predicate(columns: Sequence[str], key: Key) -> str:
    """Build a predicate for rows that sort before ``key``. It is never null, so negation is safe."""
    return " OR ".join(
        " AND ".join(
            [
                *map(_null_safe_equal_predicate, columns, key[:i]),
                f"({column} IS NULL OR {column} < {value})",
            ]
        )
        for i, (column, value) in enumerate(zip(columns, key))
        if value is not None
    )


def _null_safe_equal_predicate(column: str, value: int | None) -> str:
    return f"{column} IS NULL" if value is None else f"{column} = {value}"


def _to_integer_keys(rows: Sequence[Sequence]) -> list[Key]:
    """Cast non-null values to ``int``, since some databases return integers as decimals."""
    return [
        tuple(None if value is None else int(value) for value in row) for row in rows
    ]
