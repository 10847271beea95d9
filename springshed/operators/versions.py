"""Build a record version history (SCD Type 2) from the releases of a table.

A version is a maximal run of consecutive releases in which a record is unchanged, using null-safe
equality. Each version has the record's columns plus the following:

- ``version_no``: 1-based version number within the record.
- ``valid_from``: first release, inclusive. ``valid_to``: end release, exclusive; null while current.
- ``ended_by``: ``update`` if the record exists in the ``valid_to`` release, otherwise ``delete``.
- ``changes``: ``field``, ``old_value`` and ``new_value`` for each change from the previous version.
- ``copies``: number of identical rows for the record. A change in this count also starts a version.
- ``is_latest``: whether this is the record's most recent version.

For records that span multiple distinct rows, each distinct row is versioned separately, and
:func:`build_row_set_versions` derives the record-level versions from the row-level ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from springshed.errors import SchemaError
from springshed.functions.cleansing import first_matching_label
from springshed.operators.integrity import find_key_violations, require_no_violations
from springshed.operators.joins import join_null_safe, union_all
from springshed.sources.scratch import materialize

RELEASE_COLUMN = "release"
VERSION_COLUMNS = (
    "version_no",
    "valid_from",
    "valid_to",
    "ended_by",
    "changes",
    "copies",
    "is_latest",
)
_VALIDITY_COLUMNS = VERSION_COLUMNS[:4]


def extend_versions(
    history: DataFrame | None,
    new_rows: DataFrame,
    key: Sequence[str],
    releases: Sequence[int],
) -> DataFrame:
    """Extend ``history`` with the rows of subsequent ``releases`` and return all versions.

    ``new_rows`` must have a ``release`` column. A listed release with no rows is treated as empty.
    Duplicate rows are aggregated before the shuffle, and only the latest existing version of each
    record is shuffled.
    """
    record_columns = [name for name in new_rows.columns if name != RELEASE_COLUMN]
    if conflicts := sorted({*map(str.lower, record_columns)} & {*VERSION_COLUMNS}):
        raise SchemaError(
            f"the history uses the column names {', '.join(conflicts)} itself"
        )
    if history is not None and dict(as_of(history, 0).dtypes) != dict(
        new_rows.drop(RELEASE_COLUMN).dtypes
    ):
        raise SchemaError("the release has other columns than the history")
    window = Window.partitionBy(*key).orderBy("valid_from")
    versions = _find_release_runs(new_rows, record_columns, key, releases)
    fields = [n for n in record_columns if n not in key]
    changes = _diff_fields(fields)
    version_no = F.row_number().over(window)
    if history is not None:
        latest = history.filter("is_latest").fillna({"valid_to": releases[0]})
        versions = _merge_adjacent_versions(
            union_all([latest, versions], fill=True), record_columns, window
        )
        changes = F.coalesce("changes", changes)
        version_no += F.zeroifnull(F.first("version_no").over(window) - 1)
    next_valid_from = F.lead("valid_from").over(window)
    end_conditions = {
        "update": F.col("valid_to") == next_valid_from,
        "delete": F.isnotnull("valid_to"),
    }
    result = (
        versions.withColumn("_before", F.lag(F.struct(*record_columns)).over(window))
        .withColumns({"version_no": version_no, "changes": changes})
        .withColumns(
            {
                "ended_by": first_matching_label(end_conditions),
                "is_latest": F.isnull(next_valid_from),
            }
        )
        .select(*record_columns, *VERSION_COLUMNS)
    )
    return (
        result
        if history is None
        else result.unionByName(history.filter("NOT is_latest"))
    )


def as_of(versions: DataFrame, release: int) -> DataFrame:
    """Return the table snapshot for the latest release at or before ``release``."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > release)
    valid_versions = versions.filter((F.col("valid_from") <= release) & not_expired)
    exploded = valid_versions.withColumn(
        "copies", F.expr("explode(sequence(1, copies))")
    )
    return exploded.drop(*VERSION_COLUMNS)


def build_change_log(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key, ``release``, ``field``, ``old_value`` and ``new_value`` of every change."""
    return versions.select(
        *key, F.col("valid_from").alias(RELEASE_COLUMN), F.inline("changes")
    )


def build_row_set_versions(
    row_versions: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build versions of multi-row records from the versions of their distinct rows.

    A version lasts as long as the record's multiset of rows is unchanged. It has the version number
    and validity columns described above, a ``row_count``, and a sorted ``changed_fields`` array
    (null for the first version). The changed fields come from ``changes``, the output of
    :func:`build_row_set_changes`.

    A record's rows are never collected, so a single record can span a large share of the table.
    """
    window = Window.partitionBy(*key).orderBy(RELEASE_COLUMN)
    next_row_count = F.lead("row_count").over(window)
    end_conditions = {"update": next_row_count > 0, "delete": next_row_count == 0}
    versions = (
        _change_points(row_versions, key)
        .withColumns(
            {
                "valid_to": F.lead(RELEASE_COLUMN).over(window),
                "ended_by": first_matching_label(end_conditions),
            }
        )
        .filter("row_count > 0")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_from": F.col(RELEASE_COLUMN),
            }
        )
    )
    fields_by_release = changes.groupBy(*key, RELEASE_COLUMN).agg(
        F.sort_array(F.collect_set("field")).alias("_named")
    )
    changed_fields = F.when(F.col("version_no") > 1, F.coalesce("_named", F.array()))
    joined = join_null_safe(
        versions, fields_by_release.hint("merge"), [*key, RELEASE_COLUMN], "left"
    )
    return joined.select(
        *key, *_VALIDITY_COLUMNS, "row_count", changed_fields.alias("changed_fields")
    )


def build_row_set_changes(row_versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute the value-level diff between consecutive versions of each multi-row record.

    Each output row has the key, the version's first ``release``, a ``field``, a ``value`` cast to
    string, and ``gained``: the net change in the number of rows with that value (may be negative).
    """
    fields = [
        name for name in row_versions.columns if name not in (*key, *VERSION_COLUMNS)
    ]
    values = F.array(*(F.col(name).cast("string") for name in fields)).cast(
        "array<string>"
    )
    values_by_field = F.map_from_arrays(F.lit(fields).cast("array<string>"), values)
    # Net a deleted record's rows against its rows in the release where it reappears.
    window = Window.partitionBy(*key).orderBy(RELEASE_COLUMN)
    effective_release = F.when(F.col("row_count") > 0, F.col(RELEASE_COLUMN))
    effective_release = effective_release.otherwise(F.lead(RELEASE_COLUMN).over(window))
    diff_release = F.when(F.row_number().over(window) > 1, effective_release).alias(
        "_shown_in"
    )
    change_points = (
        _change_points(row_versions, key)
        .select(*key, RELEASE_COLUMN, diff_release)
        .dropna(subset="_shown_in")
    )
    return (
        join_null_safe(
            _row_count_deltas(row_versions),
            change_points.hint("merge"),
            [*key, RELEASE_COLUMN],
        )
        .select(
            *key,
            "_shown_in",
            "copies",
            F.explode(values_by_field).alias("field", "value"),
        )
        .groupBy(*key, F.col("_shown_in").alias(RELEASE_COLUMN), "field", "value")
        .agg(F.sum("copies").alias("gained"))
        .filter("gained != 0")
    )


def _row_count_deltas(row_versions: DataFrame) -> DataFrame:
    """Return each row with the ``copies`` that a ``release`` added (positive) or removed (negative)."""
    stack_expr = f"stack(2, valid_from, copies, valid_to, -copies) AS ({RELEASE_COLUMN}, _copies)"
    deltas = row_versions.selectExpr("*", stack_expr).dropna(subset=RELEASE_COLUMN)
    return deltas.drop(*VERSION_COLUMNS).withColumnRenamed("_copies", "copies")


def _change_points(row_versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each ``release`` in which a record's rows changed, with the resulting ``row_count``."""
    net_deltas = (
        _row_count_deltas(row_versions)
        .groupBy(*key, RELEASE_COLUMN)
        .agg(F.sum("copies").alias("row_count"))
    )
    cumulative_window = Window.partitionBy(*key).orderBy(RELEASE_COLUMN)
    return net_deltas.withColumn(
        "row_count", F.sum("row_count").over(cumulative_window)
    )


def _find_release_runs(
    df: DataFrame,
    record_columns: Sequence[str],
    key: Sequence[str],
    releases: Sequence[int],
) -> DataFrame:
    """Return each distinct row once per run of consecutive releases with the same ``copies`` count."""
    release_counts = F.array(
        *(F.count_if(F.col(RELEASE_COLUMN) == release) for release in releases)
    )
    distinct_rows = materialize(
        df.groupBy(*record_columns).agg(release_counts.alias("_counts"))
    )
    release_keys = distinct_rows.select(
        *key, F.posexplode("_counts").alias("_place", "copies")
    )
    release_numbers = F.lit(list(releases))
    release_keys = release_keys.filter("copies > 0").withColumn(
        RELEASE_COLUMN, F.get(release_numbers, "_place")
    )
    error_message = (
        f"rows of one release agree in {', '.join(key)} but not in all columns"
    )
    if len(key) < len(record_columns):
        require_no_violations(
            find_key_violations(release_keys, [*key, RELEASE_COLUMN], primary=False),
            error_message,
        )

    boundaries_expr = "filter(sequence(0, size(_counts)), n -> NOT get(_counts, n) <=> get(_counts, n - 1))"
    runs = distinct_rows.selectExpr("*", f"{boundaries_expr} AS _turns").selectExpr(
        "*", "posexplode(_turns) AS (_turn, _place)"
    )
    return runs.select(
        *record_columns,
        F.get(release_numbers, "_place").alias("valid_from"),
        F.get(release_numbers, F.expr("get(_turns, _turn + 1)")).alias("valid_to"),
        F.expr("get(_counts, _place) AS copies"),
    ).filter("copies > 0")


def _merge_adjacent_versions(
    versions: DataFrame, record_columns: Sequence[str], window: Window
) -> DataFrame:
    """Merge the first new version into the stored one if they are adjacent and have equal content."""
    content = F.struct(*record_columns, "copies")
    is_adjacent = F.lag("valid_to").over(window).eqNullSafe(F.col("valid_from"))
    is_continuation = is_adjacent & F.lag(content).over(window).eqNullSafe(content)
    merged_valid_to = F.when(
        F.lead("_continues").over(window), F.lead("valid_to").over(window)
    )
    flagged = versions.withColumn("_continues", is_continuation)
    return flagged.withColumn(
        "valid_to", merged_valid_to.otherwise(F.col("valid_to"))
    ).filter("!_continues")


def _diff_fields(fields: Sequence[str]) -> Column:
    """Diff a row against the ``_before`` struct, sorted by field name; null if ``_before`` is null."""
    diff_exprs = (
        f"""IF(_before.`{name}` <=> `{name}`, NULL, named_struct('field', '{name}',
               'old_value', string(_before.`{name}`), 'new_value', string(`{name}`)))"""
        for name in sorted(fields)
    )
    typed_null = (
        "CAST(NULL AS struct<field: string, old_value: string, new_value: string>)"
    )
    return F.when(
        F.isnotnull("_before"),
        F.array_compact(F.array(*map(F.expr, [typed_null, *diff_exprs]))),
    )
