"""Apply a change set to the stored catalog, checking key constraints against the final state.

A change set is a table of entry edits and a table of link edits. Each row has an ``action``:

- ``add`` creates an entry from ``tier``, the three names, ``description`` and ``comments``. It may
  have a negative ``entry_id``, a temporary id that new links in the same change set can reference.
- ``rename`` updates the names, and ``reword`` the ``description`` and ``comments``, of the entry
  whose catalog id is ``entry_id``. Omitted columns stay unchanged; a null overwrites the value.
- ``delete`` removes that entry, provided that none of its links remains.
- For links, ``add`` and ``remove`` take ``from_catalog_id``, ``to_catalog_id`` and ``comments``.

All edits apply at once, so names may be swapped or rotated in a cycle. When edits conflict, the
earlier row takes precedence.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from springshed.functions.cleansing import first_matching_label
from springshed.operators.conform import any_exceeds_width
from springshed.operators.graph import with_components
from springshed.operators.ids import assign_sequential_ids, assign_sparse_ids
from springshed.operators.joins import join_null_safe, join_skewed, union_all
from springshed.plans.lineage import catalog
from springshed.plans.lineage.catalog import (
    CATALOG_DATASET,
    LINK_KEY,
    NAME_COLUMNS,
    NATURAL_KEY,
    TIERS,
    DESCRIPTION_COLUMNS,
)
from springshed.session import create_empty_df, map_concurrently
from springshed.sources.reader import blanks_as_null
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

ENTRY_EDIT_SCHEMA = """action string, entry_id bigint, catalog_id bigint, tier string, owner_name string,
                 table_name string, column_name string, description string, comments string"""
LINK_EDIT_SCHEMA = (
    "action string, from_catalog_id bigint, to_catalog_id bigint, comments string"
)

# Maps each entry action to its outcome label.
ENTRY_ACTION_OUTCOMES = {
    "add": "added",
    "rename": "renamed",
    "reword": "reworded",
    "delete": "deleted",
}


def apply_catalog_edits(
    spark: SparkSession,
    target: str,
    *,
    entry_edits: str | None = None,
    link_edits: str | None = None,
) -> DataFrame:
    """Apply a change set to the target's lineage catalog, and report each entry edit's outcome.

    ``entry_edits`` and ``link_edits`` are paths to Parquet tables, or to CSV files with a header.
    """

    def read_edits(path: str) -> DataFrame:
        if path.endswith(".csv"):
            return spark.read.csv(
                path, header=True, multiLine=True, escape='"', mode="FAILFAST"
            )
        return spark.read.parquet(path)

    edit_tables = (
        read_edits(path) if path else None for path in (entry_edits, link_edits)
    )
    return edit_catalog(Store(spark, target), *edit_tables)


def edit_catalog(
    store: Store,
    entry_edits: DataFrame | None = None,
    link_edits: DataFrame | None = None,
) -> DataFrame:
    """Atomically publish the edited catalog, and return each entry edit with its ``outcome``.

    New names are upper-cased. Entries keep their ``catalog_id``, and the ids of deleted entries are
    never reused. Rejected edits have no effect, and are published alongside the catalog with their
    ``reason``, as ``refused_entry_edits`` and ``refused_link_edits``.
    """
    current_release = store.require(CATALOG_DATASET)
    entries = catalog.read_entries(current_release)
    links = catalog.read_links(current_release)
    input_columns = (
        [] if entry_edits is None else [*map(str.lower, entry_edits.columns)]
    )
    entry_edits, link_edits = map_concurrently(
        store.spark,
        lambda args: _materialize_numbered_edits(store.spark, *args),
        [(entry_edits, ENTRY_EDIT_SCHEMA), (link_edits, LINK_EDIT_SCHEMA)],
    )
    remaining_links = links.join(
        link_edits.filter("action = 'remove'"), LINK_KEY, "left_anti"
    )
    checked_edits = materialize(
        _validate_entry_edits(entry_edits, input_columns, entries, remaining_links)
    )
    checked_edits = materialize(_reject_conflicting_edits(checked_edits))
    checked_edits = materialize(_reject_name_collisions(checked_edits, entries))
    valid_edits = checked_edits.filter("reason IS NULL").drop("catalog_id")
    start_id = catalog.next_catalog_id(current_release)
    added = assign_sequential_ids(
        valid_edits.filter("action = 'add'"), ["edit_no"], "catalog_id", start_id
    )
    deleted = valid_edits.filter("action = 'delete'").withColumnRenamed(
        "entry_id", "catalog_id"
    )

    retained_entries = _apply_entry_updates(
        entries.join(deleted, "catalog_id", "left_anti"), valid_edits
    )
    final_entries = materialize(
        retained_entries.unionByName(added.select(entries.columns))
    )
    checked_link_edits = materialize(
        _validate_link_edits(link_edits, links, remaining_links, final_entries, added)
    )
    new_links = checked_link_edits.filter("action = 'add' AND reason IS NULL")
    tables = {
        "links": remaining_links.unionByName(new_links.select(links.columns)),
        catalog.DELETED_ENTRIES_TABLE: catalog.read_deleted_entries(
            current_release
        ).unionByName(deleted.select(entries.columns)),
        "refused_entry_edits": _get_rejected_edits(entry_edits, checked_edits),
        "refused_link_edits": _get_rejected_edits(link_edits, checked_link_edits),
    }
    catalog.publish_catalog(store, final_entries, tables, based_on=current_release)

    outcome_conditions = {
        outcome: F.col("action") == action
        for action, outcome in ENTRY_ACTION_OUTCOMES.items()
    }
    outcome = first_matching_label(
        {"unchanged": F.expr("action = 'rename' AND NOT claims"), **outcome_conditions}
    )
    rejected_outcome = F.when(
        F.isnotnull("reason"), F.concat_ws(" ", "action", F.lit("refused"))
    )
    return checked_edits.withColumn(
        "outcome", F.coalesce(rejected_outcome, outcome)
    ).drop("claims")


def _materialize_numbered_edits(
    spark: SparkSession, edits: DataFrame | None, schema: str
) -> DataFrame:
    """Conform the edits to ``schema`` and materialize them with an ``edit_no`` in row order."""
    empty_df = create_empty_df(spark, schema)
    padded = (
        empty_df
        if edits is None
        else union_all([edits, empty_df.drop(*edits.columns)], fill=True)
    )
    typed = padded.select(
        *(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )
    return materialize(assign_sparse_ids(blanks_as_null(typed), "edit_no"))


def _with_rejection_reason(
    edits: DataFrame, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    return edits.withColumn(
        "reason", F.coalesce("reason", first_matching_label(rejection_rules))
    )


def _get_rejected_edits(edits: DataFrame, checked_edits: DataFrame) -> DataFrame:
    return edits.join(checked_edits.select("edit_no", "reason").dropna(), "edit_no")


def _validate_entry_edits(
    edits: DataFrame, input_columns: Sequence[str], entries: DataFrame, links: DataFrame
) -> DataFrame:
    """Validate each edit on its own, returning the resulting entry and any rejection ``reason``.

    ``claims`` is true if the edit adds an entry or changes an existing entry's names.
    """
    existing = entries.select(
        F.col("catalog_id").alias("entry_id"), F.struct("*").alias("old")
    )
    linked_ids = links.select(
        F.explode(F.array(*LINK_KEY)).alias("entry_id")
    ).distinct()
    existing = existing.join(
        linked_ids.withColumn("is_linked", F.lit(True)), "entry_id", "left"
    )
    action = F.col("action")
    is_new = F.col("action") == "add"
    new_values = {"tier": F.coalesce("tier", "old.tier")}
    for update_action, columns in (
        ("rename", NAME_COLUMNS),
        ("reword", DESCRIPTION_COLUMNS),
    ):
        for name in columns:
            is_set = (
                action.isin("add", update_action) if name in input_columns else is_new
            )
            new_values[name] = F.when(is_set, F.col(name)).otherwise(
                F.col(f"old.{name}")
            )
    rejection_rules = {
        "unknown action": action.isNull() | ~action.isin(*ENTRY_ACTION_OUTCOMES),
        "sets catalog_id": is_new & F.expr("catalog_id IS NOT NULL OR entry_id >= 0"),
        "changes catalog_id": F.expr("catalog_id != entry_id"),
        "unknown entry": ~is_new & F.isnull("old"),
        "bad tier": F.expr("tier IS NULL OR tier != old.tier")
        | ~F.col("tier").isin(*TIERS),
        "too long": any_exceeds_width(dict.fromkeys(NAME_COLUMNS, catalog.NAME_WIDTH)),
        "still linked": (action == "delete") & F.col("is_linked"),
    }
    names_unchanged = F.expr(
        " AND ".join(f"{name} <=> old.{name}" for name in NAME_COLUMNS)
    )
    merged = join_skewed(
        catalog.uppercase_names(edits), existing, ["entry_id"], "left"
    ).withColumns(new_values)
    result_columns = first_matching_label(rejection_rules).alias("reason"), (
        is_new | ~names_unchanged
    ).alias("claims")
    return merged.select(*edits.columns, *result_columns)


def _reject_conflicting_edits(edits: DataFrame) -> DataFrame:
    """Reject all but the first edit per entry and action, and other edits to a deleted entry."""
    valid_edits = edits.filter("reason IS NULL AND entry_id IS NOT NULL")
    action_conditions = {
        f"{action}_no": F.col("action") == action for action in ENTRY_ACTION_OUTCOMES
    }
    first_edits = valid_edits.groupBy("entry_id").agg(
        *(
            F.min(F.when(condition, F.col("edit_no"))).alias(name)
            for name, condition in action_conditions.items()
        )
    )
    first_edit_no = F.coalesce(
        *(
            F.when(condition, F.col(name))
            for name, condition in action_conditions.items()
        )
    )
    edit_no = F.col("edit_no")
    joined = join_skewed(edits, first_edits, ["entry_id"], "left")
    rejection_rules = {
        "repeated": edit_no != first_edit_no,
        "entry deleted": edit_no != F.col("delete_no"),
    }
    return _with_rejection_reason(joined, rejection_rules).select(edits.columns)


def _reject_name_collisions(edits: DataFrame, entries: DataFrame) -> DataFrame:
    """Reject edits that would duplicate another entry's natural key in the final state.

    The first edit to claim a key depends on the key's current entry being renamed or deleted. Keys
    are unique, so these dependencies form chains and cycles. A cycle is accepted, and a chain is
    accepted or rejected as a whole with the edit at its head. Both are found as connected
    components, which takes few iterations regardless of their length.
    """
    valid_edits = edits.filter("reason IS NULL")
    first_claims = (
        valid_edits.filter("claims")
        .groupBy(NATURAL_KEY)
        .agg(
            F.min("edit_no").alias("edit_no"),
            F.min_by("entry_id", "edit_no").alias("entry_id"),
        )
    )
    renamed_or_deleted = union_all(
        [
            first_claims.selectExpr(
                "entry_id AS holder", "true AS leaves", "edit_no AS awaited"
            ),
            valid_edits.filter("action = 'delete'").selectExpr(
                "entry_id AS holder", "true AS leaves"
            ),
        ],
        fill=True,
    )
    existing_keys = entries.selectExpr(*NATURAL_KEY, "catalog_id AS holder")
    existing_keys = existing_keys.join(renamed_or_deleted, "holder", "left")
    dependencies = materialize(
        join_null_safe(first_claims, existing_keys, NATURAL_KEY, "left").selectExpr(
            "edit_no", "awaited", "holder IS NOT NULL AND leaves IS NULL AS is_blocked"
        )
    )
    components = with_components(
        dependencies, "edit_no", dependencies.dropna().toDF("a", "b", "is_blocked")
    )
    blocked_components = components.filter("is_blocked").select("component")
    accepted_claims = join_skewed(
        components, blocked_components, ["component"], "left_anti"
    )
    flagged_edits = edits.join(
        accepted_claims.selectExpr("edit_no", "true AS granted"), "edit_no", "left"
    )
    rejection_rules = {"name taken": F.col("claims") & F.isnull("granted")}
    return _with_rejection_reason(flagged_edits, rejection_rules).select(edits.columns)


def _apply_entry_updates(entries: DataFrame, valid_edits: DataFrame) -> DataFrame:
    for action, columns in (("rename", NAME_COLUMNS), ("reword", DESCRIPTION_COLUMNS)):
        action_edits = valid_edits.filter(F.col("action") == action)
        updates = action_edits.select(
            F.col("entry_id").alias("catalog_id"), F.struct(*columns).alias("new")
        )
        new_values = {
            name: F.coalesce("new", F.struct(*columns))[name] for name in columns
        }
        entries = (
            entries.join(updates, "catalog_id", "left")
            .withColumns(new_values)
            .drop("new")
        )
    return entries


def _validate_link_edits(
    edits: DataFrame,
    links: DataFrame,
    remaining_links: DataFrame,
    final_entries: DataFrame,
    added_entries: DataFrame,
) -> DataFrame:
    """Resolve each link edit's endpoints to final catalog ids, and add any rejection ``reason``."""
    temp_id_mapping = added_entries.select("entry_id", "catalog_id").dropna()
    id_mapping = final_entries.selectExpr("catalog_id AS entry_id", "catalog_id").union(
        temp_id_mapping
    )
    first_edits = edits.groupBy("action", *LINK_KEY).agg(
        F.min("edit_no").alias("edit_no")
    )
    joined = edits.join(
        first_edits.selectExpr("edit_no", "true AS is_first"), "edit_no", "left"
    )
    for table, flag_column in ((links, "was_stored"), (remaining_links, "remains")):
        flagged_links = table.selectExpr(*LINK_KEY, f"true AS {flag_column}")
        joined = join_skewed(joined, flagged_links, LINK_KEY, "left")
    for id_column in LINK_KEY:
        joined = joined.join(id_mapping.toDF(id_column, "final_id"), id_column, "left")
        joined = joined.drop(id_column).withColumnRenamed("final_id", id_column)
    rejection_rules = {
        "unknown action": "action IS NULL OR action NOT IN ('add', 'remove')",
        "unknown link": "action = 'remove' AND was_stored IS NULL",
        "missing end": "action = 'add' AND from_catalog_id + to_catalog_id IS NULL",
        "exists already": "action = 'add' AND remains",
        "repeated": "is_first IS NULL",
    }
    reason = first_matching_label(
        {label: F.expr(condition) for label, condition in rejection_rules.items()}
    )
    return joined.select(*edits.columns, reason.alias("reason"))
