"""Load manually entered entries and links into the stored catalog, and build its views."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.errors import PublishError, SchemaError
from springshed.functions.cleansing import first_matching_label
from springshed.operators.conform import any_exceeds_width
from springshed.operators.ids import assign_sequential_ids, next_id
from springshed.operators.joins import join_null_safe, union_all
from springshed.session import create_empty_df
from springshed.sources.reader import SourceLike, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Release, Store

CATALOG_DATASET = "lineage_catalog"

# The tiers from upstream to downstream, an entry's name columns, and the maximum name length.
TIERS = ("legacy", "hosted", "derived")
NAME_COLUMNS = ("owner_name", "table_name", "column_name")
NAME_WIDTH = 30

DESCRIPTION_COLUMNS = ("description", "comments")

LOADED = "loaded"
DELETED_ENTRIES_TABLE = "deleted_entries"
NATURAL_KEY = ["tier", *NAME_COLUMNS]
LINK_KEY = ["from_catalog_id", "to_catalog_id"]
_LINKS_SCHEMA = "from_catalog_id bigint, to_catalog_id bigint, comments string"
_ENTRIES_SCHEMA = """catalog_id bigint, owner_name string, table_name string, column_name string,
                     description string, comments string"""


def uppercase_names(entries: DataFrame) -> DataFrame:
    """Normalize the name columns to upper case, the form in which the catalog compares them."""
    return entries.withColumns({name: F.upper(name) for name in NAME_COLUMNS})


def lineage_catalog_load(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load column entries and their links into the catalog, and report each entry's outcome."""
    source = open_source(spark, source)
    _reject_supplied_catalog_ids(source.found_schema("catalog_columns").names)
    entries = source.table("catalog_columns")
    links = source.table("catalog_links")
    return load_catalog(Store(spark, target), entries, links)


def lineage_catalog_reports(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Load the catalog incrementally by tier, and list the resulting mappings and gaps.

    Legacy and hosted entries are loaded first and derived entries in a second load, matching the
    order in which they become known during a migration.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    for tiers in (TIERS[:-1], TIERS):
        entries = source.table("catalog_columns", F.col("tier").isin(*tiers))
        load_catalog(store, entries, source.table("catalog_links"))
    views = [
        view.withColumns({"hop": F.lit(hop), "report": F.lit(report)})
        for (hop, report), view in build_catalog_views(
            store.require(CATALOG_DATASET)
        ).items()
    ]
    sides = ("from", "to")
    return union_all(views, fill=True).select(
        "hop",
        "report",
        *(f"{side}_{name}" for side in sides for name in ("owner", "table", "column")),
        *LINK_KEY,
        *(f"{side}_{name}" for side in sides for name in ("description", "comments")),
        "mapping_comments",
    )


def read_entries(catalog: Release) -> DataFrame:
    """Read the entries of all three tiers, adding a ``tier`` column."""
    return union_all(
        catalog.read(f"{tier}_columns", _ENTRIES_SCHEMA).withColumn("tier", F.lit(tier))
        for tier in TIERS
    )


def read_links(catalog: Release) -> DataFrame:
    return catalog.read("links", _LINKS_SCHEMA)


def read_deleted_entries(catalog: Release) -> DataFrame:
    """Read the entries deleted by edits, which are retained so that their ids are never reused."""
    schema = f"{_ENTRIES_SCHEMA}, tier string"
    if DELETED_ENTRIES_TABLE not in catalog.tables():
        return create_empty_df(catalog.folder.spark, schema)
    return catalog.read(DELETED_ENTRIES_TABLE, schema)


def next_catalog_id(catalog: Release) -> int:
    return next_id(
        read_entries(catalog).unionByName(read_deleted_entries(catalog)), "catalog_id"
    )


def publish_catalog(
    store: Store,
    entries: DataFrame,
    tables: Mapping[str, DataFrame],
    based_on: Release | None,
) -> None:
    """Atomically publish one entry table per tier plus ``tables``, and register the six views."""
    columns = ["catalog_id", *NAME_COLUMNS, *DESCRIPTION_COLUMNS]
    tier_tables = {
        f"{tier}_columns": entries.filter(f"tier = '{tier}'").select(columns)
        for tier in TIERS
    }
    with store.publish(CATALOG_DATASET) as release:
        if release.number != (based_on.number if based_on else 0) + 1:
            raise PublishError(
                f"another job published {CATALOG_DATASET} in the meantime"
            )
        release.write_all({**tier_tables, **tables})
    for (hop, report), view in build_catalog_views(release).items():
        view.createOrReplaceTempView(f"catalog_{hop}_{report}")


def build_catalog_views(catalog: Release) -> dict[tuple[str, str], DataFrame]:
    """Build the six views of a stored catalog, exposed in SQL as ``catalog_<hop>_<report>``.

    A hop is a pair of adjacent tiers. ``mapping`` lists the links between them, ``no_target`` the
    upstream entries without such a link, and ``no_source`` the downstream entries without one.
    """

    def read_prefixed_entries(tier: str, prefix: str) -> DataFrame:
        entries = catalog.read(f"{tier}_columns", _ENTRIES_SCHEMA)
        return entries.toDF(
            *(f"{prefix}_{name.removesuffix('_name')}" for name in entries.columns)
        )

    def find_unlinked(entries: DataFrame, key: str, hop_links: DataFrame) -> DataFrame:
        return entries.join(hop_links.select(key).distinct(), key, "left_anti")

    links = read_links(catalog).withColumnRenamed("comments", "mapping_comments")
    (from_id, to_id), views = LINK_KEY, {}
    for tier, next_tier in pairwise(TIERS):
        hop = f"{tier}_{next_tier}"
        upstream = read_prefixed_entries(tier, "from")
        downstream = read_prefixed_entries(next_tier, "to")
        views[hop, "mapping"] = links.join(upstream, from_id).join(downstream, to_id)
        views[hop, "no_target"] = find_unlinked(
            upstream, from_id, links.join(downstream, to_id)
        )
        views[hop, "no_source"] = find_unlinked(
            downstream, to_id, links.join(upstream, from_id)
        )
    return views


def load_catalog(store: Store, entries: DataFrame, links: DataFrame) -> DataFrame:
    """Atomically add new entries and links to the catalog, and return each entry's outcome.

    Entries are deduplicated by tier and names, keeping the lowest ``id``. Entries already in the
    catalog keep their stored row and ``catalog_id``. Rejected rows are published alongside the
    catalog with the reason, as ``refused_entries`` and ``refused_links``. Afterwards the views from
    :func:`build_catalog_views` reflect all loads so far.
    """
    _reject_supplied_catalog_ids(entries.columns)
    current_release = store.current(CATALOG_DATASET)
    classified = materialize(
        _classify_entries(uppercase_names(entries), current_release)
    )
    resolved_links = materialize(_resolve_link_ids(links, classified))
    valid_links = resolved_links.filter("reason IS NULL")

    all_entries = classified.filter("is_new").select(
        "catalog_id", *NATURAL_KEY, *DESCRIPTION_COLUMNS
    )
    tables = {
        "links": valid_links.groupBy(LINK_KEY).agg(F.min("comments").alias("comments"))
    }
    if current_release:
        new_links = tables["links"].join(
            read_links(current_release), LINK_KEY, "left_anti"
        )
        tables["links"] = read_links(current_release).unionByName(new_links)
        tables[DELETED_ENTRIES_TABLE] = read_deleted_entries(current_release)
        all_entries = read_entries(current_release).unionByName(all_entries)
    tables["refused_entries"] = classified.filter(F.col("outcome") != LOADED).select(
        *entries.columns, F.col("outcome").alias("reason")
    )
    tables["refused_links"] = resolved_links.filter("reason IS NOT NULL").select(
        *links.columns, "reason"
    )
    publish_catalog(store, all_entries, tables, based_on=current_release)

    out_degrees = valid_links.groupBy(F.col("from_id").alias("id")).agg(
        F.count_distinct("to_id").alias("fed")
    )
    return classified.join(out_degrees, "id", "left").select(
        "id",
        *NATURAL_KEY,
        "outcome",
        "catalog_id",
        F.zeroifnull("fed").alias("links_out"),
    )


def _reject_supplied_catalog_ids(columns: list[str]) -> None:
    if "catalog_id" in map(str.lower, columns):
        raise SchemaError(
            "catalog_id is assigned by the catalog and must not be supplied"
        )


def _classify_entries(entries: DataFrame, current_release: Release | None) -> DataFrame:
    """Add the ``outcome``, ``catalog_id`` and ``is_new`` columns to each entry."""
    error_conditions = {
        "bad tier": F.col("tier").isNull() | ~F.col("tier").isin(*TIERS),
        "too long": any_exceeds_width(dict.fromkeys(NAME_COLUMNS, NAME_WIDTH)),
    }
    valid_entries = entries.filter(first_matching_label(error_conditions).isNull())
    deduplicated = valid_entries.groupBy(NATURAL_KEY).agg(F.min("id").alias("id"))
    id_mappings, start_id = [], 1
    if current_release:
        existing = read_entries(current_release).drop(*DESCRIPTION_COLUMNS)
        matched = join_null_safe(deduplicated, existing, NATURAL_KEY)
        id_mappings.append(matched.selectExpr("id", "catalog_id", "false AS is_new"))
        deduplicated = join_null_safe(deduplicated, existing, NATURAL_KEY, "left_anti")
        start_id = next_catalog_id(current_release)
    new_ids = assign_sequential_ids(
        deduplicated.select("id"), ["id"], "catalog_id", start_id
    )
    id_mappings.append(new_ids.withColumn("is_new", F.lit(True)))
    outcome = first_matching_label(
        {**error_conditions, "duplicate": F.col("catalog_id").isNull()}, default=LOADED
    )
    return entries.join(union_all(id_mappings), "id", "left").withColumn(
        "outcome", outcome
    )


def _resolve_link_ids(links: DataFrame, classified_entries: DataFrame) -> DataFrame:
    """Add the catalog ids of each link's endpoints, or a rejection ``reason``."""
    endpoints = classified_entries.select("id", "catalog_id", "outcome")
    for side in ("from", "to"):
        prefixed = endpoints.toDF(*(f"{side}_{name}" for name in endpoints.columns))
        links = links.join(prefixed, f"{side}_id", "left")
    rejection_rules = {
        "null end": F.expr("from_id IS NULL OR to_id IS NULL"),
        "unknown end": F.expr("from_outcome IS NULL OR to_outcome IS NULL"),
        "refused end": F.expr("from_catalog_id IS NULL OR to_catalog_id IS NULL"),
    }
    return links.withColumn("reason", first_matching_label(rejection_rules))
