"""The master layer of environmental resource permit (ERP) sites and its four subsets."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.district import FORESTRY_RULE
from springshed.functions.cleansing import truncate_to_day, nullify_implausible_date
from springshed.operators.joins import (
    in_tiles,
    join_skewed,
    estimate_task_count,
    tile_split_count,
    union_all,
)
from springshed.operators.locate import with_point
from springshed.operators.permit_numbers import with_permit_parts
from springshed.plans import records
from springshed.plans.layers.publishing import RefreshSpec, read_layer, with_xy_columns
from springshed.plans.layers.specs import ERP_SITE, ERP_SITE_SUBSETS
from springshed.sources.reader import Source, SourceLike, explode_struct_array
from springshed.sources.scratch import materialize_lookup
from springshed.sources.store import Store

# Filter column and values for each subset. A site can belong to two subsets, or to none.
SUBSET_RULES = {
    "40a_4": ("rule_code", ["40A-4"]),
    "40a_44": ("rule_description", ["44 ERP General", "44 ERP Individual"]),
    "62_330": ("rule_code", ["62-330"]),
    "forestry": ("rule_description", [FORESTRY_RULE]),
}

_TILE_KEY = ["cur_id", "site_part", "item_part"]
_ITEM_FIELDS = ["item_number", "item_type", "item_stage", "review_date"]


def erp_site_rows(source: Source, old_rules: bool = False) -> DataFrame:
    """Build every distinct combination of ERP site, party and compliance item for each project.

    The three inputs are filtered to ERP projects and deduplicated, and site points are computed,
    before the join fans out. The much larger result is therefore already distinct and is never
    shuffled. Projects with many sites or items are salted into tiles to balance output across tasks.
    """
    sizes_df = materialize_lookup(_estimate_project_sizes(source))
    n_tasks = estimate_task_count(
        source.spark, sizes_df.agg(F.sum("n_rows")).first()[0] or 0
    )
    projects_df = sizes_df.select(*_TILE_KEY)
    split_into_tiles = partial(in_tiles, key="cur_id", n_tasks=n_tasks)
    sites_df = _sites(source, projects_df, old_rules)
    items_df = _compliance_items(source, projects_df)
    items_df = items_df.unionByName(
        sizes_df.filter("n_items = 0").select(*_TILE_KEY), allowMissingColumns=True
    )
    parties_df = _project_parties(source, projects_df)
    joined_df = (
        split_into_tiles(sites_df, cuts={"site_part": ["site_id"], "item_part": []})
        .join(
            split_into_tiles(parties_df, cuts={"site_part": [], "item_part": []}),
            _TILE_KEY,
        )
        .join(
            split_into_tiles(
                items_df, cuts={"site_part": [], "item_part": _ITEM_FIELDS}
            ),
            _TILE_KEY,
        )
    )
    return joined_df.drop("site_part", "item_part").withColumnRenamed(
        "cur_id", "permit_number"
    )


def _estimate_project_sizes(source: Source) -> DataFrame:
    """Return the maximum output row count and tile split counts for each ERP project with sites."""
    n_parties = F.greatest(F.array_size("parties"), F.lit(1))
    count_dfs = (
        records.get_erp_projects(source).select("cur_id", n_parties.alias("parties")),
        source.table("proj_sites").selectExpr("cur_id", "1 AS site"),
        source.table("cmplnc_items").selectExpr("cur_id", "1 AS item"),
    )
    by_project = union_all(count_dfs, fill=True).groupBy("cur_id")
    totals_df = by_project.agg(
        (F.count("site") * F.max("parties")).alias("n_sites"),
        F.count("item").alias("n_items"),
    )
    return totals_df.filter("n_sites > 0").select(
        "cur_id",
        "n_items",
        F.expr("double(n_sites) * greatest(n_items, 1) AS n_rows"),
        tile_split_count(F.col("n_sites")).alias("site_part"),
        tile_split_count(F.col("n_items")).alias("item_part"),
    )


def _sites(source: Source, projects_df: DataFrame, old_rules: bool) -> DataFrame:
    sites_df = join_skewed(
        records.read_with_coord_format(source, "proj_sites"), projects_df, ["cur_id"]
    )
    coord_pair = records.current_coord_pair()
    if old_rules:
        sites_df = sites_df.filter(coord_pair.old_rule_loss(assumed_dms=True).isNull())
    with_format_df = sites_df.withColumn(
        "format", records.site_coord_pair().route()
    ).drop("crdnt_cd")
    return with_point(with_format_df.distinct(), coord_pair).selectExpr(
        *_TILE_KEY, "site_id", "shape", "loc_dsc AS site_location"
    )


def _project_parties(source: Source, tile_counts_df: DataFrame) -> DataFrame:
    """Return each project's distinct parties, joining first so deduplication adds no shuffle."""
    projects_df = records.with_aliases(
        source, records.get_erp_projects(source), application_status="proj_stg_cd"
    )
    projects_df = records.with_county(
        source, projects_df, "prmry_cnty_id", "project_county"
    ).select(
        "cur_id",
        "application_status",
        "rule_code",
        "rule_description",
        "project_county",
        "parties",
        F.col("full_app_no").alias("project_number"),
        F.col("lgcy_app_no").alias("legacy_permit_number"),
        F.col("proj_nm").alias("project_name"),
        nullify_implausible_date(F.col("timeline.dcsn_dt")).alias("issue_date"),
        nullify_implausible_date(F.col("timeline.expir_dt")).alias("expiration_date"),
    )
    column_mapping = {
        "bsns_nm": "party_company_name",
        "frst_nm": "party_first_name",
        "last_nm": "party_last_name",
    }
    parties_df = explode_struct_array(
        projects_df.join(tile_counts_df, "cur_id"), "parties"
    ).withColumnsRenamed(column_mapping)
    parties_df = records.with_labels(source, parties_df, party_role="prty_role_tp_cd")
    return with_permit_parts(
        parties_df.drop("prty_role_tp_cd").distinct(), "project_number"
    )


def _compliance_items(source: Source, projects_df: DataFrame) -> DataFrame:
    items_df = records.with_labels(
        source,
        join_skewed(source.table("cmplnc_items"), projects_df, ["cur_id"]),
        item_type="cmplnc_item_tp_cd",
        item_stage="item_stg_cd",
    )
    return items_df.select(
        *_TILE_KEY,
        F.col("cmplnc_item_id").alias("item_number"),
        "item_type",
        "item_stage",
        truncate_to_day(nullify_implausible_date(F.col("revw_due_dt"))).alias(
            "review_date"
        ),
    ).distinct()


def subset_rows(subset: str, master: DataFrame) -> DataFrame:
    """Filter the master layer by a subset's rule, drop the party columns and deduplicate."""
    column, values = SUBSET_RULES[subset]
    filtered_df = master.filter(F.col(column).isin(values))
    return filtered_df.selectExpr(*ERP_SITE_SUBSETS[subset].fields).distinct()


MASTER_REFRESH = RefreshSpec(
    ERP_SITE,
    ("proj_sites", "projects", "cmplnc_items", "code_dict", "areas"),
    erp_site_rows,
)
ERP_SITE_REFRESH = replace(
    MASTER_REFRESH,
    derived=[
        (layer, partial(subset_rows, name)) for name, layer in ERP_SITE_SUBSETS.items()
    ],
)


def get_site_refresh(store: Store) -> RefreshSpec:
    """Return the master layer's refresh spec, including the subsets if any are already published."""
    current = store.current(ERP_SITE.name)
    published_tables = current.tables() if current else []
    has_subsets = any(
        layer.name in published_tables for layer in ERP_SITE_SUBSETS.values()
    )
    return ERP_SITE_REFRESH if has_subsets else MASTER_REFRESH


def erp_sites_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    old_rules: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Rebuild and publish the master layer of permit sites, and return its rows.

    If the target also contains the subsets, they are rebuilt to stay consistent with the master.
    """
    store = Store(spark, target)
    spec = get_site_refresh(store)
    release = spec.run(spark, source, store, strict, old_rules, min_point_percent)
    return with_xy_columns(read_layer(release, ERP_SITE), ERP_SITE)


def erp_site_subsets_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    old_rules: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Atomically publish the master site layer and its four subsets, and return the subset rows."""
    store = Store(spark, target)
    release = ERP_SITE_REFRESH.run(
        spark, source, store, strict, old_rules, min_point_percent
    )
    return union_all(
        with_xy_columns(read_layer(release, layer), layer).select(
            F.lit(subset).alias("layer"), "*"
        )
        for subset, layer in ERP_SITE_SUBSETS.items()
    )
