"""Five legacy layers, still refreshed for the maps that depend on their field names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType as Text

from springshed.district import ERP_RULES
from springshed.functions.cleansing import station_method
from springshed.operators.codes import filter_by_labels
from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.joins import union_all
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.plans.layers.publishing import (
    PointCountGuard,
    write_layer_with_metrics,
    write_width_report,
)
from springshed.plans.layers.reg_stations import OWNER_ROLE
from springshed.plans.layers.specs import DATE, INTEGER, NUMBER
from springshed.session import map_concurrently
from springshed.sources.reader import Source, SourceLike, blanks_as_null, open_source
from springshed.sources.scratch import materialize
from springshed.sources.store import Store

DATASET = "legacy_layers"
SOURCE_TABLES = (
    "projects",
    "proj_sites",
    "stations",
    "proj_stations",
    "proj_applications",
    "code_dict",
)

# The rule for the management and storage of surface waters (MSSW).
MSSW_RULE = "40A-4"

# Each layer's fields in schema order, mapped to (data type, source column).
_WATER_USE_HOLDER = {
    "cu_apnum": (INTEGER, "cur_id"),
    "cu_permit": (Text(35), "permit"),
    "ownerlast": (Text(30), "last_nm"),
    "ownerfirst": (Text(30), "frst_nm"),
    "address": (Text(500), "pnt_loc_dsc"),
}
_WATER_USE_TERMS = {
    "pmtavggpd": (NUMBER, "prmt_wtr_alloc_qty"),
    "primaryuse": (Text(100), "primary_use"),
    "other_uses": (Text(100), "secondary_use"),
    "expire_date": (DATE, "expires"),
}
_LAYER_SPECIFIC_FIELDS = {
    "erp": {
        "application_number": (INTEGER, "cur_id"),
        "permit_number": (INTEGER, "offcl_id"),
        "legacy_permit_number": (Text(35), "lgcy_app_no"),
        "applicant_first_name": (Text(30), "frst_nm"),
        "applicant_last_name": (Text(30), "last_nm"),
        "applicant_company_name": (Text(150), "bsns_nm"),
        "project_name": (Text(200), "proj_nm"),
        "project_address": (Text(1000), "loc_dsc"),
        "issue_date": (DATE, "issued"),
        "expiration_date": (DATE, "expires"),
        "rule_type": (Text(17), "rule_code"),
    },
    "mssw": {
        "permit_number": (Text(35), "permit"),
        "appl_first_name": (Text(30), "frst_nm"),
        "appl_last_name": (Text(30), "last_nm"),
        "applicant_company_name": (Text(150), "bsns_nm"),
        "project_name": (Text(200), "proj_nm"),
        "appl_received": (DATE, "received"),
    },
    "wup_permitted": {
        "permit_number": (INTEGER, "offcl_id"),
        "owner_first_name": (Text(20), "frst_nm"),
        "owner_last_name": (Text(40), "last_nm"),
        "project_name": (Text(80), "proj_nm"),
        "issue_date": (DATE, "issued"),
        "expiration_date": (DATE, "expires"),
        "rule_type": (Text(15), "rule_code"),
    },
    "wup_surface": {
        **_WATER_USE_HOLDER,
        "pmtmaxmonthly": (NUMBER, "new_wtr_alloc_qty"),
        **_WATER_USE_TERMS,
        "swstateid": (Text(50), "fl_unq_well_id"),
        "swkey": (INTEGER, "stn_id"),
        "loc_method": (Text(100), "location_method"),
    },
    "wup_groundwater": {
        **_WATER_USE_HOLDER,
        "diameter": (NUMBER, "nomnl_csng_dmtr_qty"),
        "pmtmaxgpd": (NUMBER, "max_day_alloc_qty"),
        **_WATER_USE_TERMS,
        "fluwid": (Text(50), "fl_unq_well_id"),
        "wps_permit": (Text(10), "well_prmt_no"),
        "inv_id": (INTEGER, "inv_id"),
        "well_key": (INTEGER, "stn_id"),
        "loc_method": (Text(100), "location_method"),
    },
}

# Every layer ends with the feature's project ID and its site or station ID.
_RECORD_KEY_FIELDS = {
    "cur_id": (INTEGER, "cur_id"),
    "record_id": (INTEGER, "record_id"),
}
FIELDS = {
    name: fields | _RECORD_KEY_FIELDS for name, fields in _LAYER_SPECIFIC_FIELDS.items()
}
LAYERS = {
    name: Layer(
        name,
        {"shape": POINT_TYPE, **{field: dtype for field, (dtype, _) in fields.items()}},
    )
    for name, fields in FIELDS.items()
}

# Columns of the combined feature output, mapped to their aliases in individual layers.
_FIELD_ALIASES = {
    "first_name": (
        "applicant_first_name",
        "appl_first_name",
        "owner_first_name",
        "ownerfirst",
    ),
    "last_name": (
        "applicant_last_name",
        "appl_last_name",
        "owner_last_name",
        "ownerlast",
    ),
    "project_name": (),
    "expiration_date": ("expire_date",),
    "appl_received": (),
    "pmtavggpd": (),
    "primaryuse": (),
    "pmtmaxmonthly": (),
    "pmtmaxgpd": (),
    "fluwid": (),
}


def legacy_layers_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    strict: bool = False,
    min_point_percent: float = 0.0,
) -> DataFrame:
    """Publish the five legacy permit and water-use layers in one release and return their features.

    ``mssw`` contains the sites under the surface water rule and ``erp`` the other ERP sites.
    ``wup_permitted`` contains water-use permit sites, ``wup_groundwater`` their well stations
    and ``wup_surface`` their pumps. An output column is null for layers that lack that field.
    Values that exceed their field width are not truncated; they are reported in ``<layer>_too_wide``.
    """
    source = open_source(spark, source)
    store = Store(spark, target)
    source.check(SOURCE_TABLES)
    rows_by_layer = build_legacy_rows(source)
    guard = PointCountGuard(store, DATASET, min_point_percent)

    with store.publish(DATASET) as release:

        def write_legacy_layer(name: str) -> DataFrame:
            exprs = [
                f"{source_col} AS {field}"
                for field, (_, source_col) in FIELDS[name].items()
            ]
            stored = write_layer_with_metrics(
                release, LAYERS[name], rows_by_layer[name].selectExpr("shape", *exprs)
            )
            write_width_report(release, LAYERS[name], strict)
            renames = {
                alias: column
                for column, aliases in _FIELD_ALIASES.items()
                for alias in aliases
            }
            return stored.withColumnsRenamed(renames).withColumn("layer", F.lit(name))

        features = union_all(
            map_concurrently(spark, write_legacy_layer, LAYERS), fill=True
        )
        for layer in LAYERS.values():
            guard.judge(release, layer)
    return features.select(
        "layer", *_RECORD_KEY_FIELDS, "objectid", "shape.x", "shape.y", *_FIELD_ALIASES
    )


def build_legacy_rows(source: Source) -> dict[str, DataFrame]:
    """Build a DataFrame for each legacy layer, keeping the source column names."""
    permits = materialize(_permits(source))
    is_water_use = F.isnotnull("prmt_wtr_alloc_qty")
    rule_code = F.col("rule_code")

    sites = records.with_labels(
        source, source.table("proj_sites").distinct(), format="crdnt_cd"
    )
    sites = with_point(sites.join(permits, "cur_id"), records.site_coord_pair())

    stations = records.with_labels(
        source,
        records.read_with_coord_format(source, "stations"),
        kind="stn_tp_cd",
        method="mthd_dtrmn_cd",
    ).withColumn("location_method", station_method(F.col("method")))
    project_stations = (
        source.table("proj_stations")
        .groupBy("cur_id", "stn_id")
        .agg(F.min("well_prmt_no").alias("well_prmt_no"))
    )
    withdrawals = project_stations.join(permits.filter(is_water_use), "cur_id").join(
        stations, "stn_id"
    )
    withdrawals = with_point(withdrawals, records.current_coord_pair())
    sites = sites.withColumn("record_id", F.col("site_id"))
    withdrawals = withdrawals.withColumn("record_id", F.col("stn_id"))

    return {
        "erp": sites.filter(rule_code.isin(*ERP_RULES) & (rule_code != MSSW_RULE)),
        "mssw": sites.filter(rule_code == MSSW_RULE),
        "wup_permitted": sites.filter(is_water_use),
        "wup_surface": withdrawals.filter(F.col("kind") == "Pump"),
        "wup_groundwater": withdrawals.filter(F.col("kind") == "Well"),
    }


def _permits(source: Source) -> DataFrame:
    """Return ERP and water-use projects, each joined to its first listed applicant."""
    projects = records.with_labels(
        source,
        source.table("projects"),
        rule_code="fac_rule_id",
        primary_use="proj_use_tp_cd",
        secondary_use="proj_use_sub_1_tp_cd",
    ).filter(
        F.col("rule_code").isin(*ERP_RULES) | F.col("prmt_wtr_alloc_qty").isNotNull()
    )
    parties = projects.select("cur_id", F.posexplode("parties")).select(
        "cur_id", "pos", "col.*"
    )
    applicants = (
        filter_by_labels(
            parties, source.lookup("code_dict"), "prty_role_tp_cd", [OWNER_ROLE]
        )
        .groupBy("cur_id")
        .agg(
            *(
                F.min_by(name, "pos").alias(name)
                for name in ("bsns_nm", "frst_nm", "last_nm")
            )
        )
    )
    projects = projects.join(source.table("proj_applications"), "cur_id", "left")
    return projects.select(
        "cur_id",
        "offcl_id",
        "lgcy_app_no",
        "proj_nm",
        "rule_code",
        "primary_use",
        "secondary_use",
        "prmt_wtr_alloc_qty",
        "new_wtr_alloc_qty",
        "max_day_alloc_qty",
        F.col("rcvd_dt").alias("received"),
        F.coalesce("lgcy_app_no", "full_app_no").alias("permit"),
        F.col("timeline.dcsn_dt").alias("issued"),
        F.col("timeline.expir_dt").alias("expires"),
    ).join(blanks_as_null(applicants), "cur_id", "left")
