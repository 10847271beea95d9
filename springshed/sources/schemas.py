"""Declared schemas of the source tables. A table's first column is its leading key."""

SHAPE_TYPE = "array<array<struct<x: double, y: double>>>"

SCHEMAS = {
    "projects": """
        cur_id bigint, offcl_id bigint, fac_rule_id bigint, proj_stg_cd bigint,
        proj_rcmmd_cd bigint, prmry_cnty_id bigint,
        full_app_no string, lgcy_app_no string, proj_nm string,
        timeline struct<dcsn_dt: timestamp_ntz, expir_dt: timestamp_ntz>,
        parties array<struct<
            prty_role_tp_cd: bigint, bsns_nm: string, frst_nm: string, last_nm: string>>,
        related array<struct<rltd_cur_id: bigint, rltd_txt: string>>,
        proj_use_tp_cd bigint, proj_use_sub_1_tp_cd bigint,
        prmt_wtr_alloc_qty double, new_wtr_alloc_qty double,
        cup_cur_id bigint, dep_lic_no bigint, cntrctr_nm string,
        app_tp_cd bigint, well_use_cd bigint, grout_ln_tp_cd bigint, well_constr_mthd_cd bigint,
        exmpt_cd bigint, wrca_cd bigint, arc_cd bigint, delin_cd bigint,
        crdnt_cd bigint, long_no double, lat_no double,
        prmry_csng_dmtr_qty double, est_well_dpth_qty double, est_csng_dpth_qty double,
        top_opn_intrvl_dpth_val double, btm_opn_intrvl_dpth_val double,
        top_scrn_intrvl_dpth_val double, btm_scrn_intrvl_dpth_val double,
        ownr_frst_nm string, ownr_last_nm string,
        loc_frst_addr_txt string, loc_scnd_addr_txt string, loc_city_nm string, prcl_id string
    """,
    "proj_sites": """
        site_id bigint, cur_id bigint, crdnt_cd bigint, long_no double, lat_no double,
        loc_dsc string
    """,
    "cmplnc_items": """
        cmplnc_item_id bigint, cur_id bigint, cmplnc_item_tp_cd bigint, item_stg_cd bigint,
        revw_due_dt timestamp_ntz,
        stn_id bigint, cmplt_dt timestamp_ntz, totl_well_dpth_qty double, csd_dpth_qty double
    """,
    "stations": """
        stn_id bigint, inv_id bigint, cnty_id bigint,
        crdnt_cd bigint, stn_tp_cd bigint, stn_stts_cd bigint, mthd_dtrmn_cd bigint,
        long_no double, lat_no double, org_long_no double, org_lat_no double,
        fl_unq_well_id string, stn_nm string, pnt_loc_dsc string,
        twnshp_id string, rng_id string, sect_id smallint,
        nomnl_csng_dmtr_qty double, totl_well_csng_dpth_qty double, cur_well_dpth_qty double
    """,
    "proj_stations": """
        cur_id bigint, stn_id bigint, site_id bigint, proj_wtr_srce_id bigint,
        srce_tp_cd bigint, srce_nm string, mon_well_tp_cd bigint, acct_mthd_tp_cd bigint,
        en50_cd bigint, wtr_qual_mi_cd bigint, wtr_qual_lp_cd bigint, wtr_lvl_gw_cd bigint,
        pmp_intk_dmtr double, pmp_max_cap_qty double, well_prmt_no string
    """,
    "allocations": """
        alloc_id bigint, site_id bigint, proj_wtr_srce_id bigint, stn_id bigint,
        alloc_yr int, alloc_qty double,
        use_lvl_1_tp_cd bigint, use_lvl_2_tp_cd bigint, use_lvl_3_tp_cd bigint,
        use_lvl_4_tp_cd bigint
    """,
    "code_dict": "tp_id bigint, domain_nm string, tp_dsc string, alias_tp_dsc string",
    "well_inv": """
        inv_id bigint, site_id string, site_type string, well_name string,
        first_name string, last_name string, longitude double, latitude double,
        depth_of_well bigint, depth_of_casing bigint, use_permit bigint,
        construction_permit string, state_id string, spcap double, calc_trans bigint,
        loc_method bigint
    """,
    "areas": f"area_id bigint, kind string, area_nm string, shape {SHAPE_TYPE}",
    "catalog_columns": """
        id bigint, tier string, owner_name string, table_name string, column_name string,
        description string, comments string
    """,
    "catalog_links": "from_id bigint, to_id bigint, comments string",
    "land_projects": f"""
        objectid bigint, region int, wma string, tract string, project_type string, name string,
        estimated_proj_size double, project_size_units string, site_type string,
        project_status string, schedule_start timestamp_ntz, schedule_end timestamp_ntz,
        schedule_status string, priority string, estimated_months int, deadline timestamp_ntz,
        project_start_date timestamp_ntz, project_end_date timestamp_ntz,
        protection_needed string, protection_type string,
        is_permit_required string, is_permitted string, permit_notes string,
        estimated_cost double, actual_cost double, funding_source string, funding_agency string,
        contractor string, construction_details string, contract_number string,
        upland_wetland string, project_location string, last_review_date timestamp_ntz,
        has_notification string, comments string, shape {SHAPE_TYPE}
    """,
    "wma_areas": f"wma_id bigint, wma_nm string, shape {SHAPE_TYPE}",
    "proj_applications": "cur_id bigint, rcvd_dt timestamp_ntz, max_day_alloc_qty double",
    "layer_releases": """
        layer string, release_no int, objectid bigint, record_id bigint, x double, y double
    """,
}

# Tables owned by the hosted permit system. The district maintains the rest.
PERMIT_SYSTEM_TABLES = (
    "projects",
    "proj_sites",
    "cmplnc_items",
    "stations",
    "proj_stations",
    "allocations",
    "code_dict",
)

# Yes/no flags that are named like code columns but have no entries in the code dictionary.
FLAG_COLUMNS = (
    "exmpt_cd",
    "wrca_cd",
    "arc_cd",
    "delin_cd",
    "en50_cd",
    "wtr_qual_mi_cd",
    "wtr_qual_lp_cd",
    "wtr_lvl_gw_cd",
)
