"""Schemas of the published layers. Map clients depend on these field names, types and widths."""

from pyspark.sql.types import DoubleType, LongType, ShortType, TimestampNTZType
from pyspark.sql.types import VarcharType as Text

from springshed.operators.conform import POINT_TYPE, Layer
from springshed.operators.permit_numbers import PERMIT_PART_WIDTH, PERMIT_PARTS

INTEGER = LongType()
NUMBER = DoubleType()
DATE = TimestampNTZType()

_PROJECT_NUMBER_FIELDS = {
    "project_number": Text(50),
    **dict.fromkeys(PERMIT_PARTS, Text(PERMIT_PART_WIDTH)),
}

ERP_SITE = Layer(
    "erp_site",
    {
        "shape": POINT_TYPE,
        "site_id": INTEGER,
        "permit_number": INTEGER,
        **_PROJECT_NUMBER_FIELDS,
        "application_status": Text(100),
        "rule_code": Text(100),
        "rule_description": Text(200),
        "project_name": Text(200),
        "project_county": Text(20),
        "site_location": Text(1000),
        "party_role": Text(100),
        "party_company_name": Text(150),
        "party_first_name": Text(30),
        "party_last_name": Text(30),
        "expiration_date": DATE,
        "issue_date": DATE,
        "review_date": DATE,
        "legacy_permit_number": Text(35),
        "item_number": INTEGER,
        "item_type": Text(100),
        "item_stage": Text(100),
    },
)

ERP_SITE_SUBSETS = {
    subset: Layer(
        f"{ERP_SITE.name}_{subset}",
        {
            name: dtype
            for name, dtype in ERP_SITE.fields.items()
            if not name.startswith("party_")
        },
    )
    for subset in ("40a_4", "40a_44", "62_330", "forestry")
}

REG_STATION = Layer(
    "reg_station",
    {
        "shape": POINT_TYPE,
        "station_id": Text(50),
        **_PROJECT_NUMBER_FIELDS,
        "fluwid": Text(50),
        "station_type": Text(100),
        "monitoring_well_type": Text(100),
        "station_name": Text(50),
        "station_status": Text(100),
        "water_source_type": Text(100),
        "water_source_name": Text(100),
        "meter_type": Text(100),
        "diameter": NUMBER,
        "casing_depth": NUMBER,
        "well_depth": NUMBER,
        "pump_rate": NUMBER,
        "pumping_report": Text(7),
        "wq_mi": Text(7),
        "wq_lp": Text(7),
        "wl_gw": Text(7),
        "station_county": Text(20),
        "station_location": Text(1000),
        "location_method": Text(16),
        "project_primary_use": Text(100),
        "project_secondary_use": Text(100),
        "water_use_level_1": Text(100),
        "water_use_level_2": Text(100),
        "water_use_level_3": Text(100),
        "water_use_level_4": Text(100),
        "station_allocation_gpd": Text(100),
        "project_allocation_gpd": NUMBER,
        "project_allocation_monthly": NUMBER,
        "application_status": Text(100),
        "expiration_date": DATE,
        "owner_company_name": Text(150),
        "owner_first_name": Text(30),
        "owner_last_name": Text(30),
        "legacy_apnum": INTEGER,
        "legacy_permit_number": Text(35),
        "inv_id": INTEGER,
        "wps_permit": Text(50),
    },
    lookup_keys=("fluwid", "legacy_permit_number"),
)

WELL_INVENTORY = Layer(
    "well_inventory",
    {
        "shape": POINT_TYPE,
        "inv_id": INTEGER,
        "site_id": Text(15),
        "site_type": Text(1),
        "well_name": Text(50),
        "first_name": Text(30),
        "last_name": Text(50),
        "well_depth": INTEGER,
        "casing_depth": INTEGER,
        "use_permit": INTEGER,
        "cps_permit": Text(10),
        "state_id": Text(7),
        "spcap": NUMBER,
        "calc_trans": INTEGER,
        "loc_method": Text(30),
    },
    lookup_keys=("inv_id",),
    indexed=("state_id",),
)

WELL_PERMITS = Layer(
    "well_permits",
    {
        "shape": POINT_TYPE,
        "permit_number": Text(50),
        "legacy_permit_number": Text(35),
        "related_permit_1": Text(50),
        "related_permit_2": Text(50),
        "job_type": Text(100),
        "status": Text(200),
        "official_id": INTEGER,
        "issue_date": DATE,
        "expiration_date": DATE,
        "completion_date": DATE,
        "exemption": Text(7),
        "owner_first": Text(30),
        "owner_last": Text(30),
        "well_use": Text(100),
        "diameter": NUMBER,
        "appl_well_depth": NUMBER,
        "appl_casing_depth": NUMBER,
        "wcr_well_depth": NUMBER,
        "wcr_casing_depth": NUMBER,
        "open_hole_from": NUMBER,
        "open_hole_to": NUMBER,
        "screen_from": NUMBER,
        "screen_to": NUMBER,
        "well_street": Text(60),
        "well_street_2": Text(50),
        "well_city": Text(30),
        "well_county": Text(20),
        "parcel_id": Text(50),
        "latitude": NUMBER,
        "longitude": NUMBER,
        "township": Text(3),
        "range": Text(3),
        "section": ShortType(),
        "cu_permit": Text(50),
        "fluwid": Text(50),
        "location_method": Text(16),
        "contractor_license": INTEGER,
        "contractor_name": Text(70),
        "wrca": Text(7),
        "arc": Text(7),
        "grout_line": Text(100),
        "construction_method": Text(100),
        "w62_524": Text(7),
        "stn_id": INTEGER,
    },
    lookup_keys=("fluwid", "permit_number"),
)
