"""Small synthetic input tables and the hand-computed expected rows for each job."""

from datetime import datetime
from typing import NamedTuple

from tests.support import make_rings

X, Y = 600000.0, 3400000.0
WEST_BOUND = 278384.0

DD = 1
DMS = 2
UTM = 3
OTHER_FORMAT = 4
UNLABELLED = 5
DAM_RULE, WELL_RULE = 10, 498
ISSUED = 20
RESCINDED = 21
APPROVE = 22
WITHDRAWN = 23
APPLICANT = 30
AGENT = 31
WELL = 40
PUMP = 41
GAUGE = 42
GPS = 50
AQUIFER = 60
RIVER = 61
FARM, CROPS, TOWN = 70, 71, 72
LABELS = {
    DD: "DD",
    DMS: "DMS",
    UTM: "UTM",
    OTHER_FORMAT: "Other/Unknown",
    UNLABELLED: None,
    DAM_RULE: "40A-4",
    WELL_RULE: "40A-3",
    ISSUED: "ISSD",
    RESCINDED: "RESC",
    APPROVE: "Approve",
    WITHDRAWN: "Withdrawn",
    APPLICANT: "Applicant",
    AGENT: "Agent",
    WELL: "Well",
    PUMP: "Pump",
    GAUGE: "Gauge",
    GPS: "gps3s",
    AQUIFER: "Unconfined Aquifer",
    RIVER: "River",
    FARM: "Farm",
    CROPS: "Crops",
    TOWN: "Town",
}
CODES = [
    (code, None, label, "Issued" if code == ISSUED else None)
    for code, label in LABELS.items()
]


class Example(NamedTuple):
    """A test case where ``rows`` is the job's expected output after selecting ``columns``."""

    tables: dict[str, list]
    rows: list[tuple]
    columns: str = "*"


def utm_coords(x_offset: float, y_offset: float, **overrides) -> dict:
    return {
        "crdnt_cd": UTM,
        "long_no": X + x_offset,
        "lat_no": Y + y_offset,
        **overrides,
    }


def original_coords(x_offset: float, y_offset: float) -> dict:
    return {"org_long_no": X + x_offset, "org_lat_no": Y + y_offset}


def stored(
    format_code: int | None,
    longitude: float | None,
    latitude: float | None,
    **overrides,
) -> dict:
    return {
        "crdnt_cd": format_code,
        "long_no": longitude,
        "lat_no": latitude,
        **overrides,
    }


def with_sequential_ids(key: str, *rows: dict) -> list[dict]:
    return [{key: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def make_boxes(*bounds: tuple) -> list:
    return make_rings(
        *(
            [(X + w, Y + s), (X + e, Y + s), (X + e, Y + n), (X + w, Y + n)]
            for w, s, e, n in bounds
        )
    )


def links(*pairs: tuple) -> list[dict]:
    return [
        {"cur_id": project_id, "stn_id": station_id} for project_id, station_id in pairs
    ]


def make_timeline(decided_at: datetime | None, expires_at: datetime | None) -> dict:
    return {"timeline": {"dcsn_dt": decided_at, "expir_dt": expires_at}}


def make_permit(**overrides) -> dict:
    timeline = make_timeline(datetime(2020, 1, 10, 15), datetime(2020, 6, 30))
    return (
        {"fac_rule_id": WELL_RULE, "proj_stg_cd": ISSUED, "proj_rcmmd_cd": APPROVE}
        | timeline
        | overrides
    )


def make_related_refs(*project_ids: int | None) -> list[dict]:
    return [{"rltd_cur_id": project_id} for project_id in project_ids]


def make_completion_report(
    project_id: int,
    station_id: int,
    completed_at: datetime | None,
    depth=None,
    casing=None,
) -> dict:
    depths = {"totl_well_dpth_qty": depth, "csd_dpth_qty": casing}
    return {
        "cur_id": project_id,
        "stn_id": station_id,
        "cmplt_dt": completed_at,
        **depths,
    }


def make_allocation(
    site_id: int | None, station_id: int, year: int | None, amount, *use_codes: int
) -> dict:
    keys = {
        "alloc_id": 1,
        "site_id": site_id,
        "proj_wtr_srce_id": 1,
        "stn_id": station_id,
    }
    use_levels = {
        f"use_lvl_{level}_tp_cd": code for level, code in enumerate(use_codes, start=1)
    }
    return keys | use_levels | {"alloc_yr": year, "alloc_qty": amount}


def make_withdrawal(
    project_id: int, station_id: int, site_id: int | None, **overrides
) -> dict:
    return {
        "cur_id": project_id,
        "stn_id": station_id,
        "site_id": site_id,
        "proj_wtr_srce_id": 1,
        **overrides,
    }


# Permits 1-3 changed location, 4 did not, 5-8 are missing a location, and 9-11 are inactive.
PERMIT_TABLES = {
    "projects": with_sequential_ids(
        "cur_id",
        make_permit(
            **utm_coords(0, 0),
            full_app_no="A",
            dep_lic_no=7,
            cntrctr_nm="b",
            est_well_dpth_qty=100.0,
        ),
        make_permit(
            **utm_coords(0, 0),
            full_app_no="B",
            lgcy_app_no="old",
            dep_lic_no=7,
            cntrctr_nm="Z",
        ),
        make_permit(
            **utm_coords(0, 0),
            full_app_no="C",
            dep_lic_no=8,
            related=make_related_refs(2, 2, 99),
        ),
        make_permit(**utm_coords(7, 7), lgcy_app_no="old"),
        make_permit(**utm_coords(1, 1), full_app_no="E", dep_lic_no=7),
        make_permit(),
        make_permit(**utm_coords(5, 5)),
        make_permit(),
        make_permit(**utm_coords(0, 0), proj_stg_cd=RESCINDED, dep_lic_no=7),
        make_permit(**utm_coords(0, 0), proj_rcmmd_cd=WITHDRAWN),
        make_permit(**utm_coords(0, 0)),
    ),
    "stations": with_sequential_ids(
        "stn_id",
        utm_coords(3, 4, cnty_id=1),
        utm_coords(4, 3, cnty_id=1),
        utm_coords(0, -20),
        utm_coords(7, 7, cnty_id=1),
        stored(None, X + 2, Y + 2, cnty_id=1),
        stored(UTM, WEST_BOUND, Y, cnty_id=1),
        utm_coords(9, 9),
        {"cnty_id": 99},
    ),
    "proj_stations": links(
        *((n, n) for n in range(1, 7)),
        (6, 7),
        (6, 7),
        (7, 8),
        (8, 8),
        (9, 1),
        (10, 1),
        (11, 0),
        (11, 1),
    ),
    "cmplnc_items": with_sequential_ids(
        "cmplnc_item_id",
        make_completion_report(
            1, 1, datetime(2020, 1, 10, 8), depth=125.0, casing=125.0
        ),
        make_completion_report(1, 1, datetime(2020, 7, 1), depth=74.0, casing=75.0),
        make_completion_report(2, 2, datetime(2020, 1, 7)),
        make_completion_report(3, 4, datetime(20, 1, 1)),
    ),
    "areas": [
        (1, "county", "Leon", make_boxes((-1, -1, 4, 4))),
        (2, "basin", "Gulf", make_boxes((-5, -25, 5, -15))),
    ],
    "land_projects": with_sequential_ids(
        "objectid", {"shape": make_boxes((1, 1, 4, 3))}, {"shape": None}
    ),
}

# Coordinate pairs: valid, on a bound, incomplete, null format, unknown format, and out-of-range DMS.
COORD_PAIR_TABLES = {
    "stations": with_sequential_ids(
        "stn_id",
        utm_coords(3, 4) | original_coords(0, 0),
        stored(UTM, WEST_BOUND, Y) | original_coords(1, 1),
        stored(UTM, None, Y) | original_coords(2, 2),
        stored(None, 500000.0, Y),
        stored(OTHER_FORMAT, X, Y),
        stored(DMS, 900000.0, 330000.0),
    ),
    "proj_sites": [
        (1, 1, None, 870000.0, 303000.0),
        (2, 1, None, -87.0, 30.0),
        (2, 1, None, -87.0, 30.0),
    ],
}

ALLOCATION_TABLES = {
    "allocations": [
        make_allocation(1, 1, 2020, 2.0, FARM, CROPS),
        make_allocation(1, 1, 2021, 3.0, FARM, CROPS),
        make_allocation(1, 2, 2021, -2.0, FARM),
        make_allocation(1, 2, 2021, -3.0, FARM),
        make_allocation(None, 1, None, None, TOWN),
    ],
    "projects": with_sequential_ids(
        "cur_id", {"prmt_wtr_alloc_qty": 2.0}, {"prmt_wtr_alloc_qty": -2.5}, {}
    ),
    "proj_stations": [
        make_withdrawal(p, s, 1) for p, s in [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1)]
    ],
    "stations": with_sequential_ids(
        "stn_id",
        utm_coords(900, 900) | original_coords(10, 5),
        utm_coords(0, 0) | original_coords(15, 5),
    ),
    "areas": [
        (1, "basin", "a", make_boxes((0, 0, 10, 10))),
        (2, "basin", "b", make_boxes((10, 0, 20, 10))),
    ],
}

# Projects 1-3 form a cycle with edges to both 4 and 5, 6 and 7 reference the same missing project,
# and 8 references itself.
RELATED_PROJECT_TABLES = {
    "projects": with_sequential_ids(
        "cur_id",
        {"related": make_related_refs(2, 2, None), "full_app_no": "A"},
        {"related": make_related_refs(3), "full_app_no": "B"},
        {"related": make_related_refs(1, 5), "cup_cur_id": 4},
        {"prmt_wtr_alloc_qty": 0.0},
        {"prmt_wtr_alloc_qty": 9.0},
        {"cup_cur_id": 99},
        {"cup_cur_id": 99},
        {"related": make_related_refs(8)},
    )
}

LINEAGE_TABLES = {
    "catalog_columns": [
        (1, "legacy", "o", "t", "a", "text"),
        (2, "legacy", "O", "T", "b"),
        (3, "legacy", None, "t", "c "),
        (4, "hosted", "o", "h", "d"),
        (5, "hosted", "o", "i", "e", ""),
        (6, "derived", "o", "m", "f", "text"),
        (7, "derived", "o", "m", "F"),
    ],
    "catalog_links": [
        (1, 4, "y"),
        (1, 4, "x"),
        (2, 5),
        (3, 6),
        (4, 6),
        (5, 7),
        (6, 1),
        (5, 99),
        (None, 5),
    ],
}

# Geometries: a square with a hole, a box inside the hole, a box touching the square's corner, and nulls.
LAND_TABLES = {
    "land_projects": with_sequential_ids(
        "objectid",
        {
            "shape": make_boxes((100, 100, 200, 200), (140, 140, 160, 160)),
            "estimated_proj_size": 2.0,
            "project_size_units": "Acres",
            "project_type": "Burn",
            "schedule_start": datetime(2020, 1, 1),
            "schedule_end": datetime(2020, 2, 1),
        },
        {
            "shape": make_boxes((145, 145, 155, 155)),
            "wma": "Kept",
            "region": 1,
            "tract": "T",
        },
        {
            "shape": make_boxes((200, 200, 1000, 300)),
            "estimated_proj_size": 2.0,
            "project_size_units": "acres",
            "schedule_start": datetime(2020, 2, 1),
            "schedule_end": datetime(2020, 3, 1),
        },
        {"region": 1, "tract": "T"},
        {"region": 2, "tract": "T"},
    ),
    "stations": with_sequential_ids(
        "stn_id",
        utm_coords(200, 200),
        utm_coords(142, 142),
        utm_coords(150, 150),
        utm_coords(140, 150),
        {},
    ),
    "wma_areas": [
        (1, "Split", make_boxes((0, 0, 130, 199))),
        (2, "Whole", make_boxes((130, 0, 170, 199))),
        (3, "Split", make_boxes((170, 0, 199, 199))),
    ],
}

OWNERS = [{"prty_role_tp_cd": APPLICANT, "last_nm": "Own"}] * 2 + [
    {"prty_role_tp_cd": AGENT}
]
REGULATORY_TABLES = {
    "projects": [
        {
            "cur_id": 7541,
            "parties": OWNERS,
            "full_app_no": "2B-073-123456789-1",
            "proj_stg_cd": ISSUED,
        },
        {"cur_id": 7542, "parties": OWNERS, "full_app_no": "plain"},
        {"cur_id": 7543, "parties": OWNERS[2:]},
    ],
    "stations": with_sequential_ids(
        "stn_id",
        utm_coords(
            9, 9, stn_tp_cd=WELL, nomnl_csng_dmtr_qty=4.0, fl_unq_well_id="T", inv_id=5
        )
        | original_coords(1, 2),
        {
            "stn_tp_cd": PUMP,
            "nomnl_csng_dmtr_qty": 4.0,
            "fl_unq_well_id": "T",
            "inv_id": 5,
        },
        {
            "stn_tp_cd": GAUGE,
            "nomnl_csng_dmtr_qty": 4.0,
            "fl_unq_well_id": "t",
            "mthd_dtrmn_cd": GPS,
        },
    ),
    "proj_stations": [
        make_withdrawal(7541, 1, 1, srce_tp_cd=AQUIFER, en50_cd=1, pmp_intk_dmtr=6.0),
        make_withdrawal(7541, 1, 1, srce_tp_cd=AQUIFER, en50_cd=1, pmp_intk_dmtr=8.0),
        make_withdrawal(7542, 2, 1, srce_tp_cd=RIVER, en50_cd=0, pmp_intk_dmtr=6.0),
        make_withdrawal(7542, 2, 1, srce_tp_cd=RIVER, en50_cd=0, pmp_intk_dmtr=8.0),
        make_withdrawal(7542, 3, None, en50_cd=2, pmp_intk_dmtr=6.0),
        make_withdrawal(7543, 1, 1),
    ],
    "allocations": [
        *ALLOCATION_TABLES["allocations"],
        make_allocation(None, 3, 2020, 1.0),
    ],
    "well_inv": [{"inv_id": 5}, {"inv_id": 5}, {"inv_id": None}],
}
