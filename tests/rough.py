"""Build a deliberately corrupted copy of the source tables for tests. All defects are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from springshed.sources.schemas import SCHEMAS
from tests.support import read_rows, make_rings, write_tables

# Non-nullable columns, and tables whose first column is a unique key.
REQUIRED_COLUMNS = {
    "projects": {"cur_id"},
    "proj_sites": {"site_id", "cur_id"},
    "cmplnc_items": {"cmplnc_item_id"},
    "stations": {"stn_id"},
    "proj_stations": {"cur_id"},
    "allocations": {"alloc_id"},
    "areas": {"area_id", "kind"},
    "catalog_columns": {"id", "tier"},
    "land_projects": {"objectid"},
    "wma_areas": {"wma_id"},
    "proj_applications": {"cur_id"},
    "layer_releases": {"release_no", "objectid"},
}
KEYED_TABLES = {
    "projects",
    "stations",
    "code_dict",
    "areas",
    "catalog_columns",
    "land_projects",
    "wma_areas",
    "proj_applications",
}

# To simulate skew, each of these columns is set to one hot key in about a third of the rows.
HOT_KEY_COLUMNS = {
    "projects": ["dep_lic_no", "cup_cur_id"],
    "cmplnc_items": ["cur_id"],
    "stations": ["inv_id", "twnshp_id", "rng_id"],
    "proj_stations": ["stn_id"],
    "allocations": ["site_id"],
    "well_inv": ["inv_id"],
    "catalog_links": ["to_id"],
    "layer_releases": ["record_id"],
}

EDGE_CASE_TEXTS = ["", " ", "-", "A--C-", "A-B-C-D-E", "x\ny", "é" * 31, "𝒲" * 8]
EDGE_CASE_TIMESTAMPS = [
    datetime(99, 12, 31, 23, 59, 59, 500),
    datetime(2018, 3, 11, 2, 30),
]
EDGE_CASE_SHAPES = [
    [],
    [None, []],
    make_rings([(600000, 3400000)]),
    make_rings([(599000, 3400000), (601000, 3400000)]),
    make_rings(
        [(599000, 3399000), (601000, 3401000), (601000, 3399000), (599000, 3401000)]
    ),
    make_rings(
        [
            (598000, 3398000),
            (None, 1),
            (603000, 3398000),
            (float("nan"), 2),
            (600000, 3404000),
        ]
    ),
    make_rings(
        [(590000, 3390000), (610000, 3390000), (610000, 3410000), (590000, 3410000)],
        [(595000, 3395000), (605000, 3395000), (605000, 3405000), (595000, 3405000)],
        [(596000, 3396000), (597000, 3396000), (597000, 3397000)],
    ),
]
UTM_CODE = 1052


def write_dirty_tables(source_folder: str, output_folder: Path) -> str:
    rng = random.Random(7)
    tables = {
        name: _corrupt_rows(name, read_rows(source_folder, name), rng)
        for name in SCHEMAS
    }
    tables["code_dict"] = read_rows(source_folder, "code_dict") + [
        {"tp_id": 9000, "domain_nm": "", "tp_dsc": "", "alias_tp_dsc": ""},
        {"tp_id": 9001, "tp_dsc": "DMS"},
    ]
    tables["catalog_columns"].append(
        {"id": -1, "tier": "Legacy", "column_name": "stray"}
    )
    tables["land_projects"] += [
        {"objectid": -n, "shape": s} for n, s in enumerate(EDGE_CASE_SHAPES, 1)
    ]
    tables["stations"] += [
        {
            "stn_id": -n,
            "crdnt_cd": UTM_CODE,
            "long_no": 600000.0 + x,
            "lat_no": 3400000.0 + y,
        }
        for n, (x, y) in enumerate(
            [(0, 0), (0, 0), (6, 8), (16, 8), (26.001, 8)], start=1
        )
    ]
    return write_tables(output_folder, **tables)


def _corrupt_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    hot_keys = {
        column: next(row[column] for row in rows[3:] if row[column] is not None)
        for column in HOT_KEY_COLUMNS.get(table, [])
    }
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(hot_keys)
        for column, value in row.items():
            if column not in REQUIRED_COLUMNS.get(table, ()):
                row[column] = _corrupt_value(value, rng)
    if table == "proj_sites":
        # Rows that share a site_id must be exact duplicates.
        rows = list({row["site_id"]: row for row in rows}.values())
    if table not in KEYED_TABLES:
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _corrupt_value(value: object, rng: random.Random) -> object:
    draw = rng.random()
    if draw < 0.02:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(element, rng) for element in value]
    if draw > 0.05:
        return value
    replacements = {
        str: EDGE_CASE_TEXTS,
        float: [float("nan")],
        datetime: EDGE_CASE_TIMESTAMPS,
    }
    return rng.choice(replacements.get(type(value), [value]))
