"""Tests for value cleansing and conforming rows to a layer schema."""

from datetime import datetime

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, VarcharType

from springshed.errors import DataError, SchemaError
from springshed.functions import cleansing
from springshed.operators.conform import (
    Layer,
    conform_to_schema,
    apply_field_map,
    find_width_violations,
)
from springshed.operators.permit_numbers import with_permit_parts, with_raw_permit_parts
from springshed.plans.coordinates.conversion import dms_to_degrees
from springshed.plans.permits.register import permit_number_pieces
from tests.support import make_df, to_sorted_tuples, write_tables


def apply(spark, column_fn, data_type: str, values) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        to_sorted_tuples(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_splits_permit_numbers_into_parts(spark):
    expected = {
        "IND-073-12345-2": ("IND", "073", "12345", "2"),
        "A-B-C-D-E": ("A", "B", "C", "D-E"),
        "A--C-": ("A", None, "C", None),
        "A-B-C": ("A", "B", None, "A-B-C"),
        "ABC": (None, None, None, "ABC"),
        "IND-073-12345": ("IND", "073", None, None),
        None: (None, None, None, None),
    }
    df = with_permit_parts(
        make_df(spark, "number string", [(n,) for n in expected]), "number"
    )
    assert {row[0]: row[1:] for row in df.collect()} == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(strategies.text("a-é \n", max_size=14), min_size=60, unique=True)
)
def test_complete_raw_permit_parts_round_trip(spark, numbers):
    df = with_raw_permit_parts(
        make_df(spark, "number string", [(n,) for n in numbers]), "number"
    )
    for number, *parts in df.collect():
        assert ("-".join(parts) if number.count("-") >= 3 else parts[-1]) == number


def test_strict_mode_raises_instead_of_nullifying_invalid_values(
    spark, tmp_path, empty
):
    source_dir = write_tables(
        tmp_path,
        projects=[{"cur_id": 1, "full_app_no": "IND-073-12345"}],
        well_inv=[{"longitude": 2000001.0}],
    )
    for job in (permit_number_pieces, dms_to_degrees):
        assert job(spark, empty, strict=True).isEmpty()
        with pytest.raises(DataError):
            job(spark, source_dir, strict=True)


def test_maps_flags_and_location_methods_to_labels(spark):
    flags = {0: "No", 1: "Yes", 2: "Unknown", None: "Unknown"}
    assert apply(spark, cleansing.flag_label, "bigint", flags) == flags
    codes = {8: "GIS", 3: "GPS", 0: "Other", 9: None, None: None}
    assert apply(spark, cleansing.inventory_method, "bigint", codes) == codes
    labels = {"gps3s": "GPS", "Digitize": "Digitize", "Map": "Other", "GPS1 ": None}
    assert apply(spark, cleansing.station_method, "string", labels) == labels


def test_nullifies_dates_before_year_100(spark):
    expected = {
        datetime(99, 12, 31, 23, 59): None,
        datetime(100, 1, 1): datetime(100, 1, 1),
        datetime(2018, 3, 11, 2, 30): datetime(2018, 3, 11),
    }

    def clean_date(value):
        return cleansing.truncate_to_day(cleansing.nullify_implausible_date(value))

    assert apply(spark, clean_date, "timestamp_ntz", expected) == expected


def test_conform_reorders_and_casts_columns_without_truncating(spark):
    layer = Layer("inventory", {"depth": LongType(), "tag": VarcharType(2)})
    df = make_df(spark, "extra int, tag bigint, depth double", [(0, 12345, 2.5)])
    assert to_sorted_tuples(conform_to_schema(df, layer)) == [(3, "12345")]
    with pytest.raises(SchemaError, match="depth"):
        conform_to_schema(df.drop("depth"), layer)


def test_width_check_counts_code_points_and_whitespace(spark):
    df = make_df(spark, "id int, name string", [(1, "𝒲𝒲"), (2, "ab "), (3, None)])
    assert to_sorted_tuples(find_width_violations(df, "id", {"name": 2})) == [
        (2, "name", "ab ", 3, 2)
    ]


@pytest.mark.parametrize(
    "field_map", [[("missing", "a")], [("a", "same"), ("b", "SAME")]]
)
def test_rejects_invalid_field_maps(spark, field_map):
    with pytest.raises(SchemaError):
        apply_field_map(make_df(spark, "a int, b int", []), field_map)
