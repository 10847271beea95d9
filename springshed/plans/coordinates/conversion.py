"""Jobs that convert and validate the coordinate pairs in all source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label
from springshed.functions.coordinates import (
    MAX_PACKED_DMS,
    Pair,
    split_dms,
    dms_to_decimal_degrees,
)
from springshed.operators.integrity import require_no_violations
from springshed.operators.joins import union_all
from springshed.operators.locate import with_point
from springshed.plans import records
from springshed.sources.reader import Source, SourceLike, open_source

RAW_ORDINATES = ["raw_longitude", "raw_latitude"]


def read_coordinate_pairs(source: Source) -> DataFrame:
    """Union the site, station, well application and inventory pairs, scanning each table once."""
    applications = records.with_labels(
        source, records.get_well_applications(source), format="crdnt_cd"
    )
    return union_all(
        [
            _site_pairs(source, records.site_coord_pair()),
            _station_pairs(source),
            _unpivot_pairs(
                applications, "cur_id", application=records.current_coord_pair()
            ),
            _unpivot_pairs(
                source.table("well_inv"),
                "inv_id",
                inventory=records.inventory_coord_pair(),
            ),
        ]
    )


def _site_pairs(source: Source, pair: Pair) -> DataFrame:
    return _unpivot_pairs(
        records.read_with_coord_format(source, "proj_sites"), "site_id", site=pair
    )


def _station_pairs(source: Source) -> DataFrame:
    return _unpivot_pairs(
        records.read_with_coord_format(source, "stations"),
        "stn_id",
        station=records.current_coord_pair(),
        station_original=records.original_coord_pair(),
    )


def _unpivot_pairs(df: DataFrame, key: str, **pairs: Pair) -> DataFrame:
    pair_structs = [
        F.struct(
            F.lit(name).alias("source"),
            F.col(key).alias("record_id"),
            pair.format.alias("format"),
            pair.x.alias("raw_longitude"),
            pair.y.alias("raw_latitude"),
        )
        for name, pair in pairs.items()
    ]
    return df.select(F.inline(F.array(*pair_structs)))


def locate_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Convert every stored pair to a point in metres and in degrees, or nulls if unlocatable."""
    pair = Pair.of(*RAW_ORDINATES)
    degree_columns = ("longitude", "latitude")
    return with_point(
        read_coordinate_pairs(open_source(spark, source)), pair, degrees=degree_columns
    ).select(
        "source",
        "record_id",
        pair.route().alias("route"),
        "shape.x",
        "shape.y",
        *degree_columns
    )


def unlocatable_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every stored pair that has no point, with the reason, for data stewards to review."""
    pair = Pair.of(*RAW_ORDINATES)
    unlocatable = read_coordinate_pairs(open_source(spark, source)).filter(
        ~pair.has_point()
    )
    return unlocatable.withColumn("reason", pair.fault())


def legacy_dropped_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the sites and stations dropped by the legacy refresh rules, to reconcile old maps."""
    source = open_source(spark, source)
    pair = Pair.of(*RAW_ORDINATES)

    def find_dropped(pairs: DataFrame, assumed_dms: bool) -> DataFrame:
        reason = pair.old_rule_loss(assumed_dms=assumed_dms).alias("reason")
        return pairs.select("source", "record_id", reason, *RAW_ORDINATES).dropna(
            subset=["reason"]
        )

    dropped_sites = find_dropped(
        _site_pairs(source, records.current_coord_pair()), assumed_dms=True
    )
    return dropped_sites.distinct().unionByName(
        find_dropped(_station_pairs(source), assumed_dms=False)
    )


def dms_to_degrees(
    spark: SparkSession, source: SourceLike, *, strict: bool = False
) -> DataFrame:
    """Convert every inventory ordinate from packed DMS to decimal degrees, flagging invalid values.

    Minutes or seconds of 60 or more are flagged as ``overflow`` but still converted. A value that is
    ``out of range`` yields null degrees, or raises an error if ``strict`` is set.
    """
    inventory = open_source(spark, source).table("well_inv")
    ordinates = inventory.unpivot(
        "inv_id", ["longitude", "latitude"], "axis", "raw_value"
    )
    raw_value = F.col("raw_value")
    _, minutes, seconds = split_dms(raw_value)
    out_of_range = F.abs(raw_value) > MAX_PACKED_DMS
    if strict:
        require_no_violations(
            ordinates.filter(out_of_range), "packed angles are out of range"
        )
    error_conditions = {
        "out of range": out_of_range,
        "overflow": (minutes >= 60) | (seconds >= 60),
    }
    return ordinates.filter(raw_value.isNotNull()).withColumns(
        {
            "degrees": F.when(~out_of_range, dms_to_decimal_degrees(raw_value)),
            "status": first_matching_label(error_conditions, "ok"),
        }
    )
