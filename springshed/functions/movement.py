"""Column expressions for comparing old and new point locations, in planar metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from springshed.functions.cleansing import first_matching_label

MOVED = "Moved"

# Points less than this many metres apart are treated as equal.
SAME_POINT_TOLERANCE_M = 0.001

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def distance(old: Column, new: Column) -> Column:
    """Return the Euclidean distance between two points, or null if either is null."""
    return F.hypot(new["x"] - old["x"], new["y"] - old["y"])


def has_moved(old: Column, new: Column) -> Column:
    """Return whether two points differ by at least the tolerance, or null if either is null."""
    return distance(old, new) >= SAME_POINT_TOLERANCE_M


def snap_to_zero(distance_m: Column) -> Column:
    """Replace distances below the tolerance with 0."""
    return F.when(distance_m < SAME_POINT_TOLERANCE_M, 0.0).otherwise(distance_m)


def move_status(old: Column, new: Column) -> Column:
    """Return Moved, Same, or a status identifying which points are missing."""
    cases = {
        "Missing: Both": old.isNull() & new.isNull(),
        "Missing: New": new.isNull(),
        "Missing: Old": old.isNull(),
        MOVED: has_moved(old, new),
    }
    return first_matching_label(cases, default="Same")


def move_distance(old: Column, new: Column) -> Column:
    """Return the distance moved: 0 if below the tolerance, null if either point is null."""
    return snap_to_zero(distance(old, new))


def bearing(old: Column, new: Column) -> Column:
    """Return the bearing in degrees clockwise from grid north, in the range [0, 360)."""
    return F.pmod(
        F.degrees(F.atan2(new["x"] - old["x"], new["y"] - old["y"])), F.lit(360.0)
    )


def move_bearing(old: Column, new: Column) -> Column:
    """Return the bearing rounded to whole degrees (possibly 360); null unless the point moved."""
    return F.when(has_moved(old, new), F.floor(bearing(old, new) + 0.5))


def compass_sector(old: Column, new: Column) -> Column:
    """Return the compass sector nearest to the bearing, breaking ties clockwise."""
    num_sectors = len(COMPASS_SECTORS)
    index = F.floor(bearing(old, new) / (360 / num_sectors) + 0.5) % num_sectors
    return F.get(F.lit(list(COMPASS_SECTORS)), index.cast("int"))
