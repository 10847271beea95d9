"""Column expressions for validating the format and bounds of source coordinates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from springshed.district import DISTRICT, DMS, UTM, ServiceArea
from springshed.functions.cleansing import first_matching_label

VALID = "Valid"
INVALID = "Invalid"
MISSING = "Missing"

# Upper bound on a packed DMS angle.
MAX_PACKED_DMS = 2_000_000


def split_dms(packed: Column) -> tuple[Column, Column, Column]:
    """Split a ``dddmmss.s`` value into unsigned degrees, minutes and seconds (six decimals)."""
    magnitude = F.abs(packed)
    minutes_seconds = magnitude % 10_000
    seconds = magnitude % 100
    return (
        (magnitude - minutes_seconds) / 10_000,
        (minutes_seconds - seconds) / 100,
        # Much cheaper than ``round``, which converts every double to a decimal.
        F.floor(seconds * 1e6 + 0.5) / 1e6,
    )


def dms_to_decimal_degrees(packed: Column) -> Column:
    """Convert packed DMS to signed decimal degrees. Minutes and seconds may exceed 59."""
    degrees, minutes, seconds = split_dms(packed)
    return F.signum(packed) * (degrees + minutes / 60 + seconds / 3600)


def make_point(x: Column, y: Column, srid: int) -> Column:
    """Build a ``struct<x, y, srid>``, or return null if either ordinate is null."""
    point = F.struct(x.alias("x"), y.alias("y"), F.lit(srid).alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)


def shape_status(point: Column) -> Column:
    """Return Valid if the point is non-null, otherwise Missing."""
    return F.when(point.isNotNull(), VALID).otherwise(MISSING)


@dataclass(frozen=True, eq=False)
class Pair:
    """A source coordinate pair and its declared format label."""

    x: Column
    y: Column
    format: Column
    area: ServiceArea = DISTRICT

    @classmethod
    def of(
        cls, x: str, y: str, format_col: str = "format", area: ServiceArea = DISTRICT
    ) -> "Pair":
        """Create a pair from three column names."""
        return cls(F.col(x), F.col(y), F.col(format_col), area)

    @classmethod
    def inside(cls, struct: Column, area: ServiceArea = DISTRICT) -> "Pair":
        """Create a pair from a struct column built from :meth:`fields`."""
        return cls(struct["x"], struct["y"], struct["format"], area)

    def fields(self) -> list[Column]:
        return [self.x.alias("x"), self.y.alias("y"), self.format.alias("format")]

    def assuming(self, default_format: str) -> "Pair":
        """Return a copy with null format labels replaced by ``default_format``."""
        return replace(self, format=F.coalesce(self.format, F.lit(default_format)))

    def is_complete(self) -> Column:
        return self.x.isNotNull() & self.y.isNotNull()

    def has_known_format(self) -> Column:
        return self.format.isNotNull() & self.format.isin(*self.area.bounds)

    def has_point(self) -> Column:
        return self.route().isNotNull()

    def is_salvageable(self) -> Column:
        """Return whether the format label is null but can be inferred from the ordinates."""
        return self.format.isNull() & self.fitting_format().isNotNull()

    def route(self) -> Column:
        """Return the declared format if both ordinates are strictly in its bounds, else null."""
        return first_matching_label(
            {fmt: (self.format == fmt) & self._fits(fmt) for fmt in self.area.bounds}
        )

    def fitting_format(self) -> Column:
        """Return the first format whose bounds strictly contain the pair, ignoring its label."""
        return first_matching_label({fmt: self._fits(fmt) for fmt in self.area.bounds})

    def inferred_format(self) -> Column:
        """Infer the format of a complete, unlabelled pair (Invalid if none fits); else null."""
        needs_inference = self.format.isNull() & self.is_complete()
        return F.when(
            needs_inference, F.coalesce(self.fitting_format(), F.lit(INVALID))
        )

    def fault(self) -> Column:
        """Return the reason the pair cannot be converted to a point, or null if it is valid."""
        return first_matching_label(
            {
                "missing ordinate": ~self.is_complete(),
                "missing format": self.format.isNull(),
                "unknown format": ~self.has_known_format(),
                "out of bounds": ~self.has_point(),
            }
        )

    def old_rule_loss(self, *, assumed_dms: bool = False) -> Column:
        """Return the reason the legacy refresh dropped this row, or null if it was retained.

        The legacy rules dropped every valid UTM pair. In tables where a null label defaults to
        DMS, they also dropped complete, unlabelled pairs outside the DMS bounds.
        """
        drop_reasons = {"valid UTM": (self.format == UTM) & self._fits(UTM)}
        if assumed_dms:
            is_unlabelled = self.format.isNull() & self.is_complete()
            drop_reasons["unlabelled outside DMS"] = is_unlabelled & ~self._fits(DMS)
        return first_matching_label(drop_reasons)

    def format_status(self) -> Column:
        """Classify the format label as Missing, Valid or Invalid, ignoring the ordinates."""
        return first_matching_label(
            {MISSING: self.format.isNull(), VALID: self.has_known_format()}, INVALID
        )

    def ordinate_status(self, axis: str) -> Column:
        """Return the status of ``x`` or ``y``. A boundary value is Valid but yields no point."""
        too_small = too_large = F.lit(False)
        for fmt, bounds in self.area.bounds.items():
            lower, upper = getattr(bounds, axis)
            matches_format = self.format == fmt
            value = self._signed(axis, fmt)
            too_small = too_small | (matches_format & (value < lower))
            too_large = too_large | (matches_format & (value > upper))
        cases = {
            MISSING: getattr(self, axis).isNull(),
            "Invalid: Unknown coord code": ~self.has_known_format(),
            "Invalid: Too small": too_small,
            "Invalid: Too large": too_large,
        }
        return first_matching_label(cases, default=VALID)

    def _signed(self, axis: str, fmt: str) -> Column:
        """Return an ordinate with west negative; DMS stores west longitudes as positive."""
        value = getattr(self, axis)
        return -value if (axis, fmt) == ("x", DMS) else value

    def _fits(self, fmt: str) -> Column:
        bounds = self.area.bounds[fmt]
        (west, east), (south, north) = bounds.x, bounds.y
        x = self._signed("x", fmt)
        return (x > west) & (x < east) & (self.y > south) & (self.y < north)


def coalesce_by_point(
    candidates: Sequence[Column], area: ServiceArea = DISTRICT
) -> Column:
    """Return the first candidate struct whose :meth:`Pair.fields` yield a valid point."""
    valid = F.filter(
        F.array(*candidates), lambda struct: Pair.inside(struct, area).has_point()
    )
    return F.get(valid, 0)


def pair_status(x_status: Column, y_status: Column) -> Column:
    """Return Valid or Missing if both axes have that status, otherwise Invalid."""
    statuses_match = (x_status == y_status) & x_status.isin(VALID, MISSING)
    return F.when(statuses_match, x_status).otherwise(INVALID)
