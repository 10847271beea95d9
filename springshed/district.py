"""District-specific configuration: geographic extent and permit system codes."""

from collections.abc import Mapping
from dataclasses import dataclass

# Coordinate format labels: signed decimal degrees, packed ddmmss.s and projected metres.
DD = "DD"
DMS = "DMS"
UTM = "UTM"


@dataclass(frozen=True)
class Bounds:
    """Exclusive (lower, upper) limits of each axis. West is negative in both angular formats."""

    x: tuple[float, float]
    y: tuple[float, float]


@dataclass(frozen=True)
class ServiceArea:
    """Valid coordinate bounds for each format, and the NAD83 UTM zone used for map layers."""

    bounds: Mapping[str, Bounds]
    utm_zone: int

    @property
    def central_meridian(self) -> float:
        return 6.0 * self.utm_zone - 183.0

    @property
    def srid(self) -> int:
        """EPSG code of the UTM zone."""
        return 26900 + self.utm_zone


# The district's extent plus a 100-mile buffer.
DISTRICT = ServiceArea(
    bounds={
        DD: Bounds(x=(-89.3, -82.0), y=(28.1, 32.4)),
        DMS: Bounds(x=(-891800, -820000), y=(280600, 322400)),
        UTM: Bounds(x=(278384, 970683), y=(3113692, 3592337)),
    },
    utm_zone=16,
)

# Environmental resource permit (ERP) rule labels, and the rule aliases excluded from basin reports.
ERP_RULES = ("40A-4", "40A-44", "62-330")
FORESTRY_RULE = "Forestry Authorization"
RULES_EXEMPT_FROM_BASIN_REVIEW = ("ERP Permit Determination/Exemption", FORESTRY_RULE)

# The well construction rule id, and the stages and recommendations that terminate a well permit.
WELL_RULE_ID = 498
TERMINATED_STAGES = ("RESC",)
TERMINATED_RECOMMENDATIONS = (
    "Administrative Denial",
    "Substantive Denial",
    "Withdrawn",
)

# Projects up to this id were migrated from the legacy permit system.
LAST_MIGRATED_PROJECT_ID = 7541

# Cell size of the standard map grid, in metres.
GRID_CELL_M = 1000.0
