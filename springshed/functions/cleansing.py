"""Column expressions for cleansing source text, numbers, flags and dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map-layer categories for the inventory's location method codes and the permit system's labels.
# The two code sets are incompatible, so each layer has its own mapping.
INVENTORY_METHODS = {"GIS": (1, 8), "GPS": (2, 3), "Other": (0, 4, 5, 6, 7)}
STATION_METHODS = {
    "GPS": ("GPS1", "GPS2", "GPS3", "GPS3S", "GPS4"),
    "Digitize": ("DIGITIZE",),
    "Other": ("CONTROL SURVEY", "RESOURCE SURVEY", "MAP", "OTHER/UNKNOWN"),
}

# Earlier dates come from two-digit years and cannot be displayed by map clients.
EARLIEST_DATE = "0100-01-01"


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining_cases = cases.items()
    result = F.when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(default)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in cases.items()))
    )


def classify(value: Column, categories: Mapping[str, Sequence]) -> Column:
    """Return the name of the category containing ``value``, or null if there is none."""
    return first_matching_label(
        {name: value.isin(*members) for name, members in categories.items()}
    )


def inventory_method(number: Column) -> Column:
    """Map an inventory well's location method code to GIS, GPS or Other."""
    return classify(number, INVENTORY_METHODS)


def station_method(label: Column) -> Column:
    """Map a station's location method to GPS, Digitize or Other. Ignores case but does not trim."""
    return classify(F.upper(label), STATION_METHODS)


def flag_label(flag: Column, when_null: str = "Unknown") -> Column:
    """Map 0 to No, 1 to Yes, null to ``when_null`` and any other value to Unknown."""
    return F.when(flag.isNull(), when_null).otherwise(
        first_matching_label({"No": flag == 0, "Yes": flag == 1}, default="Unknown")
    )


def is_plausible_date(timestamp: Column) -> Column:
    """Return whether a timestamp is in year 100 or later, or null for null input."""
    return timestamp >= F.lit(EARLIEST_DATE).cast("timestamp_ntz")


def nullify_implausible_date(timestamp: Column) -> Column:
    """Replace timestamps before year 100 with null."""
    return F.when(is_plausible_date(timestamp), timestamp)


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight. Unlike ``date_trunc``, this is time zone independent."""
    return timestamp.cast("date").cast("timestamp_ntz")
