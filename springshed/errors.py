"""Exceptions for expected job failures."""


class SpringshedError(Exception):
    """Base class for all springshed errors."""


class SchemaError(SpringshedError):
    """A table or field mapping is missing a column or has a column of the wrong type."""


class DataError(SpringshedError):
    """Rows violate a data quality constraint required for publishing."""


class PublishError(SpringshedError):
    """A dataset could not be published, or has not been published yet."""


class ReleaseBlockedError(PublishError):
    """A release was fully written but not promoted because it regressed from the previous one."""
