"""Strict date parsing and timezone-independent time arithmetic. Invalid dates return null instead of raising."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions.text import is_full_match

_EPOCH = datetime(1970, 1, 1)
_SLASH_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
_DICOM_DATE_PATTERN = "(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})"


def _parse_date(text: Column, pattern: str, iso_replacement: str) -> Column:
    return F.when(
        is_full_match(text, pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )


def parse_registry_date(text: Column) -> Column:
    """Parse a date in strict M/D/YYYY format. The month and day may be zero-padded."""
    return _parse_date(text, _SLASH_DATE_PATTERN, "$3-$1-$2")


def decision_date(text: Column | None = None) -> Column:
    """Parse a submission's decision date, using the ``decisiondate`` column by default."""
    return parse_registry_date(F.col("decisiondate") if text is None else text)


def parse_dicom_date(text: Column) -> Column:
    """Parse a date in strict YYYYMMDD format."""
    return _parse_date(text, _DICOM_DATE_PATTERN, "$1-$2-$3")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` column as UTC, regardless of the session time zone."""
    seconds = (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(19,6)")
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))
